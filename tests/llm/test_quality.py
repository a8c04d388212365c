import random

from pyspark.sql import functions as F

from starloom.llm.quality import fit, held_out, quality_score

SCHEMA = "doc_id long, text string, label int"


def sample(spark):
    random.seed(2)
    word = lambda: "".join(random.choices("abcdefghij", k=random.randint(2, 9)))
    text = lambda n, mark: " ".join(word() + mark for _ in range(n)).capitalize() + "."
    rows = [(i, text(random.randint(5, 200), "" if i % 4 else "$$$"), 0) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"), F.lit("x").alias("text"))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = sample(spark)
    model = fit(docs.where(~held_out(F.col("doc_id"))), labels)
    scored = docs.where(held_out(F.col("doc_id"))).select("doc_id", quality_score(model, F.col("text")).alias("score")).collect()
    assert len(scored) > 50
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in scored) / len(scored) > 0.95


def test_odd_texts_and_missing_labels(spark):
    docs, labels = sample(spark)
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "w " * 500_000, 0)], SCHEMA)
    for given in (labels, labels.where("quality = 1"), labels.limit(0)):
        scores = [r[0] for r in odd.select(quality_score(fit(docs, given), F.col("text"))).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert scores == [0.5] * 4

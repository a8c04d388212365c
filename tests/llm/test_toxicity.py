import random

import numpy as np
from pyspark.sql import functions as F

from starloom.llm.toxicity import (
    N_INPUTS, WINDOW, GatedNetwork, TextScorer, ToxicityModel, fit, score_documents, window_places,
)

SCHEMA = "doc_id long, text string, toxicity int"


def rows(n, seed=3):
    """Made up for the test: invented words, and made-up insults in every fourth text."""
    random.seed(seed)
    out = []
    for i in range(n):
        words = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(random.randint(1, 120))]
        if i % 4 == 0:
            words[random.randrange(len(words))] = random.choice(["zorvex!", "Quympo", "wixxle."])
        out.append((i, " ".join(words), 0))
    return out


def test_gradients_equal_differences():
    rng = np.random.default_rng(1)
    network = GatedNetwork.random(rng)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    inputs, labels = rng.standard_normal((5, WINDOW, N_INPUTS)), np.array([0, 1, 1, 0, 1])
    exists = np.arange(WINDOW) < np.array([16, 9, 1, 16, 0])[:, None]

    def loss():
        gates = inputs.transpose(1, 0, 2)[:, None] @ network.weights["input"] + network.weights["bias"]
        p = network.run(gates, exists)[0]
        return -np.where(labels == 1, np.log(p), np.log(1 - p)).mean()

    found = network.gradients(inputs, exists, labels)
    for name, weights in network.weights.items():
        for at in rng.integers(0, weights.size, 4):
            kept = weights.flat[at]
            weights.flat[at] = kept + 1e-3
            above = loss()
            weights.flat[at] = kept - 1e-3
            slope = (above - loss()) / 2e-3
            weights.flat[at] = kept
            assert abs(slope - found[name].flat[at]) < 1e-4, name


def test_windows_cover_every_word():
    for lengths in ([0], [1, 0, 16, 17, 24, 25, 400], []):
        places, exists, text = window_places(np.array(lengths, np.int64))
        assert sorted(set(text)) == list(range(len(lengths)))
        assert sorted(set(places[exists])) == list(range(sum(lengths)))


def test_held_out_accuracy(spark):
    docs = spark.createDataFrame(rows(600), SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"), F.lit("x").alias("text"))
    model = fit(docs.where("doc_id < 400"), labels)
    scored = score_documents(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored) / len(scored) > 0.95


def test_one_bad_window_marks_a_long_text():
    given = rows(400)
    model = ToxicityModel.learnt_from([t.encode() for _, t, _ in given], [int(i % 4 == 0) for i, *_ in given])
    clean = b"abcd efgh ij " * 100_000
    low, high = TextScorer(model)([clean, clean + b"zorvex " + clean])
    assert low < 0.5 < high


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "...", 0), (None, "Ünïcode 日本 a", 0)], SCHEMA)
    for labels in ([(1, 1), (2, 0), (2, 0), (None, 1), (3, None)], [(1, 1)], []):
        model = fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        scores = [r.toxicity for r in score_documents(docs, model).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    assert score_documents(docs.limit(0), model).count() == 0

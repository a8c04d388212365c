import numpy as np

from starloom.llm import vector_dedup
from starloom.llm.cells import split_cells
from starloom.llm.vector_dedup import near_duplicate_vectors
from starloom.llm.vector_search import top_matches
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, n_links int, score string"
ODD = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


def vectors(spark, n=300, size=16):
    random = np.random.default_rng(3)
    rows = random.standard_normal((n, size))
    rows[::10] = rows[5]
    rows[1::10] = rows[7] + 0.05 * random.standard_normal((len(rows[1::10]), size))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    data = [(i, row.tolist(), 1, "x") for i, row in enumerate(rows.astype(np.float32))]
    odd = [(n + i, value, 1, "x") for i, value in enumerate(ODD)]
    return spark.createDataFrame(data + odd, SCHEMA), np.array([d[1] for d in data], np.float64)


def plain_links(rows):
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    component = np.arange(len(rows))
    while True:
        lowest = np.array([component[near[i]].min() for i in range(len(rows))])
        if (lowest == component).all():
            return near.sum(axis=1) - 1, component
        component = lowest


def test_links_match_all_pairs(spark, monkeypatch):
    docs, rows = vectors(spark)
    links, component = plain_links(rows)
    for most in (4_000, 8):
        monkeypatch.setattr(vector_dedup, "MOST_IN_BLOCK", most)
        found = {r.id: (r.n_links, r.component, r.kept) for r in near_duplicate_vectors(docs).collect()}
        assert len(found) == len(rows) + len(ODD)
        assert [found[i] for i in range(len(rows))] == [(n, c, i == c) for i, (n, c) in enumerate(zip(links, component))]
        assert all(found[len(rows) + i] == (0, len(rows) + i, True) for i in range(len(ODD)))
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def test_every_pair_of_a_cell_meets_once(spark):
    rows = spark.createDataFrame([(i % 3 // 2, i) for i in range(60)], "cell int, item int")
    blocks = split_cells(rows, "cell", 10)
    a, b = blocks.alias("a"), blocks.alias("b")
    across = blocks.groupBy("cell", "block").agg((F.min("part") != F.max("part")).alias("across"))
    pairs = a.join(b, ["cell", "block"]).join(across, ["cell", "block"]).where("a.item < b.item and (not across or a.part <> b.part)")
    met = [(r[0], r[1]) for r in pairs.select("a.item", "b.item").collect()]
    own = [0 if i % 3 < 2 else 1 for i in range(60)]
    assert sorted(met) == [(i, j) for i in range(60) for j in range(i + 1, 60) if own[i] == own[j]]


def test_search_matches_full_scan(spark):
    docs, rows = vectors(spark)
    found = top_matches(docs, F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * rows)
    expected = []
    for i in range(0, len(rows), 50):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(len(rows)), -scores)) if j != i and j < len(rows)][:5]
        expected += [(i, k, j, int(scores[j])) for k, j in enumerate(order, 1)]
    # The zero vector is the one odd row that takes part, with score 0.
    assert sorted(tuple(r) for r in found if r.query_id < len(rows)) == expected
    assert top_matches(docs.limit(3), F.col("vec_id") == 0).count() == 2
    assert top_matches(docs.limit(0), F.col("vec_id") == 0).count() == 0

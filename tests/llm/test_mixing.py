import random

import pytest

from starloom.llm.mixing import cycle_weights, mix_documents, plan_mix, size_documents, with_repeats

SCHEMA = "doc_id long, text string, source string, size int, draw string"


def fill(sizes, weights, budget, epochs):
    """Rounds of clamping and sharing the rest out again."""
    target, free = {}, dict(weights)
    while free:
        rest = budget - sum(target.values())
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        full = [s for s in free if share[s] >= epochs * sizes[s]]
        if not full:
            return target | share
        for s in full:
            target[s] = epochs * sizes[s]
            del free[s]
    return target


@pytest.mark.parametrize("share, epochs", [(1.5, 2), (0.4, 1), (5.0, 2)])
def test_targets_and_taken_words(spark, share, epochs):
    random.seed(6)
    sources = ["b", "a", None, "é", "Z"]
    rows = [(i, "w " * random.randint(0, 60), sources[min(random.randrange(9), 4)], 1, "x") for i in range(600)]
    rows += [(1000, None, "a", 1, "x"), (1001, "", "empty", 1, "x"), (None, "one", None, 1, "x"), (5, "one", "a", 1, "x"), (5, "one", "a", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(size_documents(docs), cycle_weights([3, 1, 2]), share, epochs)
    taken = with_repeats(size_documents(docs), plan).collect()
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = fill(sizes, {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}, share * sum(sizes.values()), epochs)
    for source in sizes:
        mine = [r for r in taken if r.source == source]
        assert mine[0].target == pytest.approx(expected[source])
        assert sum(r.size * r.repeats for r in mine) == pytest.approx(expected[source], abs=10)
    assert max(r.repeats for r in taken) <= epochs
    mixed = mix_documents(docs, cycle_weights([3, 1, 2]), share, epochs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.repeats for r in taken)


def test_no_documents(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA), cycle_weights([1]), 1.0, 2).count() == 0

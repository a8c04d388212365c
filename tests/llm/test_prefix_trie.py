import random

from starloom.llm.prefix_trie import conversation_trie, subtree_totals

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node int"


def test_totals_of_chains_stars_and_random_trees(spark):
    random.seed(5)
    parents = {0: None} | {i: i - 1 for i in range(1, 300)}
    parents |= {i: 150 for i in range(300, 400)} | {i: random.randrange(i) for i in range(400, 900)} | {1_000: None}
    depth = {}
    for node, parent in parents.items():
        depth[node] = 0 if parent is None else depth[parent] + 1
    value = {node: random.randrange(100) for node in parents}
    total = dict(value)
    for node in sorted(parents, key=depth.get, reverse=True):
        if parents[node] is not None:
            total[parents[node]] += total[node]
    rows = [(n, p, depth[n], depth[n] - 1, value[n]) for n, p in parents.items()]
    tree = spark.createDataFrame(rows, "node long, parent long, depth long, above long, value long")
    assert {r.node: r.value for r in subtree_totals(tree, ["value"]).collect()} == total


def nodes(turns, conversations=None):
    return {(r.conv_id, r.depth): tuple(r)[2:7] for r in conversation_trie(turns, conversations).collect()}


def test_odd_turns(spark):
    """Made up for the test: repeated rows, missing numbers, roles and texts, a conversation without turns."""
    rows = [
        (1, None, "user", None, "x", 1), (1, 1, "bot", "éa", "x", 1), (1, 1, "bot", "éa", "x", 1),
        (2, None, "user", "", "x", 1), (2, 7, "bot", "éa", "x", 1), (4, 1, None, "", "x", 1), (None, 1, "user", "a", "x", 1),
    ]
    found = nodes(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(0,), (4,), (None,)], "conv_id long"))
    assert found == {
        (0, 0): (None, 4, 2, 2, 3), (1, 1): (0, 2, 1, 1, 3), (1, 2): (1, 2, 1, 1, 3), (1, 3): (1, 1, 0, 1, 0), (4, 1): (0, 1, 0, 1, 0),
    }


def test_one_conversation_over_many_tasks(spark):
    rows = [(7, i, "user", f"turn {i % 3}", "x", 1) for i in range(2_000)] + [(8, i, "user", f"turn {i % 3}", "x", 1) for i in range(900)]
    found = nodes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert len(found) == 2_001
    assert all(found[7, d][1] == (2 if d <= 900 else 1) for d in range(2_001))
    assert found[7, 0][4] == 900 * 6


def test_no_conversations(spark):
    assert nodes(spark.createDataFrame([], SCHEMA)) == {}

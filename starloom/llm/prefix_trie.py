"""Trie of conversations that begin alike, with totals over every subtree.

A prefix is known by the exclusive or of its turns' hashes, each salted with its
place, so the trie's nodes come from running totals and one grouping. Subtree
totals come from contracting the tree in rounds of joins: leaves are raked into
their parents, and in chains of only children every second node is compressed
into the one above it. Putting the nodes back in reverse order gives each its total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

RAKED, COMPRESSED, KEPT = "raked", "compressed", "kept"


def _before_range(ranged: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """For keys whose rows continue from earlier ranges, the `totals` of those. No
    range has more than one such key, its first, so there are no more rows than ranges."""
    spans = ranged.groupBy(key, "range").agg(*(total.alias(f"{name}_before") for name, total in totals.items()))
    earlier = Window.partitionBy(key).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    fold = {name: F.sum if name == "place" else F.bit_xor for name in totals}
    before = spans.select(key, "range", *(fold[name](f"{name}_before").over(earlier).alias(f"{name}_before") for name in totals))
    return F.broadcast(before.where(F.col(f"{next(iter(totals))}_before").isNotNull()))


def place_turns(turns: DataFrame, conv_col: str, order: list[str]) -> DataFrame:
    """`turns` with their `place` in the conversation, from 1, and the `range` they were
    counted in. A conversation of any length is spread over tasks."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = turns.repartitionByRange(parts, conv_col, *order).withColumn("range", F.spark_partition_id())
    local = F.row_number().over(Window.partitionBy("range", conv_col).orderBy(*order)).cast("long")
    ranged = materialize(ranged.withColumn("place", local), "placed-turns")
    before = _before_range(ranged, conv_col, {"place": F.count("*")})
    placed = ranged.join(before, [conv_col, "range"], "left")
    return placed.withColumn("place", F.col("place") + F.coalesce("place_before", F.lit(0))).drop("place_before")


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn (`conv_id`, `turn`, `role`, `text`): its `depth`, the two hashes of the
    prefix it ends (`one`, `two`) and of the one before it (`up_one`, `up_two`), and the `bytes` of its text."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    short = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    placed = place_turns(short, "conv_id", ["turn", "a", "b"])
    salted = placed.withColumns({"own_one": F.xxhash64("place", "a", "b"), "own_two": F.xxhash64("b", "a", "place")})
    so_far = Window.partitionBy("range", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    local = salted.select(
        "conv_id", "range", "bytes", F.col("place").alias("depth"), "own_one", "own_two",
        F.bit_xor("own_one").over(so_far).alias("one"), F.bit_xor("own_two").over(so_far).alias("two"),
    )
    local = materialize(local, "turn-prefixes")
    before = _before_range(local, "conv_id", {"one": F.bit_xor("own_one"), "two": F.bit_xor("own_two")})
    joined = local.join(before, ["conv_id", "range"], "left").withColumns(
        {name: F.col(name).bitwiseXOR(F.coalesce(f"{name}_before", F.lit(0))) for name in ("one", "two")}
    )
    return joined.select(
        "conv_id", "depth", "one", "two", "bytes",
        F.col("one").bitwiseXOR(F.col("own_one")).alias("up_one"), F.col("two").bitwiseXOR(F.col("own_two")).alias("up_two"),
    )


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """`node` and the sums of `values` over its subtree, itself included.

    `tree` holds `node` (long), `parent` (null for roots), `depth`, `above` (the parent's
    depth) and the values of every node. The number of rounds grows with the
    logarithm of the depth and of the branching, not with either.
    """
    live, rounds = tree.select("node", "parent", "depth", "above", *values), []
    while True:
        done = materialize(_contract(live, values), "contracted-tree")
        rounds.append(done)
        if not done.where((F.col("state") == KEPT) & F.col("parent").isNotNull()).limit(1).count():
            break
        live = _reattach(done, values)
    totals = rounds[-1].where("parent is null").select("node", *values)
    for done in rounds:
        totals = totals.unionByName(done.where(F.col("state") == RAKED).select("node", *values))
    # A compressed node's only child left the tree in a later round, so its total is known by now.
    for done in reversed(rounds):
        folded = done.where(F.col("state") == COMPRESSED).alias("n")
        if not folded.limit(1).count():
            continue
        below = folded.join(totals.alias("t"), F.col("n.only") == F.col("t.node"))
        found = below.select("n.node", *((F.col(f"n.{v}") + F.col(f"t.{v}")).alias(v) for v in values))
        totals = totals.unionByName(materialize(found, "subtree-totals"))
    return totals


def _contract(live: DataFrame, values: list[str]) -> DataFrame:
    """One round: every node with its `state`, its `only` child left and its values, to which raked children are added."""
    parents = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.lit(True).alias("has_children"))
    live = live.join(parents, "node", "left")
    leaf = F.col("has_children").isNull()
    # An only child is compared with its parent by how often its depth can be halved; equals by number.
    rank = lambda depth, node: F.struct(F.col(depth).bitwiseAND(-F.col(depth)).alias("bit"), F.col(node).alias("node"))
    children = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *(F.sum(F.when(leaf, F.col(v))).alias(f"raked_{v}") for v in values),
        F.count_if(~leaf).alias("n_left"), F.max(F.when(~leaf, rank("depth", "node"))).alias("child"),
    )
    grown = live.join(children, "node", "left").withColumns(
        {v: F.col(v) + F.coalesce(f"raked_{v}", F.lit(0)) for v in values}
    )
    own = rank("depth", "node")
    between = (F.col("n_left") == 1) & (own < F.col("child")) & ((F.col("above") == 0) | (own < rank("above", "parent")))
    state = F.when(F.col("parent").isNull(), KEPT).when(leaf, RAKED).when(between, COMPRESSED).otherwise(KEPT)
    return grown.select(
        "node", "parent", "depth", "above", *values, state.alias("state"), F.col("child.node").alias("only")
    )


def _reattach(done: DataFrame, values: list[str]) -> DataFrame:
    """The nodes that are left, with compressed nodes added to the node above and their only child hung there."""
    kept = done.where(F.col("state") == KEPT).select("node", "parent", "depth", "above", *values)
    folded = done.where(F.col("state") == COMPRESSED)
    moved = folded.select(F.col("only").alias("node"), F.col("parent").alias("new_parent"), F.col("above").alias("new_above"))
    added = folded.groupBy(F.col("parent").alias("node")).agg(*(F.sum(v).alias(f"added_{v}") for v in values))
    joined = kept.join(moved, "node", "left").join(added, "node", "left")
    return joined.select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", F.coalesce("new_above", "above").alias("above"),
        *((F.col(v) + F.coalesce(f"added_{v}", F.lit(0))).alias(v) for v in values),
    )


def _end_hashes(ends: DataFrame) -> DataFrame:
    """Per `node`, the SHA-256 of its `conv_id`s in ascending order with commas between.

    Ids are sorted and joined by ranges first, so a node where very many
    conversations end passes through one task as a few long strings."""
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = ends.repartitionByRange(parts, "node", "conv_id").withColumn("range", F.spark_partition_id())
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    strings = ranged.groupBy("node", "range").agg(F.array_join(ids, ",").alias("ids"))

    def digest(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for frame in frames:
            found = []
            for next_node, ids in zip(frame["node"].tolist(), frame["ids"]):
                if next_node == node:
                    state.update(b",")
                else:
                    if state:
                        found.append((node, state.hexdigest()))
                    node, state = next_node, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(found, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    return strings.repartition("node").sortWithinPartitions("node", "range").mapInPandas(digest, "node long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations.

    `turns` holds `conv_id`, `turn`, `role` and `text`; `conversations` may list more
    `conv_id`s, of conversations without turns. Turns come in the order of `turn`,
    null first; turns that share a number come in an order that depends on what they
    say. A null role or text counts as empty; rows without a conversation are left out.

    Columns: `conv_id`, the smallest conversation that begins so; `depth`, the number of
    turns; `parent_conv_id`, that of the beginning one turn shorter; `n_convs`, how many begin so;
    `n_children` and `n_leaves`, continuations by one turn and childless nodes below; `saved_tokens`,
    the bytes of text that needn't be processed again where conversations of the subtree share turns;
    `ends_sha256`, a checksum of the conversations that end here. Without conversations there is no node.
    """
    ids = turns.where("conv_id is not null").select("conv_id")
    ids = (ids if conversations is None else ids.unionByName(conversations.where("conv_id is not null").select("conv_id"))).distinct()
    rows = materialize(_prefixes(turns), "prefixes")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    at_root = {name: F.lit(0).cast("long") for name in ("depth", "one", "two", "bytes")}
    nodes = rows.groupBy("depth", "one", "two", "up_one", "up_two").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")
    )
    nodes = nodes.unionByName(root.withColumns(at_root), allowMissingColumns=True)
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"),
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
    )
    nodes = nodes.join(above, ["depth", "up_one", "up_two"], "left")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.drop("up_one", "up_two").join(children, "node", "left").fillna(0, ["n_children"]), "trie")

    totals = subtree_totals(
        nodes.select(
            "node", "parent", "depth", (F.col("depth") - 1).alias("above"),
            (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        ),
        ["n_leaves", "saved_tokens"],
    )
    last = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "one", "two")).alias("last")).select("conv_id", "last.*")
    last = ids.join(last, "conv_id", "left").fillna(0, ["depth", "one", "two"])
    ends = last.join(nodes.select("depth", "one", "two", "node"), ["depth", "one", "two"]).select("node", "conv_id")
    found = nodes.join(totals, "node").join(_end_hashes(materialize(ends, "trie-ends")), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

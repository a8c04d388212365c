"""Connected components of an edge table, by alternating star contractions.

Every round is a few joins and grouped minima over the edges; hubs are never
gathered into one list, and only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (columns `a`, `b`, long) with the smallest node it
    reaches: columns `node`, `root`.

    Loops, repeated edges and edges with a null end are ignored; nodes that
    have no other edge are absent from the result. Each round first points the
    upper end of every edge at the smallest neighbour of its lower end, then
    gathers the lower neighbours of every node under the smallest of them,
    until only stars are left.
    """
    pairs = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    pairs = materialize(pairs, "component-edges")
    before = None
    while (mark := _signature(pairs)) != before:
        before = mark
        pairs = materialize(_small_star(_large_star(pairs)), "component-edges")
    return pairs


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("root").alias("node"), F.col("node").alias("root")))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    lowest = lowest.select(F.col("node").alias("root"), F.least("node", "low").alias("low"))
    return pairs.join(lowest, "root").select("node", F.col("low").alias("root")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("node").agg(F.min("root").alias("low"))
    moved = pairs.join(lowest, "node").where("root <> low").select(F.col("root").alias("node"), "low")
    return moved.unionByName(lowest).select("node", F.col("low").alias("root")).distinct()

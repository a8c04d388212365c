"""Near-duplicate vectors by p-stable hashing.

Unit vectors at a cosine of 0.9 lie within 0.45 of each other. Projections on
random Gaussian directions, shifted and cut into steps, put such vectors into
one bucket far more often than unrelated ones, which lie about 1.4 apart.
Several projections make a bucket and several tables make up for misses; the
exact cosine decides within each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import whole_groups
from starloom.llm.cells import SMALL_GROUP, group_bounds, pairs_in_groups, spanning_links, split_cells
from starloom.llm.components import connected_components
from starloom.session import materialize

# With these, a pair at a cosine of exactly 0.9 shares a bucket with
# probability 0.99, a pair at 0.95 with 0.9997; an unrelated pair with 0.06.
PROJECTIONS = 8
TABLES = 20
STEP = 2.0
SEED = 20
MOST_IN_BLOCK = 4_000


class BucketHash:
    """Buckets of unit vectors: floor((direction . vector + shift) / step) for
    several seeded directions per table."""

    def __init__(self, size: int, projections: int = PROJECTIONS, tables: int = TABLES, step: float = STEP):
        random = np.random.default_rng(SEED)
        self.directions = random.standard_normal((size, tables * projections))
        self.shifts = random.uniform(0, step, tables * projections)
        self.weights = random.integers(-(1 << 62), 1 << 62, projections)
        self.shape, self.step = (tables, projections), step

    def __call__(self, units: np.ndarray) -> np.ndarray:
        """A 64-bit bucket number for each vector (row) and table (column)."""
        steps = np.floor((units @ self.directions + self.shifts) / self.step).astype(np.int64)
        return (steps.reshape(len(units), *self.shape) * self.weights).sum(axis=2)


@lru_cache(maxsize=4)
def bucket_hash(size: int) -> BucketHash:
    """The same directions in every task for vectors of one length."""
    return BucketHash(size)


def unit_rows(vectors: Iterable[np.ndarray]) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares within range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.9) -> DataFrame:
    """For every row: `id`, `n_links` (other rows at a cosine of `least_cosine`
    or more), `component` (the smallest id reachable over links) and `kept`
    (whether that is the row's own id).

    Equal vectors count as one node with a weight, so copies are never paired
    up. Vectors that are null, empty, zero or hold a null or non-finite
    component link with nothing. Only vectors of the same length are compared.
    """
    vector = F.col(vector_col)
    usable = (
        F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, vector).alias("vector"))
    rows = materialize(rows.withColumn("node", F.xxhash64("vector")), "vectors")
    nodes = materialize(
        rows.where("vector is not null").groupBy("vector", "node").agg(F.count("*").alias("copies"), F.min("id").alias("least_id")),
        "distinct-vectors",
    )
    found = materialize(_links_in_buckets(nodes, least_cosine), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.select("node", "copies", "least_id").join(links, "node", "left").join(roots, "node", "left")
    named = named.withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("least_id").alias("component"))
    named = named.join(names, "root").select(
        "node", "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    alone = rows.where("vector is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    linked = rows.where("vector is not null").join(materialize(named, "vector-components"), "node")
    result = linked.select("id", "n_links", "component").unionByName(alone)
    return result.withColumn("kept", F.col("id").eqNullSafe(F.col("component")))


def _links_in_buckets(nodes: DataFrame, least_cosine: float) -> DataFrame:
    """Rows (`node`, `other`, `links`): the links of a node found in one bucket,
    each pair counted in the first table only where it meets, and pairs
    (`node`, `other`) that connect the bucket's nodes as all its links would."""

    keys = ["cell", "block", "size", "table"]

    @F.pandas_udf("array<long>")
    def buckets(vectors: pd.Series) -> pd.Series:
        codes = pd.Series(index=vectors.index, dtype=object)
        for size, same in vectors.groupby(vectors.map(len)):
            codes[same.index] = list(bucket_hash(size)(unit_rows(same)))
        return codes

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            for size, same in frame[frame.duplicated(keys, keep=False)].groupby("size"):
                yield _links_in_frame(same, keys, bucket_hash(size), least_cosine)

    coded = materialize(nodes.select("node", "copies", "vector", buckets("vector").alias("buckets")), "vector-buckets")
    dealt = coded.select("node", "copies", "vector", F.size("vector").alias("size"), F.posexplode("buckets").alias("table", "bucket"))
    cells = dealt.withColumn("cell", F.xxhash64("size", "table", "bucket")).drop("bucket")
    blocks = split_cells(cells, "cell", MOST_IN_BLOCK)
    return (
        blocks.select(*keys, "part", "node", "copies", "vector")
        .repartition("cell", "block")
        .sortWithinPartitions(*keys)
        .mapInPandas(link, "node long, other long, links long")
    )


def _links_in_frame(frame: pd.DataFrame, keys: list[str], hashed: BucketHash, least_cosine: float) -> pd.DataFrame:
    """The links within each group of a frame sorted by `keys`."""
    units = unit_rows(frame["vector"])
    codes = hashed(units)
    node, copies, part, table = (frame[name].to_numpy() for name in ("node", "copies", "part", "table"))
    starts, sizes = group_bounds(frame, keys)
    small = sizes <= SMALL_GROUP
    # Where two parts of a large cell meet, only pairs across them count.
    two_parts = np.repeat(np.minimum.reduceat(part, starts) != np.maximum.reduceat(part, starts), sizes)
    links = np.zeros(len(frame), np.int64)
    tails, heads = [np.empty(0, int)], [np.empty(0, int)]

    def count(i: np.ndarray, j: np.ndarray) -> None:
        """Add links i-j to both ends, unless the pair meets in an earlier table or another block."""
        own = ~two_parts[i] | (part[i] != part[j])
        own &= ~((codes[i] == codes[j]) & (np.arange(TABLES) < table[i][:, None])).any(axis=1)
        np.add.at(links, i[own], copies[j[own]])
        np.add.at(links, j[own], copies[i[own]])

    for i, j in pairs_in_groups(starts[small], sizes[small]):
        linked = np.einsum("ij,ij->i", units[i], units[j]) >= least_cosine
        count(i[linked], j[linked])
        tails.append(i[linked])
        heads.append(j[linked])
    for start, stop in zip(starts[~small], (starts + sizes)[~small]):
        own, linked = units[start:stop], False
        for at in range(0, len(own), 256):
            i, j = np.nonzero(own[at : at + 256] @ own[at:].T >= least_cosine)
            i, j = i[i < j] + at + start, j[i < j] + at + start
            linked |= len(i) > 0
            count(i, j)
        if linked:
            a, b = spanning_links(len(own), lambda i, j: own[i] @ own[j].T >= least_cosine)
            tails.append(start + a)
            heads.append(start + b)
    found = links > 0
    tails, heads = np.concatenate(tails), np.concatenate(heads)
    return pd.DataFrame(
        {
            "node": np.concatenate([node[found], node[tails]]),
            "other": np.concatenate([node[found], node[heads]]),
            "links": np.concatenate([links[found], np.zeros(len(tails), np.int64)]),
        }
    )

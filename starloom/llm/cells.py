"""Groups of similarity candidates, kept small enough for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import materialize

# Groups up to this size are compared pair by pair, many groups at a time.
SMALL_GROUP = 32


def split_cells(rows: DataFrame, cell: str, most: int) -> DataFrame:
    """Deal the rows of every cell into blocks, so that each pair of rows of a
    cell meets in exactly one block and no block holds many more than `most` rows.

    A cell of up to `most` rows is one block. A larger one is cut into parts by
    a hash of the row, and every two parts meet in a block of their own, where
    only pairs across the parts count. Adds `block` (int) and `part` (int);
    equal rows of a cell share a part.
    """
    counts = rows.groupBy(cell).agg(F.count("*").alias("in_cell")).where(F.col("in_cell") > most)
    # Written first, so that the join below is planned by its true size.
    large = materialize(counts.select(cell, F.ceil(F.col("in_cell") * 2 / most).cast("int").alias("parts")), "cells")
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = rows.join(large, cell, "left").withColumn("part", part)
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    blocks = F.transform(
        others, lambda other: F.least("part", other) * F.coalesce("parts", F.lit(1)) + F.greatest("part", other)
    )
    return dealt.withColumn("block", F.explode(blocks)).drop("parts")


def pairs_in_groups(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within groups of adjacent rows, for many small groups at
    once: rows next to each other first, then those two apart, and so on."""
    rows = np.repeat(starts, sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    ends = np.repeat(starts + sizes, sizes)
    for step in range(1, int(sizes.max(initial=0))):
        inside = rows + step < ends
        rows, ends = rows[inside], ends[inside]
        yield rows, rows + step


def group_bounds(frame: pd.DataFrame, keys: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """First row and size of each group of a frame sorted by `keys`."""
    values = frame[keys].to_numpy()
    starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(frame)), bool), (values[1:] != values[:-1]).any(axis=1)]))
    return starts, np.diff(np.append(starts, len(frame)))


def spanning_links(n: int, near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same rows 0..n-1 as all links would, n-1 at most.

    `near(some, others)` tells, as a matrix, which of `others` each of `some`
    links to. Rows that are reached are not compared again with one another,
    so a dense group costs little more than one pass over it.
    """
    left, queue = np.arange(n), np.empty(0, int)
    tails, heads = [], []
    while len(left):
        if not len(queue):
            queue, left = left[:1], left[1:]
            continue
        some, queue = queue[:64], queue[64:]
        linked = near(some, left)
        reached = linked.any(axis=0)
        tails.append(some[linked.argmax(axis=0)[reached]])
        heads.append(left[reached])
        queue, left = np.concatenate([queue, left[reached]]), left[~reached]
    return (np.concatenate(tails), np.concatenate(heads)) if tails else (left, left)

"""Exact top-k search by inner product with M-trees.

Vectors are searched by distance: one more component gives all of them the same
length, and then the nearest are those with the largest inner product. An M-tree
keeps its nodes in pages. Each entry has a covering radius and its distance to
the entry above, and the triangle inequality rules most of them out before any
distance is computed.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import materialize

IN_TREE = 8_192
IN_PAGE = 128
QUERIES_IN_BLOCK = 256
# Rounding error allowed for in distances before an entry is ruled out.
SLACK = 1e-6
SCALE = 256
# Scores beyond this (vectors far from unit length) are reported as this.
MOST_SCORE = float(2**62)


class MTree:
    """An M-tree over whole-numbered vectors, searched for the largest inner products.

    `points` are the vectors and their ids. Pages list entries in a row: for an
    inner page the pivots of the pages below, for a leaf the vectors themselves.
    """

    ARRAYS = ("points", "ids", "first", "is_leaf", "entry", "below", "radius", "to_parent")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)
        self.points = self.points.astype(np.float64)
        self.length2 = float((self.points**2).sum(axis=1).max())

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, in_page: int = IN_PAGE) -> MTree:
        squares = (points**2).sum(axis=1)
        full = np.column_stack([points, np.sqrt(squares.max() - squares)])
        pages: list[tuple] = [()]

        def distances(rows: np.ndarray, pivot: int) -> np.ndarray:
            return np.sqrt(((full[rows] - full[pivot]) ** 2).sum(axis=1))

        def fill(page: int, rows: np.ndarray, parent: int) -> None:
            if len(rows) <= in_page:
                nothing = np.zeros(len(rows))
                pages[page] = (True, rows, nothing.astype(int), nothing, distances(rows, parent))
                return
            pivots = rows[np.linspace(0, len(rows) - 1, min(in_page, -(-2 * len(rows) // in_page))).astype(int)]
            apart = (full[rows] ** 2).sum(axis=1)[:, None] - 2 * full[rows] @ full[pivots].T + (full[pivots] ** 2).sum(axis=1)
            nearest = apart.argmin(axis=1)
            groups = [(pivot, rows[nearest == i]) for i, pivot in enumerate(pivots) if (nearest == i).any()]
            if len(groups) == 1:  # equal vectors can't be told apart by distance
                groups = [(part[0], part) for part in np.array_split(rows, len(pivots))]
            below = np.arange(len(pages), len(pages) + len(groups))
            pages.extend([()] * len(groups))
            heads = np.array([pivot for pivot, _ in groups])
            radii = np.array([distances(part, pivot).max() for pivot, part in groups])
            pages[page] = (False, heads, below, radii, distances(heads, parent))
            for number, (pivot, part) in zip(below, groups):
                fill(number, part, pivot)

        fill(0, np.arange(len(points)), 0)
        sizes = [len(page[1]) for page in pages]
        columns = {name: np.concatenate([page[i] for page in pages]) for i, name in enumerate(cls.ARRAYS[4:], 1)}
        return cls(points=points, ids=ids, first=np.cumsum([0, *sizes]), is_leaf=np.array([p[0] for p in pages]), **columns)

    def to_bytes(self) -> bytes:
        arrays = {name: getattr(self, name) for name in self.ARRAYS}
        short = self.points.astype(np.float32)
        if (short == self.points).all():
            arrays["points"] = short
        np.savez(file := io.BytesIO(), **arrays)
        return file.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> MTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def search(self, query: np.ndarray, query_id: object, k: int) -> list[tuple[float, object]]:
        """The `k` best (score, id) by inner product, ties to the smaller id, without
        the entries whose id is `query_id`. Pages are visited nearest first."""
        constant = float(query @ query) + self.length2
        best: list[tuple[float, object]] = []
        reach = np.inf
        tie = count()
        to_root = np.sqrt(max(constant - 2 * float(self.points[0] @ query), 0.0))
        queue = [(0.0, next(tie), 0, to_root)]
        while queue and queue[0][0] <= reach:
            _, _, page, to_pivot = heapq.heappop(queue)
            rows = slice(self.first[page], self.first[page + 1])
            least = np.abs(to_pivot - self.to_parent[rows]) - self.radius[rows]
            open_rows = np.flatnonzero(least <= reach) + rows.start
            scores = self.points[self.entry[open_rows]] @ query
            apart = np.sqrt(np.maximum(constant - 2 * scores, 0.0))
            if self.is_leaf[page]:
                near = apart <= reach
                found = zip(scores[near].tolist(), self.ids[self.entry[open_rows[near]]].tolist())
                best = sorted([*best, *(x for x in found if x[1] != query_id)], key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    reach = np.sqrt(max(constant - 2 * best[-1][0], 0.0)) + SLACK
            else:
                nearest = np.maximum(apart - self.radius[open_rows], 0.0)
                for i in np.flatnonzero(nearest <= reach):
                    heapq.heappush(queue, (nearest[i], next(tie), self.below[open_rows[i]], apart[i]))
        return best


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """floor(256 x) of every component x, taken as double."""
    return np.floor(SCALE * np.stack([np.asarray(v, np.float64) for v in vectors]))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row where `is_query` holds, the `k` other rows with the largest
    inner product of whole-numbered vectors: `query_id`, `rank` from 1, `id`, `score`.

    Ties go to the smaller id; a query with fewer others has fewer rows. Rows
    without an id, and vectors that are null, empty or hold a null or non-finite
    component, take no part; vectors of different length never meet. Rows that
    share the query's id count as the query itself. Each task builds trees over
    the rows it reads, and every block of queries then searches every tree, so
    neither side is held whole anywhere.
    """
    vector = F.col(vector_col)
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )

    def blocks(frames: Iterable[pd.DataFrame], most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for frame in frames:
            for size, same in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(same), most):
                    part = same.iloc[at : at + most]
                    yield size, whole_numbers(part["vector"]), part["id"].to_numpy()

    def plant(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, points, ids in blocks(frames, IN_TREE):
            yield pd.DataFrame({"size": [size], "tree": [MTree.build(points, ids).to_bytes()]})

    def gather(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, points, ids in blocks(frames, QUERIES_IN_BLOCK):
            np.savez(file := io.BytesIO(), points=points, ids=ids)
            yield pd.DataFrame({"query_size": [size], "queries": [file.getvalue()]})

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data, queries in zip(frame["tree"], frame["queries"]):
                tree = MTree.from_bytes(data)
                with np.load(io.BytesIO(queries)) as block:
                    points, ids = block["points"], block["ids"].tolist()
                if points.shape[1] == tree.points.shape[1]:
                    found = [(i, *match) for i, point in zip(ids, points) for match in tree.search(point, i, k)]
                    yield pd.DataFrame(found, columns=["query_id", "score", "id"]).assign(
                        score=lambda x: x["score"].clip(-MOST_SCORE, MOST_SCORE).astype("int64")
                    )

    kind = dict(rows.dtypes)["id"]
    trees = materialize(rows.select("id", "vector").mapInPandas(plant, "size int, tree binary"), "trees")
    asked = rows.where("is_query").select("id", "vector").mapInPandas(gather, "query_size int, queries binary")
    # The stated queries meet all rows in blocks: a row here is one tree and one block of queries.
    meetings = trees.repartition(max(trees.count(), 1)).crossJoin(materialize(asked, "queries")).select("tree", "queries")
    found = meetings.mapInPandas(search, f"query_id {kind}, score long, id {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")

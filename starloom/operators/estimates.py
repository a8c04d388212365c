"""Approximate aggregates with stated error bounds.

Distinct counts use mergeable theta sketches (one sketch of bounded size per
group, combined map-side), which are exact until they are full. Quantiles use Spark's
Greenwald-Khanna summaries. Heavy hitters use the frequency of every product,
counted with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.schemas import MONEY


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, out: str,
                    lg_entries: int = 14) -> DataFrame:
    """Estimated distinct `value` count per group of `keys`: exact up to
    2 ** `lg_entries` values, within about two percent beyond."""
    sketch = F.theta_sketch_agg(value, lg_entries)
    return df.groupBy(*keys).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double").alias(out))


def approx_quantiles(df: DataFrame, key: str, value: str, fractions: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles of `value` per `key`; each
    quantile is a value of the group with rank error at most n / accuracy."""
    q = F.percentile_approx(value, list(fractions), accuracy)
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("num_lines"), q.alias("__q"))
    return agg.select(key, "num_lines", *[F.col("__q")[i].cast(MONEY).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values held by at least `share` of all rows, with their row counts."""
    total = df.agg(F.count(F.lit(1)))
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= F.lit(share) * total.scalar()).select(
        column, F.col("__n").cast("double").alias("approx_lines"))

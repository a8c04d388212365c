"""Table changes expressed as functions from the old table to the new one.

Parquet tables are immutable, so adding columns, updates, upserts and key
assignment each return a new DataFrame; pipelines write it to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import materialize


def add_columns(df: DataFrame, values: Mapping[str, tuple[object, T.DataType | str]]) -> DataFrame:
    """Add columns filled with constants of the given types."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def retype(df: DataFrame, column: str, data_type: T.DataType | str) -> DataFrame:
    """Widen (or otherwise cast) one column in place."""
    return df.withColumn(column, F.col(column).cast(data_type))


def update_where(df: DataFrame, cond: Column | None, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on rows matching `cond` (all rows when `cond` is None)."""
    if cond is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set `columns` of target rows from the source row with the same key.

    Unmatched target rows keep their values; a matched NULL overwrites. Source
    keys must be unique; a duplicated source key raises rather than doubling rows.
    """
    dup = source.groupBy(*on).count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"update source has duplicate keys on {list(on)}")
    src = source.select(*on, *[F.col(c).alias(f"__new_{c}") for c in columns]).withColumn("__hit", F.lit(True))
    joined = target.join(src, list(on), "left")
    out = joined.withColumns({
        c: F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)) for c in columns
    })
    return out.select(*target.columns)


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Replace whole target rows by key and insert the other change rows.

    Change keys must be unique. Applying the same changes twice gives the same
    table as applying them once.
    """
    dup = changes.groupBy(*key).count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError(f"upsert changes have duplicate keys on {list(key)}")
    kept = target.join(changes.select(*key), list(key), "left_anti")
    return kept.unionByName(changes.select(*target.columns))


def assign_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows `after + 1, after + 2, ...` in ascending `order_by` order.

    `order_by` must be unique per row. The result equals a global
    ``row_number()`` over `order_by` without gathering the table in one task:
    rows are range-partitioned on the ordering and numbered within their range
    partition, and the numbered rows are written once to a work table so the
    partition of every row is fixed. Each partition then adds the row count of
    the partitions before it (an offset table with one row per partition,
    broadcast). Keys do not depend on how the input was partitioned, and the
    result is a scan of the work table, cheap to join many times.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(n, *ordering).withColumn("__part", F.spark_partition_id())
    numbered = materialize(
        ranged.withColumn("__rn", F.row_number().over(Window.partitionBy("__part").orderBy(*ordering))),
        "keyed",
    )
    counts = numbered.groupBy("__part").agg(F.max("__rn").alias("__rows"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__rows").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    out = numbered.join(F.broadcast(offsets), "__part").withColumn(
        key, (F.lit(int(after)) + F.col("__offset") + F.col("__rn")).cast("bigint"))
    return out.drop("__part", "__offset", "__rn")


def current_max(df: DataFrame, key: str) -> int:
    """Largest key of a table (0 for an empty table); one scalar reaches the driver."""
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])

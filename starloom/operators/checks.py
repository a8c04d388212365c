"""Data checks. Each returns a small DataFrame of counts or violations.

Parquet tables enforce no keys, foreign keys or column rules, so these run
before publishing. Every check is an aggregate with partial aggregation; no
check collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.scalar import money


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_counts(tables: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Labelled row counts: one row per (layer, table_name); equal counts stay separate."""
    return _union(
        df.agg(F.count(F.lit(1)).cast("bigint").alias("num_rows"))
        .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "num_rows")
        for layer, name, df in tables
    )


def key_violations(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """Duplicate and null keys: distinct non-null keys held by several rows, the
    rows beyond the first for those keys, and rows with any key column null."""
    no_null = F.lit(True)
    for k in key:
        no_null = no_null & F.col(k).isNotNull()
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).withColumn("__ok", no_null)
    dup = F.col("__ok") & (F.col("__n") > 1)
    return per_key.agg(
        F.count_if(dup).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("__n") - 1)), F.lit(0)).cast("bigint").alias("excess_rows"),
        F.coalesce(F.sum(F.when(~F.col("__ok"), F.col("__n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
    ).select(F.lit(table_name).alias("table_name"), "duplicate_keys", "excess_rows", "null_key_rows")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            child_label: str, parent_label: str) -> DataFrame:
    """Child rows whose non-null reference names no parent row (every row
    counted), and child rows with a null reference."""
    keys = (parent.select(F.col(parent_column).alias("__ref")).where(F.col("__ref").isNotNull())
            .distinct().withColumn("__found", F.lit(True)))
    refs = child.select(F.col(column).alias("__ref")).join(keys, "__ref", "left")
    return refs.agg(
        F.count_if(F.col("__ref").isNotNull() & F.col("__found").isNull()).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("__ref").isNull()).cast("bigint").alias("null_rows"),
    ).select(F.lit(child_label).alias("child"), F.lit(parent_label).alias("parent"), "orphan_rows", "null_rows")


def column_violations(df: DataFrame, table_name: str, column: str,
                      max_length: int | None = None, minimum: int | None = None) -> DataFrame:
    """Null values, values longer than `max_length` characters, and numbers below `minimum`."""
    c = F.col(column)
    too_long = F.count_if(F.char_length(c) > max_length) if max_length is not None else F.lit(0)
    low = F.count_if(c < minimum) if minimum is not None else F.lit(0)
    return df.agg(
        F.count_if(c.isNull()).cast("bigint").alias("null_values"),
        too_long.cast("bigint").alias("too_long"),
        low.cast("bigint").alias("out_of_range"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
             "null_values", "too_long", "out_of_range")


def revenue_totals(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Total revenue and rows per table, for checking that roll-ups balance."""
    return _union(
        df.agg(money(F.coalesce(F.sum(col), F.lit(0))).alias("total_revenue"),
               F.count(F.lit(1)).cast("bigint").alias("num_rows"))
        .select(F.lit(name).alias("table_name"), "total_revenue", "num_rows")
        for name, df, col in tables
    )


def duplicate_lines(lines: DataFrame, key: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Keys held by several line rows, split into exact repeats and genuine splits.

    Returns the report (num_rows, num_distinct_rows, total_items over distinct
    rows) and the quarantine: the surplus copies of exactly repeated rows with
    their number of copies."""
    distinct_rows = lines.groupBy(*key, value).agg(F.count(F.lit(1)).alias("__copies"))
    report = distinct_rows.groupBy(*key).agg(
        F.sum("__copies").cast("bigint").alias("num_rows"),
        F.count(F.lit(1)).cast("bigint").alias("num_distinct_rows"),
        F.sum(value).cast("bigint").alias("total_items"),
    ).where(F.col("num_rows") > 1)
    quarantine = distinct_rows.where(F.col("__copies") > 1).select(
        *key, value, (F.col("__copies") - 1).cast("bigint").alias("surplus_copies"))
    return report, quarantine


def repeated_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows equal in every column (nulls equal): the distinct rows, and the
    surplus copies with their count."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    kept = grouped.drop("__copies")
    surplus = grouped.where(F.col("__copies") > 1).withColumn(
        "surplus_copies", (F.col("__copies") - 1).cast("bigint")).drop("__copies")
    return kept, surplus

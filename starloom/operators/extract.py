"""Cleaning steps shared by every extract: first deliveries and line groups.

Receipt headers can be delivered twice or re-sent later; the header of a
transaction id is its earliest delivery. Line tables can repeat rows exactly;
repeats count once, and the remaining rows of one receipt and product add up.

Both header and line extracts are hash-partitioned on the transaction id, so
the join between them and the later per-transaction aggregates reuse one
partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import ts_lit


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def delivered(headers: DataFrame, visible_before: _dt.datetime | None) -> DataFrame:
    """Header rows entered before that moment; all without one."""
    return headers if visible_before is None else headers.where(F.col("entered_at") < ts_lit(visible_before))


def first_delivery(headers: DataFrame, visible_before: _dt.datetime | None = None) -> DataFrame:
    """One row per tid: its header row with the earliest `entered_at`.

    With `visible_before`, only header rows entered before that moment count,
    as a run at that time would see them. Ties on `entered_at` are exact copies;
    the remaining columns break them so the choice is deterministic.
    """
    headers = delivered(headers, visible_before)
    # A grouped minimum of (entered_at, rest) combines map-side, so a receipt
    # delivered very many times never gathers its copies in one task.
    first = F.min(F.struct("entered_at", "customerid", "storeid", "tdate")).alias("__first")
    return headers.groupBy("tid").agg(first).select(
        "tid", *[F.col(f"__first.{c}").alias(c) for c in ("customerid", "storeid", "tdate", "entered_at")])


def new_receipts(headers: DataFrame, since: _dt.datetime | None, before: _dt.datetime) -> DataFrame:
    """Receipts whose first delivery falls in [since, before), or before `before` without
    `since`. Re-sent headers are known from earlier; only their ids are looked up
    among the older rows."""
    if since is None:
        return first_delivery(headers, before)
    recent = first_delivery(headers.where(F.col("entered_at") >= ts_lit(since)), before)
    older = headers.where(F.col("entered_at") < ts_lit(since)).select("tid")
    return recent.join(older.join(recent.select("tid"), "tid", "left_semi"), "tid", "left_anti")


def sold_groups(soldvia: DataFrame) -> DataFrame:
    """Sold lines with exact repeats once and null counts ignored, summed per
    (tid, productid): columns tid, productid, units (bigint)."""
    lines = soldvia.repartition(_partitions(soldvia), "tid").dropDuplicates()
    return (lines.where(F.col("noofitems").isNotNull())
            .groupBy("tid", "productid")
            .agg(F.sum("noofitems").alias("units")))


def rented_groups(rentvia: DataFrame, codes: tuple[str, ...] = (params.RENTAL_CODE_DAILY, params.RENTAL_CODE_WEEKLY)) -> DataFrame:
    """Rented lines with exact repeats once, only the exact rental `codes`, null
    durations ignored, summed per (tid, productid, rentaltype)."""
    lines = rentvia.repartition(_partitions(rentvia), "tid").dropDuplicates()
    return (lines.where(F.col("rentaltype").isin(*codes) & F.col("duration").isNotNull())
            .groupBy("tid", "productid", "rentaltype")
            .agg(F.sum("duration").alias("duration")))

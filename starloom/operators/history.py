"""Type 2 history of sale products, price periods, and change detection.

The change log (`product_update`) states the full new values of one product
at `changed_at`. Exact repeated log rows count once; of several changes of a
product on one day only the last counts (latest changed_at, then greatest
change_id). The daily pick is a grouped maximum, aggregated partially before
its shuffle, so a product with very many log rows does not load one task.

History replay is set-based: per product, the first-load row and the daily
changes form a sequence ordered by day; a row opens a version when its tracked
names differ from the row before it (null-safe), which is the same as
differing from the current version, because rows that open nothing carry the
current names. Each version ends the day before the next one opens. A product
has at most one row per day, so every per-product window is bounded by the
number of days, whatever the size of the log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import date_lit, differs, ts_lit
from starloom.operators.changes import assign_keys, current_max
from starloom.operators.dimensions import flatten_products
from starloom.sources.reader import Sources

TRACKED = ("product_name", "vendor_name", "category_name")
VERSION_COLUMNS = ("product_id", "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
                   "valid_from", "valid_until", "status")
_LOG_VALUES = ("productname", "productprice", "vendorid", "categoryid")


def _pick_last(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of `keys`, the log row with the latest changed_at, then the greatest change_id."""
    fields = ("changed_at", "change_id", *_LOG_VALUES)
    pick = F.max(F.struct(*fields)).alias("__last")
    return log.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"__last.{c}").alias(c) for c in fields])


def log_rows(updates: DataFrame, visible_before: _dt.datetime | None = None) -> DataFrame:
    """The change log with exact repeats once (optionally only rows changed before a moment)."""
    log = updates
    if visible_before is not None:
        log = log.where(F.col("changed_at") < ts_lit(visible_before))
    return log.dropDuplicates()


def daily_last_changes(updates: DataFrame, visible_before: _dt.datetime | None = None) -> DataFrame:
    """One row per (productid, change_day): that day's last change."""
    log = log_rows(updates, visible_before).withColumn("change_day", F.to_date("changed_at"))
    return _pick_last(log, ["productid", "change_day"])


def latest_changes(updates: DataFrame, visible_before: _dt.datetime | None = None) -> DataFrame:
    """One row per productid: its latest change (optionally among rows changed before a moment)."""
    return _pick_last(log_rows(updates, visible_before), ["productid"])


def flatten_changes(changes: DataFrame, src: Sources) -> DataFrame:
    """Change rows with vendor and category names; unknown ids drop the row."""
    return flatten_products(changes, src["vendor"], src["category"])


def _first_load_rows(src: Sources, first_load: _dt.date) -> DataFrame:
    flat = flatten_products(src["product"], src["vendor"], src["category"])
    return flat.select("product_id", "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
                       date_lit(first_load).alias("day"), F.lit(0).alias("__origin"))


def product_history(src: Sources, first_load: _dt.date = params.FIRST_LOAD_DATE,
                    visible_before: _dt.datetime | None = None) -> DataFrame:
    """Type 2 history of sale products from the first load and the change log.

    A change dated on the first-load day overwrites the first version instead
    of opening a second one. Price or id changes alone open nothing. A product
    that the log names before the first load has its first version from that day.
    """
    changes = flatten_changes(daily_last_changes(src["product_update"], visible_before), src).select(
        "product_id", "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
        F.col("change_day").alias("day"), F.lit(1).alias("__origin"))
    rows = _first_load_rows(src, first_load).unionByName(changes)
    per_product = Window.partitionBy("product_id").orderBy("day", "__origin")
    prev = [F.lag(c).over(per_product) for c in TRACKED]
    opened = rows.withColumn("__opens", (F.row_number().over(per_product) == 1)
                             | differs([F.col(c) for c in TRACKED], prev)).where("__opens")
    # On one day at most the first-load row and a change can both open; the change wins.
    same_day = Window.partitionBy("product_id", "day").orderBy(F.col("__origin").desc())
    opened = opened.withColumn("__rn", F.row_number().over(same_day)).where("__rn = 1")
    by_start = Window.partitionBy("product_id").orderBy("day")
    nxt = F.lead("day").over(by_start)
    return opened.select(
        "product_id", "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
        F.col("day").alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), date_lit(params.OPEN_END)).alias("valid_until"),
        F.when(nxt.isNull(), F.lit(params.STATUS_CURRENT)).otherwise(F.lit(params.STATUS_EXPIRED)).alias("status"),
    )


def key_versions(history: DataFrame, product_dim: DataFrame,
                 first_load: _dt.date = params.FIRST_LOAD_DATE) -> DataFrame:
    """History versions with product keys: a first-load member's first version
    keeps its dimension key; other versions are numbered after the largest
    dimension key in (valid_from, product_id) order, as daily runs would add them."""
    sales = product_dim.where(F.col("product_type") == F.lit(params.TYPE_SALES)).select("product_id", "product_key")
    first = history.where(F.col("valid_from") == date_lit(first_load)).join(sales, "product_id")
    later = history.join(first.select("product_id", "valid_from"), ["product_id", "valid_from"], "left_anti")
    keyed = assign_keys(later, "product_key", ["valid_from", "product_id"], after=current_max(product_dim, "product_key"))
    return first.unionByName(keyed.select(*first.columns))


def keep_keys(history: DataFrame, product_dim: DataFrame) -> DataFrame:
    """History versions with product keys: a version that the dimension holds
    (same product and first day) keeps its key, the others are numbered after
    the largest one."""
    stored = sales_members(product_dim, current_only=False).select("product_id", "valid_from", "product_key")
    known = history.join(stored, ["product_id", "valid_from"])
    fresh = history.join(stored, ["product_id", "valid_from"], "left_anti")
    keyed = assign_keys(fresh, "product_key", ["valid_from", "product_id"], after=current_max(product_dim, "product_key"))
    return known.unionByName(keyed.select(*known.columns))


def version_as_of(history: DataFrame, day: _dt.date) -> DataFrame:
    """The version of each product valid on `day` (none before its first version)."""
    d = date_lit(day)
    return history.where((F.col("valid_from") <= d) & (d <= F.col("valid_until")))


def price_periods(src: Sources, first_load: _dt.date = params.FIRST_LOAD_DATE) -> DataFrame:
    """Periods during which each sale product kept one list price."""
    initial = src["product"].select(F.col("productid").alias("product_id"), date_lit(first_load).alias("day"),
                                    F.col("productprice").alias("price"), F.lit(0).alias("__origin"))
    changes = daily_last_changes(src["product_update"]).select(
        F.col("productid").alias("product_id"), F.col("change_day").alias("day"),
        F.col("productprice").alias("price"), F.lit(1).alias("__origin"))
    rows = initial.unionByName(changes)
    same_day = Window.partitionBy("product_id", "day").orderBy(F.col("__origin").desc())
    rows = rows.withColumn("__rn", F.row_number().over(same_day)).where("__rn = 1")
    w = Window.partitionBy("product_id").orderBy("day")
    starts = rows.withColumn(
        "__starts", (F.row_number().over(w) == 1) | ~F.col("price").eqNullSafe(F.lag("price").over(w))
    ).where("__starts")
    nxt = F.lead("day").over(w)
    return starts.select(
        "product_id", F.col("day").alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), date_lit(params.OPEN_END)).alias("valid_until"), "price")


# Change detection against the dimension -------------------------------------

def extract_latest(src: Sources, visible_before: _dt.datetime | None = None) -> DataFrame:
    """Per product, its latest change row, flattened; unknown vendor or category drop it."""
    flat = flatten_changes(latest_changes(src["product_update"], visible_before), src)
    return flat.select("product_id", "product_name", F.col("productprice").alias("product_price"),
                       "vendor_id", "vendor_name", "category_id", "category_name")


def sales_members(product_dim: DataFrame, current_only: bool = True) -> DataFrame:
    d = product_dim.where(F.col("product_type") == F.lit(params.TYPE_SALES))
    if current_only:
        d = d.where(F.col("status") == F.lit(params.STATUS_CURRENT))
    return d


def changes_by_key(extract: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Extract rows whose tracked names differ from their own current member.

    Returns the extract columns plus the member's product_key, valid_from and
    old product_name."""
    cur = sales_members(product_dim).select(
        "product_id", F.col("product_key").alias("old_product_key"), F.col("valid_from").alias("old_valid_from"),
        *[F.col(c).alias(f"old_{c}") for c in TRACKED])
    joined = extract.join(cur, "product_id")
    return joined.where(differs([F.col(c) for c in TRACKED], [F.col(f"old_{c}") for c in TRACKED]))


def changes_by_value(extract: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Extract rows of existing members with a tracked name that no current Sales
    member has in that column. A null extract value never flags by itself."""
    members = sales_members(product_dim)
    ext = extract.join(members.select("product_id").distinct(), "product_id", "left_semi")
    flagged = None
    for c in TRACKED:
        known = members.select(F.col(c).alias("__v")).where(F.col("__v").isNotNull()).distinct()
        miss = (ext.where(F.col(c).isNotNull())
                .join(known, F.col(c) == F.col("__v"), "left_anti").select("product_id"))
        flagged = miss if flagged is None else flagged.unionByName(miss)
    return flagged.distinct()


def open_versions(changed: DataFrame, product_dim: DataFrame, as_of: _dt.date) -> DataFrame:
    """New current versions with keys after the largest existing key."""
    rows = changed.select(
        "product_id", F.lit(params.TYPE_SALES).alias("product_type"), "product_name", "vendor_id", "vendor_name",
        "category_id", "category_name", date_lit(as_of).alias("valid_from"),
        date_lit(params.OPEN_END).alias("valid_until"), F.lit(params.STATUS_CURRENT).alias("status"))
    keyed = assign_keys(rows, "product_key", ["product_id"], after=current_max(product_dim, "product_key"))
    return keyed.select("product_key", *rows.columns)


def expire_changed(changed: DataFrame, product_dim: DataFrame, as_of: _dt.date) -> DataFrame:
    """The current Sales member of each changed product, closed the day before `as_of`."""
    cur = sales_members(product_dim)
    hit = cur.join(changed.select("product_id"), "product_id", "left_semi")
    return hit.withColumns({
        "valid_until": F.date_sub(date_lit(as_of), 1),
        "status": F.lit(params.STATUS_EXPIRED),
    })


def expire_superseded(dim: DataFrame) -> DataFrame:
    """Close each current row that has a later version of the same member."""
    w = Window.partitionBy("product_id", "product_type")
    latest = F.max("valid_from").over(w)
    stale = (F.col("status") == F.lit(params.STATUS_CURRENT)) & (F.col("valid_from") < latest)
    return dim.withColumn("__latest", latest).withColumns({
        "valid_until": F.when(stale, F.date_sub(F.col("__latest"), 1)).otherwise(F.col("valid_until")),
        "status": F.when(stale, F.lit(params.STATUS_EXPIRED)).otherwise(F.col("status")),
    }).drop("__latest")


def new_members(extract: DataFrame, product_dim: DataFrame, as_of: _dt.date) -> DataFrame:
    """Extract rows without a Sales member, as new current members keyed after the largest key."""
    fresh = extract.join(sales_members(product_dim, current_only=False).select("product_id"),
                         "product_id", "left_anti")
    return open_versions(fresh, product_dim, as_of)

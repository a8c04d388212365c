"""Jobs over the product change log: Type 2 history, price periods, change
detection and the single steps of a history run."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import date_lit, ts_lit
from starloom.operators import history as hist
from starloom.operators.changes import upsert
from starloom.plans.star import Star
from starloom.sources.layers import STAGING, WAREHOUSE, Warehouse
from starloom.sources.reader import Sources
from starloom.session import fresh_path

RUN_DAY = _dt.date(2017, 1, 1)
NEW_PRODUCTS_DAY = _dt.date(2014, 12, 31)
AS_OF_DAY = _dt.date(2015, 6, 30)
CHECKPOINT_BEFORE = _dt.datetime(2015, 1, 1)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).history


def product_history_replay(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root)


def product_version_as_of(spark: SparkSession, root: str, day: _dt.date = AS_OF_DAY) -> DataFrame:
    return hist.version_as_of(_history(spark, root), day).drop("status")


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return hist.price_periods(Sources(spark, root))


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Products with more than one version in the history."""
    return (_history(spark, root).groupBy("product_id").agg(F.count(F.lit(1)).alias("num_versions"))
            .where(F.col("num_versions") > 1))


def history_violations(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Per rule, the number of members whose versions break it: one current
    version, no overlap, no gap, and no version ending before it starts."""
    w = Window.partitionBy(key).orderBy("valid_from", "valid_until")
    reach = F.max("valid_until").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = history.withColumns({
        "__overlap": F.coalesce(F.col("valid_from") <= reach, F.lit(False)),
        "__gap": F.coalesce(F.col("valid_from") > F.date_add(reach, 1), F.lit(False)),
    })
    per_member = marked.groupBy(key).agg(
        (F.count_if(F.col("status") == F.lit(params.STATUS_CURRENT)) != 1).alias("one_current"),
        F.max("__overlap").alias("no_overlap"),
        F.max("__gap").alias("no_gap"),
        F.max(F.col("valid_until") < F.col("valid_from")).alias("ordered"),
    )
    rules = ["one_current", "no_overlap", "no_gap", "ordered"]
    counts = per_member.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in rules
    ])).alias("r")).select("r.*")


def scd2_history_check(spark: SparkSession, root: str) -> DataFrame:
    return history_violations(_history(spark, root))


def _detected(spark: SparkSession, root: str) -> tuple[Star, DataFrame]:
    star = Star(spark, root)
    return star, hist.changes_by_key(hist.extract_latest(star.src), star.product)


def scd2_detect_by_key(spark: SparkSession, root: str) -> DataFrame:
    _, changed = _detected(spark, root)
    return changed.select("product_id", F.col("product_name").alias("new_product_name"), "old_product_name")


def scd2_detect_by_value(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return hist.changes_by_value(hist.extract_latest(star.src), star.product)


def scd2_open_versions(spark: SparkSession, root: str, as_of: _dt.date = RUN_DAY) -> DataFrame:
    star, changed = _detected(spark, root)
    return hist.open_versions(changed, star.product, as_of)


def scd2_expire_staged(spark: SparkSession, root: str, as_of: _dt.date = RUN_DAY) -> DataFrame:
    star, changed = _detected(spark, root)
    return hist.expire_changed(changed, star.product, as_of).select(
        "product_id", "product_type", "valid_from", "valid_until", "status")


def scd2_expire_superseded(spark: SparkSession, root: str, as_of: _dt.date = RUN_DAY) -> DataFrame:
    star, changed = _detected(spark, root)
    opened = hist.open_versions(changed, star.product, as_of)
    dim = hist.sales_members(star.product).unionByName(opened.select(*star.product.columns))
    return hist.expire_superseded(dim).select(
        "product_id", "product_type", "product_name", "valid_from", "valid_until", "status")


def publish_rows(changed: DataFrame, product_dim: DataFrame, as_of: _dt.date) -> DataFrame:
    """Rows the warehouse dimension must insert (new versions) or replace
    (expired versions), with the action and every dimension column."""
    opened = hist.open_versions(changed, product_dim, as_of).withColumn("action", F.lit("insert"))
    expired = hist.expire_changed(changed, product_dim, as_of).withColumn("action", F.lit("replace"))
    return opened.unionByName(expired.select(*opened.columns))


def scd2_publish(spark: SparkSession, root: str, as_of: _dt.date = RUN_DAY) -> DataFrame:
    """The publish rows of one history run, applied to a warehouse copy of the
    first-load product dimension by surrogate key (whole-row replace or insert)."""
    star, changed = _detected(spark, root)
    rows = publish_rows(changed, star.product, as_of)
    wh = Warehouse(spark, fresh_path(spark, "scd2-publish"))
    wh.save(star.product, WAREHOUSE, "dim_product")
    for _ in range(2):  # applying the rows a second time changes nothing
        target = wh.read(WAREHOUSE, "dim_product")
        wh.save(upsert(target, rows.drop("action"), ["product_key"]), WAREHOUSE, "dim_product")
    return rows.select("product_id", "product_type", "valid_from", "valid_until", "status", "action")


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The product master brought up to date from each product's latest change."""
    src = Sources(spark, root)
    latest = hist.latest_changes(src["product_update"]).select(
        "productid", "productname", "productprice", "vendorid", "categoryid")
    return upsert(src["product"], latest, ["productid"])


def product_changes_since_checkpoint(spark: SparkSession, root: str,
                                     before: _dt.datetime = CHECKPOINT_BEFORE) -> DataFrame:
    """Change-log rows after the log position reached by changes dated before
    `before`; late-logged rows (older changed_at, higher change_id) are kept."""
    log = Sources(spark, root)["product_update"]
    mark = log.where(F.col("changed_at") < ts_lit(before)) \
        .agg(F.coalesce(F.max("change_id"), F.lit(-1)))
    return log.where(F.col("change_id") > mark.scalar()).dropDuplicates()

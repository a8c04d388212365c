"""Named jobs: each takes a session and a folder of source tables and returns
the DataFrame it computes. They run over whole tables; parameters default to
the warehouse conventions in `starloom.params`."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import params
from starloom.operators import audit, estimates, facts, history, reports
from starloom.operators import dimensions as dim
from starloom.operators import snapshots as snap
from starloom.operators.changes import assign_keys, update_from
from starloom.operators.extract import first_delivery, rented_groups, sold_groups
from starloom.plans.star import Star
from starloom.session import fresh_path, materialize
from starloom.sources.layers import STAGING, WAREHOUSE, Warehouse
from starloom.sources.reader import Sources
from starloom.sources.schemas import REVENUE_LINE_COLUMNS

FIRST_LOAD_AS_OF = _dt.datetime(2013, 1, 1)

FACT_COLUMNS = (*REVENUE_LINE_COLUMNS, "calendar_key", "store_key", "customer_key", "product_key")


# Dimensions -----------------------------------------------------------------

def product_extract(spark: SparkSession, root: str) -> DataFrame:
    return dim.product_extract(Sources(spark, root))


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).product


def store_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).store


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).customer


def category_dimension(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).category


def product_price(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return dim.product_price(star.src, star.product)


# Revenue lines and the core fact -----------------------------------------------

def sales_revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    return facts.sales_lines(Sources(spark, root))


def daily_rental_lines(spark: SparkSession, root: str) -> DataFrame:
    return facts.daily_rental_lines(Sources(spark, root))


def weekly_rental_lines(spark: SparkSession, root: str) -> DataFrame:
    return facts.weekly_rental_lines(Sources(spark, root))


def revenue_lines(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).lines


def core_fact(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact()


# Roll-ups -----------------------------------------------------------------------

def category_aggregate_fact(spark: SparkSession, root: str) -> DataFrame:
    return snap.category_fact(Star(spark, root).fact(("category_id",)))


def category_revenue_by_type(spark: SparkSession, root: str) -> DataFrame:
    return snap.category_fact(Star(spark, root).fact(("category_id",)), by_type=True)


def daily_store_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snap.store_snapshot(Star(spark, root).fact())


def daily_store_line_counts(spark: SparkSession, root: str) -> DataFrame:
    return snap.store_line_counts(Star(spark, root).fact())


def category_store_day(spark: SparkSession, root: str) -> DataFrame:
    return snap.category_metrics(Star(spark, root).fact(("category_name",)))


def expensive_transactions(spark: SparkSession, root: str) -> DataFrame:
    return snap.expensive_transactions(Star(spark, root).fact())


def local_revenue(spark: SparkSession, root: str) -> DataFrame:
    return snap.local_revenue(Star(spark, root).fact(("customer_zip", "store_zip")))


def full_daily_snapshot_frame(spark: SparkSession, root: str) -> DataFrame:
    """The flagship snapshot as a lazy DataFrame (no write)."""
    return snap.full_snapshot(Star(spark, root).fact(("category_name", "customer_zip", "store_zip")))


# Reports ------------------------------------------------------------------------

def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = Star(spark, root)
    return reports.monthly_category_revenue(star.fact(("category_id", "month_year")), star.category)


def revenue_by_region_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_region_month(
        Star(spark, root).fact(("region_id", "region_name", "month_year")))


def top_stores_by_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return reports.top_stores_by_month(Star(spark, root).fact(("month_year",)), k)


def top_products_by_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return reports.top_products_by_category(Star(spark, root).fact(("category_id",)), k)


def customer_lifetime_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_lifetime(Star(spark, root).fact())


def rental_product_utilization(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    groups = rented_groups(src["rentvia"], (params.RENTAL_CODE_DAILY, params.RENTAL_CODE_WEEKLY))
    with_header = groups.join(first_delivery(src["rentaltransaction"]).select("tid"), "tid")
    return reports.rental_utilization(
        with_header, src["rentalproducts"].select("productid", "productpricedaily", "productpriceweekly"))


def new_product_first_sales(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    lines = sold_groups(src["soldvia"]).join(first_delivery(src["salestransaction"]), "tid")
    return reports.first_sales_of_new_products(src["product"], src["product_update"], lines)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    sales_hdr = first_delivery(src["salestransaction"])
    rental_hdr = first_delivery(src["rentaltransaction"])
    return reports.late_arrivals(
        {params.TYPE_SALES: sales_hdr, params.TYPE_RENTAL: rental_hdr},
        {params.TYPE_SALES: facts.sales_lines(src, sales_hdr),
         params.TYPE_RENTAL: facts.rental_lines(src, headers=rental_hdr)})


# Estimates ----------------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_distinct(Star(spark, root).fact(("month_year",)),
                                     ["store_id", "month_year"], "customer_id", "approx_customers")


def approx_revenue_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_quantiles(Star(spark, root).fact(("category_id",)), "category_id", "revenue",
                                      [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return estimates.heavy_hitters(Sources(spark, root)["soldvia"], "productid", 0.01)


# Keys and audit columns -----------------------------------------------------------

def assign_surrogate_keys(spark: SparkSession, root: str, after: int = 1000) -> DataFrame:
    """Keys for customers that are new to a dimension whose largest key is
    `after`; customers whose id ends in '0' stand for rows already present."""
    shopper = Sources(spark, root)["shopper"]
    new = shopper.where(~F.col("customerid").endswith("0")).select(F.col("customerid").alias("customer_id"))
    return assign_keys(new, "customer_key", ["customer_id"], after=after)


def init_load_audit(spark: SparkSession, root: str) -> DataFrame:
    staged = audit.init_audit(Star(spark, root).customer, FIRST_LOAD_AS_OF)
    return staged.select("customer_id", "loaded", "loaded_at", "status")


def publish_table(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension staged with audit columns, published twice to a
    warehouse layer; returns the warehouse table."""
    wh = Warehouse(spark, fresh_path(spark, "publish"))
    staged = wh.save(audit.init_audit(Star(spark, root).store, FIRST_LOAD_AS_OF), STAGING, "dim_store")
    for _ in range(2):
        out = audit.publish(wh, STAGING, "dim_store")
    return out


def core_fact_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Core fact whose product key is the version valid on the line's date."""
    star = Star(spark, root)
    versions = facts.product_versions(history.key_versions(star.history, star.product), star.product)
    return facts.resolve_keys_point_in_time(star.member_lines(), star.dims, versions)


def full_daily_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The flagship snapshot, written to a warehouse folder partitioned by month
    and returned as read back."""
    df = full_daily_snapshot_frame(spark, root).withColumn("month_year", F.date_format("tdate", "yyyyMM"))
    path = f"{fresh_path(spark, 'warehouse')}/{WAREHOUSE}/snapshot_daily_store"
    df.write.partitionBy("month_year").parquet(path)
    return spark.read.parquet(path).select(*snap.SNAPSHOT_COLUMNS)


def snapshot_patch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Write the three metrics into a staged base snapshot (no zero fill: a
    store-day without qualifying rows keeps a null), then copy them into the
    warehouse snapshot by store and day."""
    fact = Star(spark, root).fact(("category_name", "customer_zip", "store_zip"))
    return patch_snapshot(materialize(fact, "snapshot-fact"))


def patch_snapshot(fact: DataFrame) -> DataFrame:
    """The patched warehouse snapshot of a stored fact."""
    spark = fact.sparkSession
    wh = Warehouse(spark, fresh_path(spark, "snapshot-patch"))
    metric_types = {"category_units": "bigint", "category_revenue": "decimal(18,2)",
                    "local_revenue": "decimal(18,2)", "expensive_transactions": "bigint"}
    base = snap.store_snapshot(fact).withColumns({c: F.lit(None).cast(t) for c, t in metric_types.items()})
    staged = wh.save(base, STAGING, "snapshot_daily_store")
    wh.save(base, WAREHOUSE, "snapshot_daily_store")
    keys = list(snap.STORE_DAY)
    for metrics in (snap.category_metrics(fact), snap.local_revenue(fact), snap.expensive_transactions(fact)):
        cols = [c for c in metrics.columns if c not in keys]
        staged = wh.save(update_from(staged, metrics, keys, cols), STAGING, "snapshot_daily_store")
    target = wh.read(WAREHOUSE, "snapshot_daily_store")
    published = update_from(target, staged.select(*keys, *metric_types), keys, list(metric_types))
    return wh.save(published, WAREHOUSE, "snapshot_daily_store").select(*snap.SNAPSHOT_COLUMNS)


# Relational building blocks over the source tables ------------------------------

def sorted_month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct `yyyyMM` labels of the calendar, ascending."""
    return dim.month_labels(Star(spark, root).calendar)


def receipt_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids on sales or rental receipts, each once (a set union)."""
    src = Sources(spark, root)
    ids = lambda t: src[t].select(F.col("customerid").alias("customer_id"))
    return ids("salestransaction").union(ids("rentaltransaction")).distinct()


def unknown_products_not_in(spark: SparkSession, root: str) -> DataFrame:
    """Change-log product ids absent from the product master, with SQL NOT IN
    semantics: a null id in the master would reject every row."""
    src = Sources(spark, root)
    known = src["product"].select("productid")
    rows = src["product_update"].select("productid").distinct()
    missing = rows.where("productid is not null").join(known, "productid", "left_anti")
    return missing.where(known.agg(F.count_if(F.col("productid").isNull())).scalar() == 0)

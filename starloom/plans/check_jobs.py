"""Check jobs over the raw source tables and across the warehouse layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import checks
from starloom.operators import snapshots as snap
from starloom.operators.extract import first_delivery
from starloom.plans.star import Star
from starloom.session import fresh_path, materialize
from starloom.sources.reader import Sources, read_source
from starloom.sources.schemas import COLUMN_RULES, SOURCE_KEYS, SOURCE_RELATIONS, SOURCE_SCHEMAS


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return checks._union(checks.key_violations(src[t], key, t) for t, key in SOURCE_KEYS.items())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return checks._union(
        checks.orphans(src[c], cc, src[p], pc, f"{c}.{cc}", f"{p}.{pc}") for c, cc, p, pc in SOURCE_RELATIONS)


def check_column_rules(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return checks._union(
        checks.column_violations(src[t], t, c, max_len, minimum) for t, c, max_len, minimum in COLUMN_RULES)


def revenue_balance_check(spark: SparkSession, root: str) -> DataFrame:
    fact = Star(spark, root).fact(("category_id",))
    # Three tables are made from it; it is stored so that the sources are joined once.
    fact = materialize(fact.select("tid", "tdate", "customer_id", "store_id", "category_id", "units_sold", "revenue"), "balance-fact")
    return checks.revenue_totals([
        ("core_fact", fact, "revenue"),
        ("category_aggregate_fact", snap.category_fact(fact), "revenue"),
        ("daily_store_snapshot", snap.store_snapshot(fact), "total_revenue"),
    ])


def customers_without_sales(spark: SparkSession, root: str) -> DataFrame:
    """Customers on no sales receipt; receipts without a customer are ignored,
    so they cannot empty the result as a NOT IN over a column with nulls would."""
    src = Sources(spark, root)
    buyers = src["salestransaction"].select("customerid").where(F.col("customerid").isNotNull())
    return src["shopper"].join(buyers, "customerid", "left_anti")


def tid_collision_check(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids used by both a sales receipt and a rental."""
    src = Sources(spark, root)
    s = first_delivery(src["salestransaction"]).select(
        "tid", F.col("storeid").alias("sales_store_id"), F.col("tdate").alias("sales_tdate"))
    r = first_delivery(src["rentaltransaction"]).select(
        "tid", F.col("storeid").alias("rental_store_id"), F.col("tdate").alias("rental_tdate"))
    same = F.coalesce((F.col("sales_store_id") == F.col("rental_store_id"))
                      & (F.col("sales_tdate") == F.col("rental_tdate")), F.lit(False))
    return s.join(r, "tid").withColumn("same_store_day", same)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Sold (tid, productid) pairs on several rows; the surplus copies of exact
    repeats are written to a quarantine table beside the work tables."""
    report, quarantine = checks.duplicate_lines(Sources(spark, root)["soldvia"], ["tid", "productid"], "noofitems")
    quarantine.write.parquet(fresh_path(spark, "quarantine-soldvia"))
    return report


def source_ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    """Read every source with its declared schema (a deviating file is rejected),
    write typed copies without exact repeats, and quarantine the repeats with
    their table name. Returns rows read, repeated and kept per table."""
    out = fresh_path(spark, "ingest")
    counts = []
    for name in SOURCE_SCHEMAS:
        df = read_source(spark, root, name, check=True)
        kept, surplus = checks.repeated_rows(df)
        kept.write.parquet(f"{out}/clean/{name}")
        surplus.withColumn("table_name", F.lit(name)).write.parquet(f"{out}/quarantine/{name}")
        clean = spark.read.parquet(f"{out}/clean/{name}")
        kept_rows = clean.agg(F.count(F.lit(1))).scalar()
        counts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read"))
            .select(F.lit(name).alias("table_name"), "rows_read",
                    (F.col("rows_read") - kept_rows).alias("repeated_rows"), kept_rows.alias("rows_kept")))
    return checks._union(counts)

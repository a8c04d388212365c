"""Analytical roll-ups of the core fact and the source extracts.

Top-k reports rank with `row_number() <= k` over a window; Spark plans a
per-partition group limit before the shuffle, so each group ships at most k
rows per map task however many members it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import money


def monthly_category_revenue(fact: DataFrame, category_dim: DataFrame) -> DataFrame:
    """Units, revenue and distinct transactions per (month_year, category_id).

    `fact` carries month_year and category_id."""
    agg = fact.groupBy("month_year", "category_id").agg(
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        money(F.sum("revenue")).alias("revenue"),
        F.count_distinct("tid").alias("num_transactions"),
    )
    names = category_dim.select("category_id", "category_name")
    return agg.join(names, "category_id", "left").select(
        "month_year", "category_id", "category_name", "units_sold", "revenue", "num_transactions")


def revenue_by_region_month(fact: DataFrame) -> DataFrame:
    """Sales and rental revenue per (region_id, month_year); `fact` carries
    region_id, region_name and month_year."""
    sales = F.col("revenue_type") == F.lit(params.SALES)
    return fact.groupBy("region_id", "month_year").agg(
        F.first("region_name", ignorenulls=True).alias("region_name"),
        money(F.coalesce(F.sum(F.when(sales, F.col("revenue"))), F.lit(0))).alias("sales_revenue"),
        money(F.coalesce(F.sum(F.when(~sales, F.col("revenue"))), F.lit(0))).alias("rental_revenue"),
    ).select("region_id", "region_name", "month_year", "sales_revenue", "rental_revenue")


def top_stores_by_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue stores of each month (ties by store id)."""
    per_store = fact.groupBy("month_year", "store_id").agg(money(F.sum("revenue")).alias("revenue"))
    w = Window.partitionBy("month_year").orderBy(F.col("revenue").desc(), F.col("store_id").asc())
    return (per_store.withColumn("store_rank", F.row_number().over(w)).where(F.col("store_rank") <= k)
            .select("month_year", "store_rank", "store_id", "revenue"))


def top_products_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling sale products by units in each category."""
    per_product = (fact.where(F.col("revenue_type") == F.lit(params.SALES))
                   .groupBy("category_id", "product_id")
                   .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                        money(F.sum("revenue")).alias("revenue")))
    w = Window.partitionBy("category_id").orderBy(
        F.col("units_sold").desc(), F.col("revenue").desc(), F.col("product_id").asc())
    return (per_product.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
            .select("category_id", "product_rank", "product_id", "units_sold", "revenue"))


def customer_lifetime(fact: DataFrame) -> DataFrame:
    """Per customer: first and last day, transactions, stores visited, revenue."""
    return fact.groupBy("customer_id").agg(
        F.min("tdate").alias("first_date"),
        F.max("tdate").alias("last_date"),
        F.count_distinct("tid").alias("num_transactions"),
        F.count_distinct("store_id").alias("num_stores"),
        money(F.sum("revenue")).alias("total_revenue"),
    )


def rental_utilization(groups: DataFrame, rates: DataFrame) -> DataFrame:
    """Rented days (weeks count seven), rentals and revenue per rental product.

    `groups` are rented groups with a header (productid, rentaltype, duration);
    `rates` holds the daily and weekly rate of each product. Groups are added up
    first, so the join with the rates sees two rows a product at most, however
    often it is rented."""
    weekly = F.col("rentaltype") == F.lit(params.RENTAL_CODE_WEEKLY)
    totals = groups.groupBy("productid", "rentaltype").agg(
        F.sum("duration").alias("duration"), F.count(F.lit(1)).alias("num_rentals"))
    rate = F.when(weekly, F.col("productpriceweekly")).otherwise(F.col("productpricedaily"))
    priced = totals.join(rates, "productid").withColumn("rate", rate).where(F.col("rate").isNotNull())
    return priced.groupBy(F.col("productid").alias("product_id")).agg(
        F.sum(F.when(weekly, F.col("duration") * 7).otherwise(F.col("duration"))).cast("bigint").alias("rented_days"),
        F.sum("num_rentals").alias("num_rentals"),
        money(F.sum(F.col("duration") * F.col("rate"))).alias("revenue"),
    )


def first_sales_of_new_products(product: DataFrame, updates: DataFrame, lines: DataFrame) -> DataFrame:
    """Products first seen in the change log: their introduction day, first
    sale day and number of lines dated before they were introduced.

    `lines` are sold groups joined to their headers (tid, productid, tdate). They
    are counted by product and day first, so a product that sells often brings
    no more rows to the join than it has days."""
    intro = (updates.join(product.select("productid"), "productid", "left_anti")
             .groupBy("productid").agg(F.to_date(F.min("changed_at")).alias("intro_date")))
    by_day = lines.groupBy("productid", "tdate").agg(F.count(F.lit(1)).alias("num_lines"))
    per_product = by_day.join(intro, "productid").groupBy("productid").agg(
        F.min("tdate").alias("first_sale_date"),
        F.sum(F.when(F.col("tdate") < F.col("intro_date"), F.col("num_lines"))).alias("lines_before_intro"),
    )
    return intro.join(per_product, "productid", "left").select(
        F.col("productid").alias("product_id"), "intro_date", "first_sale_date",
        F.coalesce(F.col("lines_before_intro"), F.lit(0)).cast("bigint").alias("lines_before_intro"))


def late_arrivals(headers: dict[str, DataFrame], line_revenue: dict[str, DataFrame]) -> DataFrame:
    """Transactions and revenue by kind and days between business day and first delivery.

    `headers` maps a kind to its first deliveries; `line_revenue` maps a kind to
    revenue lines (tid, revenue) of that kind."""
    parts = []
    for kind, hdr in headers.items():
        rev = line_revenue[kind].groupBy("tid").agg(F.sum("revenue").alias("__rev"))
        h = hdr.where(F.col("tdate").isNotNull()).select(
            "tid", F.datediff(F.to_date("entered_at"), F.col("tdate")).alias("lag_days"))
        parts.append(h.join(rev, "tid", "left").withColumn("kind", F.lit(kind)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("kind", "lag_days").agg(
        F.count_distinct("tid").alias("num_transactions"),
        money(F.coalesce(F.sum("__rev"), F.lit(0))).alias("revenue"),
    ).select("kind", F.col("lag_days").cast("int").alias("lag_days"), "num_transactions", "revenue")

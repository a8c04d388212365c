"""First loads of the dimensions: calendar, store, customer, product, category,
and the price outrigger.

Master tables (vendor, category, region) are joined without hints: Spark
broadcasts them when their measured size is under the broadcast threshold and
falls back to a sort-merge join otherwise.

Surrogate keys are dense ranks in business-key order (code point order of the
ids), assigned by `changes.assign_keys` without a single-task sort. Validity
columns make every dimension usable by the Type 2 code.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import date_lit, month_label
from starloom.operators.changes import assign_keys
from starloom.sources.reader import Sources
from starloom.sources.schemas import PRICE


def with_validity(df: DataFrame, valid_from: _dt.date = params.FIRST_LOAD_DATE,
                  valid_until: _dt.date = params.OPEN_END, status: str = params.STATUS_CURRENT) -> DataFrame:
    return df.withColumns({
        "valid_from": date_lit(valid_from),
        "valid_until": date_lit(valid_until),
        "status": F.lit(status),
    })


def calendar(spark: SparkSession, start: _dt.date = params.CALENDAR_START,
             days: int = params.CALENDAR_DAYS) -> DataFrame:
    """One row per day from `start`: calendar_key (from 1), full_date, month, year, label."""
    d = F.date_add(date_lit(start), F.col("id").cast("int"))
    return (spark.range(days)
            .select((F.col("id") + 1).alias("calendar_key"), d.alias("full_date"))
            .select(
                "calendar_key", "full_date",
                F.month("full_date").alias("calendar_month"),
                F.year("full_date").alias("calendar_year"),
                month_label("full_date").alias("month_year"),
            ))


def month_labels(calendar_dim: DataFrame) -> DataFrame:
    """Distinct month labels in ascending order."""
    return calendar_dim.select("month_year").distinct().orderBy("month_year")


def flatten_products(products: DataFrame, vendor: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their vendor and category names; unknown or null vendor or
    category ids drop the product (inner joins on exact ids)."""
    v = vendor.select(F.col("vendorid").alias("vendor_id"), F.col("vendorname").alias("vendor_name"))
    c = category.select(F.col("categoryid").alias("category_id"), F.col("categoryname").alias("category_name"))
    p = products.withColumnsRenamed({"productid": "product_id", "productname": "product_name",
                                     "vendorid": "vendor_id", "categoryid": "category_id"})
    return p.join(v, "vendor_id").join(c, "category_id")


def product_extract(src: Sources) -> DataFrame:
    """Sale products flattened with vendor and category names."""
    flat = flatten_products(src["product"], src["vendor"], src["category"])
    return flat.select("product_id", "product_name", F.col("productprice").alias("product_price"),
                       "vendor_id", "vendor_name", "category_id", "category_name")


MEMBER_COLUMNS = ("product_id", "product_type", "product_name", "vendor_id", "vendor_name",
                  "category_id", "category_name")


def product_members(src: Sources) -> DataFrame:
    """Sale and rental products as members, tagged by product type (no keys yet)."""
    sales = product_extract(src).withColumn("product_type", F.lit(params.TYPE_SALES))
    rental = flatten_products(src["rentalproducts"], src["vendor"], src["category"]) \
        .withColumn("product_type", F.lit(params.TYPE_RENTAL))
    return sales.select(*MEMBER_COLUMNS).unionByName(rental.select(*MEMBER_COLUMNS))


def product_dimension(src: Sources, valid_from: _dt.date = params.FIRST_LOAD_DATE) -> DataFrame:
    """First load of the product dimension, keyed in (product_id, product_type) order."""
    keyed = assign_keys(product_members(src), "product_key", ["product_id", "product_type"])
    return with_validity(keyed.select("product_key", *MEMBER_COLUMNS), valid_from)


def store_dimension(src: Sources, valid_from: _dt.date = params.FIRST_LOAD_DATE) -> DataFrame:
    """First load of stores with their region name (null for an unknown region)."""
    region = src["store_region"].select(
        F.col("regionid").alias("region_id"), F.col("regionname").alias("region_name"))
    stores = src["store"].select(F.col("storeid").alias("store_id"), F.col("storezip").alias("store_zip"),
                                 F.col("regionid").alias("region_id"))
    keyed = assign_keys(stores.join(region, "region_id", "left"), "store_key", ["store_id"])
    return with_validity(keyed.select("store_key", "store_id", "store_zip", "region_id", "region_name"), valid_from)


def customer_dimension(src: Sources, valid_from: _dt.date = params.FIRST_LOAD_DATE) -> DataFrame:
    """First load of customers, values copied as they are."""
    cust = src["shopper"].select(F.col("customerid").alias("customer_id"),
                                 F.col("customername").alias("customer_name"),
                                 F.col("customerzip").alias("customer_zip"))
    keyed = assign_keys(cust, "customer_key", ["customer_id"])
    return with_validity(keyed.select("customer_key", "customer_id", "customer_name", "customer_zip"), valid_from)


def category_dimension(product_dim: DataFrame) -> DataFrame:
    """Distinct category ids of the product members with the name of the member
    with the latest valid_from (ties: the greatest name), keyed by id order."""
    named = (product_dim.groupBy("category_id")
             .agg(F.max(F.struct("valid_from", "category_name")).alias("__pick"))
             .select("category_id", F.col("__pick.category_name").alias("category_name")))
    keyed = assign_keys(named, "category_key", ["category_id"])
    return keyed.select("category_key", "category_id", "category_name")


def product_price(src: Sources, product_dim: DataFrame) -> DataFrame:
    """One row per member and price type; a null price gives no row."""
    sale = src["product"].select(
        F.col("productid").alias("product_id"), F.lit(params.TYPE_SALES).alias("product_type"),
        F.lit(params.PRICE_UNIT_SALES).alias("price_type"), F.col("productprice").cast(PRICE).alias("price"))
    rental = src["rentalproducts"].select(
        F.col("productid").alias("product_id"), F.lit(params.TYPE_RENTAL).alias("product_type"),
        F.col("productpricedaily").alias(params.PRICE_DAILY_RENTAL),
        F.col("productpriceweekly").alias(params.PRICE_WEEKLY_RENTAL),
    ).unpivot(["product_id", "product_type"], [params.PRICE_DAILY_RENTAL, params.PRICE_WEEKLY_RENTAL],
              "price_type", "price")
    prices = sale.unionByName(rental).where(F.col("price").isNotNull())
    members = product_dim.select("product_id", "product_type", "valid_from", "valid_until", "status")
    return prices.join(members, ["product_id", "product_type"]).select(
        "product_id", "product_type", "price_type", "price", "valid_from", "valid_until", "status")


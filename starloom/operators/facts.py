"""Revenue lines and the core fact.

A revenue line is one (tid, product, revenue type) with business keys, units
and revenue. Sales are valued at the product's list price; daily and weekly
rentals at the rental rate times the duration. The core fact swaps business
keys for surrogate keys of dimension members; lines that match no member are
dropped (and counted by the foreign-key check).

Plan shape: the line and header extracts are both hash-partitioned on tid, so
the line-to-header join needs no further exchange. Receipts can look up their
store, customer and calendar day before they meet their lines (`with_members`),
so a large customer table is joined with receipts, not with every line. Products
bring their keys along with their prices (`with_products`), and lines meet them
while they still have three short columns. Dimension sides carry no
hints: they are stored tables whose measured size decides the join, broadcast
under `spark.sql.autoBroadcastJoinThreshold` (also re-decided at run time by
adaptive execution) and a sort-merge join with skew splitting beyond it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import date_lit, member_type, money
from starloom.operators.extract import delivered, first_delivery, rented_groups, sold_groups
from starloom.session import materialize
from starloom.sources.reader import Sources
from starloom.sources.schemas import REVENUE_LINE_COLUMNS


HEADER_COLUMNS = ("tid", "customerid", "storeid", "tdate", "entered_at")
PRICE_COLUMNS = ("productid", "productprice", "productpricedaily", "productpriceweekly")

# Adds columns to rows of a member type, or drops some of the rows.
Lookup = Callable[[DataFrame, str], DataFrame]


def _added(*tables: DataFrame) -> list[str]:
    """What headers and priced products have besides their own columns; their lines take it over."""
    return [c for table in tables for c in table.columns if c not in (*HEADER_COLUMNS, *PRICE_COLUMNS)]


def _open_groups(groups: DataFrame, revenue_type: Column, kind: str, only: Lookup | None) -> DataFrame:
    """The line groups that `only` keeps; it sees them under the names of revenue lines."""
    if only is None:
        return groups
    named = groups.withColumnRenamed("productid", "product_id").withColumn("revenue_type", revenue_type)
    return only(named, kind).withColumnRenamed("product_id", "productid").drop("revenue_type")


def _header_cols(hdr: DataFrame) -> DataFrame:
    return hdr.select("tid", F.col("customerid").alias("customer_id"),
                      F.col("storeid").alias("store_id"), "tdate", *_added(hdr))


def sales_lines(src: Sources, headers: DataFrame | None = None, products: Lookup | None = None,
                only: Lookup | None = None) -> DataFrame:
    """Units and revenue of every sold (tid, product) with a header and a priced product."""
    hdr = first_delivery(src["salestransaction"]) if headers is None else headers
    prices = src["product"].select(F.col("productid"), F.col("productprice")) \
        .where(F.col("productprice").isNotNull())
    if products is not None:
        prices = products(prices, params.TYPE_SALES)
    groups = _open_groups(sold_groups(src["soldvia"]), F.lit(params.SALES), params.TYPE_SALES, only)
    lines = groups.join(prices, "productid").join(_header_cols(hdr), "tid")
    return lines.select(
        "tid", F.col("productid").alias("product_id"), F.lit(params.SALES).alias("revenue_type"),
        "customer_id", "store_id", "tdate",
        F.col("units").cast("int").alias("units_sold"),
        money(F.col("units") * F.col("productprice")).alias("revenue"), *_added(hdr, prices),
    )


def rental_groups_priced(src: Sources,
                         codes: tuple[str, ...] = (params.RENTAL_CODE_DAILY, params.RENTAL_CODE_WEEKLY),
                         headers: DataFrame | None = None, products: Lookup | None = None,
                         only: Lookup | None = None) -> DataFrame:
    """Rented (tid, product, code) groups with header, summed duration and revenue:
    duration times the daily rate for 'D', the weekly rate for 'W'. Groups
    without a header, a rental product or a rate are dropped."""
    hdr = first_delivery(src["rentaltransaction"]) if headers is None else headers
    rates = src["rentalproducts"].select("productid", "productpricedaily", "productpriceweekly")
    if products is not None:
        rates = products(rates, params.TYPE_RENTAL)
    daily = F.col("rentaltype") == F.lit(params.RENTAL_CODE_DAILY)
    revenue_type = F.when(daily, F.lit(params.RENTAL_DAILY)).otherwise(F.lit(params.RENTAL_WEEKLY))
    groups = _open_groups(rented_groups(src["rentvia"], codes), revenue_type, params.TYPE_RENTAL, only)
    lines = groups.join(rates, "productid").join(_header_cols(hdr), "tid")
    rate = F.when(daily, F.col("productpricedaily")).otherwise(F.col("productpriceweekly"))
    return lines.where(rate.isNotNull()).select(
        "tid", F.col("productid").alias("product_id"), "rentaltype", "duration",
        revenue_type.alias("revenue_type"),
        "customer_id", "store_id", "tdate",
        money(F.col("duration") * rate).alias("revenue"), *_added(hdr, rates),
    )


def rental_lines(src: Sources, codes: tuple[str, ...] = (params.RENTAL_CODE_DAILY, params.RENTAL_CODE_WEEKLY),
                 headers: DataFrame | None = None, rental_units: int = 0, products: Lookup | None = None,
                 only: Lookup | None = None) -> DataFrame:
    """Revenue lines of rentals for the exact rental `codes`; rentals count
    `rental_units` units."""
    groups = rental_groups_priced(src, codes, headers, products, only).drop("rentaltype", "duration")
    added = [c for c in groups.columns if c not in REVENUE_LINE_COLUMNS]
    return groups.withColumn("units_sold", F.lit(rental_units).cast("int")).select(*REVENUE_LINE_COLUMNS, *added)


def daily_rental_lines(src: Sources, headers: DataFrame | None = None) -> DataFrame:
    return rental_lines(src, (params.RENTAL_CODE_DAILY,), headers)


def weekly_rental_lines(src: Sources, headers: DataFrame | None = None) -> DataFrame:
    return rental_lines(src, (params.RENTAL_CODE_WEEKLY,), headers)


def revenue_lines(src: Sources, visible_before: _dt.datetime | None = None, rental_units: int = 0,
                  receipts: Lookup | None = None, products: Lookup | None = None,
                  only: Lookup | None = None) -> DataFrame:
    """All revenue lines of sales, daily and weekly rentals; other rental codes
    give no line. With `visible_before`, only headers first delivered before
    that moment are used, as a run at that time sees them. `receipts` may drop
    headers of a member type or add columns to them, which their lines take over;
    `products` may do so with priced products. `only` may drop lines by their key
    before they meet either."""
    sales_hdr = first_delivery(src["salestransaction"], visible_before)
    rental_hdr = first_delivery(src["rentaltransaction"], visible_before)
    if receipts is not None:
        sales_hdr, rental_hdr = receipts(sales_hdr, params.TYPE_SALES), receipts(rental_hdr, params.TYPE_RENTAL)
    rented = rental_lines(src, headers=rental_hdr, rental_units=rental_units, products=products, only=only)
    return sales_lines(src, sales_hdr, products, only).unionByName(rented)


def countable_lines(src: Sources, visible_before: _dt.datetime | None = None) -> DataFrame:
    """As many rows of each revenue type as `revenue_lines` has, from no more of the receipts than their ids."""
    def ids(table: str) -> DataFrame:
        headers = src[table]
        unread = {f.name: F.lit(None).cast(f.dataType) for f in headers.schema if f.name != "tid"}
        return delivered(headers, visible_before).select("tid").distinct().withColumns(unread)

    lines = sales_lines(src, ids("salestransaction")).unionByName(rental_lines(src, headers=ids("rentaltransaction")))
    return lines.select("revenue_type")


@dataclass(frozen=True)
class Dims:
    """Dimension tables used to resolve keys."""
    calendar: DataFrame
    store: DataFrame
    customer: DataFrame
    product: DataFrame
    category: DataFrame | None = None


def _current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("status") == F.lit(params.STATUS_CURRENT))


CARRY_DEFAULT: tuple[str, ...] = ()


MEMBER_KEYS = ("calendar_key", "store_key", "customer_key", "product_key")


def _kept(lines: DataFrame, carry: tuple[str, ...]) -> list[str]:
    """What else the lines bring, such as columns added to their receipts."""
    return [c for c in lines.columns if c not in (*REVENUE_LINE_COLUMNS, *MEMBER_KEYS, *carry)]


PRODUCT_ATTRS = ("category_id", "category_name", "vendor_id", "vendor_name", "product_name")


def resolve_keys(lines: DataFrame, dims: Dims, carry: tuple[str, ...] = CARRY_DEFAULT) -> DataFrame:
    """Core fact: each line with calendar, store, customer and product keys of
    current members; a line without any of them is dropped.

    `carry` names member attributes to keep for later roll-ups (for example
    category_name, customer_zip, store_zip, region_id), so aggregates need no
    second join to the dimensions. Columns that the lines have besides their own stay.
    """
    fact = resolve_keys_without_product(lines, dims, carry)
    if "product_key" not in lines.columns:
        fact = fact.join(_product_members(dims, carry), ["product_id", "__ptype"])
    return fact.select(*REVENUE_LINE_COLUMNS, *MEMBER_KEYS, *carry, *_kept(lines, carry))


def _product_members(dims: Dims, carry: tuple[str, ...]) -> DataFrame:
    return _current(dims.product).select(
        "product_id", F.col("product_type").alias("__ptype"), "product_key",
        *[c for c in carry if c in PRODUCT_ATTRS],
        *([F.col("valid_from").alias("product_version_from")] if "product_version_from" in carry else []))


def with_products(dims: Dims, carry: tuple[str, ...] = CARRY_DEFAULT) -> Lookup:
    """For `revenue_lines(products=...)`: priced products with the key of their current
    member and its attributes in `carry`; a product without one is dropped. They are stored, so that
    their true size decides how lines are joined with them."""
    members = _product_members(dims, carry).withColumnRenamed("product_id", "productid")

    def look_up(products: DataFrame, kind: str) -> DataFrame:
        own = members.where(F.col("__ptype") == F.lit(kind)).drop("__ptype")
        return materialize(products.join(own, "productid"), "priced-products")

    return look_up


def product_versions(history: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Keyed versions for point-in-time lookups: the sale product history (with
    product_key) plus the rental members of the first load, one version each."""
    cols = ["product_key", "product_id", "product_type", "product_name", "vendor_id", "vendor_name",
            "category_id", "category_name", "valid_from", "valid_until", "status"]
    rental = product_dim.where(F.col("product_type") == F.lit(params.TYPE_RENTAL)).select(*cols)
    return history.withColumn("product_type", F.lit(params.TYPE_SALES)).select(*cols).unionByName(rental)


def resolve_keys_point_in_time(lines: DataFrame, dims: Dims, versions: DataFrame,
                               carry: tuple[str, ...] = CARRY_DEFAULT,
                               calendar_start: _dt.date = params.CALENDAR_START,
                               calendar_days: int = params.CALENDAR_DAYS,
                               version_date: str = "tdate") -> DataFrame:
    """Core fact whose product key is the version valid on the line's date.

    A line matches the version of its product (id and type) with
    valid_from <= tdate <= valid_until; a date before the first version matches
    the first version. The range lookup is an equi-join on (product, type, year)
    against versions spread over the calendar years they cover, then a range
    filter, so a line meets only the few versions of its own year rather than
    every version of its product. `version_date` names the date column that
    picks the version (the line's own date by default).
    """
    start = date_lit(calendar_start)
    end = date_lit(params.calendar_end(calendar_start, calendar_days))
    # Versions that a late-logged change made void cover no day; they are kept for old keys only.
    versions = versions.where("valid_from <= valid_until")
    first = versions.groupBy("product_id", "product_type").agg(F.min("valid_from").alias("__first"))
    v = versions.join(first, ["product_id", "product_type"]).withColumns({
        "__from": F.greatest(F.when(F.col("valid_from") == F.col("__first"), start).otherwise(F.col("valid_from")), start),
        "__until": F.least(F.col("valid_until"), end),
    }).where(F.col("__from") <= F.col("__until"))
    v = v.withColumn("__year", F.explode(F.sequence(F.year("__from"), F.year("__until"))))
    attrs = [c for c in carry if c in PRODUCT_ATTRS]
    v = v.select("product_id", F.col("product_type").alias("__ptype"), "__year", "__from", "__until",
                 "product_key", F.col("valid_from").alias("product_version_from"), *attrs)
    base = resolve_keys_without_product(lines, dims, carry)
    fact = (base.withColumn("__year", F.year(version_date))
            .join(v, ["product_id", "__ptype", "__year"])
            .where(F.col(version_date).between(F.col("__from"), F.col("__until"))))
    carry = ("product_version_from", *[c for c in carry if c != "product_version_from"])
    return fact.select(*REVENUE_LINE_COLUMNS, *MEMBER_KEYS, *carry, *_kept(lines, carry))


def resolve_keys_without_product(lines: DataFrame, dims: Dims, carry: tuple[str, ...] = CARRY_DEFAULT) -> DataFrame:
    """Lines with calendar, store and customer keys; product left to the caller.
    Lines whose receipts went through `with_members` have them already."""
    typed = lines.withColumn("__ptype", member_type("revenue_type"))
    return typed if "customer_key" in lines.columns else _with_member_keys(typed, dims, carry, "store_id", "customer_id")


def with_members(dims: Dims, carry: tuple[str, ...] = CARRY_DEFAULT) -> Lookup:
    """For `revenue_lines(receipts=...)`: headers with calendar, store and customer
    keys and the attributes in `carry`; a header without any of them is dropped."""
    return lambda headers, kind: _with_member_keys(headers, dims, carry, "storeid", "customerid")


def _with_member_keys(rows: DataFrame, dims: Dims, carry: tuple[str, ...], store_id: str, customer_id: str) -> DataFrame:
    cal = dims.calendar.select(F.col("full_date").alias("tdate"), "calendar_key",
                               *[c for c in carry if c in ("month_year", "calendar_month", "calendar_year")])
    store = _current(dims.store).select(F.col("store_id").alias(store_id), "store_key",
                                        *[c for c in carry if c in ("store_zip", "region_id", "region_name")])
    cust = _current(dims.customer).select(F.col("customer_id").alias(customer_id), "customer_key",
                                          *[c for c in carry if c in ("customer_zip", "customer_name")])
    # The calendar has exactly `calendar_days` rows, a bound fixed by parameter.
    return rows.join(F.broadcast(cal), "tdate").join(store, store_id).join(cust, customer_id)

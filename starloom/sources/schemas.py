"""Declared schemas of the raw source tables and their primary keys.

Source extracts arrive as Parquet files named after the table. Ids are strings,
nothing is enforced, and dirt is left in; the schemas below are what a load
expects, and `reader.read_source` rejects a file that deviates from them.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(7, 2)
AVERAGE = T.DecimalType(18, 6)

_S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "store_region": _schema(("regionid", _S), ("regionname", _S)),
    "store": _schema(("storeid", _S), ("storezip", _S), ("regionid", _S)),
    "category": _schema(("categoryid", _S), ("categoryname", _S)),
    "vendor": _schema(("vendorid", _S), ("vendorname", _S)),
    "product": _schema(
        ("productid", _S), ("productname", _S), ("productprice", PRICE),
        ("vendorid", _S), ("categoryid", _S),
    ),
    "rentalproducts": _schema(
        ("productid", _S), ("productname", _S), ("vendorid", _S), ("categoryid", _S),
        ("productpricedaily", PRICE), ("productpriceweekly", PRICE),
    ),
    "product_update": _schema(
        ("change_id", T.LongType()), ("productid", _S), ("changed_at", T.TimestampNTZType()),
        ("productname", _S), ("productprice", PRICE), ("vendorid", _S), ("categoryid", _S),
    ),
    "shopper": _schema(("customerid", _S), ("customername", _S), ("customerzip", _S)),
    "salestransaction": _schema(
        ("tid", _S), ("customerid", _S), ("storeid", _S), ("tdate", T.DateType()),
        ("entered_at", T.TimestampNTZType()),
    ),
    "soldvia": _schema(("productid", _S), ("tid", _S), ("noofitems", T.IntegerType())),
    "rentaltransaction": _schema(
        ("tid", _S), ("customerid", _S), ("storeid", _S), ("tdate", T.DateType()),
        ("entered_at", T.TimestampNTZType()),
    ),
    "rentvia": _schema(
        ("productid", _S), ("tid", _S), ("rentaltype", _S), ("duration", T.IntegerType()),
    ),
}

# Change logs of the other master tables. Each row states the full new values of one
# member; vendors and categories share one log, told apart by `master`.
CHANGE_LOG_SCHEMAS: dict[str, T.StructType] = {
    "shopper_update": _schema(
        ("change_id", T.LongType()), ("customerid", _S), ("changed_at", T.TimestampNTZType()),
        ("customername", _S), ("customerzip", _S),
    ),
    "store_update": _schema(
        ("change_id", T.LongType()), ("storeid", _S), ("changed_at", T.TimestampNTZType()),
        ("storezip", _S), ("regionid", _S),
    ),
    "rentalproducts_update": _schema(
        ("change_id", T.LongType()), ("productid", _S), ("changed_at", T.TimestampNTZType()), ("productname", _S),
        ("vendorid", _S), ("categoryid", _S), ("productpricedaily", PRICE), ("productpriceweekly", PRICE),
    ),
    "name_update": _schema(
        ("change_id", T.LongType()), ("master", _S), ("memberid", _S), ("changed_at", T.TimestampNTZType()), ("membername", _S),
    ),
}
TABLE_SCHEMAS = SOURCE_SCHEMAS | CHANGE_LOG_SCHEMAS

# Declared primary keys: the first column, except for the two line tables.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    name: (schema.fieldNames()[0],) for name, schema in SOURCE_SCHEMAS.items()
}
SOURCE_KEYS["soldvia"] = ("tid", "productid")
SOURCE_KEYS["rentvia"] = ("tid", "productid", "rentaltype")

# Relations between source tables: (child table, column, parent table, column).
SOURCE_RELATIONS: tuple[tuple[str, str, str, str], ...] = (
    ("soldvia", "tid", "salestransaction", "tid"),
    ("soldvia", "productid", "product", "productid"),
    ("rentvia", "tid", "rentaltransaction", "tid"),
    ("rentvia", "productid", "rentalproducts", "productid"),
    ("salestransaction", "customerid", "shopper", "customerid"),
    ("rentaltransaction", "customerid", "shopper", "customerid"),
    ("salestransaction", "storeid", "store", "storeid"),
    ("rentaltransaction", "storeid", "store", "storeid"),
    ("product", "vendorid", "vendor", "vendorid"),
    ("rentalproducts", "vendorid", "vendor", "vendorid"),
    ("product_update", "vendorid", "vendor", "vendorid"),
    ("product", "categoryid", "category", "categoryid"),
    ("rentalproducts", "categoryid", "category", "categoryid"),
    ("product_update", "categoryid", "category", "categoryid"),
    ("store", "regionid", "store_region", "regionid"),
)

# Column rules of the warehouse: (table, column, maximum length or None, minimum or None).
COLUMN_RULES: tuple[tuple[str, str, int | None, int | None], ...] = (
    ("product", "productname", 25, None),
    ("vendor", "vendorname", 25, None),
    ("category", "categoryname", 25, None),
    ("shopper", "customername", 15, None),
    ("shopper", "customerzip", 5, None),
    ("store", "storezip", 5, None),
    ("soldvia", "noofitems", None, 1),
    ("rentvia", "duration", None, 1),
)

# Columns of the revenue line table, the hand-off between extraction and keys.
REVENUE_LINE_COLUMNS = (
    "tid", "product_id", "revenue_type", "customer_id", "store_id", "tdate",
    "units_sold", "revenue",
)
REVENUE_LINE_KEY = ("tid", "product_id", "revenue_type")

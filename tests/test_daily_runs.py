"""Daily runs over a small hand-made source that changes between runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.operators.facts import revenue_lines
from starloom.operators.history import price_periods, product_history
from starloom.plans import jobs
from starloom.plans import pipelines as pl
from starloom.session import fresh_path
from starloom.sources.layers import WAREHOUSE, Warehouse
from starloom.sources.reader import SchemaMismatch, Sources, read_source
from starloom.sources.schemas import SOURCE_SCHEMAS

day = dt.date.fromisoformat


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text + " 10:00:00")


RENAMES = [(1, "P1", _at("2013-01-05"), "Boot II", D("50.00"), "V1", "FW"),
           (2, "P3", _at("2013-01-06"), "Sock II", D("5.00"), "V1", "FW")]
LATE = (3, "P1", _at("2013-01-03"), "Boot I", D("50.00"), "V1", "FW")


def sources(spark, updates) -> Sources:
    frames = {
        "store_region": [("R1", "East")], "store": [("S1", "02110", "R1")], "shopper": [("C1", "Ana", "02139")],
        "vendor": [("V1", "Acme")], "category": [("FW", "Footwear")],
        "product": [("P1", "Boot", D("50.00"), "V1", "FW"), ("P3", "Sock", D("5.00"), "V1", "FW")],
        "rentalproducts": [], "rentaltransaction": [], "rentvia": [],
        "salestransaction": [(f"T{i}", "C1", "S1", day(f"2013-01-0{i}"), _at(f"2013-01-0{i}")) for i in range(1, 9)],
        "soldvia": [(p, f"T{i}", 1) for i in range(1, 9) for p in ("P1", "P3")],
        "product_update": updates,
    }
    return Sources.from_frames(spark, **{n: spark.createDataFrame(rows, SOURCE_SCHEMAS[n]) for n, rows in frames.items()})


def test_keys_and_revenue_survive_late_changes_and_reruns(spark):
    wh = Warehouse(spark, fresh_path(spark, "daily"))
    pl.initial_warehouse(sources(spark, RENAMES), wh, visible_before=_at("2013-01-02"))
    keys = {}
    for run_day, updates in (("2013-01-07", RENAMES), ("2013-01-08", [*RENAMES, LATE]), ("2013-01-04", [*RENAMES, LATE])):
        src = sources(spark, updates)
        pl.run_daily(src, wh, day(run_day))
        products = {r.product_key: (r.product_id, r.valid_from, r.product_name) for r in wh.read(WAREHOUSE, "dim_product").collect()}
        assert all(products[key] == member for key, member in keys.items())
        keys = products
        fact = pl.Layers(src, wh).warehouse_fact().agg(F.sum("revenue")).first()[0]
        snapshot = spark.read.parquet(wh.path(WAREHOUSE, "snapshot_daily_store")).agg(F.sum("total_revenue")).first()[0]
        assert fact == snapshot
    assert fact == D("55.00") * 8
    assert {m[2] for m in keys.values()} == {"Boot", "Boot I", "Boot II", "Sock", "Sock II"}


def test_refresh_reads_only_the_months_of_new_facts(spark, capsys):
    wh = Warehouse(spark, fresh_path(spark, "months"))
    src = sources(spark, [])
    pl.initial_load(src, wh)
    fact = pl.Layers(src, wh).warehouse_fact()
    months = {r.month_year for r in fact.select("month_year").distinct().collect()}
    kept = pl.in_months(fact, spark.createDataFrame([(min(months),)], "month_year string"))
    assert kept.count() == fact.where(F.col("month_year") == min(months)).count() > 0
    assert pl.in_months(fact, fact.limit(0)).count() == 0
    kept.explain()
    assert f"= {min(months)})" in capsys.readouterr().out.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_log_rows_before_the_first_load_open_versions(spark):
    src = sources(spark, [(1, "P7", _at("2012-06-01"), "Tent", D("9.00"), "V1", "FW")])
    versions = [(r.product_id, r.valid_from) for r in product_history(src).collect()]
    assert ("P7", day("2012-06-01")) in versions
    assert ("P7", day("2012-06-01"), D("9.00")) in [(r.product_id, r.valid_from, r.price) for r in price_periods(src).collect()]


def test_jobs_see_new_rows_and_check_every_file(spark):
    root = fresh_path(spark, "source")
    shopper = lambda rows: spark.createDataFrame(rows, SOURCE_SCHEMAS["shopper"]).write.mode("append").parquet(f"{root}/shopper.parquet")
    shopper([("C1", "Ana", "02139")])
    assert jobs.customer_dimension(spark, root).count() == 1
    shopper([("C2", "Bo", None), ("C3", None, "1")])
    assert jobs.customer_dimension(spark, root).count() == 3
    spark.range(1).select(F.lit("C4").alias("customerid")).write.mode("append").parquet(f"{root}/shopper.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, root, "shopper")


def test_first_load_without_any_resolvable_line(spark):
    src = sources(spark, []).override(soldvia=spark.createDataFrame([("P9", "T1", 1)], SOURCE_SCHEMAS["soldvia"]))
    assert pl.initial_load(src, Warehouse(spark, fresh_path(spark, "empty"))).count() == 0


def test_refresh_renews_only_touched_store_days(spark):
    wh = Warehouse(spark, fresh_path(spark, "touched"))
    src = sources(spark, [])
    pl.initial_warehouse(src, wh, visible_before=_at("2013-01-04"))
    # Marked rows show which store-days a run leaves alone.
    marked = wh.read_batches(WAREHOUSE, pl.SNAPSHOT, "month_year").withColumn("num_transactions", F.lit(99).cast("bigint"))
    wh.write_batches(spark.createDataFrame(marked.collect(), marked.schema), WAREHOUSE, pl.SNAPSHOT, "month_year")
    late = ("T9", "C1", "S1", day("2013-01-02"), _at("2013-01-04"))
    headers = src["salestransaction"].unionByName(spark.createDataFrame([late], SOURCE_SCHEMAS["salestransaction"]))
    sold = src["soldvia"].unionByName(spark.createDataFrame([("P1", "T9", 2)], SOURCE_SCHEMAS["soldvia"]))
    for _ in range(2):
        pl.run_daily(src.override(salestransaction=headers, soldvia=sold), wh, day("2013-01-04"))
        found = {r.tdate.day: (r.num_transactions, r.total_revenue) for r in pl.stored_snapshot(wh).collect()}
        assert found == {1: (99, D("55.00")), 2: (2, D("155.00")), 3: (99, D("55.00")), 4: (1, D("55.00"))}


def test_sale_loads_after_a_late_change_voids_the_first_version(spark):
    src = sources(spark, [(1, "P9", _at("2013-01-03"), "Tent", D("9.00"), "V1", "FW")])
    src = src.override(
        product=src["product"].unionByName(spark.createDataFrame([("P9", "Tent", D("9.00"), "V0", "FW")], SOURCE_SCHEMAS["product"])),
        soldvia=spark.createDataFrame([("P9", "T5", 1)], SOURCE_SCHEMAS["soldvia"]))
    wh = Warehouse(spark, fresh_path(spark, "void"))
    pl.initial_warehouse(src, wh, visible_before=_at("2013-01-02"))
    pl.run_daily(src, wh, day("2013-01-03"))
    later = [(1, "P9", _at("2013-01-03"), "Tent", D("9.00"), "V1", "FW"),
             (2, "P9", dt.datetime(2013, 1, 3, 12), "Tent", D("9.00"), "V0", "FW"), (3, "P9", _at("2013-01-07"), "Tent", D("9.00"), "V1", "FW")]
    changed = src.override(product_update=spark.createDataFrame(later, SOURCE_SCHEMAS["product_update"]))
    pl.run_daily(changed, wh, day("2013-01-08"))
    assert [(r.tid, r.product_version_from) for r in pl.Layers(changed, wh).warehouse_fact().collect()] == [("T5", day("2013-01-07"))]


def test_lines_without_a_member_stay_missing(spark):
    """An old line of an unknown customer is never staged, so it is extracted again every day."""
    src = sources(spark, [])
    shopper = src["shopper"].where("customerid <> 'C1'")
    wh = Warehouse(spark, fresh_path(spark, "missing"))
    pl.initial_load(src.override(shopper=shopper), wh)
    assert pl.missing_lines(revenue_lines(src), pl.Layers(src, wh).staged_fact()).count() == 16


def test_refresh_reads_new_receipts_and_those_of_products_without_facts(spark):
    src = sources(spark, [])
    known = src.override(product=src["product"].where("productid = 'P1'"))
    wh = Warehouse(spark, fresh_path(spark, "open"))
    pl.initial_load(known, wh, visible_before=pl.day_start(day("2013-01-05")), loaded_at=pl.run_time(day("2013-01-04")))
    layers = pl.Layers(src, wh)

    def read(products) -> list[str]:
        found = pl.open_receipts(src, layers.staged_fact(), products, day("2013-01-05"), pl.day_start(day("2013-01-06")))
        assert found["soldvia"].count() == 2 * found["salestransaction"].count()
        return sorted(r.tid for r in found["salestransaction"].collect())

    # The last day loaded is read again, all days before it are not.
    assert read(wh.read(WAREHOUSE, "dim_product")) == ["T4", "T5"]
    assert read(pl.build_dimensions(src)["dim_product"]) == ["T1", "T2", "T3", "T4", "T5"]  # P3 is new
    for _ in range(2):
        appended = pl.refresh_facts(known, wh, day("2013-01-05")).appended
        assert [(r.tid, r.product_id) for r in appended.collect()] == [("T5", "P1")]
    assert layers.warehouse_fact().count() == 5

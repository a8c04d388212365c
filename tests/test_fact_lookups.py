"""How revenue lines are read and stored: the same rows as ever, without moving wide lines between tasks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators import facts
from starloom.plans import check_jobs, pipelines as pl
from starloom.plans.star import Star
from starloom.sources.layers import Warehouse
from starloom.sources.reader import Sources

DAY = dt.date(2016, 7, 1)
ENTERED = dt.datetime(2016, 7, 1, 12)


@pytest.fixture(scope="module")
def src(spark):
    """A small shop made up for these tests: a repeated line, an unpriced product, an unknown customer."""
    def table(rows, columns):
        return spark.createDataFrame(rows, columns)

    header = "tid string, customerid string, storeid string, tdate date, entered_at timestamp_ntz"
    return Sources.from_frames(
        spark,
        category=table([("C", "Tents")], "categoryid string, categoryname string"),
        vendor=table([("V", "Maker")], "vendorid string, vendorname string"),
        product=table([("P1", "One", Decimal("2.00"), "V", "C"), ("P2", "Two", None, "V", "C"), ("P3", "Three", Decimal("5.00"), "V", "C")],
                      "productid string, productname string, productprice decimal(10,2), vendorid string, categoryid string"),
        rentalproducts=table([("P1", "One", "V", "C", Decimal("1.00"), None)],
                             "productid string, productname string, vendorid string, categoryid string, "
                             "productpricedaily decimal(10,2), productpriceweekly decimal(10,2)"),
        store_region=table([("R", "North")], "regionid string, regionname string"),
        store=table([("S", "12345", "R")], "storeid string, storezip string, regionid string"),
        shopper=table([("K", "Kim", "12345")], "customerid string, customername string, customerzip string"),
        salestransaction=table([("T1", "K", "S", DAY, ENTERED), ("T1", "K", "S", DAY, ENTERED), ("T2", "unknown", "S", DAY, ENTERED)], header),
        soldvia=table([("P1", "T1", 3), ("P1", "T1", 3), ("P2", "T1", 1), ("P3", "T1", 1), ("P3", "T2", 2), ("P3", "T9", 1)],
                      "productid string, tid string, noofitems int"),
        rentaltransaction=table([("T1", "K", "S", DAY, ENTERED)], header),
        rentvia=table([("P1", "T1", "D", 4), ("P1", "T1", "W", 1)], "productid string, tid string, rentaltype string, duration int"),
    )


@pytest.fixture
def shop(src, tmp_path):
    """The folder of its tables."""
    for name, rows in src._frames.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def keys(lines):
    return sorted(tuple(r) for r in lines.select("tid", "product_id", "revenue_type").collect())


def test_wide_lines_are_not_dealt_by_product(spark, src):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = Star(spark, sources=src).fact(("category_id",))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(product_id" not in plan
        rows = sorted((r.tid, r.product_id, r.revenue_type, r.category_id, r.revenue) for r in fact.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted((r[1], r[3], r[4]) for r in rows) == [("P1", "C", Decimal("4.00")), ("P1", "C", Decimal("6.00")), ("P3", "C", Decimal("5.00"))]


def test_lines_are_counted_without_reading_their_receipts(src):
    lines = facts.revenue_lines(src)
    counted = facts.countable_lines(src)
    assert sorted(r[0] for r in counted.collect()) == sorted(r[0] for r in lines.select("revenue_type").collect())
    assert "min(struct" not in counted._jdf.queryExecution().optimizedPlan().toString()


def test_known_lines_are_dropped_before_they_meet_receipts(src):
    lines = facts.revenue_lines(src)
    staged = lines.where(F.col("product_id") == "P1")
    missing = facts.revenue_lines(src, only=lambda groups, kind: pl.missing_lines(groups, pl.select_kinds(staged, [kind])))
    assert keys(missing) == keys(pl.missing_lines(lines, staged)) == [("T1", "P3", "Sales"), ("T2", "P3", "Sales")]


def test_facts_are_written_by_the_tasks_that_read_them(spark, src, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    pl.initial_load(src, wh)
    layers = pl.Layers(src, wh)
    spark.sparkContext.setJobGroup("fact-write", "one write")
    try:
        pl.write_warehouse_batch(layers, layers.staged_fact())
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("fact-write")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in jobs for s in spark.sparkContext.statusTracker().getJobInfo(job).stageIds]
    assert len(stages) <= 2  # the footer of the staged files, and the write
    assert layers.warehouse_fact().count() == 3


def test_balance_check_joins_the_sources_once(spark, shop):
    totals = check_jobs.revenue_balance_check(spark, shop)
    assert "Join" not in totals._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.total_revenue, r.num_rows) for r in totals.collect()) == [(Decimal("15.00"), 1), (Decimal("15.00"), 1), (Decimal("15.00"), 3)]

"""Approximate jobs against exact answers computed by Spark on the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import Window

from starloom.plans import jobs
from starloom.plans.star import Star
from tests.conftest import scale_dir


def test_distinct_customers_within_tolerance(spark):
    root = scale_dir("sf0.01")
    got = {(r.store_id, r.month_year): r.approx_customers for r in jobs.approx_distinct_customers(spark, root).collect()}
    exact = {(r.store_id, r.month_year): r.n for r in Star(spark, root).fact(("month_year",))
             .groupBy("store_id", "month_year").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    root = scale_dir("sf0.01")
    fact = Star(spark, root).fact(("category_id",))
    quant = {r.category_id: r for r in jobs.approx_revenue_quantiles(spark, root).collect()}
    ranked = fact.select("category_id", "revenue").withColumn(
        "pos", F.row_number().over(Window.partitionBy("category_id").orderBy("revenue")))
    by_cat: dict[str, list] = {}
    for r in ranked.collect():
        by_cat.setdefault(r.category_id, []).append(r.revenue)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        q = quant[cat]
        assert q.num_lines == n
        for frac, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, f"{cat}: {value} is not a revenue of the category"
            assert min(abs(p - frac * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters(spark):
    root = scale_dir("odd")
    from starloom.sources.reader import Sources
    lines = Sources(spark, root)["soldvia"]
    n = lines.count()
    counts = {r.productid: r["count"] for r in lines.groupBy("productid").count().collect()}
    got = {r.productid: r.approx_lines for r in jobs.approx_top_products(spark, root).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in got and abs(got[pid] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert pid not in got

"""Invariants: keys do not depend on input partitioning, the core fact plan
has no cartesian product or Python function, and reruns change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.changes import assign_keys, upsert
from starloom.plans.star import Star
from starloom.sources.reader import Sources
from tests.conftest import scale_dir


def test_keys_do_not_depend_on_partitioning(spark):
    shopper = Sources(spark, scale_dir("odd"))["shopper"].select("customerid")
    a = {r.customerid: r.k for r in assign_keys(shopper.repartition(1), "k", ["customerid"], after=7).collect()}
    b = {r.customerid: r.k for r in assign_keys(shopper.repartition(13, F.rand(3)), "k", ["customerid"],
                                                after=7, num_partitions=5).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(8, 8 + len(a)))
    assert [a[c] for c in sorted(a)] == sorted(a.values())


def test_core_fact_plan_stays_in_the_jvm(spark, capsys):
    fact = Star(spark, scale_dir("sf0.001")).fact(("category_name", "customer_zip", "store_zip"))
    fact.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_upsert_twice_changes_nothing(spark):
    src = Sources(spark, scale_dir("odd"))
    changes = src["product"].limit(0).unionByName(
        src["product"].where(F.col("productid").endswith("1")).withColumn("productname", F.lit("Renamed")))
    once = upsert(src["product"], changes, ["productid"])
    twice = upsert(once, changes, ["productid"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)

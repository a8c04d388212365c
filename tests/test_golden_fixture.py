"""A small hand-made star with the edge cases: a total of exactly 100, one
cent more, a leading-zero zip, an id both sold and rented, an orphan line and
a day on which every optional metric is zero."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from starloom.operators.checks import orphans
from starloom.plans.star import Star
from starloom.sources.reader import Sources


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day + " 10:00:00")


@pytest.fixture(scope="module")
def star(spark):
    d = dt.date.fromisoformat
    frames = {
        "store_region": [("R1", "East"), ("R2", "West")],
        "store": [("S1", "02110", "R1"), ("S2", "94105", "R2")],
        "shopper": [("C1", "Ana", "02139"), ("C2", "Bo", "94016"), ("C3", "Cy", "10001")],
        "vendor": [("V1", "Acme"), ("V2", "Borealis")],
        "category": [("FW", "Footwear"), ("TE", "Tents")],
        "product": [("P1", "Trail Boot", D("50.00"), "V1", "FW"), ("P2", "Dome Tent", D("200.00"), "V2", "TE"),
                    ("P3", "Lace", D("0.01"), "V1", "FW")],
        "rentalproducts": [("P2", "Dome Tent", "V2", "TE", D("15.00"), D("70.00"))],
        "salestransaction": [("T1", "C1", "S1", d("2013-01-01"), _ts("2013-01-01")),
                             ("T2", "C3", "S1", d("2013-01-01"), _ts("2013-01-01")),
                             ("T3", "C1", "S2", d("2013-01-02"), _ts("2013-01-02"))],
        "soldvia": [("P1", "T1", 2), ("P1", "T2", 2), ("P3", "T2", 1), ("P2", "T3", 1), ("P9", "T3", 1)],
        "rentaltransaction": [("T4", "C2", "S2", d("2013-01-02"), _ts("2013-01-02")),
                              ("T5", "C2", "S1", d("2013-01-01"), _ts("2013-01-01")),
                              ("T6", "C3", "S2", d("2013-01-03"), _ts("2013-01-03"))],
        "rentvia": [("P2", "T4", "W", 2), ("P2", "T5", "D", 3), ("P2", "T6", "D", 1)],
        "product_update": [],
    }
    from starloom.sources.schemas import SOURCE_SCHEMAS
    dfs = {n: spark.createDataFrame(rows, SOURCE_SCHEMAS[n]) for n, rows in frames.items()}
    return Star(spark, sources=Sources.from_frames(spark, **dfs))


def test_members_prices_and_facts(star):
    from starloom.operators.dimensions import product_price
    assert star.product.count() == 4
    assert product_price(star.src, star.product).count() == 5
    fact = star.fact()
    assert fact.count() == 7
    assert sum(r.revenue for r in fact.collect()) == D("600.01")
    rejected = orphans(star.src["soldvia"], "productid", star.src["product"], "productid", "soldvia.productid",
                       "product.productid").first()
    assert rejected.orphan_rows == 1


def test_category_totals(star):
    fact = star.fact(("category_name",))
    got = {r.category_name: (r.u, r.r) for r in fact.groupBy("category_name")
           .agg({"units_sold": "sum", "revenue": "sum"}).withColumnsRenamed(
               {"sum(units_sold)": "u", "sum(revenue)": "r"}).collect()}
    assert got == {"Footwear": (5, D("200.01")), "Tents": (1, D("400.00"))}


EXPECTED = {
    ("S1", dt.date(2013, 1, 1)): (D("245.01"), 3, D("81.670000"), 5, D("200.01"), D("100.00"), 1),
    ("S2", dt.date(2013, 1, 2)): (D("340.00"), 2, D("170.000000"), 0, D("0.00"), D("140.00"), 2),
    ("S2", dt.date(2013, 1, 3)): (D("15.00"), 1, D("15.000000"), 0, D("0.00"), D("0.00"), 0),
}

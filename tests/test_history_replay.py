"""Product history against a plain day-by-day replay written in Python."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest

from starloom.plans import history_jobs
from tests.conftest import scale_dir

START = dt.date(2013, 1, 1)
OPEN_END = dt.date(2030, 1, 1)


def _none(v):
    return None if pd.isna(v) else v


def replay(folder: str) -> set[tuple]:
    read = lambda n: pd.read_parquet(os.path.join(folder, f"{n}.parquet"))
    vendors = {r.vendorid: r.vendorname for r in read("vendor").itertuples()}
    cats = {r.categoryid: r.categoryname for r in read("category").itertuples()}
    current: dict[str, dict] = {}
    closed: list[dict] = []
    for r in read("product").itertuples():
        if r.vendorid in vendors and r.categoryid in cats:
            current[r.productid] = dict(product_id=r.productid, product_name=_none(r.productname),
                                        vendor_id=r.vendorid, vendor_name=vendors[r.vendorid],
                                        category_id=r.categoryid, category_name=cats[r.categoryid],
                                        valid_from=START)
    log = read("product_update").drop_duplicates()
    log["day"] = log["changed_at"].dt.date
    log = log.sort_values(["day", "productid", "changed_at", "change_id"])
    last = log.groupby(["day", "productid"], sort=True).tail(1)
    for r in last.itertuples():
        if r.vendorid not in vendors or r.categoryid not in cats:
            continue
        row = dict(product_id=r.productid, product_name=_none(r.productname), vendor_id=r.vendorid,
                   vendor_name=vendors[r.vendorid], category_id=r.categoryid,
                   category_name=cats[r.categoryid], valid_from=r.day)
        cur = current.get(r.productid)
        if cur is None:
            current[r.productid] = row
            continue
        names = ("product_name", "vendor_name", "category_name")
        if all(cur[k] == row[k] for k in names):
            continue
        if r.day == cur["valid_from"]:
            current[r.productid] = row
            continue
        closed.append({**cur, "valid_until": r.day - dt.timedelta(days=1), "status": "N"})
        current[r.productid] = row
    out = closed + [{**c, "valid_until": OPEN_END, "status": "C"} for c in current.values()]
    cols = ("product_id", "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
            "valid_from", "valid_until", "status")
    return {tuple(o[c] for c in cols) for o in out}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_history_equals_day_by_day_replay(spark, folder):
    root = scale_dir(folder)
    got = {tuple(r) for r in history_jobs.product_history_replay(spark, root).collect()}
    assert got == replay(root)

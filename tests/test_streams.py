"""Streams over files the tests write: repeats across files, a receipt line
split over two files, a late earlier delivery of a header and a late-logged
product change must all end equal to the batch result, across a restart."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from starloom.operators import facts, history as hist
from starloom.sources.schemas import REVENUE_LINE_COLUMNS
from starloom.plans.star import Star
from starloom.session import materialize
from starloom.sources.layers import Warehouse
from starloom.sources.reader import Sources
from starloom.sources.schemas import SOURCE_SCHEMAS
from starloom.streaming.streams import FactStream, HeaderStream, HistoryStream

d = dt.date.fromisoformat


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frames(spark, **rows):
    return {n: spark.createDataFrame(r, SOURCE_SCHEMAS[n]) for n, r in rows.items()}


BASE = dict(
    store_region=[("R1", "East")],
    store=[("S1", "02110", "R1")],
    shopper=[("C1", "Ana", "02139"), ("C2", None, None)],
    vendor=[("V1", "Acme"), ("V2", "Borealis")],
    category=[("FW", "Footwear"), ("TE", "Tents")],
    product=[("P1", "Trail Boot", D("50.00"), "V1", "FW"), ("P2", "Dome Tent", D("200.00"), "V2", "TE")],
    rentalproducts=[("P2", "Dome Tent", "V2", "TE", D("15.00"), D("70.00"))],
    salestransaction=[("T1", "C1", "S1", d("2013-02-01"), ts("2013-02-01 10:00")),
                      ("T2", "C2", "S1", d("2013-02-02"), ts("2013-02-02 10:00"))],
    rentaltransaction=[("T3", "C1", "S1", d("2013-02-03"), ts("2013-02-03 10:00"))],
    product_update=[],
)


def write_files(spark, name, parts, folder):
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_fact_stream_equals_batch_across_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    sold_parts = [[],                                          # an empty file, then lines without a receipt
                  [("P1", "T8", 2), ("P1", None, 1)],
                  [("P1", "T1", 2), ("P2", "T2", 1)],
                  [("P1", "T1", 2), ("P1", "T1", 3)],          # an exact repeat, and a split line
                  [("P2", "T2", None), ("P9", "T2", 1)]]       # a null count and an unknown product
    rent_parts = [[("P2", "T3", "D", 2)], [("P2", "T3", "D", 2), ("P2", "T3", "W", 1), ("P2", "T3", "M", 4)]]
    all_sold = [r for p in sold_parts for r in p]
    all_rent = [r for p in rent_parts for r in p]
    batch = Star(spark, sources=Sources.from_frames(spark, **frames(spark, **BASE, soldvia=all_sold,
                                                                    rentvia=all_rent)))
    expected = sorted(map(tuple, batch.fact().select(*REVENUE_LINE_COLUMNS).collect()))

    src = Sources.from_frames(spark, **frames(spark, **BASE, soldvia=[], rentvia=[]))
    dims = batch.dims
    stream = FactStream(src, Warehouse(spark, f"{work}/out"),
                        lambda lines: facts.resolve_keys(lines, dims, ("product_version_from",)), totals=True)
    assert stream.fact_rows().count() == stream.store_day_totals().count() == 0
    write_files(spark, "soldvia", sold_parts[:4], f"{work}/sold")
    write_files(spark, "rentvia", rent_parts[:1], f"{work}/rent")
    stream.run(f"{work}/sold/*", f"{work}/rent/*", f"{work}/ckpt", files_per_batch=1)
    spark.createDataFrame(sold_parts[4], SOURCE_SCHEMAS["soldvia"]).coalesce(1).write.parquet(f"{work}/sold/part-004")
    spark.createDataFrame(rent_parts[1], SOURCE_SCHEMAS["rentvia"]).coalesce(1).write.parquet(f"{work}/rent/part-001")
    stream.run(f"{work}/sold/*", f"{work}/rent/*", f"{work}/ckpt", files_per_batch=1)
    got = sorted(map(tuple, stream.fact_rows().select(*REVENUE_LINE_COLUMNS).collect()))
    assert got == expected
    totals = {(r.store_id, r.tdate): (r.total_revenue, r.num_lines) for r in stream.store_day_totals().collect()}
    assert totals[("S1", d("2013-02-01"))] == (D("250.00"), 1)  # 2 + 3 boots; the repeat counts once
    assert len(totals) == 3


def test_replayed_micro_batch_replaces_its_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = Sources.from_frames(spark, **frames(spark, **BASE, soldvia=[("P1", "T1", 2), ("P2", "T2", 1)], rentvia=[]))
    dims = Star(spark, sources=src).dims
    stream = FactStream(src, Warehouse(spark, f"{work}/out"),
                        lambda lines: facts.resolve_keys(lines, dims, ("product_version_from",)), totals=True)
    batch = materialize(stream.groups(src["soldvia"], src["rentvia"]), "batch")
    for epoch in (0, 0):
        stream.process(batch, epoch)
        assert sorted((r.tid, r.revenue) for r in stream.fact_rows().collect()) == [("T1", D("100.00")), ("T2", D("200.00"))]
        assert sorted(r.num_lines for r in stream.store_day_totals().collect()) == [1, 1]


def test_header_stream_keeps_earliest_delivery(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    parts = [[("T1", "C1", "S1", d("2013-02-01"), ts("2013-02-05 10:00"))],      # a re-send arrives first
             [("T1", "C1", "S1", d("2013-02-01"), ts("2013-02-01 10:00")),       # then the first delivery
              ("T2", "C2", "S1", d("2013-02-02"), ts("2013-02-02 10:00"))],
             [("T2", "C2", "S1", d("2013-02-02"), ts("2013-02-02 10:00"))]]      # an exact repeat
    stream = HeaderStream(Warehouse(spark, f"{work}/out"))
    write_files(spark, "salestransaction", parts[:2], f"{work}/in")
    stream.run(f"{work}/in/*", f"{work}/ckpt", files_per_batch=1)
    spark.createDataFrame(parts[2], SOURCE_SCHEMAS["salestransaction"]).coalesce(1).write.parquet(f"{work}/in/part-002")
    stream.run(f"{work}/in/*", f"{work}/ckpt")
    got = {r.tid: r.entered_at for r in stream.headers().collect()}
    assert got == {"T1": ts("2013-02-01 10:00"), "T2": ts("2013-02-02 10:00")}


def test_history_stream_revises_for_late_logged_change(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    log = [[(1, "P1", ts("2013-03-01 09:00"), "Trail Boot X", D("50.00"), "V1", "FW")],
           [(2, "P1", ts("2013-02-01 09:00"), "Trail Boot II", D("50.00"), "V1", "FW"),   # logged late
            (2, "P1", ts("2013-02-01 09:00"), "Trail Boot II", D("50.00"), "V1", "FW")],  # delivered twice
           [(3, "P3", ts("2013-04-01 09:00"), "Lace", D("0.01"), "V1", "FW")]]            # a new product
    all_log = [r for p in log for r in p]
    batch_src = Sources.from_frames(spark, **frames(spark, **{**BASE, "product_update": all_log}))
    expected = sorted(map(tuple, hist.product_history(batch_src).collect()))
    stream = HistoryStream(Sources.from_frames(spark, **frames(spark, **BASE)), f"{work}/out")
    write_files(spark, "product_update", log[:1], f"{work}/in")
    stream.run(f"{work}/in/*", f"{work}/ckpt", files_per_batch=1)
    for i in (1, 2):
        spark.createDataFrame(log[i], SOURCE_SCHEMAS["product_update"]).coalesce(1).write.parquet(
            f"{work}/in/part-{i:03d}")
    stream.run(f"{work}/in/*", f"{work}/ckpt")
    assert sorted(map(tuple, stream.versions().collect())) == expected
    assert len(expected) == 5  # three versions of P1, one each of P2 and P3


def test_line_state_is_kept_outside_the_heap(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = Sources.from_frames(spark, **frames(spark, **BASE, soldvia=[], rentvia=[]))
    dims = Star(spark, sources=src).dims
    stream = FactStream(src, Warehouse(spark, f"{work}/out"),
                        lambda lines: facts.resolve_keys(lines, dims, ("product_version_from",)), dims=dims)
    write_files(spark, "soldvia", [[("P1", "T1", 2), ("P2", "T1", 1)]], f"{work}/sold")
    write_files(spark, "rentvia", [[("P2", "T3", "D", 2)]], f"{work}/rent")
    before = dict(spark.conf.getAll)
    stream.run(f"{work}/sold/*", f"{work}/rent/*", f"{work}/ckpt")
    assert dict(spark.conf.getAll) == before
    assert "RocksDBStateStoreProvider" in spark.read.text(f"{work}/ckpt/offsets/0", wholetext=True).first()[0]
    assert sorted((r.tid, r.revenue) for r in stream.fact_rows().collect()) == [
        ("T1", D("100.00")), ("T1", D("200.00")), ("T3", D("30.00"))]


def test_receipts_look_up_members_before_their_lines(spark):
    # T4 has an unknown customer and T5 no receipt.
    receipts = [*BASE["salestransaction"], ("T4", "C9", "S1", d("2013-02-04"), ts("2013-02-04 10:00"))]
    sold = [("P1", "T1", 2), ("P2", "T1", 1), ("P1", "T2", 1), ("P1", "T4", 1), ("P1", "T5", 1)]
    star = Star(spark, sources=Sources.from_frames(spark, **frames(
        spark, **{**BASE, "salestransaction": receipts}, soldvia=sold, rentvia=[("P2", "T3", "W", 1)])))
    early = facts.resolve_keys(star.member_lines(("customer_zip",)), star.dims, ("customer_zip",))
    late = facts.resolve_keys(star.lines, star.dims, ("customer_zip",))
    assert early.columns == late.columns
    assert sorted(map(str, early.collect())) == sorted(map(str, late.collect()))
    assert early.count() == 4

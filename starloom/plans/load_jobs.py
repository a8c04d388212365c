"""Jobs that run the warehouse pipelines into a fresh warehouse folder under
the session's work folder, and return the table a reader would check."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import params
from starloom.operators import facts
from starloom.plans import pipelines as pl
from starloom.session import fresh_path
from starloom.sources.layers import Warehouse
from starloom.sources.reader import Sources
from starloom.sources.schemas import REVENUE_LINE_COLUMNS

RUN_DAY = _dt.date(2016, 7, 1)
PRIOR_LOADED_AT = _dt.datetime(2016, 6, 30, 23, 59, 59)
REPLAY_LAST_DAY = _dt.date(2016, 12, 31)
SCD2_DAY = _dt.date(2017, 1, 1)
NEW_PRODUCTS_DAY = _dt.date(2014, 12, 31)
BUSINESS = ("tid", "product_id", "revenue_type", "tdate", "units_sold", "revenue")
ALL_KINDS = (params.TYPE_SALES, params.TYPE_RENTAL)


def _prior_state(spark: SparkSession, root: str, kinds: Sequence[str] = ALL_KINDS,
                 run_day: _dt.date = RUN_DAY) -> tuple[Sources, Warehouse]:
    """A warehouse loaded with every header delivered before `run_day`, as
    earlier daily runs would have left it."""
    src, wh = Sources(spark, root), Warehouse(spark, fresh_path(spark, "warehouse"))
    pl.initial_load(src, wh, as_of=pl.day_start(params.FIRST_LOAD_DATE), visible_before=pl.day_start(run_day),
                    loaded_at=PRIOR_LOADED_AT, kinds=kinds)
    return src, wh


def _first_dimensions(spark: SparkSession, root: str) -> tuple[Sources, Warehouse]:
    """A warehouse that holds the first-load dimensions and no facts."""
    src, wh = Sources(spark, root), Warehouse(spark, fresh_path(spark, "warehouse"))
    pl.stage_and_publish_dimensions(pl.Layers(src, wh), pl.build_dimensions(src), pl.day_start(params.FIRST_LOAD_DATE))
    return src, wh


# First load -------------------------------------------------------------------

def initial_warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """The first load of every source table into a new warehouse."""
    src = Sources(spark, root)
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    return pl.initial_load(src, wh).select(*REVENUE_LINE_COLUMNS, *pl.KEY_COLUMNS)


def reconcile_row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    pl.initial_load(Sources(spark, root), wh)
    return wh.read("checks", "row_counts")


# Incremental facts ----------------------------------------------------------------

def _visible_lines(src: Sources, run_day: _dt.date = RUN_DAY,
                   only: facts.Lookup | None = None) -> DataFrame:
    return facts.revenue_lines(src, pl.day_start(run_day + _dt.timedelta(days=1)), only=only)


def extract_since_watermark(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    return pl.watermark_lines(_visible_lines(src), pl.Layers(src, wh).staged_fact())


def extract_missing_facts(spark: SparkSession, root: str) -> DataFrame:
    """Visible lines of 2016-07-01 that are not in the staged fact. Older lines that
    still wait for a member are among them, because they were never staged."""
    src, wh = _prior_state(spark, root)
    staged = pl.Layers(src, wh).staged_fact()
    return _visible_lines(src, only=lambda lines, kind: pl.missing_lines(lines, pl.select_kinds(staged, [kind])))


def stage_new_facts(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    pl.refresh_facts(src, wh, RUN_DAY, stop_after="stage")
    staged = pl.Layers(src, wh).staged_fact().where(F.col(pl.BATCH) == pl.batch_id(RUN_DAY))
    return staged.select(*BUSINESS, "calendar_key", "loaded", "loaded_at")


def publish_unloaded(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    pl.refresh_facts(src, wh, RUN_DAY, stop_after="publish")
    return pl.Layers(src, wh).warehouse_fact().select(*BUSINESS)


def mark_loaded(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    pl.refresh_facts(src, wh, RUN_DAY)
    staged = pl.Layers(src, wh).staged_fact()
    return staged.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("num_rows"),
                                           F.bool_and("loaded").alias("all_loaded"))


def sales_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root, kinds=(params.TYPE_SALES,))
    appended = pl.refresh_facts(src, wh, RUN_DAY, kinds=(params.TYPE_SALES,)).appended
    # A rerun of the day rewrites the same batch and appends nothing new.
    pl.refresh_facts(src, wh, RUN_DAY, kinds=(params.TYPE_SALES,))
    return appended.select(*REVENUE_LINE_COLUMNS)


def revenue_fact_refresh(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    appended = pl.refresh_facts(src, wh, RUN_DAY).appended
    pl.refresh_facts(src, wh, RUN_DAY)
    return appended.select(*REVENUE_LINE_COLUMNS)


def interrupted_run_recovery(spark: SparkSession, root: str) -> DataFrame:
    src, wh = _prior_state(spark, root)
    pl.refresh_facts(src, wh, RUN_DAY, stop_after="publish")
    pl.refresh_facts(src, wh, RUN_DAY)
    return pl.Layers(src, wh).warehouse_fact().select(*BUSINESS)


def multi_day_fact_replay(spark: SparkSession, root: str) -> DataFrame:
    """Daily refreshes from 2016-07-01 to 2016-12-31, run as one catch-up job
    in one batch, whose lines carry the day they became visible."""
    src, wh = _prior_state(spark, root)
    pl.refresh_facts(src, wh, RUN_DAY, REPLAY_LAST_DAY)
    return pl.Layers(src, wh).warehouse_fact().select(*BUSINESS, "load_day")


# Product dimension runs -----------------------------------------------------------

def new_products_append_run(spark: SparkSession, root: str, as_of: _dt.date = NEW_PRODUCTS_DAY) -> DataFrame:
    src, wh = _first_dimensions(spark, root)
    return pl.append_products(src, wh, as_of)


def product_scd2_run(spark: SparkSession, root: str, as_of: _dt.date = SCD2_DAY) -> DataFrame:
    src, wh = _first_dimensions(spark, root)
    pl.apply_scd2(src, wh, as_of)
    # A rerun with the same as_of finds nothing to change.
    out = pl.apply_scd2(src, wh, as_of)
    return out.select("product_id", "product_name", "vendor_name", "category_name",
                      "valid_from", "valid_until", "status")


# The daily run --------------------------------------------------------------------

def run_after_daily_loads(spark: SparkSession, root: str, day: _dt.date) -> tuple[Warehouse, DataFrame]:
    """The warehouse after the run of `day`, which follows a first load on 2013-01-01 and daily
    runs up to the day before (as one catch-up job), and the rows that run appended."""
    src = Sources(spark, root)
    wh = Warehouse(spark, fresh_path(spark, "warehouse"))
    first = params.FIRST_LOAD_DATE
    pl.initial_warehouse(src, wh, visible_before=pl.day_start(first + _dt.timedelta(days=1)))
    pl.run_daily(src, wh, first + _dt.timedelta(days=1), day - _dt.timedelta(days=1))
    return wh, pl.run_daily(src, wh, day)


def daily_warehouse_run(spark: SparkSession, root: str, day: _dt.date = RUN_DAY) -> DataFrame:
    """The fact rows that the run of `day` appended."""
    _, appended = run_after_daily_loads(spark, root, day)
    return appended.select(*REVENUE_LINE_COLUMNS, "product_version_from")

"""Warehouse pipelines: the first load, daily fact refreshes, product history
runs and the repeatable daily run.

Layout under a warehouse root (see `sources.layers.Warehouse`):

* dimensions (`dim_calendar`, `dim_store`, `dim_customer`, `dim_product`,
  `dim_category`, `product_price`) are versioned tables in both layers; the
  staged copies carry the load-audit columns `loaded` and `loaded_at`.
* `fact_revenue` is partitioned by `load_batch` in staging and by
  (`load_batch`, `month_year`) in the warehouse. A run writes its own batch
  with dynamic partition overwrite, so rerunning a day replaces that day's
  rows instead of adding them.
* `fact_category` and `snapshot_daily_store` are partitioned by `month_year`;
  a run recomputes only the store-days its new facts touch.

A run computes its batch against the other batches only and stores it in a
work table before touching the tables it was computed from. A run stopped at
any step can therefore be started again: it recomputes the same batch,
overwrites the same partitions and ends with every row once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import params
from starloom.functions.scalar import date_lit, member_type, month_label, ts_lit
from starloom.operators import audit, checks, dimensions as dim, facts, history as hist
from starloom.operators import snapshots as snap
from starloom.operators.changes import upsert
from starloom.operators.extract import first_delivery, new_receipts
from starloom.session import materialize, session_settings
from starloom.sources.layers import STAGING, WAREHOUSE, Warehouse
from starloom.sources.reader import Sources
from starloom.sources.schemas import REVENUE_LINE_COLUMNS, REVENUE_LINE_KEY

FACT = "fact_revenue"
SNAPSHOT = "snapshot_daily_store"
BATCH = "load_batch"
# Stored facts that a task reads at most when it sorts them by month.
SORTED_BYTES = "64m"
INITIAL_BATCH = "initial"
KEY_COLUMNS = ("calendar_key", "store_key", "customer_key", "product_key")
FACT_COLUMNS = (*REVENUE_LINE_COLUMNS, *KEY_COLUMNS, "product_version_from", "load_day")
DIMENSIONS = ("dim_calendar", "dim_store", "dim_customer", "dim_product", "dim_category", "product_price")


def day_start(day: _dt.date) -> _dt.datetime:
    return _dt.datetime.combine(day, _dt.time())


def run_time(day: _dt.date) -> _dt.datetime:
    """The moment a run of `day` stamps on its rows: the last second of the day."""
    return _dt.datetime.combine(day, _dt.time(23, 59, 59))


def batch_id(first_day: _dt.date, last_day: _dt.date | None = None) -> str:
    """Id of the batch a run writes: its day, or its first and last day for a catch-up run."""
    if last_day is None or last_day == first_day:
        return first_day.isoformat()
    return f"{first_day.isoformat()}_{last_day.isoformat()}"


@dataclass
class Layers:
    """Source tables plus the staging and warehouse layers of one warehouse."""
    src: Sources
    wh: Warehouse

    @property
    def spark(self) -> SparkSession:
        return self.wh.spark

    def dims(self) -> facts.Dims:
        r = lambda t: self.wh.read(WAREHOUSE, t)
        return facts.Dims(r("dim_calendar"), r("dim_store"), r("dim_customer"), r("dim_product"))

    # Fact tables ----------------------------------------------------------------
    def staged_fact(self) -> DataFrame:
        if not self.wh.has_batches(STAGING, FACT):
            return self.spark.createDataFrame([], staged_fact_schema(self.spark))
        return _batches(self.wh.read_batches(STAGING, FACT))

    def warehouse_fact(self) -> DataFrame:
        if not self.wh.has_batches(WAREHOUSE, FACT):
            fields = [f for f in staged_fact_schema(self.spark) if f.name not in audit.AUDIT_COLUMNS]
            return self.spark.createDataFrame([], T.StructType(fields))
        return _batches(self.wh.read_batches(WAREHOUSE, FACT))


def _batches(df: DataFrame) -> DataFrame:
    """Partition values are text; undo any type inferred from their form."""
    cols = [c for c in (BATCH, "month_year") if c in df.columns]
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def staged_fact_schema(spark: SparkSession):
    empty = spark.range(0).select(
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("tid", "string"), ("product_id", "string"), ("revenue_type", "string"), ("customer_id", "string"),
            ("store_id", "string"), ("tdate", "date"), ("units_sold", "int"), ("revenue", "decimal(18,2)"),
            ("calendar_key", "bigint"), ("store_key", "bigint"), ("customer_key", "bigint"),
            ("product_key", "bigint"), ("product_version_from", "date"), ("load_day", "date"), ("loaded", "boolean"),
            ("loaded_at", "timestamp_ntz"), ("month_year", "string"), (BATCH, "string"))])
    return empty.schema


# First load -------------------------------------------------------------------

def build_dimensions(src: Sources, valid_from: _dt.date = params.FIRST_LOAD_DATE) -> dict[str, DataFrame]:
    spark = src.spark
    product = dim.product_dimension(src, valid_from)
    return {
        "dim_calendar": dim.calendar(spark),
        "dim_store": dim.store_dimension(src, valid_from),
        "dim_customer": dim.customer_dimension(src, valid_from),
        "dim_product": product,
        "dim_category": dim.category_dimension(product),
        "product_price": dim.product_price(src, product),
    }


def stage_and_publish_dimensions(layers: Layers, tables: dict[str, DataFrame], as_of: _dt.datetime) -> None:
    """Stage each dimension as a first load (loaded, stamped ten days back,
    current), then publish it without the audit columns."""
    backdated = as_of - _dt.timedelta(days=params.LOAD_BACKDATE_DAYS)
    for name, df in tables.items():
        staged = audit.init_audit(df, as_of) if "status" in df.columns else audit.stage(df, backdated, loaded=True)
        layers.wh.save(staged, STAGING, name)
        audit.publish(layers.wh, STAGING, name)


def with_fact_layout(df: DataFrame, batch: str) -> DataFrame:
    return df.withColumns({"month_year": month_label("tdate"), BATCH: F.lit(batch)})


def write_staged_batch(layers: Layers, rows: DataFrame) -> None:
    layers.wh.write_batches(rows, STAGING, FACT, BATCH)


def write_warehouse_batch(layers: Layers, rows: DataFrame) -> None:
    """Write fact batches into (month, batch) partitions. Rows stay in the tasks that
    read them, so that a large batch is not shuffled; a task sorts its own rows by month,
    and reads few enough to do so in memory."""
    out = rows.select(*FACT_COLUMNS, BATCH).withColumn("month_year", month_label("tdate"))
    with session_settings(layers.spark, {"spark.sql.files.maxPartitionBytes": SORTED_BYTES}):
        (out.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd")
         .partitionBy(BATCH, "month_year").parquet(layers.wh.path(WAREHOUSE, FACT)))


def initial_load(src: Sources, wh: Warehouse, as_of: _dt.datetime = day_start(params.FIRST_LOAD_DATE),
                 visible_before: _dt.datetime | None = None, loaded_at: _dt.datetime | None = None,
                 kinds: Sequence[str] = (params.TYPE_SALES, params.TYPE_RENTAL),
                 dimensions: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build the star in staging and publish it: dimensions first, then the fact.

    With `visible_before`, only headers delivered before that moment are loaded
    (the state of a warehouse whose later runs have not happened yet). Staged
    facts carry loaded = true and `loaded_at` (default: ten days before
    `as_of`, or before `visible_before` if that is earlier); the next refresh reads
    receipts delivered from that day on. `dimensions` may pass dimensions already keyed from the same
    sources. Returns the published fact; layer row counts go to `checks/`.

    A failed first load is rerun into a fresh warehouse, so its fact is staged
    as loaded and published from the staged copy in one pass each.
    """
    layers = Layers(src, wh)
    stage_and_publish_dimensions(layers, dimensions or build_dimensions(src), as_of)
    lines = select_kinds(facts.countable_lines(src, visible_before), kinds)
    dims, carry = layers.dims(), ("product_version_from",)
    keyed = select_kinds(facts.revenue_lines(src, visible_before, receipts=facts.with_members(dims),
                                             products=facts.with_products(dims, carry)), kinds)
    fact = facts.resolve_keys(keyed, dims, carry) \
        .withColumn("load_day", F.lit(None).cast("date"))
    stamp = loaded_at or (min(as_of, visible_before or as_of) - _dt.timedelta(days=params.LOAD_BACKDATE_DAYS))
    write_staged_batch(layers, with_fact_layout(audit.stage(fact.select(*FACT_COLUMNS), stamp, loaded=True),
                                                INITIAL_BATCH))
    write_warehouse_batch(layers, layers.staged_fact())
    wh.save(layer_counts(layers, lines), "checks", "row_counts")
    return layers.warehouse_fact()


def select_kinds(lines: DataFrame, kinds: Sequence[str]) -> DataFrame:
    wanted = [params.SALES] if params.TYPE_SALES in kinds else []
    if params.TYPE_RENTAL in kinds:
        wanted += [params.RENTAL_DAILY, params.RENTAL_WEEKLY]
    return lines.where(F.col("revenue_type").isin(*wanted))


def layer_counts(layers: Layers, lines: DataFrame) -> DataFrame:
    """Labelled row counts across layers, with the lines the key lookup
    rejected. The counts are stored first, so the rejects come from them
    instead of computing the revenue lines a second time."""
    counts = layers.wh.save(checks.row_counts([
        ("source", "revenue_lines", lines),
        ("staging", "fact_revenue", layers.staged_fact()),
        ("warehouse", "fact_revenue", layers.warehouse_fact()),
        ("staging", "dim_product", layers.wh.read(STAGING, "dim_product")),
        ("warehouse", "dim_product", layers.wh.read(WAREHOUSE, "dim_product")),
    ]), "checks", "row_counts_by_layer")
    pick = lambda layer, table: F.sum(F.when((F.col("layer") == layer) & (F.col("table_name") == table),
                                             F.col("num_rows")))
    rejects = counts.agg((pick("source", "revenue_lines") - pick("warehouse", "fact_revenue"))
                         .cast("bigint").alias("num_rows")).select(
        F.lit("rejects").alias("layer"), F.lit("revenue_lines").alias("table_name"), "num_rows")
    return counts.unionByName(rejects)


# Incremental fact loads -------------------------------------------------------------

def watermark_lines(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines dated strictly after the date of the last load (every line when
    nothing is staged yet); lines of earlier dates are missed by this rule."""
    mark = staged.agg(F.to_date(F.max("loaded_at"))).scalar()
    return lines.where(mark.isNull() | (F.col("tdate") > mark))


def missing_lines(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Lines whose (tid, product_id, revenue_type) is not staged yet, whatever their date."""
    return lines.join(staged.select(*REVENUE_LINE_KEY), list(REVENUE_LINE_KEY), "left_anti")


def open_receipts(src: Sources, earlier: DataFrame, products: DataFrame, first_day: _dt.date,
                  visible_before: _dt.datetime) -> Sources:
    """`src` with only the receipts, and their lines, that can hold lines the fact still lacks.

    These are the receipts first delivered since the last load before `first_day`, and older ones
    with a product that has no fact row yet: its lines may have waited for it to
    become a member. Lines are taken to arrive with their receipt. Of the `earlier`
    facts only a few columns are scanned and aggregated.
    """
    kind = member_type("revenue_type").alias("product_type")
    loads = earlier.where(F.col("loaded_at") < ts_lit(day_start(first_day))).groupBy(kind).agg(F.to_date(F.max("loaded_at")).alias("day"))
    last_load = {r.product_type: r.day for r in loads.collect()}
    unsold = materialize(products.select("product_id", "product_type").distinct().join(
        earlier.select("product_id", kind).distinct(), ["product_id", "product_type"], "left_anti"), "products-without-facts")
    tables = {}
    for product_type, headers, lines in ((params.TYPE_SALES, "salestransaction", "soldvia"),
                                         (params.TYPE_RENTAL, "rentaltransaction", "rentvia")):
        if product_type not in last_load:
            continue  # nothing is loaded yet, so every receipt is open
        since = day_start(last_load[product_type])
        waited_for = unsold.where(F.col("product_type") == F.lit(product_type)).select(F.col("product_id").alias("productid"))
        tids = src[lines].join(waited_for, "productid", "left_semi").select("tid")
        older = first_delivery(src[headers].where(F.col("entered_at") < ts_lit(since)).join(tids, "tid", "left_semi"))
        receipts = materialize(new_receipts(src[headers], since, visible_before).unionByName(older), "open-receipts")
        tables |= {headers: receipts, lines: src[lines].join(receipts.select("tid"), "tid", "left_semi")}
    return src.override(**tables)


@dataclass
class RefreshResult:
    appended: DataFrame
    batches: list[str]


def refresh_facts(src: Sources, wh: Warehouse, first_day: _dt.date, last_day: _dt.date | None = None,
                  kinds: Sequence[str] = (params.TYPE_SALES, params.TYPE_RENTAL), rental_units: int = 0,
                  point_in_time: bool = False, stop_after: str | None = None) -> RefreshResult:
    """Append revenue lines not yet in the fact, for run days `first_day` to `last_day`.

    A header row is visible to the run of day d when it was entered before
    d + 1 day. Each missing line gets the first run day on which its header is
    visible (`load_day`, and the run time of that day as `loaded_at`), so one
    call over a range of days equals running the days one after another, as
    a single job writing a single batch. With `point_in_time`,
    a line's product key is the version valid on its date as known on its run
    day. Only `open_receipts` are read in full, so a day's joins and shuffles follow
    what is new, not the history. Steps: stage the batches as unloaded with the run time, publish
    unloaded staged rows to the warehouse fact, mark the batches loaded.
    `stop_after` ("stage" or "publish") ends the run early, as a failure would.
    """
    layers = Layers(src, wh)
    last_day = last_day or first_day
    batches = [batch_id(first_day, last_day)]
    visible_before = day_start(last_day + _dt.timedelta(days=1))
    earlier = layers.staged_fact().where(~F.col(BATCH).isin(*batches))
    dims = layers.dims()
    src = open_receipts(src, earlier, dims.product, first_day, visible_before)
    with_members = facts.with_members(dims)

    def receipts(headers: DataFrame, kind: str) -> DataFrame:
        day = F.greatest(F.to_date("entered_at"), date_lit(first_day))
        return with_members(headers, kind).withColumn("__load_day", day)

    lines = select_kinds(facts.revenue_lines(src, visible_before, rental_units, receipts), kinds)
    if point_in_time:
        lines = _after_first_version(lines, dims.product, last_day)
    lines = materialize(lines, "candidate-lines")
    key = list(REVENUE_LINE_KEY)
    missing = missing_lines(lines, earlier.select(*key).join(lines.select(*key), key, "left_semi"))
    fact = resolve_batch(missing, dims, point_in_time)
    batch = fact.withColumns({
        "loaded": F.lit(False),
        "loaded_at": F.col("__load_day").cast("timestamp_ntz") + F.make_dt_interval(
            F.lit(0), F.lit(23), F.lit(59), F.lit(59)),
        "month_year": month_label("tdate"),
        BATCH: F.lit(batches[0]),
    }).withColumnRenamed("__load_day", "load_day")
    batch = materialize(batch, "fact-batch")
    write_staged_batch(layers, batch)
    if stop_after != "stage":
        # Also what an earlier run staged and did not finish; one id per run.
        pending = [r[0] for r in audit.unloaded(layers.staged_fact()).select(BATCH).distinct().collect()]
        publish_unloaded(layers)
        if stop_after != "publish" and pending:
            mark_loaded(layers, pending)
    return RefreshResult(batch, batches)


def resolve_batch(missing: DataFrame, dims: facts.Dims, point_in_time: bool) -> DataFrame:
    """Fact rows of the missing lines, keeping their run day (`__load_day`)."""
    if not point_in_time:
        fact = facts.resolve_keys(missing, dims, carry=("product_version_from", "__load_day"))
    else:
        shifted = missing.withColumn("__version_date", F.least(F.col("tdate"), F.col("__load_day")))
        fact = facts.resolve_keys_point_in_time(shifted, dims, dims.product, carry=("__load_day",),
                                                version_date="__version_date")
    return fact.select(*FACT_COLUMNS[:-1], "__load_day")


def _after_first_version(lines: DataFrame, versions: DataFrame, last_day: _dt.date) -> DataFrame:
    """A line waits until its product has a version: its run day is at least
    the day the product's first version opens; lines of products without a
    version by `last_day` stay out."""
    first = versions.where("valid_from <= valid_until").groupBy("product_id", F.col("product_type").alias("__ptype")) \
        .agg(F.min("valid_from").alias("__first"))
    out = (lines.withColumn("__ptype", member_type("revenue_type")).join(first, ["product_id", "__ptype"])
           .withColumn("__load_day", F.greatest(F.col("__load_day"), F.col("__first")))
           .where(F.col("__load_day") <= date_lit(last_day)))
    return out.drop("__ptype", "__first")


def publish_unloaded(layers: Layers) -> None:
    """Write the unloaded staged rows to the warehouse fact, batch by batch."""
    pending = audit.unloaded(layers.staged_fact())
    write_warehouse_batch(layers, pending)


def mark_loaded(layers: Layers, batches: Sequence[str]) -> None:
    """Set `loaded` on the given staged batches, rewriting only those partitions. Dynamic
    overwrite replaces a partition once all tasks have read and written their rows."""
    staged = layers.staged_fact().where(F.col(BATCH).isin(*batches))
    write_staged_batch(layers, staged.withColumn("loaded", F.lit(True)))


# Product dimension runs ---------------------------------------------------------

def publish_dimension_rows(layers: Layers, table: str, key: str) -> None:
    """Upsert the unloaded staged rows of a dimension into its warehouse copy
    by surrogate key, then mark them loaded. Replacing by key makes a repeated
    publish harmless."""
    staged = layers.wh.read(STAGING, table)
    pending = audit.without_audit(audit.unloaded(staged))
    target = layers.wh.read(WAREHOUSE, table)
    layers.wh.save(upsert(target, pending.select(*target.columns), [key]), WAREHOUSE, table)
    staged = layers.wh.read(STAGING, table)
    layers.wh.save(staged.withColumn("loaded", F.lit(True)), STAGING, table)


def append_products(src: Sources, wh: Warehouse, as_of: _dt.date) -> DataFrame:
    """Add sale products without a Sales member as new current members (keys
    after the largest key), stage them unloaded, publish and mark them."""
    layers = Layers(src, wh)
    staged = wh.read(STAGING, "dim_product")
    extract = hist.extract_latest(src, visible_before=day_start(as_of + _dt.timedelta(days=1)))
    new = materialize(hist.new_members(extract, staged, as_of), "new-members")
    if new.limit(1).count():
        rows = audit.stage(new, run_time(as_of), loaded=False).select(*staged.columns)
        wh.save(staged.unionByName(rows), STAGING, "dim_product")
    publish_dimension_rows(layers, "dim_product", "product_key")
    return new


def apply_scd2(src: Sources, wh: Warehouse, as_of: _dt.date) -> DataFrame:
    """One Type 2 run for sale products on `as_of`.

    Each product's latest change is compared with its own current version. A
    changed product's current version closes the day before `as_of` and a new
    version opens on `as_of`; a version that already opened on `as_of` is
    overwritten and keeps its key. Products without a member get a first
    version. Staged rows are published by surrogate key and marked loaded.
    Returns the Sales part of the staged dimension; a rerun changes nothing.
    """
    layers = Layers(src, wh)
    staged = wh.read(STAGING, "dim_product")
    latest_version = wh.read(STAGING, "dim_product").agg(F.max("valid_from")).first()[0]
    if latest_version is not None and as_of < latest_version:
        raise ValueError(f"as_of {as_of} precedes the latest version {latest_version}")
    extract = hist.extract_latest(src, visible_before=day_start(as_of + _dt.timedelta(days=1)))
    changed = materialize(hist.changes_by_key(extract, staged), "changed")
    today = F.col("old_valid_from") == date_lit(as_of)
    rewritten = changed.where(today).select(
        F.col("old_product_key").alias("product_key"), "product_id", F.lit(params.TYPE_SALES).alias("product_type"),
        "product_name", "vendor_id", "vendor_name", "category_id", "category_name",
        date_lit(as_of).alias("valid_from"), date_lit(params.OPEN_END).alias("valid_until"),
        F.lit(params.STATUS_CURRENT).alias("status"))
    moved = changed.where(~today)
    fresh = extract.join(hist.sales_members(staged, current_only=False).select("product_id"), "product_id", "left_anti")
    opened = hist.open_versions(moved.select(*extract.columns).unionByName(fresh), staged, as_of)
    expired = hist.expire_changed(moved, staged, as_of)
    base = staged.drop(*audit.AUDIT_COLUMNS)
    updates = opened.unionByName(rewritten).unionByName(expired.select(*base.columns))
    stamped = audit.stage(updates.select(*base.columns), run_time(as_of), loaded=False)
    wh.save(upsert(staged, stamped.select(*staged.columns), ["product_key"]), STAGING, "dim_product")
    publish_dimension_rows(layers, "dim_product", "product_key")
    return hist.sales_members(wh.read(STAGING, "dim_product"), current_only=False)


# Aggregates ---------------------------------------------------------------------

def fact_with_members(layers: Layers, fact: DataFrame) -> DataFrame:
    """Warehouse fact rows with the member attributes the roll-ups use,
    looked up by surrogate key (so a point-in-time key brings its version's names)."""
    dims = layers.dims()
    prod = dims.product.select("product_key", "category_id", "category_name")
    cust = dims.customer.select("customer_key", "customer_zip")
    store = dims.store.select("store_key", "store_zip")
    return fact.join(prod, "product_key").join(cust, "customer_key").join(store, "store_key")


def in_months(fact: DataFrame, rows: DataFrame) -> DataFrame:
    """The facts of the months that `rows` fall into. The labels, no more than the
    calendar has, become literals, so that only those partitions are read."""
    labels = [row.month_year for row in rows.select("month_year").distinct().collect()]
    return fact.where(F.col("month_year").isin(labels))


def _aggregates(rich: DataFrame) -> dict[str, DataFrame]:
    tables = {"fact_category": snap.category_fact(rich), SNAPSHOT: snap.full_snapshot(rich)}
    return {name: df.withColumn("month_year", month_label("tdate")) for name, df in tables.items()}


def _write_months(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Replace the months in `rows`, each written by few tasks."""
    wh.write_batches(rows.repartitionByRange("month_year", "store_id", "tdate"), WAREHOUSE, table, "month_year")


def replace_store_days(wh: Warehouse, table: str, rows: DataFrame, touched: DataFrame) -> None:
    """Put `rows`, the new rows of the `touched` store-days, in place of their old ones; the other
    store-days of the same months are copied as they stand."""
    if wh.has_batches(WAREHOUSE, table, "month_year"):
        stored = in_months(wh.read_batches(WAREHOUSE, table, "month_year"), touched)
        kept = stored.join(touched.select(*snap.STORE_DAY), list(snap.STORE_DAY), "left_anti")
        rows = materialize(kept.unionByName(rows.select(*kept.columns)), "refreshed-months")
    _write_months(wh, table, rows)


def refresh_aggregates(layers: Layers, appended: DataFrame | None = None) -> None:
    """Bring the category fact and the full snapshot level with the fact.

    Without `appended` both are computed anew. With it, only the store-days of these
    rows are, from all their facts; the other store-days of the same months are
    copied as they stand.
    """
    wh, fact = layers.wh, layers.warehouse_fact()
    stored = all(wh.has_batches(WAREHOUSE, name, "month_year") for name in ("fact_category", SNAPSHOT))
    if appended is None or not stored:
        for table, rows in _aggregates(fact_with_members(layers, fact)).items():
            _write_months(wh, table, rows)
        return
    touched = materialize(appended.select(*snap.STORE_DAY, "month_year").distinct(), "touched-store-days")
    days = touched.select(*snap.STORE_DAY)
    own = in_months(fact, touched).join(days, list(snap.STORE_DAY), "left_semi")
    for table, rows in _aggregates(fact_with_members(layers, own)).items():
        replace_store_days(wh, table, rows, touched)


def stored_snapshot(wh: Warehouse) -> DataFrame:
    """The daily store snapshot as it stands in the warehouse."""
    return wh.read_batches(WAREHOUSE, SNAPSHOT, "month_year").select(*snap.SNAPSHOT_COLUMNS)


# The daily run ------------------------------------------------------------------

def publish_product_history(layers: Layers, day: _dt.date) -> DataFrame:
    """Replay product history through `day`, or the latest day an earlier run
    replayed, and publish it as the product dimension.

    Versions keep the keys they were stored with; only new ones are numbered,
    after the largest key. A stored version whose change a late-logged row has
    made void is kept with an empty period, so facts that hold its key still
    find their product.
    """
    wh = layers.wh
    stored = wh.read(STAGING, "dim_product")
    latest = stored.agg(F.max(F.to_date("loaded_at"))).first()[0]
    through = max(day, latest or day)
    history = hist.product_history(layers.src, visible_before=day_start(through + _dt.timedelta(days=1)))
    members = audit.without_audit(stored)
    keyed = hist.keep_keys(history, members)
    versions = facts.product_versions(keyed, members)
    void = hist.sales_members(members, current_only=False).join(keyed, "product_key", "left_anti").withColumns(
        {"valid_until": F.date_sub("valid_from", 1), "status": F.lit(params.STATUS_EXPIRED)})
    versions = versions.unionByName(void.select(*versions.columns))
    staged = wh.save(audit.stage(versions, run_time(through), loaded=True), STAGING, "dim_product")
    return wh.save(audit.without_audit(staged), WAREHOUSE, "dim_product")


def run_daily(src: Sources, wh: Warehouse, day: _dt.date, last_day: _dt.date | None = None) -> DataFrame:
    """One repeatable daily run (or a catch-up over `day`..`last_day`):
    product history first, then the facts of newly visible lines keyed to the
    product version valid on their date, then the category fact and snapshot
    of the store-days the new facts touch. Returns the appended fact rows."""
    layers = Layers(src, wh)
    publish_product_history(layers, last_day or day)
    result = refresh_facts(src, wh, day, last_day, point_in_time=True)
    refresh_aggregates(layers, result.appended)
    return result.appended


def initial_warehouse(src: Sources, wh: Warehouse, as_of: _dt.datetime = day_start(params.FIRST_LOAD_DATE),
                      visible_before: _dt.datetime | None = None,
                      dimensions: dict[str, DataFrame] | None = None) -> DataFrame:
    """The first load followed by its aggregates."""
    fact = initial_load(src, wh, as_of, visible_before, dimensions=dimensions)
    refresh_aggregates(Layers(src, wh))
    return fact

"""Structured Streaming loads of line files, receipt headers and the product
change log.

Each stream reads Parquet files as they land in a folder and records consumed
files in its checkpoint, so a stopped stream resumes where it left off. Runs
use `trigger(availableNow=True)`: they process every file present and stop.

Lines and headers are streaming aggregates, so what was seen of a key stays in
Spark's state store and a micro-batch reads none of the earlier rows:

* lines: the distinct lines of a receipt; a repeat adds nothing, and a receipt
  split over files has the same revenue as in a batch load;
* headers: the earliest delivery of a receipt.

The state also keeps when a key was first seen. A row is stored in the partition
of that micro-batch, so a key that changes later finds its old row in one known
partition, and a micro-batch replayed after a failure replaces its own rows. The
state grows with the number of receipts, so it is kept in Spark's RocksDB state
store, outside the Java heap, unless the session names another one.

The change log is replayed per product from the log rows stored so far, because a
late-logged change revises all of a product's later versions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import month_label
from starloom.operators import facts, history as hist
from starloom.operators.snapshots import STORE_DAY
from starloom.plans.pipelines import BATCH, FACT, FACT_COLUMNS, Layers, in_months, replace_store_days, write_warehouse_batch
from starloom.session import fresh_path, materialize
from starloom.sources.layers import WAREHOUSE, Warehouse
from starloom.sources.reader import Sources
from starloom.sources.schemas import REVENUE_LINE_KEY, SOURCE_SCHEMAS
from starloom.streaming.epochs import EPOCH, EpochTable

SOLD, RENTED = "sold", "rented"
FILES_PER_BATCH = 1000
HEADERS = "receipt_headers"
TOTALS = "store_day_totals"


STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # All state stores of an executor share this much memory.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def file_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Files of source table `table` as they land; `folder` may be a pattern."""
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_stream(rows: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Process every file present, then stop. A query takes its settings when it starts,
    so the session has those of the state store only until then."""
    conf = rows.sparkSession.conf
    ours = {key: value for key, value in STATE_STORE.items() if key not in conf.getAll}
    writer = (rows.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    try:
        for key, value in ours.items():
            conf.set(key, value)
        query = writer.start()
    finally:
        for key in ours:
            conf.unset(key)
    query.awaitTermination()


def _batch_of(moment: str):
    """Partition name of the micro-batch that ran at `moment`."""
    return F.date_format(moment, "'stream-'yyyyMMdd-HHmmssSSS")


def with_earlier_rows(rows: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """`rows` and what else the partitions hold that they go to, without the old rows of their keys."""
    if stored is None:
        return rows
    partitions = [r[0] for r in rows.select(BATCH).distinct().collect()]  # at most one for each micro-batch so far
    new = rows.select(*[F.col(c).alias(f"__{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in key]
    kept = stored.where(F.col(BATCH).isin(partitions)).join(new, same, "left_anti")
    return materialize(kept.select(*rows.columns).unionByName(rows), "stream-partitions")


class FactStream:
    """Sold and rented line files streamed into the revenue fact of warehouse `wh`.

    `src` provides the static source tables; `resolve` turns revenue lines into
    fact rows with member keys and `product_version_from`. With `dims`, the lines
    given to it have the keys of their receipt's store, customer and day already. With
    `totals`, the revenue and line counts of the store-days a micro-batch touches are
    renewed too. `load_day` is the day on which a line's receipt first had lines.
    Batches that other loads wrote to the fact are left as they are, so a line file
    should go through either the stream or those loads.
    """

    def __init__(self, src: Sources, wh: Warehouse, resolve: Callable[[DataFrame], DataFrame], totals: bool = False,
                 dims: facts.Dims | None = None):
        self.layers = Layers(src, wh)
        self.with_members = (lambda headers, kind: headers) if dims is None else facts.with_members(dims)
        self.resolve = resolve
        self.totals = totals

    def groups(self, sold: DataFrame, rented: DataFrame) -> DataFrame:
        """The distinct lines of each receipt, and when the first came. Lines without a receipt id never have one."""
        lines = sold.select(F.lit(SOLD).alias("kind"), "tid", "productid", "noofitems",
                            F.lit(None).cast("string").alias("rentaltype"), F.lit(None).cast("int").alias("duration"))
        lines = lines.unionByName(rented.select(F.lit(RENTED).alias("kind"), "tid", "productid",
                                                F.lit(None).cast("int").alias("noofitems"), "rentaltype", "duration"))
        return lines.where("tid is not null").withColumn("came", F.current_timestamp()).groupBy("kind", "tid").agg(
            F.collect_set(F.struct("productid", "noofitems", "rentaltype", "duration")).alias("lines"),
            F.min("came").alias("first_seen"))

    def _stored(self, changed: DataFrame) -> DataFrame:
        """The micro-batch as a table of the caller's session. A streaming query's own
        session plans without adaptive execution, so it would shuffle every line to
        meet a small dimension."""
        path = fresh_path(self.layers.spark, "changed-lines")
        changed.write.option("compression", "zstd").parquet(path)
        return self.layers.spark.read.parquet(path)

    def process(self, changed: DataFrame, epoch: int) -> None:
        changed = self._stored(changed)
        src, wh = self.layers.src, self.layers.wh
        seen = {member: changed.where(F.col("kind") == kind).select("tid", "first_seen")
                for member, kind in ((params.TYPE_SALES, SOLD), (params.TYPE_RENTAL, RENTED))}

        def own(member: str, kind: str, table: str, headers: str) -> dict[str, DataFrame]:
            lines = changed.where(F.col("kind") == kind).select("tid", F.inline("lines"))
            return {table: lines.select(*SOURCE_SCHEMAS[table].fieldNames()),
                    headers: src[headers].join(seen[member], "tid", "left_semi")}

        def receipts(headers: DataFrame, member: str) -> DataFrame:
            return self.with_members(headers.join(seen[member], "tid"), member)

        batch = src.override(**own(params.TYPE_SALES, SOLD, "soldvia", "salestransaction"),
                             **own(params.TYPE_RENTAL, RENTED, "rentvia", "rentaltransaction"))
        rows = self.resolve(facts.revenue_lines(batch, receipts=receipts))
        rows = rows.withColumns({"load_day": F.to_date("first_seen"), "month_year": month_label("tdate"),
                                 BATCH: _batch_of("first_seen")})
        rows = materialize(rows.select(*FACT_COLUMNS, "month_year", BATCH), "fact-rows")
        stored = self.layers.warehouse_fact() if wh.has_batches(WAREHOUSE, FACT) else None
        write_warehouse_batch(self.layers, with_earlier_rows(rows, stored, REVENUE_LINE_KEY))
        if self.totals:
            self._renew_totals(rows)

    def _renew_totals(self, rows: DataFrame) -> None:
        touched = materialize(rows.select(*STORE_DAY, "month_year").distinct(), "touched-store-days")
        fact = in_months(self.layers.warehouse_fact(), touched).join(touched.select(*STORE_DAY), list(STORE_DAY), "left_semi")
        totals = fact.groupBy(*STORE_DAY, "month_year").agg(
            F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"), F.count(F.lit(1)).alias("num_lines"))
        replace_store_days(self.layers.wh, TOTALS, totals, touched)

    def run(self, sold_dir: str, rented_dir: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        spark = self.layers.spark
        groups = self.groups(file_stream(spark, sold_dir, "soldvia", files_per_batch),
                             file_stream(spark, rented_dir, "rentvia", files_per_batch))
        run_stream(groups, self.process, checkpoint, mode="update")

    def fact_rows(self) -> DataFrame:
        return self.layers.warehouse_fact()

    def store_day_totals(self) -> DataFrame:
        columns = [*STORE_DAY, "total_revenue", "num_lines"]
        if not self.layers.wh.has_batches(WAREHOUSE, TOTALS, "month_year"):
            return self.layers.spark.createDataFrame([], "store_id string, tdate date, total_revenue decimal(18,2), num_lines bigint")
        return self.layers.wh.read_batches(WAREHOUSE, TOTALS, "month_year").select(*columns)


class HeaderStream:
    """Receipt headers streamed into a warehouse table of first deliveries."""

    def __init__(self, wh: Warehouse, table: str = "salestransaction"):
        self.wh = wh
        self.table = table
        self.columns = SOURCE_SCHEMAS[table].fieldNames()

    def first_deliveries(self, headers: DataFrame) -> DataFrame:
        """Each receipt's earliest delivery, when that came, and when the receipt was first seen."""
        return headers.withColumn("came", F.current_timestamp()).groupBy("tid").agg(
            F.min(F.struct("entered_at", "customerid", "storeid", "tdate", "came")).alias("first"),
            F.min("came").alias("first_seen"), F.max("came").alias("last_seen"))

    def process(self, changed: DataFrame, epoch: int) -> None:
        # A re-send that is not the earliest delivery changes nothing.
        changed = changed.where("first.came = last_seen").select("tid", "first.*", _batch_of("first_seen").alias(BATCH))
        rows = materialize(changed.select(*self.columns, BATCH), "first-deliveries")
        stored = self.wh.read_batches(WAREHOUSE, HEADERS) if self.wh.has_batches(WAREHOUSE, HEADERS) else None
        self.wh.write_batches(with_earlier_rows(rows, stored, ["tid"]), WAREHOUSE, HEADERS)

    def run(self, folder: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        headers = file_stream(self.wh.spark, folder, self.table, files_per_batch)
        run_stream(self.first_deliveries(headers), self.process, checkpoint, mode="update")

    def headers(self) -> DataFrame:
        if not self.wh.has_batches(WAREHOUSE, HEADERS):
            return self.wh.spark.createDataFrame([], SOURCE_SCHEMAS[self.table])
        return self.wh.read_batches(WAREHOUSE, HEADERS).select(*self.columns)


class HistoryStream:
    """The product change log streamed into the Type 2 history of sale products.

    `src` provides the static product, vendor and category tables.
    """

    def __init__(self, src: Sources, out_root: str):
        self.src = src
        self.spark = src.spark
        self.log = EpochTable(self.spark, f"{out_root}/log")
        self.history = EpochTable(self.spark, f"{out_root}/history")

    def _start(self) -> None:
        """Before any log row: every product has its first-load version."""
        if not self.history.exists():
            empty = self.spark.createDataFrame([], SOURCE_SCHEMAS["product_update"])
            self.history.write(hist.product_history(self.src.override(product_update=empty)), -1)

    def process(self, batch: DataFrame, epoch: int) -> None:
        self.log.write(batch, epoch)
        touched = batch.select(F.col("productid").alias("product_id")).distinct()
        log = self.log.read_all().drop(EPOCH).join(
            touched.withColumnRenamed("product_id", "productid"), "productid", "left_semi")
        replay = hist.product_history(self.src.override(product_update=log))
        self.history.write(replay.join(touched, "product_id", "left_semi"), epoch)

    def run(self, folder: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        self._start()
        run_stream(file_stream(self.spark, folder, "product_update", files_per_batch), self.process, checkpoint)

    def versions(self) -> DataFrame:
        return self.history.read_latest(["product_id"]).select(*hist.VERSION_COLUMNS)

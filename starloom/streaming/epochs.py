"""Tables written by streaming micro-batches, one partition per batch.

A micro-batch overwrites the partition of its batch id, so a batch replayed after a restart replaces its own
partition instead of adding rows twice. Rows of a key written by a later batch
supersede earlier ones; readers take, per key, the rows of the latest batch
that wrote it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "batch_id"


class EpochTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self) -> bool:
        fs, p = self._fs()
        return bool(fs.exists(p)) and any(s.getPath().getName().startswith(f"{EPOCH}=") for s in fs.listStatus(p))

    def write(self, df: DataFrame, epoch: int) -> None:
        """Replace the rows of one batch. A batch without rows still leaves a file
        that states the columns, so the table can be read from then on."""
        df.write.mode("overwrite").parquet(f"{self.path}/{EPOCH}={int(epoch)}")

    def read_all(self, before: int | None = None) -> DataFrame | None:
        """Every row written (optionally only by batches before `before`)."""
        if not self.exists():
            return None
        df = self.spark.read.parquet(self.path).withColumn(EPOCH, F.col(EPOCH).cast("bigint"))
        return df if before is None else df.where(F.col(EPOCH) < before)

    def read_latest(self, key: Sequence[str]) -> DataFrame | None:
        """Per key, the rows of the latest batch that wrote that key."""
        df = self.read_all()
        if df is None:
            return None
        latest = F.max(EPOCH).over(Window.partitionBy(*key))
        return df.withColumn("__latest", latest).where(F.col(EPOCH) == F.col("__latest")).drop("__latest", EPOCH)

"""Layered Parquet storage for the staging and warehouse layers.

Parquet files cannot be updated in place, and overwriting a folder that the
new rows were computed from destroys it mid-write. So every table is a folder
of versions: a write goes to a new version folder, and readers take the newest
version whose write committed (Spark's `_SUCCESS` marker). A failed write
leaves the previous version current.

Fact tables are written in batch partitions instead (`load_batch=<id>`), with
dynamic partition overwrite, so a rerun of a batch replaces only that batch
and appends never copy the table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.conform import conform

STAGING = "staging"
WAREHOUSE = "warehouse"
SOURCE = "source"

_VERSION = re.compile(r"^v(\d{6})$")


class Warehouse:
    """Tables of the staging and warehouse layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # File system ---------------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    # Versioned tables ----------------------------------------------------------
    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def versions(self, layer: str, table: str) -> list[int]:
        base = self.path(layer, table)
        found = []
        for name in self._children(base):
            m = _VERSION.match(name)
            if m and self._exists(f"{base}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.versions(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        """The current version of a table."""
        versions = self.versions(layer, table)
        if versions:
            return self.spark.read.parquet(f"{self.path(layer, table)}/v{versions[-1]:06d}")
        raise FileNotFoundError(f"no table {layer}.{table} under {self.root}")

    def save(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Write `df` as the next version of the table and return it read back."""
        nxt = max(self.versions(layer, table), default=0) + 1
        path = f"{self.path(layer, table)}/v{nxt:06d}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def append(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """Add rows to a versioned table by name, in any column order."""
        if not self.exists(layer, table):
            return self.save(df, layer, table)
        current = self.read(layer, table)
        rows = conform(df, current.schema, by="name")
        return self.save(current.unionByName(rows), layer, table)

    # Batch-partitioned tables --------------------------------------------------
    def write_batches(self, df: DataFrame, layer: str, table: str, batch_col: str = "load_batch") -> None:
        """Write the batches present in `df`, replacing only those batches."""
        (df.write.mode("overwrite")
         .options(partitionOverwriteMode="dynamic", compression="zstd")
         .partitionBy(batch_col)
         .parquet(self.path(layer, table)))

    def replace_batch(self, df: DataFrame, layer: str, table: str, batch: str, batch_col: str = "load_batch") -> DataFrame:
        """Write `df` as one whole batch, in place of what it held before, also where
        nothing is left to write. Returns the batch read back."""
        path = f"{self.path(layer, table)}/{batch_col}={batch}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def batch_ids(self, layer: str, table: str, batch_col: str = "load_batch") -> list[str]:
        """Ids of the batches written."""
        head = f"{batch_col}="
        return [n[len(head):] for n in self._children(self.path(layer, table)) if n.startswith(head)]

    def read_batches(self, layer: str, table: str, batch_col: str = "load_batch") -> DataFrame:
        """All batches of a table."""
        if not self.has_batches(layer, table, batch_col):
            raise FileNotFoundError(f"no batches of {layer}.{table} under {self.root}")
        rows = self.spark.read.parquet(self.path(layer, table))
        return rows.withColumn(batch_col, F.col(batch_col).cast("string"))

    def has_batches(self, layer: str, table: str, batch_col: str = "load_batch") -> bool:
        """Whether any batch partition of the table has been written."""
        return bool(self.batch_ids(layer, table, batch_col))

"""Typed reads of source tables (one Parquet file or folder per table)."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file whose columns or types differ from the declared schema."""


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


# Fewer files than this are looked at without starting tasks for them.
FILES_PER_TASK = 50


def _unlike(files: Iterator[pd.DataFrame], declared: list[tuple[str, str]]) -> Iterator[pd.DataFrame]:
    """The files whose footer shows another shape, or that only Spark can open."""
    def fits(file: str) -> bool:
        try:
            system, path = pa.fs.FileSystem.from_uri(file)
            found = from_arrow_schema(pq.read_schema(path, filesystem=system), prefer_timestamp_ntz=True)
        except Exception:  # whatever is wrong with the file, Spark's own reader will say so
            return False
        return _shape(found) == declared
    for batch in files:
        yield batch[~batch["file"].map(fits).astype(bool)]


def check_files(spark: SparkSession, files: list[str], declared: T.StructType) -> None:
    """Raise `SchemaMismatch` if a file has other columns than `declared`, in another order or of other types.

    Tasks read the footers of many files side by side; Spark's reader then judges
    those that stood out.
    """
    shape = _shape(declared)
    if len(files) > FILES_PER_TASK:
        tasks = -(-len(files) // FILES_PER_TASK)
        names = spark.createDataFrame(pd.DataFrame({"file": files})).repartition(tasks)
        files = [r.file for r in names.mapInPandas(lambda part: _unlike(part, shape), "file string").collect()]
    for file in files:
        found = _shape(spark.read.parquet(unquote(file)).schema)  # files are listed as URIs, but read by path
        if found != shape:
            raise SchemaMismatch(f"{file}: expected {shape}, found {found}")


def read_source(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read source table `name` from folder `root` with its declared schema.

    With `check`, every file of the table must list the declared columns in
    order with the declared types; otherwise the table is rejected. That reads
    one footer per file.
    """
    declared = TABLE_SCHEMAS[name]
    rows = spark.read.schema(declared).parquet(source_path(root, name))
    if check:
        check_files(spark, rows.inputFiles(), declared)
    return rows


class Sources:
    """Lazy, cached access to the source tables of one folder."""

    def __init__(self, spark: SparkSession, root: str | None, check: bool = True):
        self.spark = spark
        self.root = root
        self.check = check
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Sources":
        """Sources given as DataFrames, each fitted to its declared schema."""
        from starloom.sources.conform import conform

        out = cls(spark, None)
        out._frames = {n: conform(df, TABLE_SCHEMAS[n]) for n, df in frames.items()}
        return out

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no source table {name}")
            self._frames[name] = read_source(self.spark, self.root, name, self.check)
        return self._frames[name]

    def override(self, **frames: DataFrame) -> "Sources":
        """A copy whose named tables are replaced by the given frames."""
        other = Sources(self.spark, self.root, self.check)
        other._frames = {**self._frames, **frames}
        return other

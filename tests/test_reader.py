"""The schema check of source tables made of many files."""

from __future__ import annotations

import shutil
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.session import fresh_path
from starloom.sources.reader import FILES_PER_TASK, SchemaMismatch, _shape, _unlike, read_source
from starloom.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS
from tests.conftest import scale_dir


def one_file(df, folder) -> Path:
    df.coalesce(1).write.parquet(folder)
    return next(Path(folder.removeprefix("file:")).glob("*.parquet"))


def many_files(spark, count: int) -> tuple[str, Path]:
    """A shopper table of `count` files with a row each."""
    root = fresh_path(spark, "many files")
    part = one_file(spark.createDataFrame([("C1", "Ana", None)], SOURCE_SCHEMAS["shopper"]), f"{root}/part")
    folder = part.parent.parent / "shopper.parquet"
    folder.mkdir()
    for i in range(count):
        shutil.copy(part, folder / f"part-{i:05d}.parquet")
    return root, folder


def test_many_files_take_about_as_long_as_few(spark):
    few, many = many_files(spark, FILES_PER_TASK + 1)[0], many_files(spark, 600)[0]
    assert read_source(spark, few, "shopper").count() == FILES_PER_TASK + 1  # starts the Python workers
    start = time.monotonic()
    assert read_source(spark, many, "shopper").count() == 600
    assert time.monotonic() - start < 15


@pytest.mark.parametrize("position", ["00000", "00150", "99999"])
@pytest.mark.parametrize("change", ["missing", "order", "type"])
def test_a_deviating_file_is_rejected_wherever_it_is(spark, position, change):
    root, folder = many_files(spark, 200)
    columns = {"missing": ["customerid", "customername"], "order": ["customername", "customerid", "customerzip"],
               "type": ["customerid", "customername", F.lit(2139).alias("customerzip")]}[change]
    row = spark.createDataFrame([("C1", "Ana", "02139")], SOURCE_SCHEMAS["shopper"]).select(*columns)
    shutil.copy(one_file(row, f"{root}/odd"), folder / f"part-{position}.parquet")
    with pytest.raises(SchemaMismatch, match=position):
        read_source(spark, root, "shopper")


def test_footers_show_the_declared_shape_of_every_table(spark):
    import pandas as pd
    for name, schema in TABLE_SCHEMAS.items():
        for file in spark.read.parquet(f"{scale_dir('sf0.001')}/{name}.parquet").inputFiles():
            assert not len(next(_unlike(iter([pd.DataFrame({"file": [file]})]), _shape(schema)))), name

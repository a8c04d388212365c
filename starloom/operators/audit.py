"""Load-audit columns of the staging layer and publishing to the warehouse.

Staged rows carry `loaded` (published yet?) and `loaded_at` (when staged).
Publishing copies rows to the warehouse layer without those columns.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import params
from starloom.functions.scalar import ts_lit
from starloom.sources.layers import WAREHOUSE, Warehouse

AUDIT_COLUMNS = ("loaded", "loaded_at")


def init_audit(df: DataFrame, as_of: _dt.datetime, backdate_days: int = params.LOAD_BACKDATE_DAYS) -> DataFrame:
    """Mark rows of a first load as loaded, stamped `backdate_days` before
    `as_of`, and as current members."""
    stamped = df.withColumns({
        "loaded": F.lit(True),
        "loaded_at": (ts_lit(as_of) - F.make_dt_interval(F.lit(backdate_days))),
    })
    return stamped.withColumn("status", F.lit(params.STATUS_CURRENT))


def stage(df: DataFrame, loaded_at: _dt.datetime, loaded: bool = False) -> DataFrame:
    """Rows to stage: flagged unloaded (by default) with the run time."""
    return df.withColumns({"loaded": F.lit(loaded), "loaded_at": ts_lit(loaded_at)})


def without_audit(df: DataFrame, renames: Mapping[str, str] | None = None,
                  columns: Sequence[str] | None = None) -> DataFrame:
    out = df.drop(*AUDIT_COLUMNS)
    if renames:
        out = out.withColumnsRenamed(dict(renames))
    return out.select(*columns) if columns else out


def publish(wh: Warehouse, layer: str, table: str, renames: Mapping[str, str] | None = None,
            target: str | None = None) -> DataFrame:
    """Copy a staged table to the warehouse layer as a new version, keeping keys
    and dropping the audit columns; the staged table is not changed."""
    staged = wh.read(layer, table)
    return wh.save(without_audit(staged, renames), WAREHOUSE, target or table)


def unloaded(staged: DataFrame) -> DataFrame:
    """Staged rows not yet published."""
    return staged.where(~F.col("loaded"))

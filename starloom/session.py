"""Session helpers: the shared work folder, materialisation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "starloom", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the warehouse jobs assume: UTC, AQE with skew
    splitting, ANSI arithmetic, and the Spark UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Coalesce shuffle output to the advisory size (64 MB), not to the core
        # count: small tables become few files, large ones keep their width.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.ansi.enabled": "true",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for work tables and checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh folder of its own; a cluster
    session must name a shared folder, because executors can be lost and work
    tables must outlive them.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for work tables")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write `df` to a fresh work table and read it back, cutting the lineage.

    Used where later steps must see exactly the same rows (surrogate keys,
    overwrites of the tables a result was computed from). `options` go to the
    Parquet writer, which compresses with zstd unless they say otherwise.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.mode("errorifexists").options(**{"compression": "zstd", **options}).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """The session with `settings` for a while; those that it has already are kept."""
    ours = {key: value for key, value in settings.items() if key not in spark.conf.getAll}
    try:
        for key, value in ours.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in ours:
            spark.conf.unset(key)

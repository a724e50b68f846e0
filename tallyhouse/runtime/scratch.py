"""Shared scratch storage for intermediate results, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.runtime.files import HadoopFileSystem, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below `spark.checkpoint.dir` that lasts as long as the application."""
    return (
        f"{_scoped_folder.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in streaming jobs."""
    parent = _application_folder(spark)
    folder = HadoopFileSystem(spark, parent).new_folder(parent, "batch-")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for choosing between
    a broadcast join and a shuffle join.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def _application_folder(spark: SparkSession) -> str:
    shared_root = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_root)
    if cache_key not in _application_folders:
        folder = HadoopFileSystem(spark, shared_root).new_folder(
            shared_root, "tallyhouse-"
        )
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise TallyhouseError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )

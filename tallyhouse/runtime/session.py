"""Helpers for creating a Spark session and running independent jobs on it concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def open_session(app_name: str) -> SparkSession:
    """Get or create the CLI session. Master and resource settings are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def repartition_for_fanout(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """Repartition a materialized table ahead of a row fan-out that Spark cannot estimate."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, df.count() // rows_per_task), key)


def side_by_side(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. If an action fails, its error is raised after all finish.
    `at_once` limits the number of concurrent actions.
    """
    with ThreadPoolExecutor(at_once or len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

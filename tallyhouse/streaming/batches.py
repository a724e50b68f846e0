"""Helpers for starting streaming queries with exactly-once batch writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import materialize, short_lived_scratch
from tallyhouse.runtime.session import SHUFFLE_PARTITIONS
from tallyhouse.schemas import TableSpec
from tallyhouse.sources.tables import LoadId, Table

FILES_PER_BATCH = 1000

# By default Spark skips files over a week older than the newest one, and a rename preserves the
# modification time. The cost of lifting the limit is that a stream tracks every file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

# Each state store writes files on every batch, so use few of them when the state is small.
MAX_STATE_STORES = 32

BatchWriter = Callable[[DataFrame, LoadId], None]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders with a fixed schema."""
    reader = spark.readStream.schema(spec.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
        escape_glob(folder), recursiveFileLookup=True
    )


def start_table_stream(
    stream: DataFrame,
    table: Table,
    write_batch: BatchWriter,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch, load)` per batch, checkpointing under `table`.

    A batch may be replayed after a crash, but it keeps the same `load`, so tables skip it.
    `every` is the trigger interval, such as '1 minute'. If set, the query runs until stopped;
    otherwise it processes the available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_scratch(table.spark):
            write_batch(batch, LoadId(f"stream-{query_id}", batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
        .start(checkpointLocation=f"{table.path}/_stream")
    )


def start_aggregate_stream(
    aggregates: DataFrame, table: Table, write_batch: BatchWriter, every: str | None
) -> StreamingQuery:
    """Run `start_table_stream` in update mode for a low-cardinality streaming aggregation.

    Each batch contains only the groups that changed.
    """

    def write_updates(updates: DataFrame, load: LoadId) -> None:
        # Evaluating a batch commits its state, which must happen once even if the table skips it.
        write_batch(materialize(updates), load)

    # The shuffle partition count at a query's first start fixes its number of state stores.
    spark = aggregates.sparkSession
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    num_state_stores = min(spark.sparkContext.defaultParallelism, MAX_STATE_STORES)
    spark.conf.set(SHUFFLE_PARTITIONS, num_state_stores)
    try:
        return start_table_stream(
            aggregates, table, write_updates, every, output_mode="update"
        )
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)

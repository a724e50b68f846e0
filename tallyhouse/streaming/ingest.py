"""Streaming ingestion of transaction files and customer records."""

from __future__ import annotations

import logging
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_count, struct
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.text import null_as_empty
from tallyhouse.runtime.files import escape_glob
from tallyhouse.schemas import (
    CUSTOMER_ATTRIBUTES,
    TRACKED_CUSTOMERS,
    TRANSACTION_COLUMNS,
    TRANSACTIONS_FILE,
    TableSpec,
)
from tallyhouse.sources.deliveries import classify_deliveries
from tallyhouse.sources.landing import DeliveredFiles, Landing, parse_file_listing
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import (
    UNLIMITED_FILE_AGE_OPTIONS,
    FILES_PER_BATCH,
    start_table_stream,
)

log = logging.getLogger(__name__)

ARRIVED_TRANSACTIONS = TableSpec(
    "staging",
    "arrived_transactions",
    {
        "folder": "string",
        "record_no": "bigint",
        **dict.fromkeys(TRANSACTION_COLUMNS, "string"),
    },
)
REJECTED_FILES = TableSpec(
    "staging", "refused_files", {"folder": "string", "verdict": "string"}
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def ingest_files(
    landing: Landing,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each transaction file to `ARRIVED_TRANSACTIONS`, or record it in `REJECTED_FILES`.

    The stream contains only the paths of new files, at most `files_per_batch` at a time. Their
    contents are read as in the daily ingest, so a large file is split across tasks. Files must
    land atomically, by rename, and Spark ignores zero-byte files. A new folder whose name starts
    with '_' or '.' is treated as hidden and is not picked up until the stream restarts.
    """
    arrived_table = warehouse.table(ARRIVED_TRANSACTIONS)
    rejected_table = warehouse.table(REJECTED_FILES)

    def write_batch(file_paths: DataFrame, load: LoadId) -> None:
        if arrived_table.version().holds(load):
            return
        files = DeliveredFiles.read(
            warehouse.spark, [path for (path,) in file_paths.collect()]
        )
        classified = classify_deliveries(parse_file_listing(file_paths), files)
        statuses = dict(classified.collect())
        if rejections := {
            folder: status for folder, status in statuses.items() if status != "ok"
        }:
            log.warning("Refused %s of %s", TRANSACTIONS_FILE.name, rejections)
            rejected_table.append(classified.filter(col("verdict") != "ok"), load)
        arrived_table.append(
            files.only(sorted(statuses.keys() - rejections)).rows(TRANSACTIONS_FILE),
            load,
        )

    new_files = landing.spark.readStream.load(
        _build_landing_glob(landing),
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=TRANSACTIONS_FILE.name,
        maxFilesPerTrigger=files_per_batch,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    within_delivery_depth = (
        regexp_count("path", lit("/")) <= landing.path.count("/") + 2
    )
    return start_table_stream(
        new_files.select("path").filter(within_delivery_depth),
        arrived_table,
        write_batch,
        every,
    )


def upsert_customers(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert into the customer dimension. A record never overwrites one with a higher `row_id`."""
    table = warehouse.table(TRACKED_CUSTOMERS)
    records = feed.select(
        null_as_empty("customer_id"),
        *CUSTOMER_ATTRIBUTES,
        col("loaded_at").alias("created_at"),
        col("loaded_at").alias("updated_at"),
        "row_id",
        lit(True).alias("from_feed"),
    )

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        table.merge(
            batch, ["customer_id"], partial(_merge_latest_records, records=batch), load
        )

    return start_table_stream(records, table, write_batch, every)


def _build_landing_glob(landing: Landing) -> str:
    """Build a glob matching the landing folder and its hidden delivery folders.

    Wildcards are avoided because they fail on paths that contain a colon.
    """
    parent, _, landing_name = landing.path.rpartition("/")
    hidden = [name for name in landing.deliveries if name.startswith(("_", "."))]
    if unsupported := [name for name in hidden if ":" in name]:
        log.warning(
            "Cannot watch the deliveries %s until they are renamed", unsupported
        )
    folders = [
        landing_name,
        *(f"{landing_name}/{name}" for name in hidden if name not in unsupported),
    ]
    if len(folders) == 1:
        return escape_glob(landing.path)
    # Escape twice because brace expansion removes one level of escaping.
    patterns = (
        re.sub(r"[\\{},]", r"\\\g<0>", escape_glob(f"/{folder}")) for folder in folders
    )
    return f"{escape_glob(parent)}{{{','.join(patterns)}}}"


def _merge_latest_records(existing: DataFrame, records: DataFrame) -> DataFrame:
    # `row_id` and `from_feed` are null for rows that predate the stream, and nulls sort first.
    latest = F.max(struct("row_id", *CUSTOMER_ATTRIBUTES, "updated_at"))
    origin = F.min(struct("from_feed", "created_at"))
    return (
        existing.unionByName(records)
        .groupBy("customer_id")
        .agg(latest.alias("newest"), origin.alias("origin"))
        .select("customer_id", "newest.*", "origin.*")
    )

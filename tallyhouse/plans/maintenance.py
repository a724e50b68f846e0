"""Table maintenance: compaction and version expiry that leave query results unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, count_if, lit

from tallyhouse.functions.money import money_sum
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.tables import Table

log = logging.getLogger(__name__)


def run_maintenance(table: Table, keep: int = 1) -> list[str]:
    """Compact a table's small files and corrections in one write, then expire unused folders.

    The previous `keep` versions are retained for their readers. Other folders, whether superseded
    or orphaned by an aborted write, are deleted only if this run created them. The rest are
    returned for the storage owner to delete.
    """
    table.compact()
    unused_folders = table.expire(keep)
    log.info(
        "Compacted %s; %d unused folders are left",
        table.spec.qualified_name,
        len(unused_folders),
    )
    return unused_folders


def measure_fact_storage(table: Table) -> DataFrame:
    """Return one materialized row with the fact table's totals and on-disk file and row counts."""
    options = {"recursiveFileLookup": True, "ignoreCorruptFiles": True}
    on_disk = table.spark.read.load(
        escape_glob(table.path), "parquet", "txn_id string", **options
    )
    fact = table.read()
    # Count distinct IDs separately to avoid shuffling all the other aggregates with every ID.
    distinct_id_count = fact.agg(count_distinct("txn_id")).first()[0]
    totals = fact.agg(
        count("*").alias("row_count"),
        lit(distinct_id_count).cast("bigint").alias("distinct_ids"),
        count_if("is_large_txn").alias("total_large"),
        count_if("is_duplicate").alias("dupe_count"),
        money_sum().alias("total_amount_usd"),
        lit(len(on_disk.inputFiles())).cast("bigint").alias("data_files"),
        lit(on_disk.count()).cast("bigint").alias("rows_on_disk"),
    )
    return materialize(totals)

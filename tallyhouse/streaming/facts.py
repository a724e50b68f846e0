"""A fact table updated incrementally from the stream of staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.facts import (
    prepare_merge_rows,
    filter_loadable,
    merge_duplicates,
)
from tallyhouse.schemas import FACT_TRANSACTIONS
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import start_table_stream

_FACT_TYPES = FACT_TRANSACTIONS.types_without("created_at")
_TRACKING_COLUMNS = (
    "first_id",
    "first_valid_id",
    "last_valid_id",
    "copies",
    "valid_copies",
)

# The table is the stream's only state: it tracks each row's source staging ids, and also the
# transaction ids that have no valid record yet. Batches are too small to partition by month.
LIVE_FACT = FACT_TRANSACTIONS.variant(
    "live_transactions",
    types={**_FACT_TYPES, **dict.fromkeys(_TRACKING_COLUMNS, "bigint")},
    primary_key=(),
    partition_by=(),
)


def upsert_facts(
    staged: DataFrame, rates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge new rows, duplicates and corrections into the live fact table as they arrive."""

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        apply_staged_batch(batch, rates, warehouse, load)

    return start_table_stream(staged, warehouse.table(LIVE_FACT), write_batch, every)


def apply_staged_batch(
    batch: DataFrame, rates: DataFrame, warehouse: Warehouse, load: LoadId
) -> None:
    """Merge staged rows into the live fact table, writing only the affected transactions."""

    def merge_with_existing(existing: DataFrame) -> DataFrame:
        incoming = prepare_merge_rows(batch, rates)
        return merge_duplicates(existing.select(*incoming.columns).union(incoming))

    txn_ids = batch.select(null_as_empty("txn_id"))
    warehouse.table(LIVE_FACT).merge(txn_ids, ["txn_id"], merge_with_existing, load)


def read_live_fact(warehouse: Warehouse) -> DataFrame:
    """Return the fact rows that the daily transform would produce from all rows streamed so far."""
    return filter_loadable(warehouse.scan_table(LIVE_FACT)).select(*_FACT_TYPES)

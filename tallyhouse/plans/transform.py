"""Transform job: load the fact table from staging, as a full refresh or incrementally."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.errors import GateFailure
from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.cleaning import split_valid_invalid
from tallyhouse.operators.facts import (
    prepare_merge_rows,
    build_fact,
    finalize_fact,
    load_counter_aggregates,
    merge_duplicates,
    merge_into_fact,
)
from tallyhouse.operators.gates import (
    currency_breakdown,
    enforce_gates,
    check_transform_gate,
)
from tallyhouse.schemas import (
    CURRENCY_REPORT,
    CURRENT_RATES,
    FACT_TRANSACTIONS,
    RAW_TRANSACTIONS,
    REJECTED_TRANSACTIONS,
    STAGED_DELIVERIES,
)
from tallyhouse.sources import ledger
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Run metrics: `counters` for staging, `profile` and `currencies` for the fact table."""

    counters: dict[str, int]
    profile: dict[str, int]
    currencies: DataFrame


def run_transform(
    warehouse: Warehouse, run_time: datetime, rates: DataFrame | None = None
) -> TransformReport:
    """Overwrite the fact table from staging, using `rates` or the last ingested exchange rates.

    Invalid rows are skipped and counted during the write, avoiding an extra pass. The report takes
    a single scan of the output. Raises `GateFailure` if the resulting fact table is empty.
    """
    staged, rates, deliveries, load_id = _read_staged_load(warehouse, rates)
    if deliveries:
        load_id = ledger.register_deliveries(warehouse, deliveries, run_time)
    table = warehouse.table(FACT_TRANSACTIONS)
    counters = Observation()
    merged = merge_duplicates(prepare_merge_rows(staged, rates))
    observed = table.clustered(merged).observe(counters, *load_counter_aggregates())
    table.replace(finalize_fact(observed, run_time), load_id, keyed=True)
    log.info("Transform counted %s", counters.get)

    currencies = warehouse.refresh_table(
        CURRENCY_REPORT, currency_breakdown(table.read())
    )
    enforce_gates(check_transform_gate(currencies))
    totals = currencies.agg(*map(F.sum, ("n", "large", "duplicates"))).first()
    profile = dict(zip(("total", "large", "duplicates"), totals))
    log.info(
        "Fact rows: %s; by currency in %s", profile, CURRENCY_REPORT.qualified_name
    )
    return TransformReport(counters.get, profile, currencies.orderBy("place"))


def run_incremental_transform(
    warehouse: Warehouse, run_time: datetime, rates: DataFrame | None = None
) -> None:
    """Incrementally merge staged rows into the existing fact table.

    Deliveries that are already loaded are skipped, even when restaged repeatedly or alongside
    other deliveries. Otherwise their rows would be flagged as duplicates of themselves.
    """
    staged, rates, deliveries, load_id = _read_staged_load(warehouse, rates)
    if deliveries:
        pending = ledger.pending(warehouse, deliveries)
        if not pending:
            return
        staged = staged.filter(_belongs_to_deliveries(pending))
        load_id = ledger.register_deliveries(warehouse, pending, run_time)
    merge_staged(warehouse, staged, rates, run_time, load_id)


def merge_staged(
    warehouse: Warehouse,
    staged: DataFrame,
    rates: DataFrame,
    run_time: datetime,
    load_id: LoadId,
) -> None:
    """Atomically upsert staged rows into the fact table, unless `load_id` was already applied."""
    merge_fn = partial(merge_into_fact, new=build_fact(staged, rates, run_time))
    txn_ids = staged.select(null_as_empty("txn_id"))
    warehouse.table(FACT_TRANSACTIONS).merge(txn_ids, ["txn_id"], merge_fn, load_id)


def run_quarantine(warehouse: Warehouse) -> DataFrame:
    """Quarantine and return the invalid staged rows, with all columns and the rejection reason."""
    _, rejected = split_valid_invalid(warehouse.scan_table(RAW_TRANSACTIONS))
    return warehouse.refresh_table(REJECTED_TRANSACTIONS, rejected)


def _belongs_to_deliveries(deliveries: Sequence[Delivery]) -> Column:
    """Build a predicate matching rows from `deliveries`, using binary search on their id ranges."""
    first = deliveries[0]
    last = deliveries[-1]
    row_id = col("id")
    end_id = last.first_id + last.staged_rows
    if end_id - first.first_id == sum(delivery.staged_rows for delivery in deliveries):
        return (row_id >= first.first_id) & (row_id < end_id)
    lower = deliveries[: len(deliveries) // 2]
    upper = deliveries[len(deliveries) // 2 :]
    return when(row_id < upper[0].first_id, _belongs_to_deliveries(lower)).otherwise(
        _belongs_to_deliveries(upper)
    )


def _read_staged_load(
    warehouse: Warehouse, rates: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[Delivery], LoadId]:
    """Return the staged rows, exchange rates, deliveries (if staged by an ingest) and load id."""
    staging = warehouse.table(RAW_TRANSACTIONS)
    version = staging.version()
    rates_table = warehouse.table(CURRENT_RATES)
    deliveries_table = warehouse.table(STAGED_DELIVERIES)
    in_use = {rates_table: rates is None, deliveries_table: bool(version.loads)}
    if any(
        used and table.version().loads != version.loads
        for table, used in in_use.items()
    ):
        raise GateFailure(
            "the staging tables are of different loads; run the ingest again"
        )
    deliveries = (
        sorted(map(Delivery._make, deliveries_table.read().collect()))
        if version.loads
        else []
    )
    rates = rates_table.read() if rates is None else rates
    return (
        staging.read(version),
        rates,
        deliveries,
        LoadId(f"staging-version-{version.number}"),
    )

"""Incrementally load new or corrected deliveries directly into the fact table, exactly once."""

from __future__ import annotations

import logging
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from tallyhouse.functions.money import money_sum
from tallyhouse.plans.ingest import DeliveryValidation, validate_deliveries
from tallyhouse.plans.transform import merge_staged
from tallyhouse.schemas import FACT_TRANSACTIONS, TRANSACTIONS_FILE
from tallyhouse.sources import ledger
from tallyhouse.sources.deliveries import scan_fx_rates, stage_transactions
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_load(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> DeliveryValidation:
    """Merge pending valid deliveries into the fact table in one batch, using their own FX rates.

    The job is idempotent: rerunning it without new deliveries is a no-op.
    """
    validation = validate_deliveries(landing)
    pending = ledger.pending(warehouse, validation.accepted)
    if pending:
        files = validation.files.only([delivery.folder for delivery in pending])
        staged = stage_transactions(files, run_time)
        rates = scan_fx_rates(files)
        merge_staged(
            warehouse,
            staged,
            rates,
            run_time,
            ledger.register_deliveries(warehouse, pending, run_time),
        )
    log.info(
        "Applied %d of %d sound deliveries", len(pending), len(validation.accepted)
    )
    return validation


def reconcile_deliveries(
    warehouse: Warehouse, validation: DeliveryValidation
) -> DataFrame:
    """Return each delivery's validation status, load time and fact totals for its transactions."""
    statuses = validation.refused | {
        delivery.folder: "ok" for delivery in validation.accepted
    }
    status_table = pa.table(
        {"folder": list(statuses), "verdict": list(statuses.values())}
    )
    accepted = ledger.deliveries_to_df(warehouse.spark, validation.accepted)
    ledger_entries = ledger.read_applied_deliveries(warehouse).join(
        accepted, ["folder", "digest"], "left_semi"
    )
    txn_ids = (
        validation.files.rows(TRANSACTIONS_FILE).select("folder", "txn_id").distinct()
    )
    totals = (
        txn_ids.join(warehouse.scan_table(FACT_TRANSACTIONS), "txn_id")
        .groupBy("folder")
        .agg(
            count("*").alias("fact_rows"),
            count_if("is_duplicate").alias("dupe_count"),
            money_sum().alias("fact_usd"),
        )
    )
    return (
        warehouse.spark.createDataFrame(status_table, "folder string, verdict string")
        .join(
            ledger_entries.select("folder", "applied_at", "staged_rows"),
            "folder",
            "left",
        )
        .join(totals, "folder", "left")
        .fillna(0)
    )

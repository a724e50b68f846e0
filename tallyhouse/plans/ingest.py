"""Ingest job: load delivered CSV files into staging and the customer dimension."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse import schemas
from tallyhouse.errors import GateFailure
from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.dimensions import upsert_customers
from tallyhouse.operators.gates import enforce_gates, check_ingest_gate
from tallyhouse.runtime.session import side_by_side
from tallyhouse.sources import ledger
from tallyhouse.sources.deliveries import (
    LOAD_ORDER,
    Delivery,
    inspect_deliveries,
    scan_fx_rates,
    stage_transactions,
)
from tallyhouse.sources.landing import DeliveredFiles, Landing
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Ingest results. `refused` maps each rejected delivery to its rejection reason."""

    refused: dict[str, str]
    row_counts: dict[str, int]


class DeliveryValidation(NamedTuple):
    """Valid deliveries in load order, their files and customer row count, and rejection reasons."""

    accepted: list[Delivery]
    files: DeliveredFiles
    customer_rows: int
    refused: dict[str, str]


def run_ingest(
    warehouse: Warehouse, landing: Landing, run_time: datetime
) -> IngestReport:
    """Overwrite staging and the current rates with the valid deliveries and upsert their customers.

    Raises `GateFailure` before any write if no delivery is valid, or after writing if
    staging or the customer dimension ends up empty.
    """
    accepted, files, customer_row_count, rejected = validate_deliveries(landing)
    if not accepted:
        raise GateFailure(
            f"none of the {len(rejected)} deliveries in {landing.path} can be loaded"
        )

    # Tables from the same ingest share a load ID, so the transform can verify all were written.
    load_id = LoadId(f"delivery-{landing.fingerprint()}")
    staging = warehouse.table(schemas.RAW_TRANSACTIONS)
    customer_records = files.rows(schemas.CUSTOMERS_FILE)
    deliveries_df = ledger.deliveries_to_df(warehouse.spark, accepted)
    customers, *_ = side_by_side(
        warehouse.spark,
        lambda: merge_customers(
            warehouse, customer_records, LOAD_ORDER, run_time, rows=customer_row_count
        ),
        lambda: staging.replace(
            stage_transactions(files, run_time), load_id, keyed=True
        ),
        lambda: warehouse.table(schemas.CURRENT_RATES).replace(
            scan_fx_rates(files), load_id
        ),
        lambda: warehouse.table(schemas.STAGED_DELIVERIES).replace(
            deliveries_df, load_id
        ),
    )
    row_counts = enforce_gates(check_ingest_gate(staging.read(), customers))
    log.info("Ingest loaded %s", row_counts)
    return IngestReport(rejected, row_counts)


def validate_deliveries(landing: Landing) -> DeliveryValidation:
    """Read and validate every delivery, logging a warning for each rejected one."""
    files = landing.read()
    accepted = []
    rejected = {}
    first_id = 1
    total_customer_rows = 0
    results = inspect_deliveries(landing.required_files(), files).collect()
    for folder, status, digest, txn_row_count, customer_row_count in sorted(results):
        if status == "ok":
            accepted.append(Delivery(folder, digest, first_id, txn_row_count))
            first_id += txn_row_count
            total_customer_rows += customer_row_count
        else:
            rejected[folder] = status
            reason = " ".join([status, *landing.lacking(folder)])
            log.warning("Refused delivery %s: %s", folder, reason)
    valid_files = files.only([delivery.folder for delivery in accepted])
    return DeliveryValidation(accepted, valid_files, total_customer_rows, rejected)


def merge_customers(
    warehouse: Warehouse,
    records: DataFrame,
    order: Sequence[str],
    run_time: datetime,
    strict: bool = False,
    rows: int | None = None,
) -> DataFrame:
    """Upsert customer records and return the updated dimension.

    `rows` is the record count, if known. The customer stream's ordering metadata is preserved.
    """
    source_df = records.withColumn("customer_id", null_as_empty("customer_id"))
    upsert_fn = partial(
        upsert_customers, records=source_df, order=order, run_time=run_time
    )
    table = warehouse.table(schemas.TRACKED_CUSTOMERS)
    table.merge(source_df, ["customer_id"], upsert_fn, strict=strict, offered_rows=rows)
    return warehouse.scan_table(schemas.DIM_CUSTOMER)

"""Analytics job: build the daily and monthly marts from the fact table and export CSV reports."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row

from tallyhouse.operators import marts
from tallyhouse.operators.gates import enforce_gates, check_marts_gate
from tallyhouse.runtime.session import side_by_side
from tallyhouse.schemas import DAILY_MART, DIM_CATEGORY, FACT_TRANSACTIONS, MONTHLY_MART
from tallyhouse.sources.reports import export_categories_csv, export_monthly_csv
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DROPPED_DAILY_ROWS = DAILY_MART.variant(
    "dropped_daily_rows", primary_key=(), unique_key=()
)


@dataclass(frozen=True)
class AnalyticsReport:
    row_counts: dict[str, int]
    top_categories: list[Row]
    exports: list[str]


def run_analytics(
    warehouse: Warehouse, run_time: datetime, merge: bool = False
) -> AnalyticsReport:
    """Rebuild both marts and export a report from each.

    With `merge`, existing days and months that are no longer in the fact table are retained. Raises
    `GateFailure` if a mart ends up empty; the reports are still exported in that case, so
    they stay consistent with the marts.
    """
    update_daily = merge_daily_mart if merge else refresh_daily_mart
    update_monthly = merge_monthly_mart if merge else refresh_monthly_mart
    daily_mart, monthly_mart = side_by_side(
        warehouse.spark,
        lambda: update_daily(warehouse, run_time),
        lambda: update_monthly(warehouse, run_time),
    )
    *export_paths, top_categories = side_by_side(
        warehouse.spark,
        lambda: export_monthly_csv(monthly_mart, warehouse.export_dir),
        lambda: export_categories_csv(daily_mart, warehouse.export_dir),
        marts.top_categories(daily_mart).collect,
    )
    row_counts = enforce_gates(check_marts_gate(daily_mart, monthly_mart))
    log.info("Marts hold %s; exported %s", row_counts, export_paths)
    for row in top_categories:
        log.info("Top category %d: %s with %s USD", *row)
    return AnalyticsReport(row_counts, top_categories, export_paths)


def refresh_daily_mart(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Overwrite the daily category mart and return the updated table."""
    mart_df = marts.build_mart_rows(
        _compute_daily_metrics(warehouse), DAILY_MART, run_time
    )
    return warehouse.refresh_table(DAILY_MART, mart_df)


def refresh_monthly_mart(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Overwrite the monthly volume mart and return the updated table."""
    mart_df = marts.build_mart_rows(
        _compute_monthly_metrics(warehouse), MONTHLY_MART, run_time
    )
    return warehouse.refresh_table(MONTHLY_MART, mart_df)


def merge_daily_mart(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Upsert daily fact aggregates into the daily category mart and return the updated table."""
    existing_df = warehouse.scan_table(DAILY_MART)
    duplicates_df = marts.find_duplicate_rows(existing_df, DAILY_MART.unique_key)
    if duplicate_count := duplicates_df.count():
        warehouse.refresh_table(DROPPED_DAILY_ROWS, duplicates_df)
        log.warning(
            "Dropping %d repeated mart rows; see %s",
            duplicate_count,
            DROPPED_DAILY_ROWS.qualified_name,
        )
    mart_df = marts.upsert_daily_mart(
        existing_df, _compute_daily_metrics(warehouse), run_time
    )
    return warehouse.refresh_table(DAILY_MART, mart_df)


def merge_monthly_mart(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Upsert monthly fact aggregates into the monthly volume mart and return the updated table."""
    existing_df = warehouse.scan_table(MONTHLY_MART)
    mart_df = marts.upsert_monthly_mart(
        existing_df, _compute_monthly_metrics(warehouse), run_time
    )
    return warehouse.refresh_table(MONTHLY_MART, mart_df)


def _compute_daily_metrics(warehouse: Warehouse) -> DataFrame:
    fact = warehouse.scan_table(FACT_TRANSACTIONS)
    categories = warehouse.scan_table(DIM_CATEGORY)
    return marts.daily_category_spend(fact, categories)


def _compute_monthly_metrics(warehouse: Warehouse) -> DataFrame:
    return marts.monthly_volume(warehouse.scan_table(FACT_TRANSACTIONS))

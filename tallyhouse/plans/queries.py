"""Run jobs against an extract. Each uses a scratch warehouse and returns the data it wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.operators.dimensions import build_customer_history
from tallyhouse.operators.marts import category_summary, daily_category_spend
from tallyhouse.operators.rates import current_rates
from tallyhouse.plans import analytics
from tallyhouse.plans.alerting import run_alerts
from tallyhouse.plans.daily import ANALYTICS_SLOT, TRANSFORM_SLOT
from tallyhouse.plans.ingest import merge_customers
from tallyhouse.plans.setup import run_setup
from tallyhouse.plans.transform import (
    run_incremental_transform,
    run_quarantine,
    run_transform,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.sources.extracts import read_extract, create_scratch_warehouse
from tallyhouse.sources.reports import (
    export_categories_csv,
    export_monthly_csv,
    read_report,
)

# Runs on an extract default to a fixed date so that results are deterministic.
INGEST_TIME = datetime(2025, 1, 2, 6)
TRANSFORM_TIME = INGEST_TIME + TRANSFORM_SLOT
ANALYTICS_TIME = INGEST_TIME + ANALYTICS_SLOT


def setup_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, seed missing standard categories, and return the category dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_category")
    run_setup(warehouse)
    return warehouse.scan_table(schemas.DIM_CATEGORY)


def upsert_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = INGEST_TIME
) -> DataFrame:
    """Merge the customer feed into the customer dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_customer")
    feed = read_extract(spark, data_dir, "customer_feed")
    return merge_customers(warehouse, feed, ["row_id"], run_time)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, preserving versions the upsert would overwrite."""
    versions = build_customer_history(read_extract(spark, data_dir, "customer_feed"))
    return create_scratch_warehouse(spark, data_dir).refresh_table(
        schemas.CUSTOMER_HISTORY, versions
    )


def transform_job(
    spark: SparkSession, data_dir: str, run_time: datetime = TRANSFORM_TIME
) -> DataFrame:
    """Rebuild the fact table from staging."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_transactions")
    run_transform(
        warehouse, run_time, current_rates(read_extract(spark, data_dir, "fx_rates"))
    )
    return warehouse.scan_table(schemas.FACT_TRANSACTIONS)


def incremental_fact_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = TRANSFORM_TIME
) -> DataFrame:
    """Upsert staged rows into the fact table, updating the amount for existing transaction IDs."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_transactions", "fact_history"
    )
    rates = current_rates(read_extract(spark, data_dir, "fx_rates"))
    run_incremental_transform(warehouse, run_time, rates)
    return warehouse.scan_table(schemas.FACT_TRANSACTIONS)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows whose amount or date does not parse."""
    quarantined = run_quarantine(
        create_scratch_warehouse(spark, data_dir, "raw_transactions")
    )
    return quarantined.select("id", "txn_id", "txn_date", "amount", "reason")


def analytics_job(
    spark: SparkSession, data_dir: str, run_time: datetime = ANALYTICS_TIME
) -> DataFrame:
    """Rebuild both marts, export both reports, and return the category report."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_history", "dim_category"
    )
    analytics.run_analytics(warehouse, run_time)
    return category_summary(warehouse.scan_table(schemas.DAILY_MART))


def refresh_daily_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = ANALYTICS_TIME
) -> DataFrame:
    """Rebuild the daily category spend mart."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_history", "dim_category"
    )
    return analytics.refresh_daily_mart(warehouse, run_time)


def refresh_monthly_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = ANALYTICS_TIME
) -> DataFrame:
    """Rebuild the monthly volume mart."""
    return analytics.refresh_monthly_mart(
        create_scratch_warehouse(spark, data_dir, "fact_history"), run_time
    )


def upsert_daily_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = ANALYTICS_TIME
) -> DataFrame:
    """Upsert new metrics into the prior daily mart, retaining the days they do not cover."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_history", "dim_category", "prior_daily_mart"
    )
    return analytics.merge_daily_mart(warehouse, run_time)


def upsert_monthly_mart(
    spark: SparkSession, data_dir: str, run_time: datetime = ANALYTICS_TIME
) -> DataFrame:
    """Upsert new metrics into the prior monthly mart, retaining the months they do not cover."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_history", "prior_monthly_mart"
    )
    return analytics.merge_monthly_mart(warehouse, run_time)


def export_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prior monthly mart as CSV and return the file's lines."""
    mart = read_extract(spark, data_dir, "prior_monthly_mart")
    return read_report(
        spark,
        export_monthly_csv(mart, create_scratch_warehouse(spark, data_dir).export_dir),
    )


def export_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the prior daily mart's category totals as CSV and return the file's records."""
    mart = read_extract(spark, data_dir, "prior_daily_mart")
    return read_report(
        spark,
        export_categories_csv(
            mart, create_scratch_warehouse(spark, data_dir).export_dir
        ),
    )


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the alert rules to the fact table, log sample transactions, and return the summary."""
    return run_alerts(read_extract(spark, data_dir, "fact_history")).summary

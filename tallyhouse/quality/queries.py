"""Entry points that run the data quality reports against an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.facts import preview_fact
from tallyhouse.operators.rates import current_rates
from tallyhouse.quality import lookups, profiling, reconciliation, sampling
from tallyhouse.schemas import TRANSACTION_COLUMNS
from tallyhouse.sources.extracts import read_extract, read_extracts


def reconcile_staging_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts and USD totals per load date."""
    staged, rates = read_extracts(spark, data_dir, "raw_transactions", "fx_rates")
    return reconciliation.reconcile_staging_with_fact(staged, current_rates(rates))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored marts with each other and with the fact table, month by month."""
    tables = read_extracts(
        spark, data_dir, "fact_history", "prior_daily_mart", "prior_monthly_mart"
    )
    return reconciliation.reconcile_marts_with_fact(*tables)


def late_rows_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving and corrected staged rows would restate reported daily totals."""
    fact, staged, rates = read_extracts(
        spark, data_dir, "fact_history", "raw_transactions", "fx_rates"
    )
    return reconciliation.find_restated_days(
        fact, preview_fact(staged, current_rates(rates))
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates of a transaction from conflicting ones."""
    return profiling.find_duplicate_conflicts(
        read_extract(spark, data_dir, "raw_transactions")
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the staging table."""
    staged = read_extract(spark, data_dir, "raw_transactions")
    return profiling.profile_columns(staged, TRANSACTION_COLUMNS)


def frequent_staging_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, accounts and merchants that make up at least 1% of the staged rows."""
    staged = read_extract(spark, data_dir, "raw_transactions")
    return profiling.find_frequent_values(
        staged, ["customer_id", "account_id", "merchant_name"]
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction arrival lag, which determines the lookback window a refresh needs."""
    return profiling.arrival_lag(read_extract(spark, data_dir, "fact_history"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and category keys in the fact table that are missing from their dimensions."""
    fact, customers, categories = read_extracts(
        spark, data_dir, "fact_history", "dim_customer", "dim_category"
    )
    orphan_customers = lookups.find_orphan_keys(fact, customers, "customer_id")
    return orphan_customers.union(
        lookups.find_orphan_keys(fact, categories, "category_code")
    )


def unrated_currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report amounts booked in currencies that have no exchange rate."""
    return lookups.find_missing_rate_currencies(
        *read_extracts(spark, data_dir, "fact_history", "fx_rates")
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 transactions per category and size class."""
    strata = ["category_code", "is_large_txn"]
    fact = read_extract(spark, data_dir, "fact_history")
    txns = fact.select("txn_id", *strata, "txn_date", "amount_usd")
    return sampling.stratified_sample(txns, strata, "txn_id")

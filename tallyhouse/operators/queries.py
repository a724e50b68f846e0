"""Ad hoc queries that apply core operators to an extract, to inspect a step outside a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators import (
    alerts,
    cleaning,
    constraints,
    facts,
    gates,
    marts,
    rates,
)
from tallyhouse.sources.extracts import EXTRACT_TABLES, read_extract

GATED_TABLES = {
    "ingest": ("raw_transactions", "dim_customer"),
    "transform": ("fact_history",),
    "analytics": ("prior_daily_mart", "prior_monthly_mart"),
}

# Each table's business key, and whether it is a primary key (True) or a unique key (False).
BUSINESS_KEYS = (
    ("raw_transactions", "txn_id", True),
    ("fact_history", "txn_id", True),
    ("customer_feed", "customer_id", True),
    ("dim_customer", "customer_id", True),
    ("fx_rates", "currency", False),
)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw staged amount with its parsed value."""
    parsed_df = cleaning.parse_amounts(
        read_extract(spark, data_dir, "raw_transactions")
    )
    return parsed_df.select("id", "amount", "amount_value", "amount_original")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw staged date with its parsed value and date parts."""
    staged_df = read_extract(spark, data_dir, "raw_transactions")
    dates_df = staged_df.select("id", col("txn_date").alias("date_text"), "txn_date")
    return cleaning.add_date_parts(cleaning.parse_dates(dates_df))


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid staged rows, including duplicates, with FX rate, USD amount and large flag."""
    rates_df = rates.current_rates(read_extract(spark, data_dir, "fx_rates"))
    converted_df = cleaning.parse_and_convert(
        read_extract(spark, data_dir, "raw_transactions"), rates_df
    )
    return cleaning.flag_large(converted_df.filter("is_valid")).select(
        "id", "amount_original", "currency", "rate_to_usd", "amount_usd", "is_large_txn"
    )


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag staged rows that duplicate an earlier transaction id."""
    staged_df = read_extract(spark, data_dir, "raw_transactions")
    return facts.flag_duplicates(staged_df.select("id", "txn_id"))


def transform_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transform's read, loaded, duplicate, error and fact row counts."""
    return facts.transform_counters(read_extract(spark, data_dir, "raw_transactions"))


def daily_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview spend per day and category directly from staging, without writing any tables."""
    rates_df = rates.current_rates(read_extract(spark, data_dir, "fx_rates"))
    fact_df = facts.preview_fact(
        read_extract(spark, data_dir, "raw_transactions"), rates_df
    )
    return marts.daily_category_spend(
        fact_df, read_extract(spark, data_dir, "dim_category")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories by spend."""
    return marts.top_categories(
        marts.daily_totals(read_extract(spark, data_dir, "fact_history"))
    )


def fx_as_of_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each fact row at the exchange rate as of its transaction date."""
    fact_df = read_extract(spark, data_dir, "fact_history")
    return rates.revalue_transactions(
        fact_df, read_extract(spark, data_dir, "fx_rates")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate or null business keys in stored tables and pending loads."""
    violation_dfs = (
        constraints.find_key_violations(
            read_extract(spark, data_dir, name), [key], is_primary
        ).select(
            lit(name).alias("table_name"), col(key).alias("key_value"), "kind", "n"
        )
        for name, key, is_primary in BUSINESS_KEYS
    )
    return reduce(DataFrame.union, violation_dfs)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table of the extract."""
    tables = {name: read_extract(spark, data_dir, name) for name in EXTRACT_TABLES}
    return gates.table_row_counts(tables)


def table_gates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check that each job's tables are non-empty. If `strict`, failures raise `GateFailure`."""
    gate_dfs = (
        gates.gate(
            gate_name,
            {name: read_extract(spark, data_dir, name) for name in table_names},
        )
        for gate_name, table_names in GATED_TABLES.items()
    )
    results_df = reduce(DataFrame.union, gate_dfs)
    if strict:
        gates.enforce_gates(results_df)
    return results_df


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, large and duplicate row counts of the fact table."""
    return gates.fact_profile(read_extract(spark, data_dir, "fact_history"))


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fact table by original currency, most frequent first."""
    return gates.currency_breakdown(read_extract(spark, data_dir, "fact_history"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of transactions per status."""
    return alerts.status_counts(read_extract(spark, data_dir, "fact_history"))


def status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure and pending rates across all transactions."""
    return alerts.status_rates(read_extract(spark, data_dir, "fact_history"))


def alert_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate only the large-transaction alert rule."""
    return alerts.alert_large(read_extract(spark, data_dir, "fact_history"))


def alert_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate only the failure-rate alert rule."""
    return alerts.alert_failure_rate(read_extract(spark, data_dir, "fact_history"))


def alert_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate only the duplicate-transaction alert rule."""
    return alerts.alert_duplicates(read_extract(spark, data_dir, "fact_history"))


def top_large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest successful transactions flagged as large."""
    return alerts.top_large_transactions(read_extract(spark, data_dir, "fact_history"))


def duplicate_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sample of five transactions flagged as duplicates."""
    return alerts.duplicate_sample(read_extract(spark, data_dir, "fact_history"))

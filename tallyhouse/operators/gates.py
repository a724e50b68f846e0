"""Row counts, profiles and data quality gates that fail the daily run if a table is empty."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from tallyhouse.errors import GateFailure
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.ordering import add_rank
from tallyhouse.schemas import (
    DAILY_MART,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    MONTHLY_MART,
    RAW_TRANSACTIONS,
)


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    count_dfs = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, count_dfs)


def gate(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `gate`, `table_name`, `row_count` and `passed` (true if non-empty) per table."""
    passed = (col("row_count") > 0).alias("passed")
    return table_row_counts(tables).select(lit(name).alias("gate"), "*", passed)


def check_ingest_gate(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Check that the staging table and the customer dimension are non-empty."""
    return gate("ingest", {RAW_TRANSACTIONS.name: staged, DIM_CUSTOMER.name: customers})


def check_transform_gate(fact: DataFrame) -> DataFrame:
    """Check that the fact table is non-empty."""
    return gate("transform", {FACT_TRANSACTIONS.name: fact})


def check_marts_gate(daily_mart: DataFrame, monthly_mart: DataFrame) -> DataFrame:
    """Check that both marts are non-empty."""
    return gate(
        "analytics", {DAILY_MART.name: daily_mart, MONTHLY_MART.name: monthly_mart}
    )


def enforce_gates(gates: DataFrame) -> dict[str, int]:
    """Return row counts by table, or raise `GateFailure` listing every empty table."""
    results = gates.collect()
    empty_tables = [
        f"{row.table_name} ({row.gate} gate)" for row in results if not row.passed
    ]
    if empty_tables:
        raise GateFailure(f"no rows in {', '.join(empty_tables)}")
    return {row.table_name: row.row_count for row in results}


def fact_profile(fact: DataFrame) -> DataFrame:
    """Return one row with the `total`, `large` and `duplicates` counts across all statuses."""
    return fact.agg(count("*").alias("total"), *_flag_counts())


def currency_breakdown(fact: DataFrame) -> DataFrame:
    """Profile the fact table by original currency, ranked (`place`) by row count (`n`)."""
    profile_df = fact.groupBy("currency").agg(count("*").alias("n"), *_flag_counts())
    return add_rank(profile_df, desc("n"), asc_nulls_last("currency"))


def monthly_control_totals(fact: DataFrame) -> DataFrame:
    """Compute monthly row and distinct id counts, USD totals and date ranges for reconciliation."""
    return fact.groupBy("txn_year", "txn_month").agg(
        count("*").alias("row_count"),
        count_distinct("txn_id").alias("distinct_ids"),
        money_sum().alias("total_amount_usd"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def _flag_counts() -> list[Column]:
    return [
        count_if("is_large_txn").alias("large"),
        count_if("is_duplicate").alias("duplicates"),
    ]

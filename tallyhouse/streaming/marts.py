"""Marts updated incrementally from a stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    nullifzero,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.predicates import is_credit, is_debit, is_successful
from tallyhouse.operators.dimensions import join_categories
from tallyhouse.operators.marts import MONTH_KEY, daily_totals
from tallyhouse.schemas import DAILY_MART, MONTHLY_MART, TableSpec
from tallyhouse.sources.tables import LoadId, Table
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import start_aggregate_stream, start_table_stream
from tallyhouse.streaming.facts import LIVE_FACT, apply_staged_batch

LIVE_DAILY_MART = TableSpec(
    "mart", "live_daily_spend", DAILY_MART.types_without("id", "updated_at")
)
LIVE_MONTHLY_MART = TableSpec(
    "mart", "live_monthly_volume", MONTHLY_MART.types_without("id", "updated_at")
)

# Successful transaction count per customer and month.
MONTH_CUSTOMERS = TableSpec(
    "staging",
    "month_customers",
    {
        "txn_year": "int",
        "txn_month": "int",
        "customer_id": "string",
        "total_txns": "bigint",
    },
)
# Partial aggregates for the monthly mart: a row per day, plus a null-date customer count per month.
MONTH_TOTALS = TableSpec(
    "staging",
    "month_tallies",
    {"txn_date": "date", **LIVE_MONTHLY_MART.types_without("avg_daily_txns")},
)


def stream_daily_spend(
    fact: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update `LIVE_DAILY_MART` from new fact rows. State is one row per day and category."""
    mart = warehouse.table(LIVE_DAILY_MART)

    def write_batch(updates: DataFrame, load: LoadId) -> None:
        mart.upsert(join_categories(updates, categories), DAILY_MART.unique_key, load)

    return start_aggregate_stream(daily_totals(fact), mart, write_batch, every)


def stream_monthly_volume(
    staged: DataFrame, rates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the live fact table and `LIVE_MONTHLY_MART`. Run this instead of `upsert_facts`.

    A newer duplicate can change a transaction's amount, and a late-arriving older one can also
    change its month or status. Each batch therefore retracts the replaced fact rows from the totals
    and adds the new ones. A month is removed once it has no successful transactions left.
    """
    fact_table = warehouse.table(LIVE_FACT)
    mart = warehouse.table(LIVE_MONTHLY_MART)
    customers_table = warehouse.table(MONTH_CUSTOMERS)
    totals_table = warehouse.table(MONTH_TOTALS)
    sign = col("sign")
    has_txns = col("total_txns") > 0

    def count_delta(condition: Column) -> Column:
        return when(condition, sign).otherwise(0)

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        if mart.version().holds(load):
            return
        apply_staged_batch(batch, rates, warehouse, load)
        # The first batch backfills the mart from the entire live fact table.
        rows = (
            fact_table.read_last_change()
            if mart.exists()
            else fact_table.read().selectExpr("*", "1 sign")
        )
        deltas = rows.filter(is_successful()).withColumns(
            {
                "total_txns": sign,
                "total_amount_usd": sign * col("amount_usd"),
                "credit_txns": count_delta(is_credit()),
                "debit_txns": count_delta(is_debit()),
            }
        )
        _apply_deltas(
            customers_table,
            [*MONTH_KEY, "customer_id"],
            deltas.dropna(subset="customer_id"),
            load,
        )
        active_customer_changes = customers_table.read_last_change().filter(has_txns)
        customer_deltas = active_customer_changes.select(
            *MONTH_KEY, sign.alias("total_customers")
        )
        deltas = deltas.unionByName(customer_deltas, allowMissingColumns=True)
        _apply_deltas(totals_table, [*MONTH_KEY, "txn_date"], deltas, load)

        active_days = nullifzero(count_if(has_txns))
        daily_avg = call_function("div", F.sum("total_txns"), active_days).alias(
            "avg_daily_txns"
        )
        monthly_totals = (
            totals_table.read()
            .groupBy(*MONTH_KEY)
            .agg(*_sum_aggregates(totals_table, [*MONTH_KEY, "txn_date"]), daily_avg)
        )
        mart.replace(monthly_totals.filter(has_txns), load)

    return start_table_stream(staged, mart, write_batch, every)


def _apply_deltas(
    table: Table, key: list[str], deltas: DataFrame, load: LoadId
) -> None:
    """Add signed deltas to a table whose non-key columns are all sums."""
    deltas = deltas.select(*table.spec.columns)

    def add_deltas(existing: DataFrame) -> DataFrame:
        return existing.union(deltas).groupBy(*key).agg(*_sum_aggregates(table, key))

    table.merge(deltas, key, add_deltas, load)


def _sum_aggregates(table: Table, key: list[str]) -> list[Column]:
    return [
        zeroifnull(F.sum(name)).alias(name) for name in table.spec.types_without(*key)
    ]

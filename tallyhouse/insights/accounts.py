"""Account reports. Windows run over one row per day, which limits skew from hot accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    datediff,
    explode,
    lag,
    size,
    when,
)

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.predicates import is_credit, is_debit, is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.ordering import cumulative_window
from tallyhouse.schemas import TOTAL_TYPE

MONTHLY_GAP_DAYS = (28, 31)


def daily_balance(fact: DataFrame) -> DataFrame:
    """Return each account's daily credits, debits, running balance and lowest balance to date."""
    running_window = cumulative_window(["account_id"], "txn_date")
    net_amount = col("credit_usd") - col("debit_usd")
    return (
        fact.filter(is_successful() & (is_credit() | is_debit()) & filled("account_id"))
        .groupBy("account_id", "txn_date")
        .agg(
            money_sum(where=is_credit()).alias("credit_usd"),
            money_sum(where=is_debit()).alias("debit_usd"),
        )
        .withColumn(
            "balance_usd", F.sum(net_amount).over(running_window).cast(TOTAL_TYPE)
        )
        .withColumn("lowest_balance_usd", F.min("balance_usd").over(running_window))
    )


def recurring_payments(
    fact: DataFrame, gap_days: tuple[int, int] = MONTHLY_GAP_DAYS, min_payments: int = 3
) -> DataFrame:
    """Find series of equal payments between an account and a merchant at regular intervals.

    Distinct dates are collected per payment key, so set size is bounded by the date range. This
    needs a single shuffle and filters out the many one-off payments before the window.
    """
    required_cols = ["account_id", "merchant_name", "txn_type", "currency"]
    payment_keys = [*required_cols, "amount_original"]
    date_window = Window.partitionBy(*payment_keys).orderBy("txn_date")
    is_expected_gap = datediff("txn_date", lag("txn_date").over(date_window)).between(
        *gap_days
    )
    return (
        fact.filter(is_successful() & filled(*required_cols))
        .groupBy(*payment_keys)
        .agg(collect_set("txn_date").alias("dates"))
        .filter(size("dates") >= min_payments)
        .select(*payment_keys, explode("dates").alias("txn_date"))
        .withColumn("starts_series", when(is_expected_gap, 0).otherwise(1))
        .withColumn("series", F.sum("starts_series").over(date_window))
        .groupBy(*payment_keys, "series")
        .agg(
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
            count("*").cast("int").alias("payments"),
        )
        .filter(col("payments") >= min_payments)
        .drop("series")
    )

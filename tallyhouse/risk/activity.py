"""Suspicious activity detection. Window functions run on daily aggregates per key, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
)

from tallyhouse.functions.dates import date_range_window
from tallyhouse.functions.money import money_sum
from tallyhouse.functions.predicates import is_debit, is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.cleaning import LARGE_THRESHOLD_USD
from tallyhouse.schemas import TOTAL_TYPE


def detect_velocity_spikes(
    fact: DataFrame, baseline_days: int = 30, min_txns: int = 5, min_factor: int = 5
) -> DataFrame:
    """Find days when an account's transaction count exceeds `min_factor` times its trailing mean."""
    baseline_window = date_range_window(["account_id"], "txn_date", -baseline_days, -1)
    txns = col("txns")
    return (
        fact.filter(filled("account_id"))
        .groupBy("account_id", "txn_date")
        .agg(
            count("*").alias("txns"),
            money_sum().alias("total_amount_usd"),
            count_distinct("merchant_name").alias("merchants"),
        )
        .withColumn("prior_txns", coalesce(F.sum(txns).over(baseline_window), lit(0)))
        .filter(
            (txns >= min_txns) & (txns * baseline_days > col("prior_txns") * min_factor)
        )
    )


def detect_threshold_splitting(
    fact: DataFrame,
    threshold: int = LARGE_THRESHOLD_USD,
    margin: int = 100,
    window_days: int = 7,
    min_debits: int = 3,
) -> DataFrame:
    """Detect structuring: a customer's repeated debits at or just below `threshold`.

    Flags at least `min_debits` such debits within a rolling window of `window_days`.
    """
    is_near_threshold = col("amount_usd").between(threshold - margin, threshold)
    rolling_window = date_range_window(["customer_id"], "txn_date", 1 - window_days, 0)
    return (
        fact.filter(
            is_successful() & is_debit() & is_near_threshold & filled("customer_id")
        )
        .groupBy("customer_id", "txn_date")
        .agg(count("*").alias("day_pieces"), money_sum().alias("day_usd"))
        .select(
            "customer_id",
            "txn_date",
            F.sum("day_pieces").over(rolling_window).alias("pieces"),
            F.sum("day_usd")
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("total_amount_usd"),
            F.min("txn_date").over(rolling_window).alias("first_date"),
        )
        .filter(col("pieces") >= min_debits)
    )


def find_reactivated_accounts(fact: DataFrame, min_gap_days: int = 90) -> DataFrame:
    """Find days when an account transacts successfully after a gap of at least `min_gap_days`."""
    previous_date = lag("txn_date").over(
        Window.partitionBy("account_id").orderBy("txn_date")
    )
    return (
        fact.filter(is_successful() & filled("account_id"))
        .groupBy("account_id", "txn_date")
        .agg(
            count("*").alias("txns"),
            money_sum().alias("total_amount_usd"),
            bool_or("is_large_txn").alias("any_large"),
        )
        .withColumn("previous_date", previous_date)
        .withColumn("gap_days", datediff("txn_date", "previous_date"))
        .filter(col("gap_days") >= min_gap_days)
        .select(
            "account_id",
            "txn_date",
            "previous_date",
            "gap_days",
            "txns",
            "total_amount_usd",
            "any_large",
        )
    )

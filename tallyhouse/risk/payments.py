"""Payment matching across transaction ids to detect double charges and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from tallyhouse.functions.predicates import failed, is_debit, is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.joins import as_of_join, salted_join

_PARTY_COLUMNS = ("account_id", "merchant_name", "currency")
PAYMENT_KEY = (*_PARTY_COLUMNS, "amount_original")
PAYMENT_DAY_KEY = (*PAYMENT_KEY, "txn_date")


def double_charges(fact: DataFrame) -> DataFrame:
    """Find debits that match an earlier debit on `PAYMENT_DAY_KEY` under a different `txn_id`."""
    is_charge = is_successful() & is_debit() & (col("amount_original") > 0)
    debits = fact.filter(is_charge & filled(*_PARTY_COLUMNS))
    earliest_charge = F.min(struct("created_at", "txn_id"))
    duplicate_groups = (
        debits.groupBy(*PAYMENT_DAY_KEY)
        .agg(
            earliest_charge["txn_id"].alias("original_txn_id"),
            count("*").alias("charges"),
        )
        .filter(col("charges") > 1)
    )
    return (
        salted_join(debits, duplicate_groups, PAYMENT_DAY_KEY, "txn_id")
        .filter(col("txn_id") != col("original_txn_id"))
        .select(
            "txn_id",
            "original_txn_id",
            "account_id",
            "txn_date",
            "amount_usd",
            "charges",
        )
    )


def match_retries(fact: DataFrame, within_days: int = 7) -> DataFrame:
    """Match each failed payment to its first successful retry within `within_days`, if any."""
    failures = fact.filter(failed())
    successes = (
        fact.filter(is_successful() & filled(*_PARTY_COLUMNS))
        .groupBy(*PAYMENT_DAY_KEY)
        .agg(F.min("txn_id").alias("retry_txn_id"))
    )
    days_to_retry = datediff("match.txn_date", "txn_date")
    retry_matches = (
        failures.select(*PAYMENT_DAY_KEY)
        .distinct()
        .transform(as_of_join, successes, PAYMENT_KEY, "txn_date", forward=True)
        .filter(days_to_retry <= within_days)
        .select(
            *PAYMENT_DAY_KEY, "match.retry_txn_id", days_to_retry.alias("days_to_retry")
        )
    )
    return salted_join(
        failures, retry_matches, PAYMENT_DAY_KEY, "txn_id", "left"
    ).select("txn_id", "txn_date", "amount_usd", "retry_txn_id", "days_to_retry")

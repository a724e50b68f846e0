"""Alert rules for large transactions, failure rate and duplicates, with supporting reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    lit,
    regexp_replace,
    when,
)

from tallyhouse.functions.money import percentage
from tallyhouse.functions.predicates import failed, pending
from tallyhouse.operators.facts import filter_transactions
from tallyhouse.operators.ordering import top_rows


@dataclass(frozen=True)
class AlertRules:
    """Thresholds above which alerts fire. Each method returns a predicate on `alert_metrics`."""

    max_large: int = 50
    max_failure_percent: float = 25
    max_duplicates: int = 0

    def too_many_large(self) -> Column:
        return col("total_large") > self.max_large

    def too_many_failures(self) -> Column:
        return coalesce(col("failure_rate") > self.max_failure_percent, lit(False))

    def too_many_duplicates(self) -> Column:
        return col("dupe_count") > self.max_duplicates


STANDARD_RULES = AlertRules()


def alert_metrics(fact: DataFrame, *keys: str) -> DataFrame:
    """Compute alert metrics across all statuses, grouped by `keys` or for the whole table."""
    counts = fact.groupBy(*keys).agg(
        count("*").alias("total_txns"),
        count_if("is_large_txn").alias("total_large"),
        count_if("is_duplicate").alias("dupe_count"),
        count_if(failed()).alias("failed"),
        count_if(pending()).alias("pending"),
    )
    return counts.withColumns(
        {
            "failure_rate": percentage(col("failed"), col("total_txns")),
            "pending_rate": percentage(col("pending"), col("total_txns")),
        }
    )


def status_counts(fact: DataFrame) -> DataFrame:
    """Return the row count (`n`) and percentage of all rows (`pct`) for each `status`."""
    counts = fact.groupBy("status").agg(count("*").alias("n"))
    with_total = counts.withColumn("total", F.sum("n").over(Window.partitionBy()))
    return with_total.select(
        "status", "n", percentage(col("n"), col("total")).alias("pct")
    )


def status_rates(fact: DataFrame) -> DataFrame:
    """Return one row with the counts and percentages of failed and pending transactions."""
    return alert_metrics(fact).select(
        "total_txns", "failed", "pending", "failure_rate", "pending_rate"
    )


def alert_large(fact: DataFrame, rules: AlertRules = STANDARD_RULES) -> DataFrame:
    """Return one row with the count of large transactions of any status and its `alert` flag."""
    return alert_metrics(fact).select(
        "total_large", rules.too_many_large().alias("alert")
    )


def alert_failure_rate(
    fact: DataFrame, rules: AlertRules = STANDARD_RULES
) -> DataFrame:
    """Return one row with the percentage of failed transactions and its `alert` flag."""
    return alert_metrics(fact).select(
        "failure_rate", rules.too_many_failures().alias("alert")
    )


def alert_duplicates(fact: DataFrame, rules: AlertRules = STANDARD_RULES) -> DataFrame:
    """Return one row with the count of duplicate-flagged transactions and its `alert` flag."""
    return alert_metrics(fact).select(
        "dupe_count", rules.too_many_duplicates().alias("alert")
    )


def alert_summary(fact: DataFrame, rules: AlertRules = STANDARD_RULES) -> DataFrame:
    """Return one row of metrics, triggered alert messages and a `healthy` flag in a single scan."""
    formatted_rate = regexp_replace(col("failure_rate").cast("string"), "0$", "")
    messages = (
        (
            rules.too_many_large(),
            "High number of large transactions: %s",
            col("total_large"),
        ),
        (rules.too_many_failures(), "High failure rate: %s%%", formatted_rate),
        (rules.too_many_duplicates(), "Duplicates found: %s", col("dupe_count")),
    )
    alerts = concat_ws(
        "; ",
        *(
            when(condition, format_string(template, value))
            for condition, template, value in messages
        ),
    )
    return alert_metrics(fact).select(
        "total_txns",
        "total_large",
        "failure_rate",
        "pending_rate",
        "dupe_count",
        alerts.alias("alerts"),
        (alerts == "").alias("healthy"),
    )


def top_large_transactions(fact: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top successful large transactions by USD amount."""
    candidates = filter_transactions(fact, status="success", large=True).select(
        "txn_id", "customer_id", "amount_usd", "category_code", "txn_date"
    )
    return top_rows(candidates, limit, desc("amount_usd"), "txn_id")


def duplicate_sample(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return the duplicate-flagged transactions with the lowest IDs, as a deterministic sample."""
    return (
        filter_transactions(fact, duplicate=True)
        .select("txn_id", "customer_id", "amount_usd", "txn_date")
        .orderBy("txn_id")
        .limit(limit)
    )

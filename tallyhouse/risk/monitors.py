"""Alert rules evaluated per day, channel and merchant to show when and where an incident began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest

from tallyhouse.functions.dates import date_range_window
from tallyhouse.functions.money import money_sum, percentage
from tallyhouse.functions.predicates import failed, pending
from tallyhouse.functions.text import filled
from tallyhouse.operators.alerts import STANDARD_RULES, AlertRules, alert_metrics


def daily_alerts(fact: DataFrame, rules: AlertRules = STANDARD_RULES) -> DataFrame:
    """Return the metrics and alert flags of all three rules for each transaction date."""
    alert_flags = {
        "large_alert": rules.too_many_large(),
        "failure_alert": rules.too_many_failures(),
        "duplicate_alert": rules.too_many_duplicates(),
    }
    return (
        alert_metrics(fact, "txn_date")
        .select("txn_date", "total_txns", "total_large", "failure_rate", "dupe_count")
        .withColumns(alert_flags)
        .withColumn("healthy", ~greatest(*alert_flags))
    )


def channel_failure_spikes(
    fact: DataFrame, baseline_days: int = 28, min_percent: int = 25, min_factor: int = 2
) -> DataFrame:
    """Compare each channel's daily failure rate with its rate over the preceding `baseline_days`.

    A day is a `spike` if its failure rate exceeds both `min_percent` and `min_factor` times the
    baseline rate. Rates are compared by cross-multiplying, which is exact at any volume.
    """
    baseline_window = date_range_window(["channel"], "txn_date", -baseline_days, -1)
    txns, failures, baseline_txns, baseline_failures = (
        col(name).cast("decimal(18,0)")
        for name in ("txns", "failed", "base_txns", "base_failed")
    )
    exceeds_min_rate = failures * 100 > txns * min_percent
    exceeds_baseline = failures * baseline_txns > baseline_failures * txns * min_factor
    return (
        fact.groupBy("channel", "txn_date")
        .agg(count("*").alias("txns"), count_if(failed()).alias("failed"))
        .withColumns(
            {
                f"base_{name}": F.sum(name).over(baseline_window)
                for name in ("txns", "failed")
            }
        )
        .fillna(0, ["base_txns", "base_failed"])
        .withColumn("spike", exceeds_min_rate & exceeds_baseline)
    )


def merchant_failures(
    fact: DataFrame, rules: AlertRules = STANDARD_RULES, min_txns: int = 20
) -> DataFrame:
    """Apply the failure-rate rule per merchant and sum the failed and pending amounts.

    Only merchants with at least `min_txns` transactions can trigger an alert.
    """
    return (
        fact.filter(filled("merchant_name"))
        .groupBy("merchant_name")
        .agg(
            count("*").alias("txns"),
            count_if(failed()).alias("failed"),
            money_sum(where=failed()).alias("failed_usd"),
            money_sum(where=pending()).alias("pending_usd"),
        )
        .withColumn("failure_rate", percentage(col("failed"), col("txns")))
        .withColumn("alert", (col("txns") >= min_txns) & rules.too_many_failures())
    )

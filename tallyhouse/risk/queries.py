"""Entry points that run the risk reports against an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.risk import activity, amounts, monitors, networks, payments
from tallyhouse.sources.extracts import read_extract, read_extracts


def daily_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the three alert rules to each transaction date."""
    return monitors.daily_alerts(read_extract(spark, data_dir, "fact_history"))


def channel_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages: days when a channel's failure rate far exceeds its four-week baseline."""
    return monitors.channel_failure_spikes(
        read_extract(spark, data_dir, "fact_history")
    )


def merchant_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the failure-rate rule to each merchant."""
    return monitors.merchant_failures(read_extract(spark, data_dir, "fact_history"))


def account_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an account's transaction count far exceeds its 30-day baseline."""
    return activity.detect_velocity_spikes(
        read_extract(spark, data_dir, "fact_history")
    )


def threshold_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with several debits just under the large-transaction threshold in a week."""
    return activity.detect_threshold_splitting(
        read_extract(spark, data_dir, "fact_history")
    )


def dormant_account_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts reactivated after at least 90 days of inactivity."""
    return activity.find_reactivated_accounts(
        read_extract(spark, data_dir, "fact_history")
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate debits booked under different transaction ids."""
    return payments.double_charges(read_extract(spark, data_dir, "fact_history"))


def failed_payment_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to a successful retry within a week, if any."""
    return payments.match_retries(read_extract(spark, data_dir, "fact_history"))


def customer_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find debits that are unusually large for their customer."""
    return amounts.detect_customer_outliers(
        read_extract(spark, data_dir, "fact_history")
    )


def adaptive_large_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a large-transaction threshold per category, excluding outliers by sigma clipping."""
    return amounts.compute_sigma_clipped_thresholds(
        read_extract(spark, data_dir, "fact_history")
    )


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers connected through shared accounts to a customer with confirmed fraud."""
    return networks.compute_exposure_hops(
        *read_extracts(spark, data_dir, "fact_history", "txn_reviews")
    )


def merchant_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by propagating risk from confirmed fraud through shared customers."""
    return networks.compute_merchant_risk(
        *read_extracts(spark, data_dir, "fact_history", "txn_reviews")
    )

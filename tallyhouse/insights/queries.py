"""Query entry points that run the business reports on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.insights import accounts, categories, customers, estimates
from tallyhouse.operators.facts import preview_fact
from tallyhouse.operators.rates import current_rates
from tallyhouse.sources.extracts import (
    read_extract,
    read_extracts,
    create_scratch_warehouse,
)


def category_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend by category and category group, with each row's share of the month."""
    return categories.group_rollup(
        *read_extracts(spark, data_dir, "fact_history", "dim_category")
    )


def weekday_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's spend by weekday and channel."""
    return categories.weekday_channel_mix(read_extract(spark, data_dir, "fact_history"))


def rolling_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily spend per category, with 7-day, 30-day and year-to-date totals."""
    return categories.rolling_spend(read_extract(spark, data_dir, "fact_history"))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month and year-on-year spend growth per category."""
    return categories.monthly_growth(read_extract(spark, data_dir, "fact_history"))


def top_merchants_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by spend for each category and month."""
    return categories.top_merchants(read_extract(spark, data_dir, "fact_history"))


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's activity, debits, credits and top spend category."""
    return customers.spend_summary(
        *read_extracts(spark, data_dir, "fact_history", "dim_customer")
    )


def spend_by_country_and_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and active customers by country and account type, with subtotals."""
    tables = read_extracts(spark, data_dir, "fact_history", "dim_customer")
    return customers.spend_by_country_and_account_type(*tables)


def spend_by_country_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly spend from staging by customer country as of the transaction date."""
    staged, rates, feed, dim_customer = read_extracts(
        spark, data_dir, "raw_transactions", "fx_rates", "customer_feed", "dim_customer"
    )
    fact = preview_fact(staged, current_rates(rates))
    return customers.spend_by_country_as_of(fact, feed, dim_customer)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first active month."""
    return customers.cohort_retention(read_extract(spark, data_dir, "fact_history"))


def customer_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend and add the cumulative share of total spend."""
    return customers.spend_concentration(read_extract(spark, data_dir, "fact_history"))


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily credits, debits and running balance."""
    return accounts.daily_balance(read_extract(spark, data_dir, "fact_history"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find equal payments at monthly intervals, such as subscriptions, rent and wages."""
    return accounts.recurring_payments(read_extract(spark, data_dir, "fact_history"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store customer sketches per day and category, then estimate monthly and yearly counts."""
    sketches = estimates.build_customer_sketches(
        read_extract(spark, data_dir, "fact_history")
    )
    stored_sketches = create_scratch_warehouse(spark, data_dir).refresh_table(
        estimates.CUSTOMER_SKETCHES, sketches
    )
    return estimates.active_customers(stored_sketches)


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 30-day active customers for each active day."""
    return estimates.rolling_active_customers(
        read_extract(spark, data_dir, "fact_history")
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles for comparison with the large-transaction threshold."""
    return estimates.amount_percentiles(read_extract(spark, data_dir, "fact_history"))

"""Spend by merchant category. As in the marts, spend is the signed sum of all successful rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    desc,
    explode,
    grouping,
    lead,
    row_number,
    sequence,
    when,
    year,
)

from tallyhouse.functions.dates import date_range_window, month_index
from tallyhouse.functions.money import money_sum, coalesce_zero, safe_divide
from tallyhouse.functions.predicates import is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.dimensions import join_categories
from tallyhouse.operators.marts import MONTH_KEY, spend_by, spend_rollup_aggregates
from tallyhouse.operators.ordering import cumulative_window
from tallyhouse.schemas import TOTAL_TYPE

CHANNELS = ("mobile", "web", "atm", "branch", "pos")


def group_rollup(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Roll up monthly spend by category, group and overall, with each row's share of the month."""
    levels = ["category_group", "category_code"]
    grain = (
        when(grouping("category_group") == 1, "month")
        .when(grouping("category_code") == 1, "group")
        .otherwise("category")
    )
    amount = col("total_amount_usd")
    month_total = F.max(when(col("grain") == "month", amount)).over(
        Window.partitionBy(*MONTH_KEY)
    )
    return (
        join_categories(
            spend_by(fact, *MONTH_KEY, "category_code"), categories, "category_group"
        )
        .groupingSets(
            [[*MONTH_KEY], [*MONTH_KEY, "category_group"], [*MONTH_KEY, *levels]],
            *MONTH_KEY,
            *levels,
        )
        .agg(grain.alias("grain"), *spend_rollup_aggregates())
        .select(*MONTH_KEY, "grain", *levels, "total_txns", amount)
        .withColumn("month_share", safe_divide(amount, month_total))
    )


def weekday_channel_mix(fact: DataFrame) -> DataFrame:
    """Pivot spend per category and weekday by channel; unknown channels go to `other_usd`."""
    channel = col("channel")
    return (
        fact.filter(is_successful())
        .groupBy("category_code", "txn_weekday")
        .agg(
            *(
                money_sum(where=channel == name).alias(f"{name}_usd")
                for name in CHANNELS
            ),
            money_sum(where=channel.isNull() | ~channel.isin(*CHANNELS)).alias(
                "other_usd"
            ),
            count("*").alias("total_txns"),
            money_sum().alias("total_amount_usd"),
        )
    )


def rolling_spend(fact: DataFrame) -> DataFrame:
    """Return gap-filled daily spend per category, with 7-day, 30-day and year-to-date totals."""
    date_window = Window.partitionBy("category_code").orderBy("txn_date")
    gap_end_date = coalesce(date_sub(lead("txn_date").over(date_window), 1), "txn_date")
    daily_amount = when(col("spend_date") == col("txn_date"), col("total_amount_usd"))
    windows = {
        "last_7_usd": date_range_window(["category_code"], "spend_date", -6, 0),
        "last_30_usd": date_range_window(["category_code"], "spend_date", -29, 0),
        "year_to_date_usd": cumulative_window(
            ["category_code", year("spend_date")], "spend_date"
        ),
    }
    totals = {
        name: F.sum("day_usd").over(window).cast(TOTAL_TYPE)
        for name, window in windows.items()
    }
    return (
        spend_by(fact, "category_code", "txn_date")
        .withColumn("quiet_until", gap_end_date)
        .withColumn("spend_date", explode(sequence("txn_date", "quiet_until")))
        .select(
            "category_code", "spend_date", coalesce_zero(daily_amount).alias("day_usd")
        )
        .withColumns(totals)
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Compute month-on-month and year-on-year spend growth per category and calendar month."""
    amount = col("total_amount_usd")
    month_window = Window.partitionBy("category_code").orderBy(
        month_index(*map(col, MONTH_KEY))
    )

    def get_prior_amount(months_back: int) -> Column:
        return F.max(amount).over(month_window.rangeBetween(-months_back, -months_back))

    def compute_growth(baseline_col: str) -> Column:
        return safe_divide(amount - col(baseline_col), F.abs(baseline_col))

    return (
        spend_by(fact, "category_code", *MONTH_KEY)
        .drop("total_txns")
        .withColumns(
            {
                "prior_month_usd": get_prior_amount(1),
                "prior_year_usd": get_prior_amount(12),
            }
        )
        .withColumn("month_growth", compute_growth("prior_month_usd"))
        .withColumn("year_growth", compute_growth("prior_year_usd"))
    )


def top_merchants(fact: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` merchants by spend for each month and category."""
    keys = [*MONTH_KEY, "category_code"]
    rank_window = Window.partitionBy(*keys).orderBy(
        desc("total_amount_usd"), "merchant_name"
    )
    return (
        fact.filter(is_successful() & filled("merchant_name"))
        .groupBy(*keys, "merchant_name")
        .agg(
            count("*").alias("total_txns"),
            money_sum().alias("total_amount_usd"),
            count_distinct("customer_id").alias("customers"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            *keys,
            "place",
            "merchant_name",
            "total_txns",
            "total_amount_usd",
            "customers",
        )
    )

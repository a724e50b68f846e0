"""Approximate customer counts and amount percentiles, using sketches to avoid shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.predicates import is_successful
from tallyhouse.operators.marts import MONTH_KEY
from tallyhouse.schemas import TableSpec

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# A percentile's rank error is at most the group's row count divided by this value.
PERCENTILE_ACCURACY = 2000

CUSTOMER_SKETCH_KEY = ("txn_date", *MONTH_KEY, "category_code")
CUSTOMER_SKETCHES = TableSpec(
    "mart",
    "daily_customer_sketches",
    {
        "txn_date": "date",
        "txn_year": "int",
        "txn_month": "int",
        "category_code": "string",
        "total_txns": "bigint",
        "sketch": "binary",
    },
)


def build_customer_sketches(
    fact: DataFrame, keys: Sequence[str] = CUSTOMER_SKETCH_KEY
) -> DataFrame:
    """Count successful rows per key and build a mergeable HLL `sketch` of their customers."""
    # Hash ids first because the sketch would skip empty strings.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    sketch = hll_sketch_agg(customer_hash, HLL_LG_CONFIG_K).alias("sketch")
    return (
        fact.filter(is_successful())
        .groupBy(*keys)
        .agg(count("*").alias("total_txns"), sketch)
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate customers per category and month, per month and per year."""
    levels = [*MONTH_KEY, "category_code"]
    grain = (
        when(grouping("txn_month") == 1, "year")
        .when(grouping("category_code") == 1, "month")
        .otherwise("category")
    )
    return (
        sketches.groupingSets([levels[:1], levels[:2], levels], *levels)
        .agg(
            grain.alias("grain"),
            F.sum("total_txns").alias("total_txns"),
            _estimate_distinct_customers(col("sketch")).alias("customers"),
        )
        .select("grain", *levels, "total_txns", "customers")
    )


def rolling_active_customers(
    fact: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing calendar-day windows ending on each active day."""
    day_offset = col("age")

    def estimate_for_window(days: int) -> Column:
        return _estimate_distinct_customers(
            when(day_offset < days, col("sketch"))
        ).alias(f"customers_{days}d")

    return (
        build_customer_sketches(fact, ["txn_date"])
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("txn_date", day_offset).alias("txn_date"))
        .agg(
            F.sum(when(day_offset == 0, col("total_txns"))).alias("total_txns"),
            *map(estimate_for_window, window_days),
        )
        .filter(col("total_txns").isNotNull())
    )


def amount_percentiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate USD amount percentiles per month and category, without interpolation."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount_usd", probabilities, PERCENTILE_ACCURACY)
    return (
        fact.filter(is_successful())
        .groupBy(*MONTH_KEY, "category_code")
        .agg(
            count("*").alias("total_txns"),
            *(
                quantiles[i].alias(f"p{percentile}_usd")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _estimate_distinct_customers(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))

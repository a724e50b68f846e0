"""Unsupervised per-customer anomaly scoring for transactions. Uses no labels or statuses.

Each transaction is compared with the customer's other transactions (leave-one-out). Profiles are
smoothed towards a population prior, so that a new customer's first payments do not all look
anomalous. Each surprise score is 0 for the customer's most typical behaviour and is scaled like
a log-likelihood ratio against it, so the scores can be summed.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.money import log_amount
from tallyhouse.functions.text import filled, null_as_empty
from tallyhouse.operators.joins import HotKeys, broadcast_if_small
from tallyhouse.runtime.scratch import materialize

SCORE_COMPONENTS = ("amount", "merchant", "channel", "currency", "timing")
SURPRISE_COLUMNS = tuple(f"{component}_surprise" for component in SCORE_COMPONENTS)

# Weight of the population prior in each customer's profile, as a pseudo-count of transactions.
PRIOR_ROWS = 3.0

# One-off merchant visits are common, so their score is capped regardless of history length.
MAX_MERCHANT_SURPRISE = 2.0

_PROFILE_DIMENSIONS = ("channel", "currency")
_MOMENT_COLUMNS = ("rows", "sizes", "squares")
_MIN_VARIANCE = 0.01


def anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return each transaction's surprise scores, their sum, and the top contributing component."""
    component_scores = (
        struct(col(column).alias("surprise"), lit(component).alias("aspect"))
        for component, column in zip(SCORE_COMPONENTS, SURPRISE_COLUMNS)
    )
    return with_surprise_scores(
        fact, fact, "customer_id", "txn_date", "amount_usd"
    ).withColumns(
        {
            "anomaly_score": reduce(add, map(col, SURPRISE_COLUMNS)),
            "main_reason": greatest(*component_scores)["aspect"],
        }
    )


def with_surprise_scores(subset: DataFrame, fact: DataFrame, *keep: str) -> DataFrame:
    """Score a `subset` of `fact`, returning `txn_id`, the `keep` columns and `SURPRISE_COLUMNS`."""
    history = fact.select(*_behaviour_features())
    lookups = {
        ("customer", *_PROFILE_DIMENSIONS): _build_customer_profiles(history),
        ("customer", "merchant"): _repeat_visits(history),
        ("customer", "txn_date"): _find_burst_days(history),
    }
    joined = features = subset.select(
        "txn_id", struct(*keep).alias("kept"), *_behaviour_features()
    )
    for join_keys, lookup in lookups.items():
        joined = HotKeys.find(features, join_keys).join(
            joined, lookup, "txn_id", "left"
        )

    other_txns = col("rows") - 1
    visits = coalesce("visits", lit(1))
    scores = (
        _amount_surprise(other_txns),
        MAX_MERCHANT_SURPRISE * other_txns / (other_txns + PRIOR_ROWS) / visits,
        *map(_categorical_surprise, _PROFILE_DIMENSIONS),
        coalesce("burst", lit(0.0)),
    )
    score_columns = (
        score.alias(column) for score, column in zip(scores, SURPRISE_COLUMNS)
    )
    return joined.select("txn_id", "kept.*", *score_columns)


def _behaviour_features() -> list[Column]:
    """Return the feature columns. A row without a customer ID is treated as its own customer."""
    surrogate_key = xxhash64("txn_id", lit("no customer"))
    customer_key = when(filled("customer_id"), xxhash64("customer_id")).otherwise(
        surrogate_key
    )
    return [
        customer_key.alias("customer"),
        xxhash64("merchant_name").alias("merchant"),
        *map(null_as_empty, _PROFILE_DIMENSIONS),
        col("txn_date"),
        log_amount().alias("size"),
    ]


def _build_customer_profiles(history: DataFrame) -> DataFrame:
    """Return customer totals and the population baseline per customer, channel and currency."""
    log_usd = col("size")
    group_stats = materialize(
        history.groupBy("customer", *_PROFILE_DIMENSIONS).agg(
            count("*").alias("rows"),
            F.sum(log_usd).alias("sizes"),
            F.sum(log_usd * log_usd).alias("squares"),
        )
    )
    customer_window = Window.partitionBy("customer")
    dimension_counts = {
        f"{dimension}_rows": F.sum("rows").over(
            Window.partitionBy("customer", dimension)
        )
        for dimension in _PROFILE_DIMENSIONS
    }
    return (
        group_stats.repartition("customer")
        .withColumns(dimension_counts)
        .withColumns(
            {
                f"top_{name}": F.max(name).over(customer_window)
                for name in dimension_counts
            }
        )
        .withColumns(
            {name: F.sum(name).over(customer_window) for name in _MOMENT_COLUMNS}
        )
        .join(
            broadcast_if_small(_build_population_baseline(group_stats)),
            list(_PROFILE_DIMENSIONS),
        )
    )


def _build_population_baseline(group_stats: DataFrame) -> DataFrame:
    def population_mean(moment: str, *partition_cols: str) -> Column:
        total_rows = F.sum("rows").over(Window.partitionBy())
        return F.sum(moment).over(Window.partitionBy(*partition_cols)) / total_rows

    totals = group_stats.groupBy(*_PROFILE_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _MOMENT_COLUMNS)
    )
    return totals.select(
        *_PROFILE_DIMENSIONS,
        *(
            population_mean("rows", dimension).alias(f"usual_{dimension}")
            for dimension in _PROFILE_DIMENSIONS
        ),
        population_mean("sizes").alias("usual_size"),
        population_mean("squares").alias("usual_square"),
    )


def _repeat_visits(history: DataFrame) -> DataFrame:
    visits = history.groupBy("customer", "merchant").agg(count("*").alias("visits"))
    return visits.filter(col("visits") > 1)


def _find_burst_days(history: DataFrame) -> DataFrame:
    """Find days on which a customer has more transactions than expected.

    `burst` is the Poisson log-likelihood ratio of the day's count, excluding its first transaction.
    """
    customer_window = Window.partitionBy("customer")
    extra = col("extra")
    expected = col("expected")
    extra_on_other_days = F.sum(extra).over(customer_window) - extra
    other_day_count = count("*").over(customer_window) - 1
    burst = extra * log(extra / expected) - extra + expected
    return (
        history.groupBy("customer", "txn_date")
        .agg((count("*") - 1).alias("extra"))
        .withColumn(
            "expected", (extra_on_other_days + 1) / (other_day_count + PRIOR_ROWS)
        )
        .filter(extra > expected)
        .select("customer", "txn_date", burst.alias("burst"))
    )


def _amount_surprise(other_txns: Column) -> Column:
    """Return half the squared z-score of the log amount against the customer's smoothed profile."""
    log_usd = col("size")
    weight = other_txns + PRIOR_ROWS
    mean = (col("sizes") - log_usd + PRIOR_ROWS * col("usual_size")) / weight
    mean_square = (
        col("squares") - log_usd * log_usd + PRIOR_ROWS * col("usual_square")
    ) / weight
    return (
        F.pow(log_usd - mean, 2)
        / greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
        / 2
    )


def _categorical_surprise(dimension: str) -> Column:
    """Return the log frequency ratio of the customer's top channel or currency to this row's."""
    prior = PRIOR_ROWS * col(f"usual_{dimension}")
    return log(
        (col(f"top_{dimension}_rows") - 1 + prior)
        / (col(f"{dimension}_rows") - 1 + prior)
    )

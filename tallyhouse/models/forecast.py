"""Daily transaction volume per category, forecast as a recent level times seasonal factors.

Day-of-week seasonality is estimated across all categories and then adjusted per category.
Day-of-month seasonality (wages, rent) is estimated per category. Factors are shrunk towards 1
when volume is low, so that small categories do not overfit to noise.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    dayofmonth,
    explode,
    least,
    lit,
    sequence,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.dates import date_range_window
from tallyhouse.functions.predicates import is_successful
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.scratch import materialize

LEVEL_HALF_LIFE_DAYS = 14

# Expected transaction count at which an observed seasonal factor is shrunk halfway towards 1.
SEASONALITY_PRIOR_WEIGHT = 100.0


def forecast_volume(
    fact: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Return `forecast_txns` and `actual_txns` per category and day, from `start_date` onwards.

    The model is fitted on earlier dates only. Categories with no earlier data are omitted.
    """
    day = col("spend_date")
    is_past = day < start_date
    trend_window = date_range_window(["category_code"], "spend_date", -14, 13)
    series = (
        _daily_counts(fact, start_date, start_date + timedelta(horizon_days - 1))
        .withColumn("past", when(is_past, col("actual_txns")))
        .withColumn("trend", when(is_past, avg("past").over(trend_window)))
        .withColumn("pattern", lit(1.0))
        .transform(_refine_seasonality, weekday(day))
        .transform(_refine_seasonality, "category_code", weekday(day))
        .transform(_refine_seasonality, "category_code", dayofmonth(day))
    )

    def decayed_sum(column: str) -> Column:
        weight = F.pow(0.5, datediff(lit(start_date), day) / LEVEL_HALF_LIFE_DAYS)
        weighted = when(is_past, weight * col(column))
        return F.sum(weighted).over(Window.partitionBy("category_code"))

    level = decayed_sum("past") / decayed_sum("pattern")
    forecast = (level * col("pattern")).alias("forecast_txns")
    return series.select("category_code", day, "actual_txns", forecast).filter(~is_past)


def _refine_seasonality(series: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Scale `pattern` by each partition's smoothed ratio of observed to expected volume."""
    window = Window.partitionBy(*partition_cols)
    observed = zeroifnull(F.sum("past").over(window))
    expected = zeroifnull(F.sum(col("trend") * col("pattern")).over(window))
    factor = (observed + SEASONALITY_PRIOR_WEIGHT) / (
        expected + SEASONALITY_PRIOR_WEIGHT
    )
    return series.withColumn("pattern", col("pattern") * factor)


def _daily_counts(fact: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return zero-filled daily success counts to `end_date` per category seen before `start_date`."""
    counts = materialize(
        fact.filter(is_successful())
        .groupBy("category_code", col("txn_date").alias("spend_date"))
        .agg(count("*").alias("actual_txns"))
    )
    # Zero-pad short histories, so a rare code first seen yesterday is not assumed to occur daily.
    history_start = least(
        "first_seen", lit(start_date - timedelta(LEVEL_HALF_LIFE_DAYS))
    )
    dates = explode(sequence(history_start, lit(end_date)))
    date_spine = (
        counts.groupBy("category_code")
        .agg(F.min("spend_date").alias("first_seen"))
        .filter(col("first_seen") < start_date)
        .select("category_code", dates.alias("spend_date"))
    )
    return null_safe_join(date_spine, counts, date_spine.columns, "left").fillna(
        0, ["actual_txns"]
    )

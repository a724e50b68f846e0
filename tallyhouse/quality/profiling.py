"""Data profiling: missing values, frequent values, conflicting duplicates and arrival lag."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.marts import MONTH_KEY
from tallyhouse.operators.sketches import approx_top_k
from tallyhouse.schemas import TRANSACTION_COLUMNS


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each string column: null, empty and padded counts, cardinality, max length, mode."""
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    placeholder_rows = df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name"), lit(0).alias("n")
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-col("n")).alias("rank"), value))
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_rows"),
            count_rows_where(value == "").alias("empty_rows"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_rows"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rank"]).alias("top_rows"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find values making up at least `min_share` of a column, in one pass using top-k sketches.

    The count error is below `min_share / 20` of the total. The cutoff is lowered by that tolerance,
    so there are no false negatives and no value below `0.9 * min_share` is returned.
    """
    tolerance = min_share / 20
    cutoff = min_share - tolerance
    summary = approx_top_k(
        df.select(*columns), math.ceil(2 / cutoff), math.ceil(3.5 / tolerance)
    )
    return (
        summary.unpivot("total_rows", list(columns), "column_name", "candidates")
        .select("*", inline("candidates").alias("key_value", "approx_rows"))
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") >= cutoff * col("total_rows"))
        )
        .select("column_name", "key_value", "approx_rows")
    )


def find_duplicate_conflicts(staged: DataFrame) -> DataFrame:
    """Count the distinct variants of each duplicated `txn_id` and list the columns that differ."""
    compared_columns = TRANSACTION_COLUMNS[1:]

    def name_if_differing(column: str) -> Column:
        partly_null = count(column).between(1, count("*") - 1)
        return when(partly_null | (F.min(column) != F.max(column)), lit(column))

    txns = staged.withColumn("txn_id", null_as_empty("txn_id"))
    duplicate_ids = (
        txns.groupBy("txn_id").count().filter(col("count") > 1).select("txn_id")
    )
    variants = (
        salted_join(txns, duplicate_ids, ["txn_id"], "id", "left_semi")
        .groupBy("txn_id", *compared_columns)
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    return variants.groupBy("txn_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("variants"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        concat_ws(",", *map(name_if_differing, compared_columns)).alias("differing"),
    )


def arrival_lag(
    fact: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of transaction-to-load lag in days, per month and channel.

    Uses a cumulative histogram of whole days to avoid sorting the rows of each group.
    """
    keys = [*MONTH_KEY, "channel"]
    lag = datediff(col("created_at").cast("date"), "txn_date").alias("lag")
    window = Window.partitionBy(*keys)
    histogram = (
        fact.groupBy(*keys, lag)
        .agg(count("*").alias("n"))
        .withColumn("reached", F.sum("n").over(window.orderBy("lag")))
        .withColumn("all", F.sum("n").over(window))
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = col("reached") * 100 >= col("all") * percent
        return F.min(when(reaches_percentile, col("lag"))).alias(f"p{percent}_days")

    return histogram.groupBy(*keys).agg(
        F.sum("n").alias("txns"),
        F.sum(when(col("lag") > 1, col("n")).otherwise(0)).alias("late_txns"),
        *map(percentile, percentiles),
        F.max("lag").alias("max_days"),
    )

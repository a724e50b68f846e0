"""Approximate top-k values using fixed-size sketches instead of exact per-value counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, lit, spark_partition_id

# Merge sketches in two stages so that no single task receives a sketch from every input partition.
_MERGE_GROUPS = 256


def approx_top_k(df: DataFrame, k: int, max_items_tracked: int) -> DataFrame:
    """Return one row with `total_rows` and an array of the `k` most frequent values per column.

    Entries are structs of `item` and `count`; null counts as an item. The error in each count is at
    most 3.5 / `max_items_tracked` of the total row count. Returns no rows if `df` is empty.
    """

    def apply_to_columns(function_name: str, size: int) -> list[Column]:
        return [
            call_function(function_name, name, lit(size)).alias(name)
            for name in df.columns
        ]

    return (
        df.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("total_rows"),
            *apply_to_columns("approx_top_k_accumulate", max_items_tracked),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("total_rows").alias("total_rows"),
            *apply_to_columns("approx_top_k_combine", max_items_tracked),
        )
        .select("total_rows", *apply_to_columns("approx_top_k_estimate", k))
    )

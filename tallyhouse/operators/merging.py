"""Key-based deduplication and upsert helpers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.operators.joins import null_safe_join


def latest_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys and `columns` of the latest row per key, as determined by `order`.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    latest = max_by(struct(*columns), struct(*order)).alias("latest")
    return df.groupBy(*keys).agg(latest).select("*", "latest.*").drop("latest")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Upsert `updates`, which must have one row per key, into `target` using a null-safe join.

    Matched rows have only `update_columns` overwritten, even with nulls. Inserted rows take every
    column present in `updates` and are null in the rest. `updated_at` is set on both.
    """
    source_columns = [column for column in updates.columns if column not in keys]
    joined_df = null_safe_join(
        target.withColumn("is_stored", lit(True)),
        updates.select(*keys, struct(*source_columns).alias("update")),
        keys,
        "full",
    )
    has_update = col("update").isNotNull()
    is_new = col("is_stored").isNull()

    def merge_column(column: str) -> Column:
        if column == "updated_at":
            return when(has_update, timestamp_ntz_literal(run_time)).otherwise(
                col(column)
            )
        if column in source_columns:
            use_update = has_update if column in update_columns else is_new
            return when(use_update, col("update")[column]).otherwise(col(column))
        return col(column)

    return joined_df.select(
        *(merge_column(column).alias(column) for column in target.columns)
    )


def next_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return df.agg(coalesce(F.max(column), lit(0))).first()[0] + 1

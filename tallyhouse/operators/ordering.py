"""Row numbers, running totals, lags and medians that avoid sorting a whole group in one task.

Each group is split into blocks that are contiguous in the sort order. Blocks are processed in
parallel, and cross-block computation uses only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    lit,
    log1p,
    row_number,
    signum,
    spark_partition_id,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import null_safe_join
from tallyhouse.runtime.scratch import materialize

Order = Sequence[Column | str]

RANGE_COLUMN = "range"
_BLOCK_COLUMN = "block"


def cumulative_window(keys: Order, *order: Column | str) -> WindowSpec:
    """Return a per-key window up to and including the current row. Use only for small groups."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def assign_range_blocks(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows evenly by `order` and add the partition id as `RANGE_COLUMN`."""
    # Range boundaries are sampled, so materialize the result to keep block ids stable on reuse.
    return materialize(
        rows.repartitionByRange(*order).withColumn(RANGE_COLUMN, spark_partition_id())
    )


def add_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Order,
    measures: Mapping[str, Column],
    nullable: bool = True,
) -> DataFrame:
    """Add each measure's running total per key, ordered by `block` and then `order`.

    If keys and blocks are never null, `nullable=False` lets the join reuse the window's shuffle.
    """
    block_keys = [*keys, _BLOCK_COLUMN]
    blocked_df = rows.withColumn(_BLOCK_COLUMN, block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .select(
            *block_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"carried_{name}")
                for name in measures
            ),
        )
        .dropna(how="all", subset=[f"carried_{name}" for name in measures])
    )
    local_totals = {
        name: F.sum(value).over(cumulative_window(block_keys, *order))
        for name, value in measures.items()
    }
    join_fn = null_safe_join if nullable else DataFrame.join
    joined_df = join_fn(
        blocked_df.withColumns(local_totals), offsets_df, block_keys, "left"
    )
    totals = [
        (col(name) + zeroifnull(f"carried_{name}")).alias(name) for name in measures
    ]
    return joined_df.select(*rows.columns, *totals)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Order,
    value: Column,
    name: str,
) -> DataFrame:
    """Add the lag of `value` per key as column `name`, ordered by `block` and then `order`."""
    block_keys = [*keys, _BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    blocked_df = rows.withColumn(_BLOCK_COLUMN, block).withColumns(
        {
            name: lag(value).over(block_window),
            "is_first": lag(lit(False), default=True).over(block_window),
            "is_last": lead(lit(False), default=True).over(block_window),
        }
    )
    previous_block_value = lag(value).over(
        Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    )
    boundaries_df = blocked_df.filter("is_last").select(
        *block_keys, previous_block_value.alias("carried")
    )
    previous_value = when(col("is_first"), col("carried")).otherwise(col(name))
    return null_safe_join(blocked_df, boundaries_df, block_keys, "inner").select(
        *rows.columns, previous_value.alias(name)
    )


def assign_ids(rows: DataFrame, order: Sequence[str], start: int = 1) -> DataFrame:
    """Add a consecutive `id` from `start`, with one block per value of the first sort column."""
    numbered_df = add_running_totals(rows, [], col(order[0]), order, {"id": lit(1)})
    return numbered_df.withColumn("id", col("id") + (start - 1))


def add_rank(summary: DataFrame, *order: Column | str) -> DataFrame:
    """Prepend a 1-based row number, `place`, to a small summary (one row per code or month)."""
    return summary.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def top_rows(rows: DataFrame, limit: int, *order: Column | str) -> DataFrame:
    """Return the top `limit` rows, ranked in `place`. Each task emits only its local top rows."""
    return add_rank(rows.orderBy(*order).limit(limit), *order)


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    min_rows: int = 1,
) -> DataFrame:
    """Compute the exact `median` of `value` per key, using `weight` as each row's frequency.

    Takes the lower of two middle values and omits keys whose total weight is below `min_rows`.
    Counts per magnitude bucket locate the median's bucket, so only that bucket is sorted.
    """
    bucketed_df = histogram.withColumn("band", magnitude_bucket(col(value)))
    preceding_count = F.sum("rows").over(cumulative_window(keys, "band")) - col("rows")
    median_rank = floor((col("all_rows") + 1) / 2)
    median_buckets_df = (
        bucketed_df.groupBy(*keys, "band")
        .agg(F.sum(weight).alias("rows"))
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy(*keys)))
        .filter(col("all_rows") >= min_rows)
        .withColumn("rank_in_band", median_rank - preceding_count)
        .filter(col("rank_in_band").between(1, col("rows")))
        .select(*keys, "band", "rank_in_band")
    )
    return (
        bucketed_df.join(median_buckets_df, [*keys, "band"])
        .withColumn(
            "reached",
            F.sum(weight).over(cumulative_window(keys, value)) >= col("rank_in_band"),
        )
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min(value).alias("median"))
    )


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket id, non-decreasing in `value`. Each bucket spans about 1%."""
    number = value.cast("double")
    return floor(signum(number) * log1p(F.abs(number)) * 100)

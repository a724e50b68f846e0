"""Join helpers: broadcast lookups, null-safe joins, salted joins and as-of joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    last,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.sketches import approx_top_k
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import get_shuffle_parallelism

SALT_COLUMN = "salt"
MAX_PIECES = 8192

# Lookup rows are narrow, so a broadcast of this size takes tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, known_row_count: int | None = None) -> DataFrame:
    """Broadcast a lookup table if it is within the row limit; otherwise rebalance it.

    Joins to transactions on a code, day or file are inherently skewed, so a broadcast is
    preferred. Rebalancing a larger table lets AQE split the join's skewed partitions.
    """
    row_count = df.count() if known_row_count is None else known_row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("rebalance")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal."""
    right_aliases = {key: f"right_{key}" for key in keys}

    def join_condition(key: str) -> Column:
        # Only plain equality can reuse the partitioning of a side that was just grouped by the key.
        both_nullable = left.schema[key].nullable and right.schema[key].nullable
        left_key = col(key)
        right_key = col(right_aliases[key])
        return (
            left_key.eqNullSafe(right_key) if both_nullable else left_key == right_key
        )

    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), list(map(join_condition, keys)), how
    )
    if how in ("full", "right"):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def semi_join_on_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    source_row_count: int | None = None,
) -> DataFrame:
    """Filter a large `target` to the keys present in `source`, using a null-safe semi join.

    A small key set is broadcast. A large one is first intersected with the target's keys, which
    shuffles only the key columns, then materialized so Spark plans the join from its actual size.
    """
    source_keys_df = source.select(*keys)
    if (
        source_keys_df.count() if source_row_count is None else source_row_count
    ) <= MAX_BROADCAST_ROWS:
        source_keys_df = broadcast(source_keys_df)
    else:
        target_keys_df = target.select(*keys).distinct()
        source_keys_df = materialize(
            null_safe_join(target_keys_df, source_keys_df.distinct(), keys, "left_semi")
        )
    return null_safe_join(target, source_keys_df, keys, "left_semi")


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys that have too many rows for a single task.

    `salts` maps each hot key's hash to the number of salt buckets needed to limit each bucket to
    half a shuffle partition. Other keys are not salted, so the other side of a join grows by at
    most a few rows per partition. A misclassified key affects performance, never correctness.
    """

    keys: tuple[str, ...]
    salts: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass over the key columns, using a fixed-size sketch."""
        num_buckets = min(2 * get_shuffle_parallelism(df.sparkSession), MAX_PIECES)
        sketch_df = approx_top_k(
            df.select(xxhash64(*keys).alias("key")), num_buckets, 8 * num_buckets
        )
        total_rows, top_keys = next(iter(sketch_df.collect()), (0, []))
        salt_counts = {
            key: math.ceil(num_buckets * count / total_rows) for key, count in top_keys
        }
        return cls(
            tuple(keys),
            {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1},
        )

    def contains(self, *columns: str) -> Column:
        """Return whether `columns` (the key columns by default) hold a hot key."""
        return xxhash64(*(columns or self.keys)).isin(list(self.salts))

    def scatter(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Add a `salt` that splits hot keys by a hash of `salt_by`, deterministic on retry."""
        return df.withColumn(SALT_COLUMN, pmod(F.hash(salt_by), self._salt_count()))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        return lookup.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._salt_count() - 1))
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join `df` to a `lookup` with few rows per key. `how` must be inner or a left variant."""
        if not self.salts:
            return df.join(lookup, list(self.keys), how)
        joined_df = self.scatter(df, salt_by).join(
            self.replicate(lookup), [*self.keys, SALT_COLUMN], how
        )
        return joined_df.drop(SALT_COLUMN)

    def _salt_count(self) -> Column:
        if not self.salts:
            return lit(1)
        counts_by_hash = map_from_arrays(
            lit(list(self.salts)), lit(list(self.salts.values()))
        )
        return when(self.contains(), counts_by_hash[xxhash64(*self.keys)]).otherwise(1)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup with few rows per key, salting hot keys by `salt_by`.

    AQE does not split a skewed partition when the other side comes directly from an
    aggregation on the same key, which is the usual case here.
    """
    return HotKeys.find(df, keys).join(df, lookup, salt_by, how)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    forward: bool = False,
) -> DataFrame:
    """Add `match` to each left row: the latest right row with the same key at or before `time`.

    With `forward`, use the earliest at or after `time`. `match` is a struct of the right row's
    non-key columns, or null if unmatched. Each key is sorted in a single task, so first aggregate
    both sides to one row per key and day; the number of days then bounds even the hottest key.
    """
    payload = struct(*(column for column in right.columns if column not in keys))
    candidates_df = right.dropna(subset=list(keys)).select(
        *keys, time, payload.alias("mark")
    )
    order = desc(time) if forward else asc(time)
    window = (
        Window.partitionBy(*keys)
        .orderBy(order, col("mark").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        left.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn("match", last("mark", ignorenulls=True).over(window))
        .filter(col("mark").isNull())
        .drop("mark")
    )

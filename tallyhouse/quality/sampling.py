"""Stratified sampling for manual audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.runtime.scratch import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per stratum (all rows if fewer), adding `stratum_rows` and `weight`.

    Selects the rows with the lowest hash of their unique `key`, so sampling is uniform within a
    stratum and deterministic for a given input. Change `seed` to get a different sample.
    """
    stratum_counts = materialize(
        df.groupBy(*strata).agg(count("*").alias("stratum_rows"))
    )
    stratum_rows = col("stratum_rows")
    normalized_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5

    # Pre-filter by hash so that only about this many rows are sorted, however large the stratum.
    # The probability that fewer than `size` rows pass the filter is below e^-100.
    expected_candidates = 4 * size + 100
    sample_rank = row_number().over(
        Window.partitionBy(*strata).orderBy(normalized_hash, key)
    )
    return (
        null_safe_join(df, broadcast_if_small(stratum_counts), strata, "inner")
        .filter(normalized_hash * stratum_rows <= expected_candidates)
        .withColumn("draw", sample_rank)
        .filter(col("draw") <= size)
        .drop("draw")
        .withColumn("weight", stratum_rows / least(stratum_rows, lit(size)))
    )

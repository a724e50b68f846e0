"""Skew handling for exact duplicate rows, which hash partitioning cannot spread across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, least, lit, sequence

from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import get_shuffle_parallelism

# An id is considered skewed if it has more rows than this. Null counts as an id.
CROWDED_ROWS = 8

_PORTION_ROWS = 4096


def add_copy_index(
    rows: DataFrame, id_column: str, enough: int | None = None
) -> DataFrame:
    """Add `copy`, a 1-based index over the identical rows of a skewed id, or 0 for all other rows.

    Duplicates are counted before the shuffle and then regenerated in batches, so the indices are
    deterministic across retries. `enough` caps the copies regenerated per row, for callers whose
    result is unaffected by further duplicates. If no id is skewed, only the id column is read here.
    """
    skewed_ids = (
        rows.groupBy(id_column)
        .count()
        .filter(col("count") > CROWDED_ROWS)
        .drop("count")
    )
    unindexed = rows.withColumn("copy", lit(0).cast("long"))
    if not (num_skewed := skewed_ids.count()):
        return unindexed

    skewed_ids = broadcast_if_small(materialize(skewed_ids), num_skewed)
    first = col("first_copy")
    last = col("last_copy")
    batches = (
        null_safe_join(rows, skewed_ids, [id_column], "left_semi")
        .groupBy(rows.columns)
        .agg(least(count("*"), lit(enough)).alias("last_copy"))
        .withColumn("first_copy", explode(sequence(lit(1), last, lit(_PORTION_ROWS))))
        .repartition(get_shuffle_parallelism(rows.sparkSession), *rows.columns, first)
    )
    copy_index = explode(sequence(first, least(first + _PORTION_ROWS - 1, last)))
    indexed = materialize(batches.select(*rows.columns, copy_index.alias("copy")))
    return null_safe_join(unindexed, skewed_ids, [id_column], "left_anti").union(
        indexed
    )

"""Build the fact table from staged rows, deduplicated by transaction id.

Sources may send an id more than once. The first valid record supplies the transaction's
attributes and the last valid record supplies its USD amount. A transaction is flagged as a
duplicate if any record, valid or not, precedes that last valid one. Null ids are treated as ''.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.cleaning import (
    LARGE_THRESHOLD_USD,
    add_date_parts,
    flag_large,
    parse_and_convert,
    rejection_reason,
)
from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.schemas import FACT_TRANSACTIONS

FIRST_COPY_COLUMNS = (
    "account_id",
    "customer_id",
    "txn_date",
    "amount_original",
    "currency",
    "txn_type",
    "merchant_name",
    "category_code",
    "status",
    "channel",
)

# Each min_by shuffles its own copy of the staging id, so these columns share a single struct.
# Columns that reports group or filter by are aggregated separately so Spark can prune the rest.
_DETAIL_COLUMNS = (
    "account_id",
    "amount_original",
    "currency",
    "txn_type",
    "channel",
    "merchant_name",
)

# Staging ids are unique, so a block of this many bits holds at most 65,536 rows per `txn_id`.
_ID_BLOCK_BITS = 16


def build_fact(
    staged: DataFrame,
    rates: DataFrame,
    run_time: datetime,
    threshold: float = LARGE_THRESHOLD_USD,
) -> DataFrame:
    """Build a load's fact rows with a single shuffle. `rates` must have one row per currency."""
    return finalize_fact(
        merge_duplicates(prepare_merge_rows(staged, rates), threshold), run_time
    )


def preview_fact(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Build a load's fact rows without `created_at`, for reports that need no load time."""
    merged_df = filter_loadable(merge_duplicates(prepare_merge_rows(staged, rates)))
    return merged_df.select(*FACT_TRANSACTIONS.types_without("created_at"))


def prepare_merge_rows(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Parse each staged row and project it to the input schema of `merge_duplicates`."""
    valid_id = when(col("is_valid"), col("id"))
    return (
        parse_and_convert(staged, rates)
        .withColumnRenamed("merchant_category", "category_code")
        .select(
            null_as_empty("txn_id"),
            *FIRST_COPY_COLUMNS,
            "amount_usd",
            col("id").alias("first_id"),
            valid_id.alias("first_valid_id"),
            valid_id.alias("last_valid_id"),
            lit(1).cast("bigint").alias("copies"),
            col("is_valid").cast("bigint").alias("valid_copies"),
        )
    )


def merge_duplicates(
    df: DataFrame, threshold: float = LARGE_THRESHOLD_USD
) -> DataFrame:
    """Deduplicate by `txn_id`; ids with no valid record are kept with null values.

    The merge is associative and commutative, so its output can be merged with further records.
    This lets Spark partially aggregate hot keys before the shuffle, and streams merge per batch.
    """
    details = min_by(struct(*_DETAIL_COLUMNS), "first_valid_id")

    def first_valid_value(column: str) -> Column:
        return (
            details[column]
            if column in _DETAIL_COLUMNS
            else min_by(column, "first_valid_id")
        )

    merged_df = df.groupBy("txn_id").agg(
        *(first_valid_value(column).alias(column) for column in FIRST_COPY_COLUMNS),
        max_by("amount_usd", "last_valid_id").alias("amount_usd"),
        F.min("first_id").alias("first_id"),
        F.min("first_valid_id").alias("first_valid_id"),
        F.max("last_valid_id").alias("last_valid_id"),
        F.sum("copies").alias("copies"),
        F.sum("valid_copies").alias("valid_copies"),
    )
    flagged_df = merged_df.withColumn(
        "is_duplicate", col("last_valid_id") > col("first_id")
    )
    return flag_large(add_date_parts(flagged_df), threshold)


def filter_loadable(merged_df: DataFrame) -> DataFrame:
    """Filter the output of `merge_duplicates` to ids with at least one valid record."""
    return merged_df.filter(col("valid_copies") > 0)


def finalize_fact(merged_df: DataFrame, run_time: datetime) -> DataFrame:
    """Conform the loadable rows from `merge_duplicates` to the fact schema, applying defaults."""
    return apply_defaults(filter_loadable(merged_df), FACT_TRANSACTIONS, run_time)


def load_counter_aggregates() -> list[Column]:
    """Return aggregates that compute load metrics from per-id `copies` and `valid_copies`."""
    row_count = col("copies")
    valid_count = col("valid_copies")
    counts = {
        "rows_read": row_count,
        "loaded": valid_count,
        "duplicates": row_count - 1,
        "errors": row_count - valid_count,
    }
    sums = [
        coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()
    ]
    return [*sums, F.count(when(valid_count > 0, 1)).alias("fact_rows")]


def transform_counters(staged: DataFrame) -> DataFrame:
    """Return one row with the transform's read, loaded, duplicate, error and fact row counts."""
    counts_df = staged.groupBy(null_as_empty("txn_id")).agg(
        F.count("*").alias("copies"),
        count_if(rejection_reason().isNull()).alias("valid_copies"),
    )
    return counts_df.agg(*load_counter_aggregates())


def flag_duplicates(staged: DataFrame) -> DataFrame:
    """Number rows per `txn_id` as `occurrence` and flag all but the first as `is_duplicate`."""
    numbered_df = add_running_totals(
        staged.withColumn("copy_of", null_as_empty("txn_id")),
        keys=["copy_of"],
        block=shiftright("id", _ID_BLOCK_BITS),
        order=["id"],
        measures={"occurrence": lit(1)},
        nullable=False,
    )
    return numbered_df.drop("copy_of").withColumn("is_duplicate", col("occurrence") > 1)


def merge_into_fact(target: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert fact rows. Matched ids update only the USD amount and the large and duplicate flags.

    The result has the columns of `target`, which may be any subset that includes `txn_id`.
    """
    value_columns = [column for column in target.columns if column != "txn_id"]
    joined_df = target.select("txn_id", struct(*value_columns).alias("old")).join(
        new.select("txn_id", struct(*value_columns).alias("new")), "txn_id", "full"
    )
    earliest = coalesce("old", "new")
    latest = coalesce("new", "old")
    is_matched = col("old").isNotNull() & col("new").isNotNull()
    updates = {
        "amount_usd": latest["amount_usd"],
        "is_large_txn": latest["is_large_txn"],
        "is_duplicate": is_matched | earliest["is_duplicate"],
    }
    return joined_df.select(
        "txn_id",
        *(updates.get(name, earliest[name]).alias(name) for name in value_columns),
    )


def filter_transactions(
    fact: DataFrame,
    status: str | None = None,
    large: bool | None = None,
    duplicate: bool | None = None,
) -> DataFrame:
    """Return the fact rows that match all filters, ignoring any set to None."""
    filters = {"status": status, "is_large_txn": large, "is_duplicate": duplicate}
    for column, value in filters.items():
        if value is not None:
            fact = fact.filter(col(column) == value)
    return fact

"""Build the daily category mart, the monthly volume mart and their reports.

Both marts cover successful transactions only. "Spend" is the signed sum over all transaction
types and includes rows flagged as duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
)

from tallyhouse.functions.money import money_mean, money_sum
from tallyhouse.functions.predicates import is_credit, is_debit, is_successful
from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.dimensions import join_categories
from tallyhouse.operators.merging import next_id, upsert
from tallyhouse.operators.ordering import assign_ids, top_rows, add_rank
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import DAILY_MART, MONTHLY_MART, TableSpec

MONTH_KEY = ("txn_year", "txn_month")
DAILY_MEASURES = ("total_txns", "total_amount_usd", "avg_txn_amount", "max_txn_amount")
MONTHLY_MEASURES = (
    "total_txns",
    "total_amount_usd",
    "avg_daily_txns",
    "total_customers",
    "credit_txns",
    "debit_txns",
)


def spend_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Aggregate successful transactions by `keys` into `total_txns` and `total_amount_usd`."""
    aggregates = (count("*").alias("total_txns"), money_sum().alias("total_amount_usd"))
    return fact.filter(is_successful()).groupBy(*keys).agg(*aggregates)


def spend_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up the output of `spend_by` to a coarser grain."""
    return [
        F.sum("total_txns").alias("total_txns"),
        money_sum("total_amount_usd").alias("total_amount_usd"),
    ]


def daily_totals(fact: DataFrame) -> DataFrame:
    """Compute count, sum, mean and maximum per day and category code. Supports streaming input."""
    return (
        fact.filter(is_successful())
        .groupBy(col("txn_date").alias("spend_date"), "category_code")
        .agg(
            count("*").alias("total_txns"),
            money_sum().alias("total_amount_usd"),
            money_mean().alias("avg_txn_amount"),
            F.max("amount_usd").alias("max_txn_amount"),
        )
    )


def daily_category_spend(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the daily mart's measures, joining category names after aggregation."""
    enriched_df = join_categories(daily_totals(fact), categories)
    return enriched_df.select(
        "spend_date", "category_code", "category_name", *DAILY_MEASURES
    )


def monthly_volume(fact: DataFrame) -> DataFrame:
    """Compute the monthly mart's measures; `avg_daily_txns` is the truncated mean per active day.

    Days and customers are counted separately. Two distinct counts in one aggregation would make
    Spark expand every row threefold; this way only the customer count needs a large shuffle.
    """
    successful_df = fact.filter(is_successful())
    daily_df = successful_df.groupBy(*MONTH_KEY, "txn_date").agg(
        count("*").alias("total_txns"),
        money_sum().alias("total_amount_usd"),
        count_if(is_credit()).alias("credit_txns"),
        count_if(is_debit()).alias("debit_txns"),
    )
    avg_daily_txns = call_function("div", F.sum("total_txns"), count("*"))
    monthly_df = daily_df.groupBy(*MONTH_KEY).agg(
        *spend_rollup_aggregates(),
        avg_daily_txns.cast(MONTHLY_MART.types["avg_daily_txns"]).alias(
            "avg_daily_txns"
        ),
        F.sum("credit_txns").alias("credit_txns"),
        F.sum("debit_txns").alias("debit_txns"),
    )
    customer_counts_df = successful_df.groupBy(*MONTH_KEY).agg(
        count_distinct("customer_id").alias("total_customers")
    )
    return monthly_df.join(customer_counts_df, list(MONTH_KEY)).select(
        *MONTH_KEY, *MONTHLY_MEASURES
    )


def build_mart_rows(
    metrics: DataFrame, spec: TableSpec, run_time: datetime
) -> DataFrame:
    """Build mart rows for a full refresh, adding ids from 1 in key order and `updated_at`."""
    return apply_defaults(
        assign_ids(materialize(metrics), spec.unique_key), spec, run_time
    )


def upsert_daily_mart(
    mart: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert daily measures into the mart. Existing rows keep their id and category name.

    Existing rows are deduplicated by date and category code (null-safe), keeping the lowest id.
    """
    return _upsert_mart(mart, updates, DAILY_MART.unique_key, DAILY_MEASURES, run_time)


def upsert_monthly_mart(
    mart: DataFrame, updates: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert monthly measures into the mart. Existing months keep their id."""
    return _upsert_mart(
        mart, updates, MONTHLY_MART.unique_key, MONTHLY_MEASURES, run_time
    )


def find_duplicate_rows(mart: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate rows that an upsert would drop: all but the lowest id per key."""
    return _rank_within_key(mart, key).filter(col("copy") > 1).drop("copy")


def monthly_report(monthly_mart: DataFrame) -> DataFrame:
    """Return the monthly measures, numbered chronologically in `place`."""
    return add_rank(monthly_mart.select(*MONTH_KEY, *MONTHLY_MEASURES), *MONTH_KEY)


def category_summary(daily_mart: DataFrame) -> DataFrame:
    """Return totals per category, ranked (`place`) by spend.

    `avg_txn` is the unweighted mean of the daily means, so days count equally regardless of volume.
    """
    totals_df = daily_mart.groupBy("category_code", "category_name").agg(
        F.sum("total_txns").alias("total_txns"),
        money_sum("total_amount_usd").alias("total_spend_usd"),
        money_mean("avg_txn_amount").alias("avg_txn"),
    )
    tiebreakers = [asc_nulls_last("category_code"), asc_nulls_last("category_name")]
    return add_rank(totals_df, desc("total_spend_usd"), *tiebreakers)


def top_categories(daily_mart: DataFrame, limit: int = 3) -> DataFrame:
    """Return the category codes with the highest `total` spend."""
    totals_df = daily_mart.groupBy("category_code").agg(
        money_sum("total_amount_usd").alias("total")
    )
    return top_rows(totals_df, limit, desc("total"), asc_nulls_last("category_code"))


def _rank_within_key(mart: DataFrame, key: Sequence[str]) -> DataFrame:
    return mart.withColumn(
        "copy", row_number().over(Window.partitionBy(*key).orderBy("id"))
    )


def _upsert_mart(
    mart: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    measures: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    deduped_df = _rank_within_key(mart, key).filter(col("copy") == 1).drop("copy")
    merged_df = materialize(upsert(deduped_df, updates, key, measures, run_time))
    is_new = col("id").isNull()
    inserts_df = assign_ids(
        merged_df.filter(is_new).drop("id"), key, start=next_id(mart)
    )
    return merged_df.filter(~is_new).unionByName(inserts_df)

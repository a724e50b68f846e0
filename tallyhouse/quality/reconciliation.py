"""Reconciliation of row counts and USD totals between warehouse layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, month, when, year

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.predicates import is_successful
from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.cleaning import parse_and_convert
from tallyhouse.operators.facts import merge_into_fact
from tallyhouse.operators.marts import MONTH_KEY
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import TOTAL_TYPE


def reconcile_staging_with_fact(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Break down staged rows and USD totals per load date into rejected, superseded and kept.

    A valid row is superseded by any later valid row with the same `txn_id`, on any load date.
    """
    converted = parse_and_convert(staged, rates).withColumn(
        "load_date", col("loaded_at").cast("date")
    )
    converted = materialize(
        converted.select("id", "txn_id", "load_date", "is_valid", "amount_usd")
    )
    valid_id = when(col("is_valid"), col("id"))
    latest_records = converted.groupBy(null_as_empty("txn_id")).agg(
        *(
            max_by(column, valid_id).alias(column)
            for column in ("load_date", "amount_usd")
        )
    )
    deduplicated_totals = latest_records.groupBy("load_date").agg(
        count("*").alias("kept"), money_sum().alias("kept_usd")
    )
    staged_totals = converted.groupBy("load_date").agg(
        count("*").alias("rows_read"),
        count_if("is_valid").alias("valid"),
        money_sum().alias("valid_usd"),
    )
    return (
        staged_totals.join(deduplicated_totals, "load_date", "left")
        .fillna(0, ["kept", "kept_usd"])
        .select(
            "load_date",
            "rows_read",
            (col("rows_read") - col("valid")).alias("rejected"),
            (col("valid") - col("kept")).alias("superseded"),
            "kept",
            (col("valid_usd") - col("kept_usd"))
            .cast(TOTAL_TYPE)
            .alias("superseded_usd"),
            "kept_usd",
        )
    )


def reconcile_marts_with_fact(
    fact: DataFrame, daily_mart: DataFrame, monthly_mart: DataFrame
) -> DataFrame:
    """Compare monthly transaction counts and USD totals across the fact table and both marts."""
    measures = ("total_txns", "total_amount_usd")
    sources = {
        "fact": fact.filter(is_successful()).select(*MONTH_KEY, lit(1), "amount_usd"),
        "daily": daily_mart.select(year("spend_date"), month("spend_date"), *measures),
        "monthly": monthly_mart.select(*MONTH_KEY, *measures),
    }
    return (
        _totals_per_source(sources, MONTH_KEY)
        .withColumn("marts_agree", _totals_match("daily", "monthly"))
        .withColumn("up_to_date", col("marts_agree") & _totals_match("daily", "fact"))
    )


def find_restated_days(fact: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Find reported daily category totals that change if `new_rows` are merged into `fact`."""
    required_columns = ("txn_id", "txn_date", "category_code", "status", "amount_usd")
    last_reported_day = fact.agg(F.max("txn_date")).scalar()
    merged = merge_into_fact(
        fact.select(*required_columns), new_rows.select(*required_columns)
    )
    sources = {
        name: df.filter(is_successful()).select(
            "txn_date", "category_code", lit(1), "amount_usd"
        )
        for name, df in (("old", fact), ("new", merged))
    }
    return (
        _totals_per_source(sources, ("spend_date", "category_code"))
        .filter((col("spend_date") <= last_reported_day) & ~_totals_match("old", "new"))
        .select(
            "spend_date", "category_code", "old_txns", "new_txns", "old_usd", "new_usd"
        )
        .withColumn("change_usd", (col("new_usd") - col("old_usd")).cast(TOTAL_TYPE))
    )


def _totals_per_source(
    sources: dict[str, DataFrame], keys: tuple[str, ...]
) -> DataFrame:
    """Aggregate each source by `keys` into `<source>_txns` and `<source>_usd` columns.

    Each source must contain the key columns, a count and an amount, in that order.
    """
    labelled_sources = (
        df.toDF(*keys, "txns", "usd").withColumn("source", lit(name))
        for name, df in sources.items()
    )
    aggregates = []
    for name in sources:
        is_source = col("source") == name
        aggregates.append(
            F.sum(when(is_source, col("txns")).otherwise(0)).alias(f"{name}_txns")
        )
        aggregates.append(money_sum("usd", is_source).alias(f"{name}_usd"))
    return reduce(DataFrame.union, labelled_sources).groupBy(*keys).agg(*aggregates)


def _totals_match(left: str, right: str) -> Column:
    same_count = col(f"{left}_txns") == col(f"{right}_txns")
    return same_count & (col(f"{left}_usd") == col(f"{right}_usd"))

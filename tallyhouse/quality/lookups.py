"""Referential integrity checks for the fact table's customer, category and currency keys.

Rows are aggregated by key before the lookup join, so hot keys cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trim

from tallyhouse.functions.money import money_sum
from tallyhouse.functions.text import ascii_upper


def find_orphan_keys(fact: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    """Summarise transactions per `join_key` value missing from the dimension, including null."""
    return (
        fact.groupBy(join_key)
        .agg(
            count("*").alias("txns"),
            money_sum().alias("total_amount_usd"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
        .join(dimension, join_key, "left_anti")
        .select(lit(join_key).alias("column_name"), "*")
        .withColumnRenamed(join_key, "missing_value")
    )


def find_missing_rate_currencies(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Report exposure to currencies with no rate, which the transform silently treats as USD.

    `likely_currency` is the code in `rates` that matches after trimming and uppercasing, if any.
    """
    known_currencies = rates.select("currency").distinct()
    exposure = fact.groupBy("currency").agg(
        count("*").alias("txns"),
        count_if("is_large_txn").alias("large_txns"),
        count_distinct("customer_id").alias("customers"),
        money_sum("amount_original").alias("total_original"),
    )
    normalized_currency = ascii_upper(trim("currency"))
    return exposure.join(known_currencies, "currency", "left_anti").join(
        known_currencies.toDF("likely_currency"),
        normalized_currency == col("likely_currency"),
        "left",
    )

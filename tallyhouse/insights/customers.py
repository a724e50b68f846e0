"""Reports by customer and customer segment.

Transactions are pre-aggregated per customer before any join or window, so high-volume customers
do not cause skew downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from tallyhouse.functions.money import money_sum, coalesce_zero, safe_divide
from tallyhouse.functions.predicates import failed, is_credit, is_debit, is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.cleaning import add_date_parts
from tallyhouse.operators.joins import as_of_join
from tallyhouse.operators.marts import MONTH_KEY, spend_by, spend_rollup_aggregates
from tallyhouse.operators.merging import latest_per_key
from tallyhouse.operators.ordering import (
    RANGE_COLUMN,
    assign_range_blocks,
    add_running_totals,
)
from tallyhouse.schemas import TOTAL_TYPE


def spend_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize activity, debits, credits and top spend category for each known customer."""
    success_date = when(is_successful(), col("txn_date"))
    active_account_id = when(is_successful() & filled("account_id"), col("account_id"))
    activity = fact.groupBy("customer_id").agg(
        count("*").alias("txns"),
        count_if(failed()).alias("failed_txns"),
        money_sum(where=is_successful() & is_debit()).alias("debit_usd"),
        money_sum(where=is_successful() & is_credit()).alias("credit_usd"),
        count_distinct(active_account_id).alias("accounts"),
        F.min(success_date).alias("first_date"),
        F.max(success_date).alias("last_date"),
    )
    top_category_struct = F.min(struct(-col("total_amount_usd"), "category_code"))
    top_categories = (
        fact.filter(is_debit() & col("category_code").isNotNull())
        .transform(spend_by, "customer_id", "category_code")
        .groupBy("customer_id")
        .agg(top_category_struct["category_code"].alias("top_category"))
    )
    return (
        customers.select("customer_id", "account_type")
        .join(activity, "customer_id", "left")
        .join(top_categories, "customer_id", "left")
        .fillna(0, ["txns", "failed_txns", "accounts"])
        .withColumns(
            {name: coalesce_zero(col(name)) for name in ("debit_usd", "credit_usd")}
        )
    )


def spend_by_country_and_account_type(
    fact: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate spend and active customers by country and account type, with subtotals for each."""
    dimensions = ["country", "account_type"]
    grain = lit(["both", "country", "account_type", "all"])[grouping_id().cast("int")]
    # Unlike standard SQL, Spark's cube emits no grand total row for empty input.
    placeholder_df = fact.sparkSession.range(1).select(lit(0).alias("total_txns"))
    return (
        spend_by(fact, "customer_id")
        .join(customers.select("customer_id", *dimensions), "customer_id", "left")
        .unionByName(placeholder_df, allowMissingColumns=True)
        .cube(*dimensions)
        .agg(
            grain.alias("grain"),
            *spend_rollup_aggregates(),
            count("customer_id").alias("customers"),
        )
        .filter((col("total_txns") > 0) | (col("grain") == "all"))
        .select("grain", *dimensions, "total_txns", "total_amount_usd", "customers")
    )


def spend_by_country_as_of(
    fact: DataFrame, feed: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate monthly spend by each customer's country as of the transaction date.

    Uses the country from the latest feed record loaded by that date, even if it is null. Dates
    before a customer's first feed record fall back to the customer dimension.
    """
    load_date = col("loaded_at").cast("date").alias("txn_date")
    country_history = latest_per_key(
        feed, ["customer_id", load_date], ["loaded_at", "row_id"], ["country"]
    )
    country = when(col("match").isNull(), col("country")).otherwise(
        col("match.country")
    )
    return (
        as_of_join(
            spend_by(fact, "customer_id", "txn_date"),
            country_history,
            ["customer_id"],
            "txn_date",
        )
        .join(customers.select("customer_id", "country"), "customer_id", "left")
        .transform(add_date_parts)
        .groupBy(*MONTH_KEY, country.alias("country"))
        .agg(*spend_rollup_aggregates())
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first active month."""
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    active_count = col("active_customers")
    return (
        fact.filter(is_successful() & filled("customer_id"))
        .select("customer_id", trunc("txn_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max(active_count).over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", active_count / col("cohort_size"))
    )


def spend_concentration(fact: DataFrame) -> DataFrame:
    """Rank all customers by descending spend and add the cumulative share of total spend."""
    sort_order = [desc("total_amount_usd"), asc("customer_id")]
    spend = spend_by(fact.filter(filled("customer_id")), "customer_id").drop(
        "total_txns"
    )
    partitioned_spend = assign_range_blocks(spend, sort_order)
    grand_total = partitioned_spend.agg(F.sum("total_amount_usd")).scalar()
    measures = {"place": lit(1), "running_usd": col("total_amount_usd")}
    return (
        add_running_totals(
            partitioned_spend, [], col(RANGE_COLUMN), sort_order, measures
        )
        .drop(RANGE_COLUMN)
        .withColumn("running_usd", col("running_usd").cast(TOTAL_TYPE))
        .withColumn("running_share", safe_divide(col("running_usd"), grand_total))
    )

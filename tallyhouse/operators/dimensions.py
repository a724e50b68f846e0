"""Build and update the customer and category dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, posexplode, struct

from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.merging import latest_per_key, next_id, upsert
from tallyhouse.operators.ordering import (
    RANGE_COLUMN,
    assign_range_blocks,
    add_running_totals,
    add_rank,
    with_previous,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_HISTORY, DIM_CATEGORY

# Standard merchant categories as (code, name, group).
STANDARD_CATEGORIES = (
    ("GROCERIES", "Groceries & Supermarkets", "Daily Living"),
    ("DINING", "Restaurants & Dining", "Daily Living"),
    ("TRANSPORT", "Transport & Travel", "Transport"),
    ("FUEL", "Fuel & Gas Stations", "Transport"),
    ("UTILITIES", "Utilities & Bills", "Bills"),
    ("RENT", "Rent & Housing", "Bills"),
    ("HEALTHCARE", "Healthcare & Pharmacy", "Health"),
    ("ENTERTAINMENT", "Entertainment & Leisure", "Lifestyle"),
    ("SHOPPING", "Online & Retail Shopping", "Lifestyle"),
    ("TRANSFER", "Bank Transfers", "Finance"),
    ("ATM", "ATM Withdrawal", "Finance"),
    ("SALARY", "Salary & Income", "Income"),
    ("OTHER", "Other / Uncategorised", "Other"),
)


def seed_categories(
    categories: DataFrame, seeds: Sequence[tuple[str, str, str]] = STANDARD_CATEGORIES
) -> DataFrame:
    """Append seed categories whose codes are missing, assigning ids after the current maximum."""
    seeds_df = categories.sparkSession.range(1).select(
        posexplode(lit([list(seed) for seed in seeds])).alias("position", "seed")
    )
    seed_columns = DIM_CATEGORY.columns[1:]
    missing_df = seeds_df.select(
        "position",
        *(col("seed")[i].alias(column) for i, column in enumerate(seed_columns)),
    ).join(categories, "category_code", "left_anti")
    new_id = col("place").cast("bigint") + (next_id(categories, "category_id") - 1)
    inserts_df = add_rank(missing_df, "position").withColumn("category_id", new_id)
    return categories.unionByName(conform_to_schema(inserts_df, DIM_CATEGORY))


def join_categories(
    df: DataFrame, categories: DataFrame, column: str = "category_name"
) -> DataFrame:
    """Look up `column` in the category dimension; null or unknown codes yield null.

    If the dimension has duplicate codes, the row with the lowest id is used.
    """
    lookup_df = categories.groupBy("category_code").agg(
        min_by(column, "category_id").alias(column)
    )
    joined_df = df.join(lookup_df, "category_code", "left")
    return joined_df.select(*df.columns, column)


def upsert_customers(
    customers: DataFrame, records: DataFrame, order: Sequence[str], run_time: datetime
) -> DataFrame:
    """Upsert incoming records into the customer dimension (SCD Type 1).

    Each customer's latest record by `order` overwrites all attributes, even with blank values.
    `created_at` is preserved, and customers with no incoming record are unchanged.
    """
    latest_df = latest_per_key(
        records, [null_as_empty("customer_id")], order, CUSTOMER_ATTRIBUTES
    )
    merged_df = upsert(
        customers, latest_df, ["customer_id"], CUSTOMER_ATTRIBUTES, run_time
    )
    return merged_df.withColumn("created_at", coalesce("created_at", "updated_at"))


def build_customer_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history: one row per version, with its validity period.

    Only a customer's last record in each load is used. Change detection and version numbering
    run over evenly sized range partitions, so a skewed customer id is spread across many tasks.
    """
    keys, block = ["customer_id"], col(RANGE_COLUMN)
    dedup_keys = [null_as_empty("customer_id"), col("loaded_at").alias("valid_from")]
    latest_df = latest_per_key(feed, dedup_keys, ["row_id"], CUSTOMER_ATTRIBUTES)
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    valid_from = col("valid_from")
    changes_df = materialize(
        assign_range_blocks(latest_df, [*keys, valid_from])
        .transform(with_previous, keys, block, [valid_from], attributes, "before")
        .filter(~attributes.eqNullSafe(col("before")))
        .drop("before")
    )
    versions_df = (
        add_running_totals(
            changes_df, keys, block, [valid_from], {"version_no": lit(1)}
        )
        .transform(
            with_previous, keys, -block, [valid_from.desc()], valid_from, "valid_to"
        )
        .withColumn("is_current", col("valid_to").isNull())
    )
    return conform_to_schema(versions_df, CUSTOMER_HISTORY)

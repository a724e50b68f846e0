"""Streaming alerts, raised as rows arrive instead of once a day."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import percentage
from tallyhouse.functions.predicates import failed
from tallyhouse.functions.text import null_as_empty
from tallyhouse.operators.alerts import STANDARD_RULES, AlertRules
from tallyhouse.operators.dimensions import join_categories
from tallyhouse.operators.facts import filter_transactions
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.schemas import MONEY_TYPE, PERCENT_TYPE, TableSpec
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import start_aggregate_stream, start_table_stream

DUPLICATE_ALERTS = TableSpec(
    "mart",
    "duplicate_alerts",
    {
        "txn_id": "string",
        "copies": "bigint",
        "first_seen": "timestamp_ntz",
        "alerted_at": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
    },
)
SEEN_IDS = TableSpec("staging", "seen_ids", DUPLICATE_ALERTS.types)
FAILURE_WINDOWS = TableSpec(
    "mart",
    "failure_windows",
    {
        "window_start": "timestamp_ntz",
        "channel": "string",
        "txns": "bigint",
        "failed": "bigint",
        "failure_rate": PERCENT_TYPE,
        "alert": "boolean",
    },
)
LARGE_NOTICES = TableSpec(
    "mart",
    "large_transaction_notices",
    {
        "txn_id": "string",
        "customer_id": "string",
        "txn_date": "date",
        "amount_usd": MONEY_TYPE,
        "full_name": "string",
        "email": "string",
        "category_name": "string",
    },
)


def monitor_duplicates(
    staged: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert a row into `DUPLICATE_ALERTS` for each duplicated transaction id, with no time limit.

    This requires tracking every id ever seen, which is too much for executor state. Instead,
    `SEEN_IDS` stores one row per id, and each batch writes only the rows for its own ids.
    """
    seen_table = warehouse.table(SEEN_IDS)
    alerts_table = warehouse.table(DUPLICATE_ALERTS)

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        seen_table.merge(
            batch, ["txn_id"], partial(_merge_occurrences, sightings=batch), load
        )
        alerts_table.upsert(
            seen_table.read_last_change().filter("sign > 0 AND copies > 1"),
            ["txn_id"],
            load,
        )

    return start_table_stream(
        staged.select(null_as_empty("txn_id"), "loaded_at"),
        alerts_table,
        write_batch,
        every,
    )


def monitor_failure_rates(
    staged: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: AlertRules = STANDARD_RULES,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Upsert each channel's failure rate per sliding window of load time into `FAILURE_WINDOWS`."""
    windows_table = warehouse.table(FAILURE_WINDOWS)
    failure_rates = (
        staged.groupBy(window("loaded_at", window_duration, slide_duration), "channel")
        .agg(count("*").alias("txns"), count_if(failed()).alias("failed"))
        .withColumn("window_start", col("window.start"))
        .withColumn("failure_rate", percentage(col("failed"), col("txns")))
        .withColumn("alert", rules.too_many_failures())
        .drop("window")
    )

    def write_batch(updates: DataFrame, load: LoadId) -> None:
        windows_table.upsert(updates, ["window_start", "channel"], load)

    return start_aggregate_stream(failure_rates, windows_table, write_batch, every)


def notify_large_transactions(
    fact: DataFrame,
    customers: DataFrame,
    categories: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each large successful transaction, with contact details, to `LARGE_NOTICES`."""
    notices_table = warehouse.table(LARGE_NOTICES)
    contacts = customers.select("customer_id", "full_name", "email")
    category_lookup = broadcast_if_small(categories)
    large_txns = filter_transactions(fact, status="success", large=True).select(
        "txn_id", "customer_id", "txn_date", "amount_usd", "category_code"
    )

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        with_contacts = salted_join(batch, contacts, ["customer_id"], "txn_id", "left")
        notices_table.append(join_categories(with_contacts, category_lookup), load)

    return start_table_stream(large_txns, notices_table, write_batch, every)


def _merge_occurrences(seen: DataFrame, sightings: DataFrame) -> DataFrame:
    """Merge new occurrences into each id's count, two earliest load times and latest load time.

    Hot keys are reduced map-side, before the shuffle.
    """
    earliest_times = explode(array_compact(array("first_seen", "alerted_at")))
    row_num = col("place")
    loaded_at = col("loaded_at")
    first_two = (
        sightings.union(seen.select("txn_id", earliest_times))
        .withColumn(
            "place", row_number().over(Window.partitionBy("txn_id").orderBy(loaded_at))
        )
        .filter(row_num <= 2)
        .groupBy("txn_id")
        .agg(
            F.min(loaded_at).alias("first_seen"),
            F.max(when(row_num == 2, loaded_at)).alias("alerted_at"),
        )
    )
    totals = (
        seen.select("txn_id", "copies", "last_seen")
        .union(sightings.select("txn_id", lit(1), loaded_at))
        .groupBy("txn_id")
        .agg(F.sum("copies").alias("copies"), F.max("last_seen").alias("last_seen"))
    )
    return totals.join(first_two, "txn_id")

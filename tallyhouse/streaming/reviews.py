"""Join large transactions with their reviews, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import semi_join_on_keys
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import MONEY_TYPE, TXN_REVIEWS, TableSpec
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.batches import start_table_stream

_LARGE_TXN_TYPES = {
    "txn_id": "string",
    "amount_usd": MONEY_TYPE,
    "created_at": "timestamp_ntz",
}

REVIEW_ARRIVALS = TableSpec(
    "staging", "review_arrivals", {**_LARGE_TXN_TYPES, **TXN_REVIEWS.types}
)
REVIEW_MATCHES = TableSpec(
    "mart",
    "review_matches",
    {
        "txn_id": "string",
        "amount_usd": MONEY_TYPE,
        "review_id": "bigint",
        "reviewed_at": "timestamp_ntz",
        "is_fraud": "boolean",
    },
)


def match_reviews(
    fact: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    within_days: int = 30,
) -> StreamingQuery:
    """Maintain `REVIEW_MATCHES` as a left join of large transactions to their reviews.

    A review matches only if it was made within `within_days` days after the transaction's creation.

    Spark's stream-stream outer join requires watermarks, which drop late rows. Instead, both sides
    are appended to one table, and each batch reads back and rejoins the rows for its transaction
    ids. An unreviewed transaction appears immediately, with null review columns until it matches.
    """
    arrivals_table = warehouse.table(REVIEW_ARRIVALS)
    matches_table = warehouse.table(REVIEW_MATCHES)
    arrivals = (
        fact.filter("is_large_txn")
        .select(*_LARGE_TXN_TYPES)
        .unionByName(reviews.dropna(subset="txn_id"), allowMissingColumns=True)
    )
    is_review = col("review_id").isNotNull()
    deadline = col("created_at") + make_dt_interval(lit(within_days))
    in_review_window = col("reviewed_at").between(col("created_at"), deadline)

    def write_batch(batch: DataFrame, load: LoadId) -> None:
        arrivals_table.append(batch, load)
        affected_rows = materialize(
            semi_join_on_keys(
                arrivals_table.read(), arrivals_table.read_last_change(), ["txn_id"]
            )
        )
        large_txns = affected_rows.filter(~is_review).select(*_LARGE_TXN_TYPES)
        txn_reviews = affected_rows.filter(is_review).select(*TXN_REVIEWS.columns)
        reviewed = txn_reviews.join(large_txns, "txn_id").filter(in_review_window)
        unreviewed = large_txns.join(
            reviewed.select("txn_id").distinct(), "txn_id", "left_anti"
        )
        updates = reviewed.unionByName(unreviewed, allowMissingColumns=True)
        matches_table.merge(large_txns, ["txn_id"], lambda existing: updates, load)

    return start_table_stream(arrivals, matches_table, write_batch, every)

"""Graph algorithms that propagate risk from confirmed fraud to linked customers and merchants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallyhouse.functions.text import filled
from tallyhouse.operators.graphs import BipartiteGraph
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.merging import latest_per_key
from tallyhouse.runtime.scratch import materialize

# Iterations that share one query plan, and so one edge shuffle, before the lineage is truncated.
_STEPS_PER_PLAN = 5


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` for each reviewed `txn_id` as `verdict`."""
    decided = reviews.dropna(subset=["txn_id", "is_fraud"])
    latest = latest_per_key(
        decided, ["txn_id"], ["reviewed_at", "review_id"], ["is_fraud"]
    )
    return latest.withColumnRenamed("is_fraud", "verdict")


def filter_confirmed_fraud(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the fact rows whose latest verdict is fraud."""
    return fact.join(
        get_latest_verdicts(reviews).filter("verdict"), "txn_id", "left_semi"
    )


def compute_exposure_hops(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find customers linked to fraud via shared accounts, with hop count and nearest source.

    Runs a multi-source breadth-first search from customers with confirmed fraud until the frontier
    is empty. Each hop goes from customers to accounts and back, so a high-degree account is never
    expanded into customer pairs.
    """
    fraud_txns = filter_confirmed_fraud(fact.filter(filled("customer_id")), reviews)
    sources = fraud_txns.select(
        "customer_id", col("customer_id").alias("nearest_source")
    ).distinct()
    graph = BipartiteGraph(_build_shared_account_edges(fact))
    nearest = F.min("nearest_source").alias("nearest_source")

    levels = [materialize(sources)]
    while not levels[-1].isEmpty():
        neighbours = graph.send(
            graph.send(levels[-1], "customer_id", nearest), "account_id", nearest
        )
        # The graph is undirected, so any revisited customer is in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        levels.append(materialize(neighbours.join(visited, "customer_id", "left_anti")))
    levels_with_hops = (
        level.select("customer_id", lit(hops).alias("hops"), "nearest_source")
        for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.union, levels_with_hops)


def compute_merchant_risk(
    fact: DataFrame,
    reviews: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Run personalised PageRank on the merchant-customer graph, seeded by confirmed fraud.

    Each iteration splits a merchant's score evenly among its customers, then each customer's total
    among their merchants. Every merchant sends a message, so a customer's outgoing message is the
    mean of the incoming ones.
    """
    txns = fact.filter(filled("customer_id", "merchant_name"))
    graph = BipartiteGraph(
        materialize(txns.select("customer_id", "merchant_name").distinct())
    )
    fraud_counts = _count_rows_per_merchant(
        filter_confirmed_fraud(txns, reviews), "frauds"
    )
    merchants = materialize(
        _count_rows_per_merchant(graph.pairs, "customers")
        .join(fraud_counts, "merchant_name", "left")
        .fillna(0, ["frauds"])
    )
    seed_score = col("frauds") / (merchants.agg(F.sum("frauds")).first()[0] or 1)

    scores = merchants.withColumn("risk", seed_score)
    for iteration in range(iterations):
        if iteration and iteration % _STEPS_PER_PLAN == 0:
            scores = materialize(scores)
        merchant_contribs = scores.select(
            "merchant_name", (col("risk") / col("customers")).alias("share")
        )
        customer_contribs = graph.send(
            merchant_contribs, "merchant_name", avg("share").alias("share"), "left"
        )
        received = graph.send(
            customer_contribs, "customer_id", F.sum("share").alias("received"), "left"
        )
        risk = restart_prob * seed_score + (1 - restart_prob) * col("received")
        scores = (
            merchants.join(received, "merchant_name")
            .withColumn("risk", risk)
            .drop("received")
        )
    return scores


def _count_rows_per_merchant(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("merchant_name").agg(count("*").alias(count_column))


def _build_shared_account_edges(fact: DataFrame) -> DataFrame:
    columns = ("customer_id", "account_id")
    edges = materialize(fact.filter(filled(*columns)).select(*columns).distinct())
    shared_accounts = (
        edges.groupBy("account_id")
        .count()
        .filter(col("count") > 1)
        .select("account_id")
    )
    return materialize(
        salted_join(edges, shared_accounts, ["account_id"], "customer_id", "left_semi")
    )

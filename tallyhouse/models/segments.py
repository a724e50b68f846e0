"""Customer segmentation by purchase category mix."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zeroifnull,
    zip_with,
)

from tallyhouse.functions.predicates import is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import add_rank
from tallyhouse.runtime.scratch import materialize

log = logging.getLogger(__name__)

# K-means converges when no centroid moves more than this. The iteration limit is only a safeguard.
TOLERANCE = 1e-3
MAX_ITERATIONS = 1000


def segment_customers(
    fact: DataFrame, categories: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's k-means `segment` and Euclidean `distance` from its centroid."""
    profiles = materialize(category_profiles(fact, categories))
    if profiles.isEmpty():
        return profiles.drop("shares").withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        )

    features = profiles.withColumn("features", array_to_vector(col("shares")))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE)
    model = kmeans.setPredictionCol("segment").fit(features)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The segments did not converge in %d iterations", MAX_ITERATIONS)
    assignments = model.transform(features)

    # Recompute the centroids, because the model's own predate the final cluster assignment.
    centroid = vector_to_array(Summarizer.mean(col("features")))
    centroids = assignments.groupBy("segment").agg(centroid.alias("means"))
    squared_diffs = zip_with(
        "shares", "means", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(
        broadcast_if_small(centroids, num_segments), "segment"
    ).select("customer_id", "txns", "segment", distance.alias("distance"))


def category_profiles(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each customer's successful transaction count (`txns`) and per-category `shares`.

    Index 0 of `shares` covers unknown codes, followed by one entry per known code.
    """

    def category_share(index: Column) -> Column:
        return zeroifnull(col("by_slot")[index]) / col("txns")

    num_codes = categories.count()
    indexed_codes = broadcast_if_small(
        add_rank(categories.select("category_code"), "category_code"), num_codes
    )
    indices = sequence(lit(0), lit(num_codes))
    counts_by_index = map_from_entries(collect_list(struct("slot", "rows")))
    return (
        fact.filter(is_successful() & filled("customer_id"))
        .join(indexed_codes, "category_code", "left")
        .groupBy("customer_id", coalesce("place", lit(0)).alias("slot"))
        .agg(count("*").alias("rows"))
        .groupBy("customer_id")
        .agg(F.sum("rows").alias("txns"), counts_by_index.alias("by_slot"))
        .select(
            "customer_id", "txns", transform(indices, category_share).alias("shares")
        )
        .sortWithinPartitions("customer_id")
    )

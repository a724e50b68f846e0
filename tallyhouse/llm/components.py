"""Connected components: each task reduces its edges to star graphs, which Spark then merges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyhouse.operators.graphs import connected_components
from tallyhouse.runtime.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return updated `roots` after adding the edges between `left` and `right`.

    A node's root is the lowest node in its component.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component.

    `nodes` should be backed by materialized data and have `node` and `first_id` columns.
    """
    components = materialize(
        connected_components(edges).join(nodes.select("node", "first_id"), "node")
    )
    min_ids = materialize(
        components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    labelled = components.join(min_ids, "component").select("node", "component_id")
    joined = nodes.join(labelled, "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "first_id"))

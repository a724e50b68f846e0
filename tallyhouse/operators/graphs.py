"""DataFrame graph algorithms that salt high-degree nodes and materialize each iteration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import HotKeys
from tallyhouse.runtime.scratch import materialize


class BipartiteGraph:
    """A bipartite graph backed by a stored table of distinct edges, one column per node type."""

    def __init__(self, pairs: DataFrame):
        self.pairs = pairs
        self._hubs = {side: HotKeys.find(pairs, [side]) for side in pairs.columns}

    def send(
        self, messages: DataFrame, src_column: str, agg_expr: Column, how: str = "inner"
    ) -> DataFrame:
        """Send `messages`, one row per source node, along the edges and aggregate by destination.

        If every node has a message, a 'left' join returns the same rows and preserves parallelism:
        it prevents Spark from broadcasting the edges to the few tasks that hold the nodes.
        """
        (dst_column,) = (column for column in self._hubs if column != src_column)
        return (
            self._hubs[src_column]
            .join(self.pairs, messages, dst_column, how)
            .groupBy(dst_column)
            .agg(agg_expr)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its `component`, the id of a representative node.

    `edges` has two columns of node ids. Each iteration contracts the graph by merging every node
    into the first-ranked of itself and its neighbours. High-degree nodes rank first. The rest rank
    by id in the first iteration and by a reseeded hash in each later one, so even a long chain
    converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, 2020).
    """
    edges = materialize(_symmetrize_edges(edges))
    leader_mappings: list[DataFrame] = []
    while not leader_mappings or not edges.isEmpty():
        hot_keys = HotKeys.find(edges, ["node"])
        leaders_df = materialize(_choose_leaders(edges, hot_keys, len(leader_mappings)))
        leader_mappings.append(leaders_df)
        edges = materialize(_contract_edges(edges, hot_keys, leaders_df))

    # Both sides of these joins come straight from a shuffle, so AQE can split skewed partitions.
    components_df = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(
            components_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components_df


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    def make_edge(node: str, neighbour: str) -> Column:
        return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))

    src, dst = edges.columns
    loop_free_df = edges.filter(col(src) != col(dst))
    return loop_free_df.select(
        inline(array(make_edge(src, dst), make_edge(dst, src)))
    ).distinct()


def _choose_leaders(edges: DataFrame, hot_keys: HotKeys, iteration: int) -> DataFrame:
    def sort_key(column: str) -> Column:
        node_hash = xxhash64(column, lit(iteration)) if iteration else lit(0)
        is_low_degree = ~hot_keys.contains(column)
        return struct(
            is_low_degree.alias("class"),
            node_hash.alias("lot"),
            col(column).alias("id"),
        )

    leader = F.min(least(sort_key("node"), sort_key("neighbour")))
    return edges.groupBy("node").agg(leader["id"].alias("leader"))


def _contract_edges(
    edges: DataFrame, hot_keys: HotKeys, leaders_df: DataFrame
) -> DataFrame:
    canonical_df = edges.filter(col("node") < col("neighbour"))
    src_mapped_df = hot_keys.join(canonical_df, leaders_df, "neighbour").select(
        col("neighbour").alias("node"),
        col("node").alias("origin"),
        col("leader").alias("origin_leader"),
    )
    return _symmetrize_edges(
        hot_keys.join(src_mapped_df, leaders_df, "origin").select(
            "leader", "origin_leader"
        )
    )

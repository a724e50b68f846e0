"""Exact Jaccard self-join on word n-grams, using prefix filtering with the rarest tokens first.

Identical sets are deduplicated into one `node`. Likely near-duplicate nodes form a `group`, which
is split into chunks (the `pack` column). Spark joins chunks from different groups on their prefix
tokens, applying the length and positional filters, and each candidate chunk pair forms a `tile`.
Every node pair belongs to at most one tile, where it is individually filtered and verified.

Texts are normalized by lowercasing A to Z and splitting on ASCII whitespace. A text with fewer
words than the shingle size yields one shingle. Null texts and texts without words never match.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.llm import tasks
from tallyhouse.llm.components import union_components, with_component_ids
from tallyhouse.llm.set_filters import filter_similar_pairs
from tallyhouse.llm.shingles import build_ranked_sets, unpack
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import get_shuffle_parallelism

WORDS = 5
THRESHOLD = 0.8
PACK_NODES = 256
PACK_TOKENS = 128 << 10
CROWD_PACKS = 16

_LEFT, _RIGHT, _BOTH = 1, 2, 3
_SET = ("node", "size", "tokens")
_LINKS = "node binary, other binary, similarity double"


def similarity_classes(
    docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster similar documents, returning `doc_id`, `n_shingles` and `component_id` per row.

    Two rows are connected if their Jaccard similarity is at least `threshold`, which includes
    duplicate rows that contain words. `component_id` is the lowest id in the connected component.
    A row with a null id gets its component's id, if there is one. Other columns are ignored.
    """

    def build_clusters() -> DataFrame:
        min_similarity = _to_fraction(threshold)
        sets = materialize(build_ranked_sets(docs, words, min_similarity))
        nodes = (
            sets.dropna(subset="node")
            .groupBy("node")
            .agg(F.min("doc_id").alias("first_id"))
        )
        components = with_component_ids(
            nodes, _find_spanning_edges(_distinct_matchable_nodes(sets), min_similarity)
        )
        return sets.join(materialize(components), "node", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )

    return tasks.materialize_and_clean_up(docs.sparkSession, build_clusters)


def similar_pairs(
    docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return similar pairs as `doc_id`, `other_id` and `similarity`, deduplicating identical sets.

    Each distinct set is represented by its lowest id, which is paired with the set's other ids at
    similarity 1 and with the lowest id of each similar set. Rows with a null id are dropped.
    """

    def build_pairs() -> DataFrame:
        min_similarity = _to_fraction(threshold)
        sets = materialize(
            build_ranked_sets(docs.dropna(subset="doc_id"), words, min_similarity)
        )
        min_ids = materialize(sets.groupBy("node").agg(F.min("doc_id").alias("one")))
        tiles = _replicate_to_tiles(
            _assign_family_groups(_distinct_matchable_nodes(sets)), min_similarity
        )
        edges = _verify(tiles, min_similarity, spanning=False).join(min_ids, "node")
        edges = edges.join(min_ids.toDF("other", "doc_id"), "other")
        duplicates = sets.join(min_ids, "node").withColumn("similarity", lit(1.0))
        low = least("one", "doc_id")
        high = greatest("one", "doc_id")
        columns = [low.alias("doc_id"), high.alias("other_id"), "similarity"]
        return edges.select(columns).union(
            duplicates.filter(low < high).select(columns).distinct()
        )

    return tasks.materialize_and_clean_up(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, words: int = WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the lowest `doc_id` in each cluster, preserving all columns.

    Texts without words form singleton clusters and are kept. Rows with a null id are dropped, and
    rows that share a retained id are deduplicated deterministically.
    """
    clusters = similarity_classes(docs, words, threshold)
    retained_ids = clusters.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    rank_col = tasks.unused_column_name(docs)
    window = Window.partitionBy("doc_id").orderBy(
        xxhash64("text"), xxhash64(_metadata_json(docs))
    )
    deduped = docs.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) == 1
    )
    return deduped.join(
        retained_ids, deduped["doc_id"] == retained_ids["doc_id"], "left_semi"
    ).drop(rank_col)


def _metadata_json(docs: DataFrame) -> Column:
    return to_json(struct(docs["*"]).dropFields("text"))


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _distinct_matchable_nodes(sets: DataFrame) -> DataFrame:
    return materialize(
        sets.dropna(subset="family").drop("doc_id").dropDuplicates(["node"])
    )


def _assign_family_groups(nodes: DataFrame) -> DataFrame:
    return nodes.withColumns({"group": unhex(F.hex("family")), "settled": lit(False)})


def _chunk_count() -> Column:
    """Return an aggregate expression for the number of chunks to split the nodes into."""
    weight = greatest(col("size"), lit(PACK_TOKENS // PACK_NODES))
    return least(ceil(F.sum(weight) / PACK_TOKENS), count("*")).alias("packs")


def _explode_chunk_ids(num_chunks: Column | str) -> Column:
    return explode(sequence(lit(1), num_chunks))


def _node_chunk_id() -> Column:
    return pmod(xxhash64("node"), "packs") + 1


def _find_spanning_edges(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough edges to produce the same connected components as the full self-join.

    Members of a skewed family are first compared with its most representative member, the pivot,
    and the pivots are compared with each other. Each resulting component becomes a `settled` group,
    whose internal pairs need no verification.
    """
    pivot_score = array_position("prefix", col("family")) - size("prefix")
    families = nodes.groupBy("family").agg(
        _chunk_count(), F.min(struct(pivot_score, "node")).alias("best")
    )
    skewed_families = materialize(families.filter(col("packs") > CROWD_PACKS))
    grouped = _assign_family_groups(nodes)
    if skewed_families.isEmpty():
        return _verify(_replicate_to_tiles(grouped, threshold), threshold).select(
            "node", "other"
        )

    members = grouped.join(skewed_families, "family")
    is_pivot = col("node") == col("best.node")
    pivots = materialize(members.filter(is_pivot))
    pivot_rows = pivots.select(
        *_SET, "group", _explode_chunk_ids("packs").alias("pack"), lit(_LEFT)
    )
    member_rows = members.filter(~is_pivot).select(
        *_SET, "group", _node_chunk_id(), lit(_RIGHT)
    )
    pivot_tiles = pivot_rows.union(member_rows).toDF(*_SET, "group", "pack", "side")
    pivot_tiles = pivot_tiles.withColumn("tile", struct("group", "pack"))
    pivot_edges = _verify(
        _replicate_to_tiles(pivots.drop("packs"), threshold), threshold
    )
    initial_edges = materialize(
        _verify(pivot_tiles, threshold).union(pivot_edges).select("node", "other")
    )

    regrouped = grouped.join(
        connected_components(initial_edges), "node", "left"
    ).withColumns(
        {
            "group": coalesce("component", "group"),
            "settled": col("component").isNotNull(),
        }
    )
    remaining_edges = _verify(
        _replicate_to_tiles(materialize(regrouped), threshold), threshold
    )
    return initial_edges.union(remaining_edges.select("node", "other"))


def _summarize_groups(nodes: DataFrame) -> DataFrame:
    """Return each group's chunk count (`packs`) and whether it has unverified pairs (`open`)."""
    has_unverified_pairs = (count("*") > 1) & ~F.max("settled")
    return materialize(
        nodes.groupBy("group").agg(_chunk_count(), has_unverified_pairs.alias("open"))
    )


def _split_skewed_groups(
    nodes: DataFrame, skewed_groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash-partition skewed groups into roughly chunk-sized groups, paired only by the prefix join.

    Pages that only have a template in common share no token early enough in their prefixes, so
    their chunks are never paired. Sets with the same early first token are likely to match and are
    assigned to the same subgroup.
    """
    has_early_token = _max_match_size(size("prefix"), threshold) >= col("size")
    split_hash = when(has_early_token, xxhash64(get("prefix", 0))).otherwise(
        xxhash64("node")
    )
    subgroup = when(
        col("packs").isNotNull(), tasks.digest("group", pmod(split_hash, "packs"))
    )
    joined = nodes.join(skewed_groups, "group", "left")
    return joined.withColumn("group", coalesce(subgroup, "group")).drop("packs")


def _replicate_to_tiles(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each node to every `tile` it belongs to, tagged with its `side` in that tile."""
    groups = _summarize_groups(nodes)
    skewed_groups = groups.filter(col("open") & (col("packs") > CROWD_PACKS)).drop(
        "open"
    )
    if num_skewed := skewed_groups.count():
        nodes = _split_skewed_groups(
            nodes, broadcast_if_small(skewed_groups, num_skewed), threshold
        )
        groups = _summarize_groups(nodes)
    packed = nodes.join(groups, "group").withColumn("pack", _node_chunk_id())
    intra_group_pairs = (
        groups.filter("open")
        .select("group", _explode_chunk_ids("packs").alias("pack"))
        .select("group", _explode_chunk_ids("pack"), "group", "pack")
    )
    tile = struct("group", "pack", "partner", "partner_pack").alias("tile")
    left = struct("group", "pack")
    right = struct("partner", "partner_pack")

    def assign_side(group_col: str, chunk_col: str, side: int) -> Column:
        columns = (
            col(group_col).alias("group"),
            col(chunk_col).alias("pack"),
            lit(side).alias("side"),
        )
        return struct(*columns, tile)

    two_sides = array(
        assign_side("group", "pack", _LEFT),
        assign_side("partner", "partner_pack", _RIGHT),
    )
    sides = when(left == right, array(assign_side("group", "pack", _BOTH))).otherwise(
        two_sides
    )
    assignments = (
        _join_on_prefixes(packed, threshold)
        .union(intra_group_pairs)
        .select(inline(sides))
    )
    return packed.select(*_SET, "group", "pack").join(
        materialize(assignments), ["group", "pack"]
    )


def _max_match_size(remaining: Column, threshold: Fraction) -> Column:
    """Return the maximum size of a matching set, given the position of the first shared token.

    That token is `remaining` tokens from the end of the prefix. The bound is the length filter at
    the first position and the positional filter at later positions.
    """
    num, denom = threshold.as_integer_ratio()
    position = expr(f"size * {denom - num} div {denom} + 1") - remaining
    return floor((col("size") - position) * (num + denom) / num) - col("size")


def _join_on_prefixes(packed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate chunk pairs (`group` < `partner`) that share a token early enough to match.

    The smaller of two matching sets has a maximum match size (`reach`) of at least its own size, so
    only those postings are indexed. Each posting is joined first to the other groups that index its
    token and then to their chunks, which avoids pairing the many chunks within a single group.
    """
    max_size = _max_match_size(col("listed") - col("place"), threshold)
    postings = materialize(
        packed.select("group", "pack", "size", size("prefix"), posexplode("prefix"))
        .toDF("group", "pack", "size", "listed", "place", "token")
        .groupBy("token", "group", "pack")
        .agg(F.min("size").alias("shortest"), F.max(max_size).alias("reach"))
    )
    index = postings.filter("reach >= shortest")
    index = index.toDF(
        "token", "partner", "partner_pack", "partner_shortest", "partner_reach"
    )
    left = struct("group", "pack")
    right = struct(col("partner").alias("group"), col("partner_pack").alias("pack"))
    return (
        salted_join(
            postings, index.select("token", "partner").distinct(), ["token"], "group"
        )
        .filter("group != partner")
        .join(index, ["token", "partner"])
        .filter("shortest <= partner_reach AND partner_shortest <= reach")
        .select(least(left, right).alias("low"), greatest(left, right).alias("high"))
        .select("low.*", "high.*")
        .toDF("group", "pack", "partner", "partner_pack")
        .distinct()
    )


def _verify(
    tiled_nodes: DataFrame, threshold: Fraction, spanning: bool = True
) -> DataFrame:
    """Verify the candidate pairs in each tile and return the matches as edges.

    If `spanning` is true, return only one edge from each non-root node to its component's root.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        sizes = tile["size"].to_numpy()
        sides = tile["side"].to_numpy()
        rows = np.arange(len(tile))
        pair_mask = (
            rows[:, None] < rows if sides[0] == _BOTH else sides[:, None] < sides
        )
        tokens, offsets = unpack(tile["tokens"], np.int64)
        left, right, overlaps = filter_similar_pairs(
            sizes, tokens, offsets, pair_mask, threshold
        )
        similarity = overlaps / (sizes[left] + sizes[right] - overlaps)
        if spanning:
            roots = union_components(rows, left, right)
            left = np.flatnonzero(roots != rows)
            right = roots[left]
            similarity = pa.nulls(len(left), pa.float64())
        node = tile["node"].take(left)
        other = tile["node"].take(right)
        return pa.table({"node": node, "other": other, "similarity": similarity})

    tiles = tiled_nodes.select("tile", "side", *_SET)
    by_tile = tiles.repartition(
        get_shuffle_parallelism(tiled_nodes.sparkSession), "tile"
    ).groupBy("tile")
    return by_tile.applyInArrow(verify_tile, _LINKS)

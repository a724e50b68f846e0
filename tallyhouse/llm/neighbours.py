"""Exact nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are split into blocks, and each pair of blocks (a tile) runs in one task.
Products of int8-quantized vectors, with an error bound, prune nearly all pairs. The rest are
rescored in float64, so no true neighbour is missed. A heap merge combines each query's sorted
results across tiles.
"""

from __future__ import annotations

import heapq
import math
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.copies import add_copy_index
from tallyhouse.llm.tasks import ship_library
from tallyhouse.llm.vectors import as_matrix, is_valid_vector, norms
from tallyhouse.runtime.session import get_shuffle_parallelism

BLOCK_VALUES = 1 << 20
MERGE_FAN_IN = 32

_PRODUCTS_AT_ONCE = 1 << 18
_MAX_CODE = 127
_HITS = "array<struct<score: double, vec_id: long>>"


class QuantizedVectors(NamedTuple):
    """Vectors as int8 `codes` times `scales`, with vector (`lengths`) and error (`errors`) norms."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        scales = np.abs(vectors).max(axis=1) / _MAX_CODE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        # NumPy multiplies float matrices far faster than integer ones, and these sums stay exact.
        exact_dtype = (
            np.float32 if vectors.shape[1] * _MAX_CODE**2 < 1 << 24 else np.float64
        )
        l2_norms = norms(scaled) * scales
        error_norms = norms(scaled - codes) * scales + 1e-9 * l2_norms
        return cls(codes.astype(exact_dtype), scales, l2_norms, error_norms)

    def product_bounds(self, other: QuantizedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the Cauchy-Schwarz lower and upper bounds on each inner product."""
        estimates = (self.codes @ other.codes.T) * np.outer(self.scales, other.scales)
        error_terms = np.column_stack([self.errors, self.lengths + self.errors])
        max_error = error_terms @ np.vstack([other.lengths, other.errors])
        return estimates - max_error, estimates + max_error


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, skip_own: bool = True
) -> DataFrame:
    """Return each query's top `count` candidates by inner product, or all if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`,
    a 1-based `rank`, `vec_id` and `score`, with ties broken by lowest id. `skip_own` excludes
    candidates with the query's id. Null ids and null, zero or non-finite vectors are ignored, and
    vectors of different dimensions are never compared. Duplicate candidates are returned once per
    row, duplicate queries are deduplicated, and different queries with one id share one ranking.
    """
    if count < 1:
        raise ValueError("count must be positive")
    spark = queries.sparkSession
    ship_library(spark)
    queries = _select_valid_vectors(queries).distinct()
    candidates = candidates.select("vec_id", "embedding")
    candidates = _select_valid_vectors(
        add_copy_index(candidates, "vec_id", enough=count)
    )
    # Of the tile grids that keep every core busy, a square one needs the least replication.
    min_blocks = math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism))
    query_blocks, candidate_blocks = (
        max(min_blocks, _required_block_count(df)) for df in (queries, candidates)
    )

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other: str,
        num_other_blocks: int,
    ) -> GroupedData:
        block = pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)).cast("int")
        other_blocks = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        replicated = df.select("*", block.alias(block_col), other_blocks.alias(other))
        tile_keys = ["row", "part", "length"]
        return replicated.repartition(
            get_shuffle_parallelism(spark), *tile_keys
        ).groupBy(*tile_keys)

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_tile(query_block, candidate_block, count, skip_own)

    @arrow_udf(_HITS)
    def merge_hits(hit_lists: pa.Array) -> pa.Array:
        merged = (
            heapq.merge(*sorted_hits.as_py(), key=_hit_sort_key)
            for sorted_hits in hit_lists
        )
        return pa.array(
            [list(islice(hits, count)) for hits in merged], hit_lists.type.value_type
        )

    top_hits = (
        group_by_tile(queries, "row", query_blocks, "part", candidate_blocks)
        .cogroup(
            group_by_tile(candidates, "part", candidate_blocks, "row", query_blocks)
        )
        .applyInArrow(search, f"query_id long, part int, hits {_HITS}")
    )
    while candidate_blocks > 1:
        grouped = top_hits.groupBy(
            "query_id", floor(col("part") / MERGE_FAN_IN).alias("part")
        )
        top_hits = grouped.agg(collect_list("hits").alias("hits")).withColumn(
            "hits", merge_hits("hits")
        )
        candidate_blocks = math.ceil(candidate_blocks / MERGE_FAN_IN)
    ranked = top_hits.select("query_id", posexplode("hits").alias("place", "hit"))
    return ranked.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(col("vec_id").isNotNull() & is_valid_vector("embedding"))
    projected = valid.select(col("vec_id").cast("long"), "embedding", size("embedding"))
    return projected.toDF("vec_id", "embedding", "length")


def _required_block_count(vectors: DataFrame) -> int:
    return math.ceil((vectors.agg(F.sum("length")).first()[0] or 0) / BLOCK_VALUES)


def _hit_sort_key(hit: dict) -> tuple[float, int]:
    return -hit["score"], hit["vec_id"]


def _search_tile(
    queries: pa.Table, candidates: pa.Table, count: int, skip_own: bool
) -> pa.Table:
    batch_hits = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    if len(queries) and len(candidates):
        candidates = _prune_duplicate_candidates(candidates, count)
        query_matrix = as_matrix(queries["embedding"])
        candidate_matrix = as_matrix(candidates["embedding"])
        query_ids = queries["vec_id"].to_numpy()
        ids = candidates["vec_id"].to_numpy()
        quantized = QuantizedVectors.of(candidate_matrix)
        kth = max(0, len(ids) - count)
        for batch in arrays.slices_by_size(
            len(query_matrix), max(1, _PRODUCTS_AT_ONCE // len(ids))
        ):
            lower, upper = QuantizedVectors.of(query_matrix[batch]).product_bounds(
                quantized
            )
            excluded = (query_ids[batch, None] == ids) & skip_own
            lower[excluded] = -np.inf
            prune_threshold = np.partition(lower, kth, axis=1)[:, kth, None]
            rows, columns = np.nonzero(~((upper < prune_threshold) | excluded))
            scores = _inner_products(
                query_matrix[batch], rows, candidate_matrix, columns
            )
            batch_hits.append(
                _top_k_per_query(query_ids[batch][rows], scores, ids[columns], count)
            )
    hit_query_ids, scores, ids = _top_k_per_query(
        *map(np.concatenate, zip(*batch_hits)), count
    )
    matched_query_ids, starts = np.unique(hit_query_ids, return_index=True)
    hits = pa.StructArray.from_arrays([scores, ids], ["score", "vec_id"])
    hits = arrays.to_list_array(hits, np.append(starts, len(hit_query_ids)))
    return pa.table(
        {
            "query_id": matched_query_ids,
            "part": queries["part"][: len(matched_query_ids)],
            "hits": hits,
        }
    )


def _prune_duplicate_candidates(candidates: pa.Table, count: int) -> pa.Table:
    """Drop duplicate vectors that always lose the tie-break, which error bounds cannot prune.

    Only a vector's `count` lowest ids can be returned, plus one if a query excludes its own id.
    """
    vectors = as_matrix(candidates["embedding"])
    ids = candidates["vec_id"].to_numpy()
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, group_ids))
    is_group_start = arrays.run_start_mask(group_ids[order])
    dense_ranks = np.cumsum(is_group_start | arrays.run_start_mask(ids[order]))
    return candidates.take(
        order[
            dense_ranks - np.maximum.accumulate(dense_ranks * is_group_start) <= count
        ]
    )


def _top_k_per_query(
    query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top `count` hits per query, sorted by query id and then by descending score."""
    order = np.lexsort((ids, -scores, query_ids))
    sorted_query_ids = query_ids[order]
    order = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < count
    ]
    return query_ids[order], scores[order], ids[order]


def _inner_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products pair by pair, so identical vectors tie exactly across tiles."""
    scores = np.empty(len(rows))
    for batch in arrays.slices_by_size(
        len(rows), max(1, _PRODUCTS_AT_ONCE // left.shape[1])
    ):
        scores[batch] = (left[rows[batch]] * right[columns[batch]]).sum(axis=1)
    return scores

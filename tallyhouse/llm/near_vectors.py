"""Near-duplicate embedding detection using a subspace pigeonhole join, with no false negatives.

Unit vectors with high cosine similarity have a small squared distance. A rotation spreads that
distance over all coordinates, which are split into blocks, so at least one block is within its
share of the distance budget. Each block is range-joined on a grid under that budget. A pair is
assigned to its first matching block and verified there against the original vectors. Coordinates
are integers, so the assignment is consistent across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    first,
    floor,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm import arrays, tasks
from tallyhouse.llm.components import union_components, with_component_ids
from tallyhouse.llm.vectors import as_matrix, is_valid_vector, norms
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import get_shuffle_parallelism

THRESHOLD = 0.98
BLOCK_SIZE = 8
PACK_VALUES = 1 << 18

# A scope gains a grid axis each time its size grows by this factor beyond PACK_VALUES.
_GROWTH_PER_AXIS = 8
_MAX_AXES, _AXIS_BITS = 3, 20
_UNIT = 1 << 16
_ROWS_AT_ONCE = 128
_CELL = ["scope", "block", "cell"]
_LINKS = "node binary, root binary, links long"


@dataclass(frozen=True)
class Subspaces:
    """The random rotation, block split and per-block distance budget for a cosine threshold."""

    threshold: float
    block_size: int
    seed: int

    def blocks(self, vectors: np.ndarray) -> np.ndarray:
        """Scale, round and apply a randomised Hadamard transform; shape is (row, block, axis)."""
        num_vectors, length = vectors.shape
        padded_length = max(self.block_size, 1 << (length - 1).bit_length())
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], length)
        rotated = np.zeros((num_vectors, padded_length))
        rotated[:, :length] = signs * np.rint(_UNIT * vectors / norms(vectors)[:, None])
        for _ in range(padded_length.bit_length() - 1):
            even, odd = rotated[:, ::2], rotated[:, 1::2]
            rotated = np.hstack([even + odd, even - odd])
        return rotated.reshape(num_vectors, -1, self.block_size)

    def budget(self, length: int) -> float:
        """Return the squared distance budget per block, with a margin for rounding error."""
        max_distance = _UNIT * math.sqrt(2 - 2 * self.threshold) + math.sqrt(length) + 1
        return self.block_size * max_distance**2

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bit-packed grid cell id per row and block, using the block's leading axes."""
        cell_width = math.sqrt(self.budget(vectors.shape[1]))
        coords = np.floor(self.blocks(vectors)[:, :, :_MAX_AXES] / cell_width).astype(
            np.int64
        )
        return (coords + (1 << _AXIS_BITS - 1)) @ (
            1 << _AXIS_BITS * np.arange(_MAX_AXES)[::-1]
        )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    within: str | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `threshold`.

    Adds or replaces `n_links` (the number of other rows linked directly), `component_id` (the
    lowest id in the connected component) and `kept` (whether that id is the row's own). With
    `within`, only rows with the same non-null value in that column are compared. Null, zero and
    non-finite vectors are never linked, nor are vectors of different dimensions. Identical vectors,
    including duplicate rows, are linked. `kept` is always false for a row with a null id.
    """
    if not -1 <= threshold <= 1 or block_size < _MAX_AXES or block_size.bit_count() > 1:
        raise ValueError(
            "the threshold must be a cosine, and the block size 4, 8, 16 and so on"
        )
    group_key = col(within) if within else lit(0)
    node = when(
        is_valid_vector("embedding") & group_key.isNotNull(),
        tasks.digest(group_key, "embedding"),
    )

    def compute_components() -> DataFrame:
        scope = tasks.digest(group_key, size("embedding")).alias("scope")
        points = materialize(
            embeddings.select(node.alias("node"), scope, "embedding", "vec_id")
            .dropna(subset="node")
            .groupBy("node", "scope")
            .agg(
                first("embedding").alias("vector"),
                F.count("*").alias("copies"),
                F.min("vec_id").alias("first_id"),
            )
        )
        subspaces = Subspaces(threshold, block_size, seed)
        links = materialize(
            _join_tiles(_replicate_to_tiles(points, subspaces), subspaces)
        )
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        components = with_component_ids(points, links.select("node", "root"))
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        return components.join(link_counts, "node", "left").select(
            "node", n_links, "component_id"
        )

    joined = tasks.left_join_lookup(
        embeddings,
        node,
        tasks.materialize_and_clean_up(embeddings.sparkSession, compute_components),
    )
    component_id = coalesce("component_id", "vec_id")
    is_canonical = coalesce(component_id == col("vec_id"), lit(False))
    return joined.withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": is_canonical,
        }
    )


def _replicate_to_tiles(points: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Replicate each point to its tiles, on the join's left side (`host`), right (`guest`) or both.

    A cell's left side is its own points. Its right side also includes the points of half of its
    neighbours. Both sides are hashed into buckets and each pair of buckets forms a tile, which
    limits skew by spreading a dense cell over many tasks.
    """

    @arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        cells = {}
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for batch in arrays.slices_by_size(
                len(rows), max(1, PACK_VALUES // length)
            ):
                cells.update(
                    zip(
                        rows[batch],
                        subspaces.cells(_rescale_vectors(vectors.take(rows[batch]))),
                    )
                )
        return pa.array(
            [cells[row] for row in range(len(vectors))], pa.list_(pa.int64())
        )

    def count_buckets(lengths: Column) -> Column:
        return ceil(F.sum(lengths) / PACK_VALUES)

    length = size("vector")
    num_axes = least(
        1 + floor(log(float(_GROWTH_PER_AXIS), count_buckets(length))), lit(_MAX_AXES)
    )
    scopes = materialize(
        points.groupBy("scope").agg(num_axes.cast("int").alias("axes"))
    )
    grid_points = tasks.repartition_if_small(points).join(
        broadcast_if_small(scopes), "scope"
    )
    grid_points = materialize(
        grid_points.withColumns({"cells": assign_cells("vector"), "length": length})
    )
    offsets = array(
        *(lit(_half_neighbourhood_offsets(n + 1)) for n in range(_MAX_AXES))
    )
    cell_points = (
        grid_points.select("*", posexplode("cells").alias("block", "home"))
        .withColumn("step", explode(element_at(offsets, col("axes"))))
        .withColumn(
            "cell",
            expr(f"shiftright(home, {_AXIS_BITS} * ({_MAX_AXES} - axes)) - step"),
        )
        .withColumn("native", col("step") == 0)
    )
    left_length = when(col("native"), col("length"))
    cells = materialize(
        cell_points.groupBy(_CELL)
        .agg(
            count_buckets(left_length).alias("rows"),
            count_buckets(col("length")).alias("columns"),
            F.count("*"),
        )
        .filter(col("rows").isNotNull() & (col("count(1)") > 1))
        .select(*_CELL, "rows", "columns")
    )
    num_rows = col("rows")
    num_columns = col("columns")
    tile = col("tile")
    row, column = (pmod(xxhash64("node"), count) for count in (num_rows, num_columns))
    right_tiles = sequence(column, num_rows * num_columns - 1, num_columns)
    left_tiles = sequence(row * num_columns, (row + 1) * num_columns - 1)
    tile_ids = when(col("native"), array_union(left_tiles, right_tiles)).otherwise(
        right_tiles
    )
    is_left = (col("native") & (floor(tile / num_columns) == row)).alias("host")
    is_right = (tile % num_columns == column).alias("guest")
    replicated = cell_points.join(broadcast_if_small(cells), _CELL).withColumn(
        "tile", explode(tile_ids)
    )
    return replicated.select(
        *_CELL, "tile", "native", is_left, is_right, "node", "copies", "vector"
    )


def _half_neighbourhood_offsets(num_axes: int) -> list[int]:
    """Return the offsets to the cell itself and to one of each pair of opposite neighbours."""
    directions = product((-1, 0, 1), repeat=num_axes)
    offsets = (
        sum(delta << _AXIS_BITS * axis for axis, delta in enumerate(direction))
        for direction in directions
    )
    return [offset for offset in offsets if offset >= 0]


def _join_tiles(replicated: DataFrame, subspaces: Subspaces) -> DataFrame:
    """Return, per tile and linked `node`, its linked row count (`links`) and component `root`."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in _iter_similar_pairs(tile, subspaces):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_components(roots, left, right)
        linked_rows = np.flatnonzero(link_counts)
        node = tile["node"].take(linked_rows)
        root = tile["node"].take(roots[linked_rows])
        return pa.table({"node": node, "root": root, "links": link_counts[linked_rows]})

    by_tile = replicated.repartition(
        get_shuffle_parallelism(replicated.sparkSession), *_CELL, "tile"
    )
    return by_tile.groupBy(*_CELL, "tile").applyInArrow(join_tile, _LINKS)


def _iter_similar_pairs(
    tile: pa.Table, subspaces: Subspaces
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the similar pairs assigned to a tile in batches. Its rows must be sorted by node."""
    vectors = _rescale_vectors(tile["vector"])
    block = tile["block"][0].as_py()
    blocks = subspaces.blocks(vectors)
    budget = subspaces.budget(vectors.shape[1])
    block_sq_norms = np.square(blocks).sum(axis=2)
    l2_norms = norms(vectors)
    in_cell = tile["native"].to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("host", "guest")
    )

    def within_budget(
        left: np.ndarray, right: np.ndarray, block_index: int
    ) -> np.ndarray:
        products = blocks[left, block_index] @ (2 * blocks[right, block_index]).T
        products -= block_sq_norms[right, block_index]
        return (
            products
            >= (block_sq_norms[left, block_index] - math.floor(budget))[:, None]
        )

    for batch in arrays.slices_by_size(len(left_rows), _ROWS_AT_ONCE):
        left, right = left_rows[batch], right_rows
        is_candidate = within_budget(left, right, block) & (
            (left[:, None] < right) | ~in_cell[right]
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, right, is_candidate = (
            left[row_mask],
            right[column_mask],
            is_candidate[row_mask][:, column_mask],
        )
        if is_candidate.size:
            for earlier_block in range(block):
                is_candidate &= ~within_budget(left, right, earlier_block)
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.outer(l2_norms[left], l2_norms[right])
            )
            left_matches, right_matches = np.nonzero(
                is_candidate & (cosines >= subspaces.threshold)
            )
            yield left[left_matches], right[right_matches]


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    matrix = as_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

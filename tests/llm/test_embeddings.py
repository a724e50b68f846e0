"""Test vector deduplication and nearest-neighbour search against brute-force comparison."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import near_vectors, neighbours, queries, sql
from tests.comparing import assert_matches_sql

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * 24,
    *([value] + [1.0] * 23 for value in (None, math.nan, math.inf)),
]
COLUMNS = "vec_id long, embedding array<double>, kept string"


@pytest.fixture(scope="module")
def clustered(tmp_path_factory):
    """Write embedding clusters whose cosine similarities fall on both sides of the threshold.

    The data includes exact duplicates, invalid embeddings and two different vector dimensions.
    """
    rng, vectors = np.random.default_rng(3), []
    for dim, cluster_size in [(24, 150), *[(24, 6)] * 30, (5, 25)]:
        centre = rng.normal(size=dim)
        noise = (
            rng.normal(size=(cluster_size, dim))
            * np.linalg.norm(centre)
            / math.sqrt(dim)
        )
        vectors += (
            (centre + 0.14 * noise) * rng.uniform(0.5, 2, (cluster_size, 1))
        ).tolist()
    vectors += [vectors[0]] * 45 + INVALID_EMBEDDINGS * 4
    table = {
        "vec_id": rng.permutation(len(vectors)) - 40,
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": rng.choice([0, 0, 0, 1, None], len(vectors)).tolist(),
    }
    data_dir = tmp_path_factory.mktemp("vectors")
    pq.write_table(pa.table(table), data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize("pack_values", [near_vectors.PACK_VALUES, 24 * 20])
def test_duplicates_match_reference_sql(spark, monkeypatch, clustered, pack_values):
    monkeypatch.setattr(near_vectors, "PACK_VALUES", pack_values)
    monkeypatch.setattr(near_vectors, "_GROWTH_PER_AXIS", 3)
    result = queries.embedding_duplicates(spark, clustered)
    assert_matches_sql(result, sql.EMBEDDING_DUPLICATES, clustered)
    assert result.filter("n_links > 0").count() > 150


def test_deduplication_handles_repeated_rows_null_ids_and_extreme_magnitudes(spark):
    rows = [
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (5, [1e-300, 2e-300]),
    ]
    rows = [(*row, "mine") for row in [*rows, (6, [2.0, -1.0])]]
    result = near_vectors.find_near_duplicates(spark.createDataFrame(rows, COLUMNS))
    actual = result.select("vec_id", "n_links", "component_id", "kept").collect()
    expected = [(3, 3, 3, True)] * 2 + [
        (None, 3, 3, False),
        (5, 3, 3, False),
        (6, 0, 6, True),
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("block_values", [neighbours.BLOCK_VALUES, 24 * 25])
def test_neighbours_match_reference_sql(spark, monkeypatch, clustered, block_values):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", block_values)
    monkeypatch.setattr(neighbours, "MERGE_FAN_IN", 5)
    result = queries.embedding_neighbours(spark, clustered)
    assert_matches_sql(result, sql.EMBEDDING_NEIGHBOURS, clustered)


def test_full_recall_on_realistic_vectors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.embedding_neighbours(spark, data_dir)
    assert_matches_sql(result, sql.EMBEDDING_NEIGHBOURS, data_dir)


def test_quantized_product_bounds_are_valid_and_tight():
    left, right = np.random.default_rng(0).standard_t(3, (2, 200, 64))
    lower, upper = neighbours.QuantizedVectors.of(left).product_bounds(
        neighbours.QuantizedVectors.of(right)
    )
    exact = left @ right.T
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).mean() < exact.std() / 2


def test_large_k_returns_all_candidates_with_ties_broken_by_id(spark):
    rows = [
        (1, [1.0, 0.0]),
        (9, [2.0, 5.0]),
        (4, [2.0, -1.0]),
        (4, [2.0, -1.0]),
        (2, [-3.0, 0.0]),
    ]
    rows = [(*row, "mine") for row in [*rows, (None, [9.0, 0.0]), (7, [1.0])]]
    vectors = spark.createDataFrame(rows, COLUMNS)
    result = neighbours.nearest_neighbours(
        vectors.filter("vec_id IN (1, 7)"), vectors, 20
    )
    expected = [(1, 1, 4, 2.0), (1, 2, 4, 2.0), (1, 3, 9, 2.0), (1, 4, 2, -3.0)]
    assert sorted(map(tuple, result.collect())) == expected


def test_avoids_rescoring_every_duplicate_vector(monkeypatch):
    rescored_counts = []
    original_inner_products = neighbours._inner_products

    def spy_inner_products(left, rows, right, columns):
        rescored_counts.append(len(rows))
        return original_inner_products(left, rows, right, columns)

    monkeypatch.setattr(neighbours, "_inner_products", spy_inner_products)
    ids = [*range(999, 0, -1), 0, 0]
    table = pa.table(
        {"vec_id": ids, "embedding": [[1.0, 2.0]] * len(ids), "part": [0] * len(ids)}
    )
    result = neighbours._search_tile(table.take([0, 998, 999]), table, 3, skip_own=True)
    hit_ids = {
        row["query_id"]: [hit["vec_id"] for hit in row["hits"]]
        for row in result.to_pylist()
    }
    assert hit_ids == {0: [1, 2, 3], 1: [0, 0, 2], 999: [0, 0, 1]}
    assert sum(rescored_counts) < 20


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], COLUMNS)
    assert near_vectors.find_near_duplicates(empty_df).collect() == []
    assert neighbours.nearest_neighbours(empty_df, empty_df, 3).collect() == []

"""Test the n-gram Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyhouse.llm import arrays, jaccard, queries, sql
from tallyhouse.llm.set_filters import filter_similar_pairs
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    expected_component_ids,
    generate_text,
)


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def links(sets, threshold):
    min_similarity = Fraction(str(threshold))
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and len(a & b) >= min_similarity * len(a | b)
    ]


def expected_classes(texts, shingle_size, threshold):
    sets = [make_shingles(text, shingle_size) for text in texts]
    component_ids = expected_component_ids(len(sets), links(sets, threshold))
    return list(zip(range(len(sets)), map(len, sets), component_ids))


def build_corpus():
    edit_chain = [generate_text(120, 1)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, 1000 + step))
    near_duplicates = [
        replace_random_words(generate_text(150, 2), n % 5, n) for n in range(80)
    ]
    truncated = [
        " ".join(generate_text(100, 3).split()[:count]) for count in range(60, 100, 6)
    ]
    boilerplate = [
        f"{generate_text(40, 4)} {generate_text(n, 20 + n)}" for n in range(15)
    ]
    short = ["One Two", "one\ttwo", "one two three", "ÉCOLE", "école", "b a " * 50]
    texts = [
        *edit_chain,
        *near_duplicates,
        *truncated,
        *boilerplate,
        *short,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    return texts


@settings(deadline=None, max_examples=150, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=10),
    st.sampled_from([0.3, 0.5, 0.75, 0.85, 1.0]),
)
def test_filters_have_no_false_negatives(sets, threshold):
    sizes = np.array([len(token_set) for token_set in sets])
    rows = np.arange(len(sets))
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    candidate_mask = rows[:, None] < rows
    min_similarity = Fraction(str(threshold))
    left, right, _ = filter_similar_pairs(
        sizes, tokens, arrays.lengths_to_offsets(sizes), candidate_mask, min_similarity
    )
    assert list(zip(left, right)) == links(sets, threshold)


@pytest.mark.parametrize(("size", "threshold"), [(4, 0.85), (1, 0.5)])
def test_similarity_classes_match_brute_force(spark, size, threshold):
    result = jaccard.similarity_classes(
        documents(spark, build_corpus()), size, threshold
    )
    assert sorted(map(tuple, result.collect())) == expected_classes(
        build_corpus(), size, threshold
    )


def test_tiling_large_clusters_preserves_exact_results(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard, "PACK_NODES", 4)
    monkeypatch.setattr(jaccard, "CROWD_PACKS", 1)
    result = jaccard.similarity_classes(documents(spark, build_corpus()))
    assert sorted(map(tuple, result.collect())) == expected_classes(
        build_corpus(), 5, 0.8
    )


@pytest.fixture
def seats(monkeypatch):
    """Record how many sets each join step assigns to tiles, using four sets per pack."""
    counts, original_verify = [], jaccard._verify

    def spy_verify(tile_assignments, *args):
        counts.append(tile_assignments.count())
        return original_verify(tile_assignments, *args)

    monkeypatch.setattr(jaccard, "PACK_NODES", 4)
    monkeypatch.setattr(jaccard, "_verify", spy_verify)
    return counts


def test_document_quoting_a_near_duplicate_is_not_compared_with_whole_cluster(
    spark, seats
):
    suffixes = [" ".join(f"end{copy}x{n}" for n in range(5)) for copy in range(120)]
    others = [generate_text(200, 100 + seed) for seed in range(30)]
    quoting = [f"{text} {suffix}" for text, suffix in zip(others, suffixes)]
    texts = [
        *(f"{generate_text(200, 5)} {suffix}" for suffix in suffixes),
        *quoting,
        *others,
        *others,
    ]
    result = jaccard.similarity_classes(documents(spark, texts))
    assert sorted(map(tuple, result.collect())) == expected_classes(texts, 5, 0.8)
    assert sum(seats) < 5 * len(texts)


def test_templated_pages_avoid_all_pairs_comparison(spark, seats):
    # The pages' prefixes include template shingles, but their pairwise similarity is only 74%.
    pages = [
        generate_text(200, 5) + "".join(f" own{page}x{n}" for n in range(35))
        for page in range(200)
    ]
    near_duplicates = [
        replace_random_words(page, 2, seed) for seed, page in enumerate(pages[30:60])
    ]
    texts = [*pages, *pages[:40], *near_duplicates]
    result = jaccard.similarity_classes(documents(spark, texts))
    assert sorted(map(tuple, result.collect())) == expected_classes(texts, 5, 0.8)
    assert sum(seats) < 5 * len(texts)


@pytest.mark.parametrize("crowd_packs", [jaccard.CROWD_PACKS, 1])
def test_returns_each_similar_pair_of_distinct_sets_once(
    spark, monkeypatch, crowd_packs
):
    monkeypatch.setattr(jaccard, "PACK_NODES", 16)
    monkeypatch.setattr(jaccard, "CROWD_PACKS", crowd_packs)
    sets = [make_shingles(text, 5) for text in build_corpus()]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in links(sets, 0.8)
        if sets.index(sets[i]) == i and sets.index(sets[j]) in (i, j)
    ]
    pairs = jaccard.similar_pairs(documents(spark, build_corpus()))
    assert sorted(map(tuple, pairs.collect())) == expected


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    result = jaccard.similarity_classes(documents(spark, texts), 4, 0.85)
    expected = [(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)]
    assert sorted(map(tuple, result.collect())) == expected


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    text = generate_text(200, 1)
    texts = [text, text, replace_random_words(text, 1, 1), text, None, None, "alone"]
    docs = documents(spark, texts, [4, 4, 9, None, 5, 6, 7])
    result = jaccard.drop_near_duplicates(docs.withColumn("component_id", lit("mine")))
    expected = [(4, text), (5, None), (6, None), (7, "alone")]
    assert Counter(map(tuple, result.collect())) == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input_returns_no_classes(spark):
    assert jaccard.similarity_classes(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = queries.near_duplicate_classes(spark, data_dir)
    assert_matches_sql(result, sql.NEAR_DUPLICATE_CLASSES, data_dir)

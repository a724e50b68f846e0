"""Test source mixing: token targets, routing across overlapping sources and document sampling."""

from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.llm import mixing, queries
from tallyhouse.llm.quotas import capped_targets, route_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_column_by_id, documents

PATTERNS = [("a",), ("b",), ("a", "b"), ("b", "c")]
COLUMNS = "doc_id long, size long, sources array<string>, copies string"


def run_mix_sources(spark, rows, weights, **options):
    docs = spark.createDataFrame([(*row, "mine") for row in rows], COLUMNS)
    return mixing.mix_sources(docs, col("size"), col("sources"), weights, **options)


def test_redistributes_excess_until_targets_are_within_caps():
    targets = capped_targets(
        {"a": 5, "b": 2, "c": 1}, {"a": 30, "b": 45, "c": 300, "d": 9}, 100
    )
    assert targets == {"a": 30, "b": 45, "c": 25, "d": 0}


@settings(deadline=None, max_examples=25, database=None)
@given(st.tuples(*[st.integers(1, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_route_tokens_finds_min_cost_max_flow(supply_sizes, quota_sizes):
    supply = dict(zip(PATTERNS, supply_sizes))
    quotas = dict(zip("abc", quota_sizes))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]

    def score_flow(flow):
        used, allocated = Counter(), Counter()
        for (pattern, source), tokens in flow:
            used[pattern] += tokens
            allocated[source] += tokens
        is_feasible = allocated <= Counter(quotas) and all(
            used[p] <= 2 * supply[p] for p in used
        )
        cost = sum(n * (n + 1) / supply[pattern] for pattern, n in used.items())
        return is_feasible, used.total(), -cost

    candidate_flows = product(*(range(quotas[source] + 1) for _, source in arcs))
    best_score = max(score_flow(zip(arcs, tokens)) for tokens in candidate_flows)
    assert score_flow(route_tokens(supply, quotas, 2).items()) == best_score


def test_routes_shared_documents_to_minimize_repetition(spark):
    patterns = [["a"], ["b", "a", "a"], ["b"]]
    rows = [(doc_id, 10, patterns[doc_id % 3]) for doc_id in range(300)]
    result = run_mix_sources(spark, rows, {"a": 1, "b": 5})
    assert result.routes.keys() == {(("a",), "a"), (("a", "b"), "b"), (("b",), "b")}
    assert sorted(result.sources.collect()) == [
        ("a", 2000, 500, 500),
        ("b", 2000, 2500, 2500),
    ]
    doc_counts = Counter((row.doc_id % 3, row.copies) for row in result.docs.collect())
    assert doc_counts == {
        (0, 0): 50,
        (0, 1): 50,
        (1, 1): 75,
        (1, 2): 25,
        (2, 1): 75,
        (2, 2): 25,
    }


def test_sampling_depends_on_seed_not_row_order(spark):
    rows = [(doc_id, 1 + doc_id % 7, ["a"]) for doc_id in range(100)]
    baseline, reordered, reseeded = (
        collect_column_by_id(
            run_mix_sources(spark, input_rows, {"a": 1}, share=0.5, seed=seed).docs,
            "copies",
        )
        for input_rows, seed in [(rows, 1), (rows[::-1], 1), (rows, 2)]
    )
    assert baseline == reordered != reseeded


def test_mix_handles_duplicates_nulls_and_empty_sources(spark):
    rows = [
        (1, 5, [None]),
        (1, 5, [None]),
        (None, 5, [None]),
        (2, None, [None]),
        (3, 9, None),
    ]
    result = run_mix_sources(spark, [*rows, (4, 9, [])], {None: 1}, share=10)
    row_counts = Counter((row.doc_id, row.copies) for row in result.repeated.collect())
    assert row_counts == {(1, "mine"): 6, (None, "mine"): 3}


def test_empty_input_returns_empty_mix(spark):
    result = run_mix_sources(spark, [], {"a": 1})
    assert result.docs.collect() == result.sources.collect() == []


def test_word_count_splits_on_ascii_whitespace(spark):
    result = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "size", mixing.word_count("text")
    )
    assert collect_column_by_id(result, "size") == [
        len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    ]


def test_source_mix_query_meets_all_targets(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    sources = queries.read_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    mix_pdf = queries.source_mix(spark, data_dir).join(sources, "doc_id").toPandas()
    assert len(mix_pdf) == sources.count()
    assert (mix_pdf["taken"] <= 3 * mix_pdf["size"]).all()
    totals = mix_pdf.groupby(["source", "source_size", "target"], as_index=False).sum()
    assert (totals["size"] == totals["source_size"]).all()
    assert totals["target"].sum() == pytest.approx(totals["size"].sum())
    assert list(totals["taken"]) == pytest.approx(list(totals["target"]), rel=0.03)
    target_per_weight = totals["target"] / [
        (5, 2, 1)[i % 3] for i in range(len(totals))
    ]
    uncapped = target_per_weight[totals["target"] < 3 * totals["size"]]
    assert uncapped.min() == pytest.approx(target_per_weight.max())

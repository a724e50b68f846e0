"""Test repeated substring detection against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import queries, repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    replace_random_words,
    generate_text,
)


def expected_spans(texts, min_length):
    texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(t[i : i + min_length]) for i in range(len(t) - min_length + 1)]
        for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    spans = []
    for text, doc_hashes in zip(texts, window_hashes):
        repeat_mask = bytearray(len(text))
        for offset, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                repeat_mask[offset : offset + min_length] = b"\1" * min_length
        spans.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return spans


def collect_repeated_spans(spark, texts, min_length):
    spans = collect_column_by_id(
        repeats.find_repeats(documents(spark, texts), min_length), "spans"
    )
    return [[tuple(span) for span in doc_spans] for doc_spans in spans]


def build_corpus():
    rng = random.Random(5)
    passage = generate_text(90, 1)
    original = generate_text(400, 2, "east")
    shared_passage_texts = [
        f"{generate_text(30, 10 + n)} {passage} {generate_text(n, 50 + n)}"
        for n in range(12)
    ]
    near_duplicates = [
        original,
        original,
        *(replace_random_words(original, 3, n) for n in range(5)),
    ]
    self_repeating_text = (
        f"{generate_text(80, 3)} | {generate_text(20, 4)} | {generate_text(80, 3)}"
    )
    low_entropy_texts = ["".join(rng.choices("ab", k=300)) for _ in range(5)]
    return [
        *shared_passage_texts,
        *near_duplicates,
        self_repeating_text,
        *low_entropy_texts,
        generate_text(500, 6, "south"),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("length", [1, 14, 400])
def test_spans_match_brute_force(spark, length):
    assert collect_repeated_spans(spark, build_corpus(), length) == expected_spans(
        build_corpus(), length
    )


def test_splitting_skewed_groups_preserves_spans(
    spark, monkeypatch, configure, no_broadcasts
):
    monkeypatch.setattr(repeats, "CROWDED_BYTES", 500)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert collect_repeated_spans(spark, build_corpus(), 100) == expected_spans(
        build_corpus(), 100
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    at_limit, below_limit, split_text = (
        generate_text(200, seed, "north").replace("å", "a") for seed in (1, 2, 3)
    )
    texts = [
        f"<{at_limit[:400]}>",
        f"[{at_limit[:400]}]",
        f"<{below_limit[:399]}>",
        f"[{below_limit[:399]}]",
    ]
    texts += [
        split_text[:300],
        split_text[300:600],
        split_text[:600],
        "z" * 400,
        "y" * 401,
    ]
    expected = [[(1, 401)], [(1, 401)], [], [], [], [], [], [], [(0, 401)]]
    assert collect_repeated_spans(spark, texts, 400) == expected


def test_remove_repeats_preserves_rows_columns_and_utf8_boundaries(spark):
    texts = [
        "1é0123456789é2",
        "3ǩ0123456789è4",
        "a repeated row",
        "a repeated row",
        None,
        "own",
    ]
    docs_df = documents(spark, texts, [1, 1, 2, 2, 3, None]).withColumn(
        "spans", lit("mine")
    )
    result_df = repeats.remove_repeats(docs_df.withColumn("id", lit(7)), 10)
    assert result_df.columns == ["doc_id", "text", "spans", "id"]
    expected = [(1, "12"), (1, "34"), (2, ""), (2, ""), (3, None), (None, "own")]
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, "mine", 7) for row in expected
    )


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(documents(spark, [])).collect() == []


def test_repeated_substrings_query_hashes_remaining_text(spark, data_root):
    table = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pydict()
    texts, expected = table["text"], []
    for doc_id, text, spans in zip(table["doc_id"], texts, expected_spans(texts, 400)):
        total_bytes = len(text.encode())
        remaining = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining[start:end]
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id, total_bytes, total_bytes - len(remaining), len(spans), digest)
        )
    result_df = queries.repeated_substrings(spark, str(data_root / "sf0.001"))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)

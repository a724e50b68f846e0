"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.runtime.scratch import materialize
from tests.llm.corpora import replace_random_words, generate_text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "row",
    "spans",
    "copies",
    "size",
    "key",
    "ids",
    "component_id",
)
PASSAGE = generate_text(55, 999, "south")


def test_each_stage_transforms_rows_and_preserves_columns(spark):
    clean_texts = {n: generate_text(150, n, "north") for n in range(40)}
    texts = clean_texts | {
        40: None,
        41: "12 34",
        42: clean_texts[0],
        43: replace_random_words(clean_texts[1], 1, 1),
        44: f"{generate_text(80, 44, 'south')} ({PASSAGE})",
        45: f"[{PASSAGE}] {generate_text(80, 45, 'south')}",
        46: "la " * 20_000,
    }
    rows = [
        (
            n,
            text,
            None if n == 2 else "north" if n < 44 else "south",
            ("a", None)[n % 2],
            0,
        )
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[3]], COLUMNS)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, "unused"))
        assert result.dtypes == docs.dtypes
        assert result.select(*CONFLICTING_COLUMNS).distinct().collect() == [
            ("mine",) * len(CONFLICTING_COLUMNS)
        ]
        stage_outputs.append(
            sorted((docs := result).collect(), key=lambda row: row.doc_id)
        )
    identified, deduplicated, passages_removed, mixed = stage_outputs

    assert {row.doc_id for row in identified} == texts.keys() - {40, 41}
    assert identified[2].lang == "north"
    assert [row.doc_id for row in deduplicated] == [*clean_texts, 44, 45, 46]
    stripped_texts = {n: texts[n].replace(PASSAGE, "") for n in (44, 45)}
    assert {
        row.doc_id: row.text for row in passages_removed
    } == clean_texts | stripped_texts
    assert all(row.n_chars == len(row.text) for row in passages_removed)
    word_counts = Counter(row.source for row in mixed for _ in row.text.split())
    assert word_counts["a"] / word_counts[None] == pytest.approx(5 / 2, rel=0.1)
    tokenized = corpus_pipeline.encode_tokens(spark, docs, "unused").collect()
    assert sorted(row.doc_id for row in tokenized) == [row.doc_id for row in mixed]
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in tokenized)


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

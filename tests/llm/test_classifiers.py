"""Test the language, quality and toxicity classifiers on held-out data and edge cases."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tallyhouse.llm import language, quality, queries, toxicity
from tallyhouse.llm.training import SampleLimits, sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_column_by_id,
    documents,
    labels,
    generate_text,
    words,
)

SCORERS = [
    (quality.fit_quality, quality.score_quality),
    (toxicity.fit_toxicity, toxicity.score_toxicity),
]


@pytest.fixture(scope="module")
def three_languages(spark):
    rows = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 15)
    ]
    rows += [
        (100, "12 34", "digits"),
        (101, None, "north"),
        (102, generate_text(50, 1), None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return language.fit_language_model(docs, steps=40)


def test_sample_is_bounded_weighted_and_deterministic(spark):
    docs = documents(
        spark, ["long " * 40] * 20 + ["short"] * 400 + ["x" * 5000, None, "unknown"]
    )
    labels_df = labels(spark, [0] * 20 + [1] * 400 + [1, 1, None])
    limits = SampleLimits(rows=40, text_bytes=2000)
    sample = sample_labelled_docs(docs.union(docs), labels_df, limits)
    totals = sample.groupBy("label").agg(F.count("*"), F.sum("weight"))
    assert sorted(totals.collect()) == [(0, 5, 20), (1, 20, 400)]
    repartitioned_sample = sample_labelled_docs(docs.repartition(3), labels_df, limits)
    assert sorted(repartitioned_sample.collect()) == sorted(sample.collect())


def test_labels_code_switched_text_per_word(spark, three_languages):
    spans = [("north", 12), ("east", 4), ("south", 30), ("north", 6)]
    expected = [
        (word, lang)
        for lang, count in spans
        for word in words(count, 900 + count, lang)
    ]
    docs = documents(spark, [", ".join(word for word, _ in expected).upper(), None])
    labelled, null_text_words = collect_column_by_id(
        language.label_words(docs, three_languages), "words"
    )
    assert [(word.word, word.lang) for word in labelled] == expected
    assert null_text_words == []
    prediction = (
        language.identify_languages(docs, three_languages).filter("doc_id = 0").first()
    )
    assert (prediction.lang_pred, prediction.score) == (
        "south",
        pytest.approx(30 / 52, abs=0.02),
    )


def test_infers_language_of_unknown_word_from_context(spark, three_languages):
    texts = [
        f"{generate_text(5, 1, lang)} 漢字 {generate_text(5, 2, lang)}"
        for lang in SYLLABLES
    ]
    labelled = collect_column_by_id(
        language.label_words(documents(spark, texts), three_languages), "words"
    )
    assert [doc_words[5].lang for doc_words in labelled] == list(SYLLABLES)


def test_language_identification_handles_edge_cases(spark, three_languages):
    assert three_languages.languages == ("east", "north", "south")
    docs = documents(spark, EDGE_CASE_TEXTS).withColumn("score", lit("mine"))
    result = language.identify_languages(docs, three_languages)
    assert [lang == "und" for lang in collect_column_by_id(result, "lang_pred")] == [
        True
    ] * 4 + [False] * 4
    assert all(0 <= score <= 1 for score in collect_column_by_id(result, "score"))


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words", "?"]).withColumn(
        "lang", lit(None).cast("string")
    )
    model = language.fit_language_model(docs)
    assert collect_column_by_id(
        language.identify_languages(docs, model), "lang_pred"
    ) == ["und", "und"]
    assert language.identify_languages(docs.limit(0), model).collect() == []
    assert collect_column_by_id(language.drop_unidentified(docs, model), "text") == [
        "some words"
    ]


def test_latent_factors_learn_interaction_that_linear_model_cannot(spark):
    # The adjectives and groups are synthetic. Only two of the four combinations are toxic.
    rng = random.Random(0)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(500)]
    texts = [
        f"{('pale', 'grey')[adjective]} {generate_text(10, seed)} {('elves', 'imps')[group]}"
        for seed, (adjective, group) in enumerate(pairs)
    ]
    y_true = [int(adjective == group) for adjective, group in pairs]
    docs = documents(spark, texts)
    train_labels = labels(spark, y_true[:400])

    def accuracy(factors):
        model = toxicity.fit_toxicity(
            docs, train_labels, settings=toxicity.Hyperparameters(factors=factors)
        )
        scores = collect_column_by_id(toxicity.score_toxicity(docs, model), "score")
        return (
            sum(
                (score >= 0.5) == label
                for score, label in zip(scores[400:], y_true[400:])
            )
            / 100
        )

    assert accuracy(factors=8) > 0.95
    assert accuracy(factors=0) < 0.8


def test_detects_toxic_word_at_end_of_long_text(spark):
    # "snorgle" is a made-up toxic word.
    texts = [
        generate_text(40, seed) + " snorgle" * (seed % 4 == 0) for seed in range(200)
    ]
    labels_df = labels(spark, [int(seed % 4 == 0) for seed in range(200)])
    model = toxicity.fit_toxicity(documents(spark, texts), labels_df)
    long_docs = documents(
        spark, [generate_text(30_000, 1), generate_text(30_000, 1) + " SNORGLE!"]
    )
    clean_score, toxic_score = collect_column_by_id(
        toxicity.score_toxicity(long_docs, model), "score"
    )
    assert clean_score < 0.5 < toxic_score


@pytest.mark.parametrize(("fit", "score"), SCORERS)
def test_scoring_handles_edge_cases(spark, fit, score):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"score": lit("mine"), "label": lit(5)}
    )
    model = fit(docs, labels(spark, [1, 0, None, 0, 1, 0, 1, 0]))
    result = score(docs.union(docs), model)
    scores = collect_column_by_id(result, "score")
    assert result.columns == docs.columns
    assert all(0 <= value <= 1 for value in scores)
    assert scores[::2] == pytest.approx(scores[1::2]) and scores[0] == scores[2]
    assert score(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("fit", "score"), SCORERS)
def test_scoring_handles_empty_or_single_class_labels(spark, fit, score):
    docs = documents(spark, ["one text", "another text"])
    assert collect_column_by_id(score(docs, fit(docs, labels(spark, []))), "score") == [
        0.5,
        0.5,
    ]
    assert (
        min(
            collect_column_by_id(score(docs, fit(docs, labels(spark, [1, 1]))), "score")
        )
        > 0.5
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_per_class_recall_on_held_out_documents(spark, data_root, query, column):
    data_dir = str(data_root / "sf0.1")
    scored = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(column)).cast("int")
    recalls = scored.filter("held_out").groupBy(column).agg(avg(is_correct)).collect()
    assert len(recalls) == 2 and all(recall > 0.93 for _, recall in recalls)


def test_language_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = queries.read_table(spark, data_dir, "documents")
    held_out = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path, query):
    data_dir = str(data_root / "sf0.001")
    before = sorted(query(spark, data_dir).collect())
    held_out = col("doc_id").isin([row.doc_id for row in before if row.held_out])
    label_overrides = {
        "documents": {"lang": lit("other")},
        "labels": {name: 1 - col(name) for name in ("quality", "toxic")},
    }
    for name, columns in label_overrides.items():
        updates = {
            key: when(held_out, new).otherwise(col(key)) for key, new in columns.items()
        }
        table = queries.read_table(spark, data_dir, name).withColumns(updates)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    after = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in after] == pytest.approx(
        [row.score for row in before], abs=1e-5
    )

"""Data skew tests where duplicates of one row, including its ID, make up much of the table."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, least, lit

from tallyhouse.llm import (
    copies,
    jaccard,
    language,
    mixing,
    neighbours,
    queries,
    records,
    repeats,
)
from tallyhouse.llm.shingles import assign_blocks
from tests.llm.corpora import (
    collect_column_by_id,
    documents,
    replace_random_words,
    generate_text,
)

DUPLICATE_COUNT = 30_000
TEXT = generate_text(100, 1)


def repeated(spark, doc_id, text=TEXT, num_rows=DUPLICATE_COUNT):
    columns = lit(doc_id).cast("long").alias("doc_id"), lit(text).alias("text")
    return spark.range(num_rows, numPartitions=2).select(*columns)


def tally(df):
    return {
        tuple(row[:-1]): row[-1] for row in df.groupBy(df.columns).count().collect()
    }


@pytest.mark.parametrize("enough", [None, 10])
def test_add_copy_index_numbers_only_skewed_ids(spark, monkeypatch, enough):
    monkeypatch.setattr(copies, "_PORTION_ROWS", 4)
    skewed = {(1, "a"): 13, (1, None): 2, (None, "a"): 12}
    rows = [*Counter(skewed).elements(), (2, "a"), (2, "a")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    expected = [
        (*row, n + 1) for row, count in skewed.items() for n in range(count)[:enough]
    ]
    indexed_df = copies.add_copy_index(docs_df, "doc_id", enough)
    assert tally(indexed_df) == Counter([*expected, (2, "a", 0), (2, "a", 0)])


def test_remove_repeats_avoids_pairwise_comparison_of_duplicates(spark):
    docs_df = repeated(spark, None).union(
        documents(spark, [f"<{TEXT}>", generate_text(100, 2, "east")])
    )
    expected = {
        (None, ""): DUPLICATE_COUNT,
        (0, "<>"): 1,
        (1, generate_text(100, 2, "east")): 1,
    }
    assert tally(repeats.remove_repeats(docs_df)) == expected


def test_similarity_join_distributes_and_classifies_duplicates(spark):
    docs_df = repeated(spark, 7).union(
        documents(spark, [generate_text(100, 2), replace_random_words(TEXT, 1, 0)])
    )
    assert (
        max(tally(assign_blocks(docs_df, 8).select("block")).values())
        < DUPLICATE_COUNT / 6
    )
    classes_df = jaccard.similarity_classes(docs_df).drop("n_shingles")
    assert tally(classes_df) == {(7, 1): DUPLICATE_COUNT, (1, 1): 1, (0, 0): 1}


def test_write_records_splits_skewed_id_across_shards(spark, tmp_path):
    docs_df = repeated(spark, 7, "one two").union(
        documents(spark, ["a", "b", "c"], [9, 7, 3])
    )
    records.write_records(
        docs_df, str(tmp_path), queries.tokenizer_path(queries.TOKENIZER_FILE), 0
    )
    records_pdf = (
        records.read_records(spark, str(tmp_path))
        .drop("ids")
        .toPandas()
        .sort_values("start")
    )
    assert list(records_pdf["doc_id"]) == [3, *[7] * (DUPLICATE_COUNT + 1), 9]
    assert list(records_pdf["start"] + records_pdf["n_tokens"]) == list(
        records_pdf["n_tokens"].cumsum()
    )
    shard_sizes = [shard.stat().st_size for shard in tmp_path.glob("*.records")]
    assert max(shard_sizes) < sum(shard_sizes) / 3


def test_nearest_neighbours_deduplicates_queries_but_not_candidates(spark):
    rows = (
        [(1, [1.0, 0.0])] * 2
        + [(2, [3.0, 0.0])]
        + [(3, [2.0, 0.0])] * 500
        + [(4, [1.5, 9.0])]
    )
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = neighbours.nearest_neighbours(
        vectors_df.where("vec_id = 1"), vectors_df, 3
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 2.0),
        (1, 3, 3, 2.0),
    ]


def test_nearest_neighbours_merges_results_for_queries_with_same_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [3.0, 1.0]), (3, [2.0, 4.0])]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    result_df = neighbours.nearest_neighbours(
        vectors_df.where("vec_id = 1"), vectors_df, 3
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 4.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 2.0),
    ]


def test_language_model_trains_on_per_row_labels_for_duplicate_ids(spark):
    north_df, south_df = (
        repeated(spark, 7, generate_text(300, 0, lang)).withColumn("lang", lit(lang))
        for lang in ("north", "south")
    )
    model = language.fit_language_model(north_df.union(south_df), steps=30)
    holdout_df = documents(
        spark, [generate_text(30, 5, "north"), generate_text(30, 5, "south")]
    )
    predictions_df = language.identify_languages(holdout_df, model).where("score > 0.9")
    assert collect_column_by_id(predictions_df, "lang_pred") == ["north", "south"]


@pytest.mark.parametrize(
    ("share", "expected"), [(0.04, 1280), (0.2, 2000), (0.99, 32_000)]
)
def test_mix_sources_uses_other_rows_when_duplicates_exceed_budget(
    spark, share, expected
):
    docs_df = spark.range(DUPLICATE_COUNT + 2000).select(
        least("id", lit(2000)).alias("doc_id")
    )
    mix = mixing.mix_sources(docs_df, lit(1), array(lit("a")), {"a": 1}, share)
    assert mix.repeated.count() == pytest.approx(expected, rel=0.01)

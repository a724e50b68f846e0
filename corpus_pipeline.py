"""Corpus pipeline: language filtering, fuzzy and substring deduplication, mixing, tokenization.

Every stage takes `(spark, docs, sf_dir)` and operates only on `docs`. All stages except the last
preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, length, lit, size

from tallyhouse.llm import byte_pairs, jaccard, language, mixing, repeats
from tallyhouse.llm.queries import (
    RANKS_FILE,
    cycling_weights,
    read_table,
    tokenizer_path,
)
from tallyhouse.runtime.scratch import materialize

# Under 50 words even for short words, but well above a boilerplate phrase or a licence line.
MIN_REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one known language.

    The model is trained on rows with a `lang` label; unlabelled rows get the predicted language.
    If no row is labelled, classification is impossible and every text with a letter is kept.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep each lowest id.

    Texts without words are kept, rows without an id are dropped, and duplicate rows are kept once.
    """
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of duplicate substrings, then drop rows with no words left.

    Also drops null texts and duplicate rows long enough to count as a duplicate substring.
    """
    deduped_df = repeats.remove_repeats(docs, MIN_REPEAT_BYTES).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows (up to three times) to match the target source weights.

    Copies keep their `doc_id`. Null is a separate source, and texts without words are dropped.
    """
    word_count = mixing.word_count("text")
    return mixing.mix_sources(
        docs, word_count, array("source"), cycling_weights
    ).repeated


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, token `ids`, `n_tokens` and a decode round-trip flag.

    Null text is treated as an empty string and produces no tokens.
    """
    vocabulary = byte_pairs.Vocabulary.load(tokenizer_path(RANKS_FILE))
    round_trip_matches = col("decoded") == coalesce("text", lit("")).cast("binary")
    return byte_pairs.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        round_trip_matches.alias("round_trip"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in order, materializing the output of each."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

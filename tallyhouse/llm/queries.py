"""Predefined corpus queries over a directory of Parquet `documents`, `labels` and `embeddings`."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    zeroifnull,
)

from tallyhouse.llm import (
    byte_pairs,
    language,
    mixing,
    quality,
    records,
    repeats,
    toxicity,
)
from tallyhouse.llm.jaccard import similarity_classes
from tallyhouse.llm.near_vectors import find_near_duplicates
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import materialize, scratch_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def cycling_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Assign weights to the sources in order, cycling through `SOURCE_WEIGHTS`."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each label's vectors at cosine similarity >= 0.98; flag one per cluster as kept."""
    clusters = find_near_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(col("vec_id") % 20 == 0), vectors, count=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the sources at the same total size; return the sampled word count per document."""
    docs = read_table(spark, data_dir, "documents")
    size = col("size")
    sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    mix = mixing.mix_sources(sizes, size, array("source"), cycling_weights)
    return null_safe_join(
        mix.docs, broadcast_if_small(mix.sources), ["source"], "inner"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (size * col("copies")).alias("taken"),
        "copies",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingle sets have Jaccard similarity >= 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return similarity_classes(docs, words=4, threshold=0.85)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return counts and a hash of the remaining text."""
    with_spans = repeats.find_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
    )
    return with_spans.select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        sha2(coalesce(repeats.bytes_outside_spans(), lit(b"")), 256).alias(
            "kept_sha256"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a compression-based model, holding out a third of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = quality.fit_quality(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with a factorization machine, holding out a fifth of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its words, holding out a third of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document; return its token count and hashes of its ids and bytes."""
    vocabulary = byte_pairs.Vocabulary.load(tokenizer_path(RANKS_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return byte_pairs.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token records, read them back, and return token offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    folder = scratch_path(spark, "records")
    records.write_records(
        docs, folder, tokenizer_path(TOKENIZER_FILE, tokenizer_dir), end_id=0
    )
    stored = records.read_records(spark, folder, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)

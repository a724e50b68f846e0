"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, make_valid_utf8, octet_length

from tallyhouse.llm.tasks import lot, materialize_and_clean_up
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.ordering import cumulative_window
from tallyhouse.runtime.scratch import materialize

# Pre-sample this multiple of the rows that fit the limits, so that only a few need sorting.
_OVERSAMPLING_FACTOR = 2


@dataclass(frozen=True)
class SampleLimits:
    """Caps a sample at `rows` whole texts and `text_bytes` in total, split evenly across labels."""

    rows: int
    text_bytes: int
    seed: int = 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Materialize a sample of `docs` (`doc_id`, `text`) stratified by `labels` (`doc_id`, `label`).

    Returns `text`, `label`, `lot` (a deterministic random sort key) and `weight`, the number of
    labelled rows each sampled row represents. Rows missing an id, label or text are excluded, and
    duplicates count once. Only ids and lengths are shuffled.
    """

    def build_sample() -> DataFrame:
        texts = docs.select("doc_id", "text", octet_length("text").alias("bytes"))
        doc_labels = (
            labels.select("doc_id", "label").filter(col("label").isNotNull()).distinct()
        )
        sizes = texts.filter(col("bytes") > 0).drop("text")
        sampled_ids = _sample_ids(
            materialize(sizes.join(doc_labels, "doc_id").distinct()), limits
        )
        sampled_docs = texts.join(
            broadcast_if_small(sampled_ids, limits.rows), ["doc_id", "bytes"]
        )
        grouped = sampled_docs.groupBy("doc_id", "bytes", "label", "lot", "weight")
        return grouped.agg(make_valid_utf8(F.min("text")).alias("text")).drop(
            "doc_id", "bytes"
        )

    return materialize_and_clean_up(docs.sparkSession, build_sample)


def collect_ordered_sample(sample: DataFrame) -> pa.Table:
    """Collect a sample, or columns derived from it, in an order independent of partitioning."""
    return sample.toArrow().sort_by([("lot", "ascending"), ("label", "ascending")])


def _sample_ids(doc_sizes: DataFrame, limits: SampleLimits) -> DataFrame:
    label_count = doc_sizes.select("label").distinct().count()
    max_rows, max_bytes = (
        limit // max(label_count, 1) for limit in (limits.rows, limits.text_bytes)
    )
    eligible = doc_sizes.filter(col("bytes") <= max_bytes)
    rate = _OVERSAMPLING_FACTOR * least(
        max_rows / count("*"), max_bytes / F.sum("bytes")
    )
    label_stats = eligible.groupBy("label").agg(
        count("*").alias("labelled"), rate.alias("rate")
    )
    window = cumulative_window(["label"], "lot")
    return (
        eligible.join(broadcast_if_small(label_stats, label_count), "label")
        .withColumn("lot", lot(limits.seed, "doc_id", "bytes"))
        .filter(col("lot") < col("rate"))
        .withColumns(
            {"place": count("*").over(window), "filled": F.sum("bytes").over(window)}
        )
        .filter((col("place") <= max_rows) & (col("filled") <= max_bytes))
        .withColumn(
            "weight", col("labelled") / expr("count(*) OVER (PARTITION BY label)")
        )
        .select("doc_id", "bytes", "label", "lot", "weight")
    )

"""Build each document's set of word n-grams (shingles), sorted by ascending document frequency.

Documents are partitioned into blocks. Each block sends its distinct shingles, packed and
pre-aggregated, to their hash buckets, which reply with a one-byte frequency bin per shingle. A hot
shingle therefore costs one entry per block, and shingles are never exploded into individual rows.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64

from tallyhouse.llm import arrays
from tallyhouse.llm.copies import add_copy_index
from tallyhouse.llm.tasks import CHUNK_BYTES, block_count
from tallyhouse.llm.texts import TextBatch

BLOCK_BYTES = 12 << 20
HASH_BITS = 56
FREQUENCY_BINS_PER_DOUBLING = 3

_MESSAGE_SCHEMA = "sender int, bucket int, cells binary"
_SETS_SCHEMA = "doc_id long, size long, node binary, family long, prefix array<long>, tokens binary"


def prefix_lengths(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return prefix lengths such that two sets meeting the threshold share a prefix element."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def build_shingle_sets(
    texts: TextBatch, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as values and offsets."""
    hashes, sizes = [], []
    # The text index is packed into the unused high bits of each hash, limiting the texts per chunk.
    weights = np.maximum(texts.lengths, CHUNK_BYTES >> (64 - HASH_BITS))
    for rows in arrays.slices_by_weight(weights, CHUNK_BYTES):
        chunk = texts[rows].ascii_lower()
        starts, lengths, offsets = chunk.spaced_words()
        counts = np.diff(offsets)
        # Pad texts with too few words to one full shingle.
        padded_offsets = arrays.lengths_to_offsets(np.maximum(counts, ngram_size))
        word_hashes = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
        word_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)] = chunk.hash(
            starts, lengths
        )
        ngram_hashes = word_hashes[:-ngram_size]
        for i in range(1, ngram_size):
            ngram_hashes = arrays.mix64(ngram_hashes) + word_hashes[i : i - ngram_size]
        counts = np.where(counts > 0, np.diff(padded_offsets) - ngram_size + 1, 0)
        index_bits = arrays.parent_indices(counts).astype(np.uint64) << HASH_BITS
        pairs = np.sort(
            index_bits
            | ngram_hashes[arrays.concat_ranges(padded_offsets[:-1], counts)]
            >> (64 - HASH_BITS)
        )
        pairs = pairs[arrays.run_start_mask(pairs)]
        hashes.append(pairs & np.uint64((1 << HASH_BITS) - 1))
        sizes.append(
            np.bincount((pairs >> HASH_BITS).view(np.int64), minlength=len(chunk))
        )
    return np.concatenate(hashes), arrays.lengths_to_offsets(np.concatenate(sizes))


def build_ranked_sets(
    docs: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, set hash (`node`) and ranked tokens.

    A token is a shingle's frequency bin followed by its hash, so rare tokens sort first. Tokens
    unique to one document cannot match, so they count towards `size` but are otherwise omitted.
    `prefix` holds the remaining tokens in the set's prefix, and `tokens` holds all remaining
    tokens, packed as binary. `family` is a prefix token that near-duplicates tend to share, or
    null if the set cannot match any other.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    total_bytes = texts.agg(F.sum(length("text"))).first()[0]
    n_blocks = block_count(docs.sparkSession, total_bytes, BLOCK_BYTES)

    def to_count_keys(hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket and a 32-bit key. Collisions only overestimate frequencies."""
        return (
            (hashes >> 32) * np.uint64(n_blocks) >> (HASH_BITS - 32)
        ) << 32 | hashes & 0xFFFFFFFF

    def request_counts(block: pa.Table) -> pa.Table:
        hashes, _ = build_shingle_sets(TextBatch.of(block["text"]), ngram_size)
        return _build_count_requests(block["block"][0], to_count_keys(hashes))

    def rank_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = build_shingle_sets(TextBatch.of(block["text"]), ngram_size)
        freq_bins = _build_frequency_lookup(responses).get(to_count_keys(hashes))
        return _rank_shingles(block["doc_id"], hashes, offsets, freq_bins, threshold)

    def partition_and_group(id_col: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_blocks, id_col).groupBy(id_col)

    blocks = partition_and_group("block", assign_blocks(texts, n_blocks))
    requests = partition_and_group(
        "bucket",
        blocks.applyInArrow(request_counts, f"{_MESSAGE_SCHEMA}, counts binary"),
    )
    responses = requests.applyInArrow(
        _answer_count_requests, f"{_MESSAGE_SCHEMA}, grades binary"
    )
    return blocks.cogroup(partition_and_group("sender", responses)).applyInArrow(
        rank_block, _SETS_SCHEMA
    )


def assign_blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Hash `doc_id` and `text` into `n_blocks` even blocks, salting duplicates to avoid skew."""
    block = pmod(xxhash64("doc_id", "text", "copy"), lit(n_blocks)).cast("int")
    return add_copy_index(texts, "doc_id").select(
        "doc_id", "text", block.alias("block")
    )


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numeric lists into a binary column to avoid per-element serialization in Spark."""
    return (
        TextBatch(values.view(np.uint8), offsets * values.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def unpack(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    packed = TextBatch.of(column)
    return packed.data.view(dtype), packed.offsets // np.dtype(dtype).itemsize


def _build_count_requests(sender: pa.Scalar, keys: np.ndarray) -> pa.Table:
    keys, counts = np.unique(keys, return_counts=True)
    buckets = (keys >> 32).astype(np.int32)
    bucket_starts = np.flatnonzero(arrays.run_start_mask(buckets))
    offsets = np.append(bucket_starts, len(keys))
    return pa.table(
        {
            "sender": pa.repeat(sender, len(bucket_starts)),
            "bucket": buckets[bucket_starts],
            "cells": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts.astype(np.uint32), offsets),
        }
    )


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    """Return, for each sender, the frequency bins of its keys that occur in multiple documents."""
    keys, offsets = unpack(requests["cells"], np.uint32)
    counts, _ = unpack(requests["counts"], np.uint32)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = (indexed_keys & 0xFFFFFFFF).view(np.int64)
    group_starts = np.flatnonzero(arrays.run_start_mask(indexed_keys >> 32))
    totals = np.empty(len(keys), np.int64)
    sums = np.add.reduceat(counts[order], group_starts, dtype=np.int64)
    totals[order] = np.repeat(sums, np.diff(group_starts, append=len(keys)))
    shared_idx = np.flatnonzero(totals > 1)
    freq_bins = (
        np.ceil(FREQUENCY_BINS_PER_DOUBLING * np.log2(totals[shared_idx]))
        .clip(max=127)
        .astype(np.uint8)
    )
    offsets = np.searchsorted(shared_idx, offsets)
    responses = requests.select(["sender", "bucket"])
    responses = responses.append_column("cells", pack(keys[shared_idx], offsets))
    return responses.append_column("grades", pack(freq_bins, offsets))


def _build_frequency_lookup(responses: pa.Table) -> arrays.HashTable:
    keys, offsets = unpack(responses["cells"], np.uint32)
    buckets = np.repeat(
        responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    return arrays.HashTable(
        buckets << 32 | keys, unpack(responses["grades"], np.uint8)[0], 0
    )


def _rank_shingles(
    doc_ids: pa.ChunkedArray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    freq_bins: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.diff(offsets)
    n_singletons = arrays.sum_lists((freq_bins == 0).astype(np.int64), offsets)
    prefix_sizes = np.minimum(prefix_lengths(sizes, threshold), sizes) - n_singletons
    family_keys, prefixes, packed = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(prefix_sizes > 0):
        row_slice = slice(offsets[row], offsets[row + 1])
        tokens = freq_bins[row_slice].astype(np.int64) << HASH_BITS | hashes[
            row_slice
        ].view(np.int64)
        tokens = np.sort(tokens)[n_singletons[row] :]
        prefixes[row], packed[row] = tokens[: prefix_sizes[row]], tokens.tobytes()
        # The rarest tokens come from edits specific to one near-duplicate, so choose a token near
        # the prefix's last frequency bin.
        target_bin = (prefixes[row][-1] >> HASH_BITS) - FREQUENCY_BINS_PER_DOUBLING
        family_keys[row] = tokens[np.searchsorted(tokens, target_bin << HASH_BITS)]
    serialized_sets = TextBatch(hashes.view(np.uint8), offsets * hashes.itemsize)
    set_hashes = [
        xxhash.xxh3_128_digest(content) if content else None
        for content in serialized_sets
    ]
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "node": pa.array(set_hashes, pa.binary()),
            "family": pa.array(family_keys, pa.int64()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "tokens": pa.array(packed, pa.binary()),
        }
    )

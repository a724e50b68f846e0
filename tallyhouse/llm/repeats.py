"""Exact deduplication of long byte substrings by merging Burrows-Wheeler transforms (BWTs).

A *window* is a substring of the minimum length. Its *core* is its minimizer: a shorter substring
selected from the window's own bytes, so equal windows have equal cores. Consecutive windows with
the same core form a *passage*. A passage whose core occurs only once cannot contain a repeat. The
remaining passages are partitioned by core and split into shards whose BWTs are merged; the common
prefixes found during the merge identify the repeats. A skewed core with too many distinct passages
is split by recursively processing those passages with longer cores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm import arrays, bwt, tasks
from tallyhouse.llm.copies import add_copy_index
from tallyhouse.llm.texts import TextBatch
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime.scratch import materialize

MIN_BYTES = 400
SHARDS = 4
MERGE_BYTES = 48 << 10
CROWDED_BYTES = 512 << 10

_TASK_BYTES = 16 << 20
_SCAN_WINDOWS = 1 << 15
_SPANS = "array<struct<start: long, end: long>>"
_PASSAGES = "id binary, start int, length int, core long, passage binary, copies int, sightings int"


def find_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add or replace `spans`, the maximal ranges of each `text` covered by repeated substrings.

    A substring is repeated if it is at least `min_bytes` UTF-8 bytes long and also occurs at
    another position in the same or another text. All occurrences count, including overlapping ones.
    Spans are sorted byte ranges with an inclusive `start` and exclusive `end`. Null, empty and
    short texts have no spans. Duplicate rows count as repeats of each other. `doc_id` is only used
    to spread duplicates across partitions, and may be null or non-unique.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    join_key = tasks.digest("doc_id", "text")

    def find_spans() -> DataFrame:
        rows = add_copy_index(docs.select("doc_id", "text"), "doc_id", enough=2)
        texts = rows.select(join_key, _as_binary("text"), lit(1)).toDF(
            "id", "bytes", "copies"
        )
        return _find_repeated_spans(texts, min_bytes, max(1, min_bytes // 3))

    with_spans = tasks.left_join_lookup(
        docs, join_key, tasks.materialize_and_clean_up(docs.sparkSession, find_spans)
    )
    return with_spans.withColumn("spans", coalesce("spans", array().cast(_SPANS)))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the `find_repeats` spans from `text`, including any partially covered characters.

    All rows and all other columns are preserved. A null text stays null.
    """
    renames = {
        name: tasks.unused_column_name(docs)
        for name in docs.columns
        if name.lower() == "spans"
    }
    with_spans = find_repeats(docs.withColumnsRenamed(renames), min_bytes)
    deduped = with_spans.withColumn(
        "text", bytes_outside_spans(whole_characters=True).cast("string")
    )
    return deduped.drop("spans").toDF(*docs.columns)


def bytes_outside_spans(whole_characters: bool = False) -> Column:
    """Concatenate the bytes of `text` that fall outside its `spans`."""

    def remove_spans(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *chain.from_iterable((span["start"], span["end"]) for span in spans),
            None,
        ]
        parts = (text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        return b"".join(parts)

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, TextBatch.of(texts), spans.to_pylist()), pa.binary()
        )

    # Only send texts with spans to Python. Marking the UDF nondeterministic prevents a downstream
    # filter from evaluating it again.
    has_spans = size("spans") > 0
    remaining = remove_spans_udf.asNondeterministic()(
        when(has_spans, _as_binary("text")), "spans"
    )
    return when(has_spans, remaining).otherwise(_as_binary("text"))


def _as_binary(column: str) -> Column:
    return col(column).cast("binary")


def _find_repeated_spans(texts: DataFrame, window: int, core: int) -> DataFrame:
    """Return the repeated `spans` per `id`, counting each row's `bytes` as `copies` occurrences."""
    extract = partial(_extract_passages, window, core)
    occurrences = materialize(
        tasks.repartition_if_small(texts).mapInArrow(extract, _PASSAGES)
    )
    core_counts = occurrences.groupBy("core").agg(F.sum("sightings").alias("sightings"))
    shared_cores = materialize(core_counts.filter(col("sightings") > 1).select("core"))
    occurrences = materialize(occurrences.join(shared_cores, "core", "left_semi"))
    passages = materialize(_distinct_passages(occurrences, texts))
    matches = _search_passages(passages, window, core).withColumnRenamed(
        "id", "passage"
    )
    spans = occurrences.join(materialize(matches), "passage").withColumn(
        "span", explode("spans")
    )
    bounds = [
        (col("start") + col("span")[bound]).alias(bound) for bound in ("start", "end")
    ]
    return _merge_spans(
        spans.groupBy("id").agg(collect_set(struct(*bounds)).alias("spans"))
    )


def _distinct_passages(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate passages and fetch the bytes of each from one of its occurrences.

    `copies` is capped at 2, which is enough to identify a repeat.
    """
    first_occurrence = F.min(struct("id", "start", "length")).alias("at")
    copies = least(F.sum("copies"), lit(2)).cast("int").alias("copies")
    request = struct(
        "core", col("passage").alias("id"), "copies", "at.start", "at.length"
    )
    requests = (
        occurrences.groupBy("core", "passage")
        .agg(first_occurrence, copies)
        .groupBy("at.id")
        .agg(collect_list(request).alias("wanted"))
    )
    joined = texts.join(requests.hint("shuffle_hash"), "id").select("bytes", "wanted")
    return joined.mapInArrow(
        _slice_passages, "core long, id binary, copies int, bytes binary"
    )


def _search_passages(passages: DataFrame, window: int, core: int) -> DataFrame:
    sizes = passages.groupBy("core").agg(F.sum(length("bytes")).alias("size"))
    is_skewed = (col("size") > CROWDED_BYTES) & lit(core < window)
    total_bytes, n_skewed = sizes.agg(F.sum("size"), count_if(is_skewed)).first()

    def search_by_core(rows: DataFrame) -> DataFrame:
        n_partitions = tasks.block_count(rows.sparkSession, total_bytes, _TASK_BYTES)
        by_core = rows.repartition(n_partitions, "core").sortWithinPartitions("core")
        return by_core.mapInArrow(
            partial(_search_sorted_passages, window), f"id binary, spans {_SPANS}"
        )

    if not n_skewed:
        return search_by_core(passages)
    skewed_cores = broadcast_if_small(
        materialize(sizes.filter(is_skewed).select("core")), n_skewed
    )
    longer_core = window - (window - core) // 16
    skewed_spans = _find_repeated_spans(
        passages.join(skewed_cores, "core", "left_semi"), window, longer_core
    )
    return search_by_core(passages.join(skewed_cores, "core", "left_anti")).union(
        skewed_spans
    )


def _merge_spans(rows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `spans`.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")

    def has_gap_before(index: Column) -> Column:
        return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

    merged_starts = F.filter(starts, lambda _, index: has_gap_before(index))
    merged_ends = F.filter(ends, lambda _, index: has_gap_before(index + 1))
    sorted_bounds = {
        "starts": sort_array("spans.start"),
        "ends": sort_array("spans.end"),
    }
    merged_spans = arrays_zip(merged_starts, merged_ends).cast(_SPANS)
    return rows.withColumns(sorted_bounds).select("id", merged_spans.alias("spans"))


def _extract_passages(
    window: int, core: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch_texts = TextBatch.of(batch["bytes"])
        for rows in arrays.slices_by_weight(batch_texts.lengths, 4 * tasks.CHUNK_BYTES):
            texts = batch_texts[rows]
            if texts.lengths.max() < window:
                continue
            text_idx, starts, ends, core_starts = _window_runs(texts, window, core)
            content, relative_starts = (
                texts.data.tobytes(),
                starts - texts.offsets[text_idx],
            )
            cores = [
                xxhash.xxh3_64_intdigest(content[i : i + core])
                for i in core_starts.tolist()
            ]
            cores = np.array(cores, np.uint64).view(np.int64)
            first_runs = _find_passage_starts(text_idx, core_starts, cores, core)
            n_runs = np.diff(first_runs, append=len(cores))
            starts = starts[first_runs]
            ends = ends[first_runs + n_runs - 1] + window - 1
            text_idx = text_idx[first_runs]
            spans = map(slice, starts.tolist(), ends.tolist())
            copies = batch["copies"][rows].to_numpy()[text_idx]
            yield pa.record_batch(
                {
                    "id": batch["id"][rows].take(text_idx),
                    "start": relative_starts[first_runs].astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "core": cores[first_runs],
                    "passage": pa.array(
                        [xxhash.xxh3_128_digest(content[span]) for span in spans]
                    ),
                    "copies": copies,
                    "sightings": (copies * n_runs).astype(np.int32),
                }
            )


def _find_passage_starts(
    text_idx: np.ndarray, core_starts: np.ndarray, cores: np.ndarray, stride: int
) -> np.ndarray:
    """Return the indices of the window runs that start a passage.

    In periodic text, consecutive runs have the same core. Runs within `stride` bytes are grouped
    into one passage, so a periodic region of any length yields the same few distinct passages.
    """
    is_region_start = arrays.run_start_mask(cores) | arrays.run_start_mask(text_idx)
    offset_in_region = core_starts - np.maximum.accumulate(
        core_starts * is_region_start
    )
    return np.flatnonzero(
        is_region_start | arrays.run_start_mask(offset_in_region // stride)
    )


def _window_runs(texts: TextBatch, window: int, core: int) -> tuple[np.ndarray, ...]:
    """Return the text index, start, end and core start of each run of windows sharing a core.

    A window's core is the candidate whose leading bytes have the lowest hash (leftmost on ties).
    """
    n_candidates = window - core + 1
    n_windows = len(texts.data) - window + 1
    position_mask = np.uint64((1 << (_SCAN_WINDOWS + n_candidates).bit_length()) - 1)
    starts, core_starts = [], []
    for chunk in arrays.slices_by_size(n_windows, _SCAN_WINDOWS):
        min_hashes = texts.eights[
            chunk.start : chunk.stop + n_candidates - 1
        ] << 8 * max(0, 8 - core)
        min_hashes *= arrays.GOLDEN_RATIO_64
        min_hashes &= ~position_mask
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, n_candidates - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes))
        starts.append(chunk.start + run_starts)
        core_starts.append(
            chunk.start + (min_hashes[run_starts] & position_mask).view(np.int64)
        )
    core_starts = np.concatenate(core_starts)
    starts, core_starts = (
        np.concatenate(starts)[is_new := arrays.run_start_mask(core_starts)],
        core_starts[is_new],
    )
    text_idx = np.searchsorted(texts.offsets, core_starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], n_windows), texts.offsets[text_idx + 1] - window + 1
    )
    starts = np.maximum(starts, texts.offsets[text_idx])
    return tuple(
        values[starts < ends] for values in (text_idx, starts, ends, core_starts)
    )


def _slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBatch.of(batch["bytes"])
        requests = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_idx = arrays.parent_indices(batch["wanted"].value_lengths().to_numpy())
        starts = texts.offsets[text_idx] + requests["start"].to_numpy()
        lengths = requests["length"].to_numpy()
        for rows in arrays.slices_by_weight(lengths, tasks.CHUNK_BYTES):
            content = (
                texts.cut(starts[rows], lengths[rows]).to_arrow().cast(pa.binary())
            )
            yield requests[rows].select(["core", "id", "copies"]).append_column(
                "bytes", content
            )


def _search_sorted_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find repeats in passages sorted by core, keeping each core's passages in the same chunk."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(rows["core"].to_numpy())), len(rows)
        )
        sizes = np.diff(TextBatch.of(rows["bytes"]).offsets[bounds])
        core_slices = arrays.slices_by_weight(sizes, MERGE_BYTES)
        *complete, pending = (
            rows[bounds[cores.start] : bounds[cores.stop]] for cores in core_slices
        )
        if complete:
            yield pa.concat_batches(
                [_search_passage_batch(chunk, window) for chunk in complete]
            )
    if pending is not None:
        yield _search_passage_batch(pending, window)


def _search_passage_batch(passages: pa.RecordBatch, window: int) -> pa.RecordBatch:
    # Round-robin sharding separates a core's passages, deferring long matches to the merge step.
    shard_rows = [
        np.arange(i, len(passages), SHARDS) for i in range(min(SHARDS, len(passages)))
    ]
    shards = [
        bwt.transform(TextBatch.of(passages["bytes"].take(rows))) for rows in shard_rows
    ]
    interleave = bwt.merge(shards, window)

    passages = passages.take(np.concatenate(shard_rows))
    sizes = TextBatch.of(passages["bytes"]).lengths + 1
    offsets = arrays.lengths_to_offsets(sizes)
    passage_idx = arrays.parent_indices(sizes)
    shard_offsets = arrays.lengths_to_offsets(
        [len(shard.positions) for shard in shards]
    )
    positions = np.concatenate(
        [shard.positions + base for shard, base in zip(shards, shard_offsets)]
    )
    positions = positions[interleave.rows]
    intervals = interleave.intervals(window)
    window_fits = np.arange(len(passage_idx)) + window < np.repeat(offsets[1:], sizes)
    copies = np.repeat(passages["copies"].to_numpy(), sizes) * window_fits
    is_repeated = np.empty(len(passage_idx), bool)
    is_repeated[positions] = (np.bincount(intervals, copies[positions]) > 1)[intervals]

    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    passage_starts = offsets[passage_idx[starts]]
    bounds = [starts - passage_starts, ends - 1 + window - passage_starts]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    passage_spans = arrays.to_list_array(spans, np.searchsorted(starts, offsets))
    return pa.record_batch({"id": passages["id"], "spans": passage_spans})

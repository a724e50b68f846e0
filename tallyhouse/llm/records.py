"""Store token sequences in length-delimited binary files, indexed for random access.

A folder holds shards in ascending `doc_id` order. All numbers are little-endian.

    <shard>.records   per document: payload length (8 bytes), its checksum (4), the payload of
                      2-byte or 4-byte token ids, and the payload's checksum (4)
    <shard>.index     a single record in the same format, whose payload lists each document's
                      doc_id, record offset and token count (8 bytes each)
    manifest/         Parquet, one row per shard; written last, and the only list of valid shards

Checksums are masked CRC-32s (rotated and offset), because data that ends in its own CRC would
otherwise always produce the same checksum.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, when, xxhash64

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm import arrays
from tallyhouse.llm.copies import add_copy_index
from tallyhouse.llm.tasks import ship_library
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.tokenizing import TextEncoder
from tallyhouse.operators.ordering import cumulative_window
from tallyhouse.runtime.files import HadoopFileSystem, escape_glob
from tallyhouse.runtime.session import get_shuffle_parallelism

SHARD_BYTES = 256 << 20
SHARD_RECORDS = 250_000
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("n_tokens", "<i8")]
)

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
_FRAME_OVERHEAD_BYTES = _HEADER_BYTES + _CHECKSUM.size
_CRC_MASK_DELTA = 0xA282EAD8
_ENCODE_BATCH_BYTES = 16 << 20
_READ_BATCH_TOKENS = 1 << 20
_SHARD_SCHEMA = (
    "shard string, id_bytes int, first_doc_id long, n_tokens long, place long"
)
_INDEX_SCHEMA = (
    "shard string, id_bytes int, doc_id long, offset long, start long, n_tokens long"
)


class CorruptRecord(TallyhouseError):
    """Raised when a record's bytes do not match its checksums or the index."""


def frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def unframe_record(record: bytes) -> bytes:
    """Validate a complete record's length and both checksums, and return its payload."""
    payload = record[_HEADER_BYTES : -_CHECKSUM.size]
    if frame_record(payload) != record:
        raise CorruptRecord("a record is cut short or fails its checksum")
    return payload


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write one record per row to a new `folder`.

    A null or empty text produces only `end_id`. Rows with a null `doc_id` cannot be ordered and are
    dropped. Rows with a duplicate `doc_id` are all written in a deterministic order, and large
    groups are spread across tasks. Other columns are ignored. Each task attempt uses unique file
    names, so failed, retried or speculative tasks cannot corrupt the output.
    """
    spark = docs.sparkSession
    ship_library(spark)
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(folder)
    fs.make_folder(folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_json.value)
        id_dtype = np.dtype(
            "<u2" if max(encoder.id_count - 1, end_id) < 1 << 16 else "<u4"
        )
        payloads = _encode_payloads(batches, encoder, np.array([end_id], id_dtype))
        for sort_key, first in enumerate(
            payloads, TaskContext.get().partitionId() << 32
        ):
            shard = _write_shard(
                chain([first], payloads), folder, id_dtype.itemsize, shard_bytes
            )
            yield pa.record_batch(shard | {"place": [sort_key]})

    text = make_valid_utf8(col("text").cast("string"))
    texts = docs.select(col("doc_id").cast("long"), text.alias("text")).dropna(
        subset="doc_id"
    )
    tie_break = when(col("copy") > 0, xxhash64("text", "copy")).alias("tie_break")
    shards = (
        add_copy_index(texts, "doc_id")
        .select("doc_id", "text", tie_break)
        .repartitionByRange(get_shuffle_parallelism(spark), "doc_id", "tie_break")
        .sortWithinPartitions("doc_id", "tie_break", "text")
        .mapInArrow(write_partition, _SHARD_SCHEMA)
    )
    start = F.sum("n_tokens").over(cumulative_window([], "place")) - col("n_tokens")
    shards.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read and validate all records as `doc_id`, `start` (global token offset), `n_tokens`, `ids`.

    With `shuffle_seed`, only the index is shuffled, and records are fetched by offset in that
    reproducible random order. With `packed`, `ids` is a binary column with four bytes per id,
    which a training job can map directly into a tensor.
    """
    ship_library(spark)
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    shards = spark.read.parquet(escape_glob(f"{folder}/manifest")).repartition(
        get_shuffle_parallelism(spark)
    )
    read_index = partial(_read_index_entries, folder)
    fetch = partial(_fetch_records, folder, packed)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    if shuffle_seed is None:
        return shards.mapInArrow(lambda batches: fetch(read_index(batches)), schema)
    index = shards.mapInArrow(read_index, _INDEX_SCHEMA)
    sort_keys = [xxhash64(lit(shuffle_seed), "start"), "start"]
    shuffled = index.repartitionByRange(
        get_shuffle_parallelism(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return shuffled.mapInArrow(fetch, schema)


def _checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> TextEncoder:
    # Each task has a single core, so tokenizer threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(tokenizer_json)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _encode_payloads(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, end_token: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        for rows in arrays.slices_by_weight(texts.lengths, _ENCODE_BATCH_BYTES):
            for doc_id, ids in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(texts[rows])
            ):
                yield doc_id, ids.astype(
                    end_token.dtype, copy=False
                ).tobytes() + end_token.tobytes()


def _write_shard(
    payloads: Iterator[tuple[int, bytes]], folder: str, id_bytes: int, shard_bytes: int
) -> dict:
    """Write payloads until the input is exhausted or the shard is full; return shard metadata."""
    fs, path = _resolve_filesystem(folder)
    shard, index, size = uuid4().hex, [], 0
    with fs.open_output_stream(
        f"{path}/{shard}.records", buffer_size=1 << 20
    ) as records_file:
        for doc_id, payload in payloads:
            index.append((doc_id, size, len(payload) // id_bytes))
            size += records_file.write(frame_record(payload))
            if size >= shard_bytes or len(index) >= SHARD_RECORDS:
                break
    entries = np.array(index, INDEX_ENTRY_DTYPE)
    with fs.open_output_stream(f"{path}/{shard}.index") as index_file:
        index_file.write(frame_record(entries.tobytes()))
    return {
        "shard": [shard],
        "id_bytes": np.int32([id_bytes]),
        "first_doc_id": [index[0][0]],
        "n_tokens": [entries["n_tokens"].sum()],
    }


def _read_index_entries(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{path}/{shard['shard']}.index") as index_file:
            entries = np.frombuffer(
                unframe_record(index_file.read()), INDEX_ENTRY_DTYPE
            )
        yield pa.record_batch(
            {
                "shard": pa.repeat(shard["shard"], len(entries)),
                "id_bytes": np.full(len(entries), shard["id_bytes"], np.int32),
                "doc_id": entries["doc_id"],
                "offset": entries["offset"],
                "start": shard["start"]
                + arrays.lengths_to_offsets(entries["n_tokens"])[:-1],
                "n_tokens": entries["n_tokens"],
            }
        )


def _fetch_records(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for rows in arrays.slices_by_weight(
            batch["n_tokens"].to_numpy(), _READ_BATCH_TOKENS
        ):
            entries = batch[rows]
            offsets = arrays.lengths_to_offsets(entries["n_tokens"].to_numpy())
            ids = np.empty(offsets[-1], "<i4")
            for shard, shard_entries in (
                entries.to_pandas().sort_values("offset").groupby("shard")
            ):
                with fs.open_input_file(f"{path}/{shard}.records") as records_file:
                    for entry in shard_entries.itertuples():
                        size = entry.n_tokens * entry.id_bytes + _FRAME_OVERHEAD_BYTES
                        payload = unframe_record(
                            records_file.read_at(size, entry.offset)
                        )
                        token_slice = slice(
                            offsets[entry.Index], offsets[entry.Index + 1]
                        )
                        ids[token_slice] = np.frombuffer(payload, f"<u{entry.id_bytes}")
            if packed:
                column = (
                    TextBatch(ids.view(np.uint8), 4 * offsets)
                    .to_arrow()
                    .cast(pa.binary())
                )
            else:
                column = arrays.to_list_array(ids, offsets)
            yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", column
            )

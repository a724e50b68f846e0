"""Vectorized byte-level byte-pair encoding (BPE) and decoding.

Texts are pre-tokenized into pieces with a regex. The distinct pieces in a chunk are bucketed by
length, and each bucket is stored as a padded matrix. At every step, each row merges its leftmost
lowest-rank pair and is compacted. Rows with no mergeable pair are removed from the matrix.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import CHUNK_BYTES, ship_library, with_text_columns
from tallyhouse.llm.texts import TextBatch

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BUCKET_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 1024)

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._tokens = TextBatch.of(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)]
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        self._merges = np.array(merges, np.int32).reshape(-1, 3)

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text into token ids, returned as flat values and offsets."""
        text_pieces = [
            pa.array(self._pattern.findall(text.decode()), pa.string())
            for text in texts
        ]
        dict_encoded = pa.concat_arrays(text_pieces).dictionary_encode()
        pieces = TextBatch.of(dict_encoded.dictionary)
        piece_ids = dict_encoded.indices.to_numpy()
        ids, counts = self._encode_pieces(pieces)
        counts = counts[piece_ids]
        text_offsets = arrays.lengths_to_offsets(
            [len(matches) for matches in text_pieces]
        )
        ids = ids[arrays.concat_ranges(pieces.offsets[piece_ids], counts)]
        return ids, arrays.lengths_to_offsets(counts)[text_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> TextBatch:
        """Decode each list of token ids into bytes."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError("an id is null or not in the vocabulary")
        tokens = TextBatch.of(self._tokens.to_arrow().take(ids))
        return TextBatch(tokens.data, tokens.offsets[offsets])

    def _encode_pieces(self, pieces: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, stored at each piece's byte offset, and the count per piece."""
        ids = self._byte_ids[pieces.data]
        starts = pieces.offsets[:-1]
        counts = pieces.lengths
        vocab_ids = (
            pc.index_in(pieces.to_arrow(), self._tokens.to_arrow())
            .fill_null(-1)
            .to_numpy()
        )
        is_token = (vocab_ids >= 0) & (counts > 0)
        ids[starts[is_token]], counts[is_token] = vocab_ids[is_token], 1
        buckets = np.where(counts > 1, np.searchsorted(BUCKET_WIDTHS, counts), -1)
        for bucket in range(len(BUCKET_WIDTHS)):
            if len(rows := np.flatnonzero(buckets == bucket)):
                counts[rows] = self._merge_bucket(ids, starts[rows], counts[rows])
        for row in np.flatnonzero(buckets == len(BUCKET_WIDTHS)):
            merged = self._merge_long(ids[starts[row] :][: counts[row]].tolist())
            ids[starts[row] :][: len(merged)], counts[row] = merged, len(merged)
        return ids, counts

    def _merge_bucket(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges in place to pieces of similar length and return their new lengths."""
        pad_id = len(self._tokens)
        # One column of padding on each side gives every merged token two neighbours.
        matrix = np.full((len(starts), lengths.max() + 2), pad_id, np.int32)
        token_mask = np.arange(lengths.max()) < lengths[:, None]
        matrix[:, 1:-1][token_mask] = ids[arrays.concat_ranges(starts, lengths)]
        ranks = self._rank(matrix[:, :-1], matrix[:, 1:])
        pieces = np.arange(len(starts))
        lengths = lengths.copy()
        while True:
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pieces)), merge_pos]
            active = merged != _NO_MERGE
            done, done_ids = pieces[~active], matrix[~active]
            ids[arrays.concat_ranges(starts[done], lengths[done])] = done_ids[
                done_ids != pad_id
            ]
            if not active.any():
                return lengths
            keep_mask = (np.arange(matrix.shape[1]) != merge_pos[:, None]) & active[
                :, None
            ]
            pieces = pieces[active]
            merge_pos = merge_pos[active]
            merged = merged[active]
            matrix = matrix[keep_mask].reshape(len(pieces), -1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(pieces), -1)
            rows = np.arange(len(pieces))
            lengths[pieces] -= 1
            matrix[rows, merge_pos] = merged
            ranks[rows, merge_pos - 1] = self._rank(matrix[rows, merge_pos - 1], merged)
            ranks[rows, merge_pos] = self._rank(merged, matrix[rows, merge_pos + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Apply BPE merges using a heap, since the matrix method is quadratic in piece length."""
        ranks, end = self._pair_ranks, len(ids)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(ids))
            if pair in ranks
        ]
        heapq.heapify(heap)
        ids = [*ids, None]
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((ids[pos], ids[next_pos[pos]])) != rank:
                continue
            ids[pos], ids[next_pos[pos]] = rank, None
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (pair := (ids[left], ids[right])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left))
        return [token for token in ids if token is not None]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_table.get(_pair_keys(left, right).ravel()).reshape(left.shape)

    @cached_property
    def _pair_table(self) -> arrays.HashTable:
        left, right, merged = self._merges.T
        return arrays.HashTable(_pair_keys(left, right), merged, _NO_MERGE)

    @cached_property
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        return {(left, right): merged for left, right, merged in self._merges.tolist()}


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize the full `text` into `ids`. With `round_trip`, also decode them into `decoded`.

    No special tokens are added, and null or empty texts produce no ids. Each row is encoded
    independently, including duplicates. Existing columns with these names are replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def tokenize(texts: TextBatch) -> list[pa.Array]:
        ids = broadcast_vocab.value.encode(texts)
        decoded = [broadcast_vocab.value.decode(*ids).to_arrow()] if round_trip else []
        return [arrays.to_list_array(*ids), *decoded]

    schema = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return with_text_columns(docs, tokenize, schema, 2 * CHUNK_BYTES)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from `ids`.

    A null list decodes to empty bytes. Unknown ids raise an error.
    """
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def detokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in arrays.slices_by_weight(
                batch.value_lengths().fill_null(0).to_numpy(), CHUNK_BYTES
            ):
                decoded = broadcast_vocab.value.decode(
                    *arrays.from_list_array(batch[chunk])
                )
                yield decoded.to_arrow().cast(pa.binary())

    return df.withColumn("decoded", detokenize("ids"))


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << 32 | right.astype(np.uint64)

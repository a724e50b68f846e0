"""Text batches stored as one UTF-8 byte array, with vectorized word splitting and hashing."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    slices_by_weight,
    concat_ranges,
    mix64,
    sum_lists,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte spans of the words in a `TextBatch`. The spans of text i start at index `offsets[i]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class TextBatch:
    """Texts in a contiguous byte buffer, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray | list) -> TextBatch:
        """Create a batch from a string or binary column, treating nulls as empty texts."""
        if isinstance(column, list):
            column = pa.array(column, pa.large_binary())
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> TextBatch:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, chunk_bytes: int) -> Iterator[TextBatch]:
        """Split on text boundaries into chunks of about `chunk_bytes` to limit memory use."""
        return (self[rows] for rows in slices_by_weight(self.lengths, chunk_bytes))

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> TextBatch:
        """Extract the given byte spans into a new batch, one text per span."""
        return TextBatch(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def lower(self) -> TextBatch:
        return TextBatch.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def ascii_lower(self) -> TextBatch:
        return TextBatch.of(pc.ascii_lower(self.to_arrow().view(pa.large_string())))

    def spaced_words(self) -> WordSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self._runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def letter_words(self) -> WordSpans:
        """Return the spans of consecutive Unicode letters. The texts must be valid UTF-8."""
        lowercased = self.data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        lead_idx = np.flatnonzero(self.data >= 0xC0)
        multibyte_idx = concat_ranges(
            lead_idx,
            widths := 2 + (self.data[lead_idx] >= 0xE0) + (self.data[lead_idx] >= 0xF0),
        )
        code_points = np.frombuffer(
            self.data[multibyte_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        is_letter[multibyte_idx] = np.repeat(_letter_mask()[code_points], widths)
        return self._runs(is_letter)

    @cached_property
    def eights(self) -> np.ndarray:
        """A sliding 8-byte window over the data as uint64, zero-padded after the last text."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def load(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Pack up to the first eight bytes of each span into a uint64."""
        return self.eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte span. Spans may be of any length."""
        hashes = (
            self.load(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_idx] - 1) // 8
        block_offsets = 8 * concat_ranges(1, block_counts)
        span_idx = np.repeat(long_idx, block_counts)
        blocks = self.load(
            starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        )
        blocks = mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += sum_lists(blocks, lengths_to_offsets(block_counts))
        return mix64(hashes)

    def _runs(self, in_word: np.ndarray) -> WordSpans:
        continues_word = np.zeros(len(in_word) + 1, bool)
        np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        last_byte_idx = np.flatnonzero(in_word & ~continues_word[1:])
        return WordSpans(
            starts, last_byte_idx + 1 - starts, np.searchsorted(starts, self.offsets)
        )


@cache
def _letter_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, that is true for letters."""
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))

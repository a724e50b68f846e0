"""Build Burrows-Wheeler transforms of text collections and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), it skips resolved blocks
and computes longest common prefix (LCP) lengths. Each pass doubles the comparison depth instead of
incrementing it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays
from tallyhouse.llm.texts import TextBatch

# A symbol is a byte value plus one. END_MARKER terminates each text, sorts first and never matches.
END_MARKER = 0
_SYMBOL_BITS, _PACKED = 9, 7


class Transform(NamedTuple):
    """The BWT and suffix array: the preceding symbol and start position of each sorted suffix.

    Positions index into the concatenated texts, including the END_MARKER after each text.
    """

    symbols: np.ndarray
    positions: np.ndarray


class MergedOrder(NamedTuple):
    """The shards' rows in merged order, and each row's LCP with the previous row, in bytes.

    Row indices refer to the concatenation of all shards.
    """

    rows: np.ndarray
    common_prefixes: np.ndarray

    def intervals(self, length: int) -> np.ndarray:
        """Assign an interval id to each run of rows whose suffixes share a `length`-byte prefix."""
        return np.cumsum(self.common_prefixes < length) - 1


def transform(texts: TextBatch) -> Transform:
    """Build the BWT of one shard by prefix doubling. Equal suffixes are ordered by text index."""
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.offsets[1:], END_MARKER)
    prefixes, _, jump = _pack_suffix_prefixes(
        symbols, np.arange(len(symbols)) + (symbols != END_MARKER)
    )
    prefixes[symbols == END_MARKER] = np.arange(len(texts))
    blocks = _TiedBlocks(len(symbols), "quicksort")
    blocks.split(prefixes)
    while blocks.refine(jump):
        jump = jump[jump]
    return Transform(symbols[blocks.order - 1], blocks.order)


def merge(shards: Sequence[Transform], depth: int) -> MergedOrder:
    """Merge BWTs using only their symbols, sorting suffixes by at least their first `depth` bytes.

    Rows from the same shard keep their relative order, so each pass only merges sorted runs within
    the blocks that are still tied. LCP lengths are exact up to `depth` and capped at that value.
    """
    first_columns, next_rows = [], []
    for shard, base in zip(
        shards, arrays.lengths_to_offsets([len(shard.symbols) for shard in shards])
    ):
        # Inverse LF mapping: the k-th suffix starting with a symbol maps to the k-th preceded by it.
        psi = np.argsort(shard.symbols, kind="stable")
        first_columns.append(shard.symbols[psi])
        next_rows.append(
            base + np.where(first_columns[-1] == END_MARKER, np.arange(len(psi)), psi)
        )
    prefixes, lengths, jump = _pack_suffix_prefixes(
        np.concatenate(first_columns), np.concatenate(next_rows)
    )

    blocks = _TiedBlocks(len(prefixes), "stable")
    blocks.split(prefixes, unequalled=lengths < _PACKED)
    passes = [(_PACKED, blocks.numbers.copy(), jump)]
    while passes[-1][0] < depth and blocks.refine(jump):
        jump = jump[jump]
        passes.append((2 * passes[-1][0], blocks.numbers.copy(), jump))

    previous = blocks.order[:-1].copy()
    current = blocks.order[1:].copy()
    lcp = np.zeros(len(blocks.order), np.int64)
    for pass_depth, block_ids, jump in reversed(passes):
        tied = np.flatnonzero(block_ids[previous] == block_ids[current])
        lcp[tied + 1] += pass_depth
        previous[tied], current[tied] = jump[previous[tied]], jump[current[tied]]
    diff_bits = prefixes[previous] ^ prefixes[current]
    match_lengths = sum(
        (diff_bits < 1 << _SYMBOL_BITS * n).view(np.int8) for n in range(_PACKED)
    )
    lcp[1:] += np.minimum(match_lengths, lengths[previous])
    return MergedOrder(blocks.order, np.minimum(lcp, depth))


class _TiedBlocks:
    """Partially sorted rows, grouped into blocks that are tied at the current comparison depth."""

    def __init__(self, count: int, sort_kind: str):
        self.order = np.arange(count)
        self.numbers = np.zeros(count, np.int32)
        self._tied_rows = np.arange(count)
        self._tied_places = np.arange(count)
        self._sort_kind = sort_kind

    def refine(self, jump: np.ndarray) -> bool:
        """Split blocks by the block id of each row's `jump` target. Return False if none was tied."""
        rows = self._tied_rows
        if len(rows):
            self.split(
                self.numbers[rows].astype(np.int64) << 32 | self.numbers[jump[rows]]
            )
        return bool(len(rows))

    def split(self, keys: np.ndarray, unequalled: np.ndarray | None = None) -> None:
        sort_order = np.argsort(keys, kind=self._sort_kind)
        positions = self._tied_places
        is_block_start = arrays.run_start_mask(keys[sort_order])
        if unequalled is not None:
            is_block_start |= unequalled[sort_order]
        self.order[positions] = rows = self._tied_rows[sort_order]
        self.numbers[rows] = np.maximum.accumulate(positions * is_block_start)
        tied = ~(is_block_start & np.roll(is_block_start, -1))
        tied_by_row = np.empty_like(tied)
        tied_by_row[sort_order] = tied
        self._tied_places = positions.compress(tied)
        self._tied_rows = self._tied_rows.compress(tied_by_row)


def _pack_suffix_prefixes(
    symbols: np.ndarray, next_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack the leading symbols of each suffix into one integer.

    Return the packed prefixes, their lengths before END_MARKER, and each remaining suffix's row.
    """
    prefixes = symbols.astype(np.int64)
    lengths = (symbols != END_MARKER).astype(np.int8)
    jump = next_rows
    for _ in range(_PACKED - 1):
        next_symbols = symbols[jump]
        prefixes <<= _SYMBOL_BITS
        prefixes |= next_symbols
        lengths += next_symbols != END_MARKER
        jump = next_rows[jump]
    return prefixes, lengths, jump

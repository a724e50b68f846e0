"""Per-tile filtering and exact verification for a set-similarity join (Xiao et al., 2008)."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from tallyhouse.llm import arrays
from tallyhouse.llm.shingles import prefix_lengths

SUFFIX_PARTS = 16

_MAX_BATCH_CELLS = 1 << 20


def filter_similar_pairs(
    sizes: np.ndarray,
    tokens: np.ndarray,
    offsets: np.ndarray,
    candidate_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate pairs that meet the Jaccard threshold, along with their overlaps.

    `candidate_mask` is a boolean matrix of the pairs to check. `tokens` holds each set's trailing
    elements in the global order. The omitted leading elements count towards `sizes` but appear in
    no other set.
    """
    numerator, denominator = threshold.as_integer_ratio()
    counts = np.diff(offsets)
    set_idx = arrays.parent_indices(counts)
    suffix_sizes = sizes - prefix_lengths(sizes, threshold)
    prefix_ends = offsets[1:] - suffix_sizes

    # Length filter: a set cannot match a much larger one.
    long_enough = denominator * sizes[:, None] >= numerator * sizes
    left, right = np.nonzero(candidate_mask & long_enough & long_enough.T)
    min_overlap = -(
        -numerator * (sizes[left] + sizes[right]) // (numerator + denominator)
    )

    # Prefix and positional filters: any further overlap is bounded by the suffix size of the set
    # whose prefix ends first.
    in_prefix = np.arange(len(tokens)) < prefix_ends[set_idx]
    _, token_idx = np.unique(tokens[in_prefix], return_inverse=True)
    prefix_overlap = _sum_per_pair(
        _build_bitsets(set_idx[in_prefix], token_idx), left, right, _count_common_bits
    )
    last_token = tokens[prefix_ends - 1]
    max_remaining = suffix_sizes[
        np.where(last_token[left] <= last_token[right], left, right)
    ]
    is_candidate = (prefix_overlap > 0) & (
        prefix_overlap + max_remaining >= min_overlap
    )
    left = left[is_candidate]
    right = right[is_candidate]
    min_overlap = min_overlap[is_candidate]

    # Suffix filter: between two pivot tokens, the overlap is bounded by the smaller part's size.
    vocabulary, token_idx = np.unique(tokens, return_inverse=True)
    part_idx = set_idx * SUFFIX_PARTS + token_idx * SUFFIX_PARTS // len(vocabulary)
    part_sizes = np.bincount(part_idx, minlength=len(sizes) * SUFFIX_PARTS).reshape(
        len(sizes), -1
    )
    is_candidate = _sum_per_pair(part_sizes, left, right, np.minimum) >= min_overlap
    left = left[is_candidate]
    right = right[is_candidate]
    min_overlap = min_overlap[is_candidate]

    overlaps = _sum_per_pair(
        _build_bitsets(set_idx, token_idx), left, right, _count_common_bits
    )
    is_similar = overlaps >= min_overlap
    return left[is_similar], right[is_similar], overlaps[is_similar]


def _build_bitsets(set_idx: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
    bits = np.zeros((set_idx[-1] + 1, token_idx.max() // 64 + 1), np.uint64)
    np.add.at(
        bits,
        (set_idx, token_idx // 64),
        np.uint64(1) << (token_idx % 64).astype(np.uint64),
    )
    return bits


def _count_common_bits(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count(one & other)


def _sum_per_pair(
    rows: np.ndarray, left: np.ndarray, right: np.ndarray, combine: Callable
) -> np.ndarray:
    sums = np.zeros(len(left), np.int64)
    for pairs in arrays.slices_by_size(
        len(left), max(1, _MAX_BATCH_CELLS // rows.shape[1])
    ):
        sums[pairs] = combine(rows[left[pairs]], rows[right[pairs]]).sum(axis=1)
    return sums

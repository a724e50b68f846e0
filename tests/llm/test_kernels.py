"""The array code that runs inside tasks, against plain Python."""

import itertools
import os
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import arrays, bwt, chains
from tallyhouse.llm.components import union_components
from tallyhouse.llm.texts import TextBatch
from tests.llm.corpora import expected_component_ids

fast_settings = settings(deadline=None, max_examples=60, database=None)
repetitive_byte_chunks = st.lists(
    st.sampled_from([b"a", b"b", b"\x00", b"\xff", b"abababab"]), max_size=12
)


def decode_words(texts, words):
    found = list(texts.cut(words.starts, words.lengths))
    return [found[start:end] for start, end in itertools.pairwise(words.offsets)]


@fast_settings
@given(st.lists(st.text(max_size=30), min_size=1, max_size=6))
def test_words_are_found_within_each_text(strings):
    texts = TextBatch.of([text.encode() for text in strings])
    assert decode_words(texts, texts.spaced_words()) == [
        re.findall(rb"\S+", text) for text in texts
    ]
    runs = [itertools.groupby(text, str.isalpha) for text in strings]
    letters = [
        ["".join(run).encode() for is_letter, run in text if is_letter] for text in runs
    ]
    assert decode_words(texts, texts.letter_words()) == letters


@fast_settings
@given(st.lists(repetitive_byte_chunks.map(b"".join), min_size=1, max_size=20))
def test_only_equal_bytes_hash_alike(strings):
    texts = TextBatch.of(strings)
    hashes = texts.hash(texts.offsets[:-1], texts.lengths).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


def test_hash_table_finds_its_keys_and_no_others():
    keys = np.random.default_rng(0).permutation(20_000).astype(np.uint64) ** 3
    table = arrays.HashTable(keys[:10_000], np.arange(10_000), -1)
    assert table.get(keys).tolist() == [*range(10_000), *[-1] * 10_000]


@fast_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_roots_are_the_lowest_connected_nodes(links):
    assert union_components(
        np.arange(30), *np.array(links).T
    ).tolist() == expected_component_ids(30, links)


@fast_settings
@given(
    st.lists(
        st.lists(repetitive_byte_chunks.map(b"".join), min_size=1, max_size=3),
        min_size=1,
        max_size=4,
    ),
    st.sampled_from([1, 7, 10, 30, 1000]),
)
def test_merged_transforms_equal_sorting_all_suffixes(shards, depth):
    texts = [text for shard in shards for text in shard]
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    parts = [bwt.transform(TextBatch.of(shard)) for shard in shards]
    bases = arrays.lengths_to_offsets([len(part.positions) for part in parts])
    positions = np.concatenate(
        [part.positions + base for part, base in zip(parts, bases)]
    )

    interleave = bwt.merge(parts, depth)

    merged = [suffixes[position][:depth] for position in positions[interleave.rows]]
    assert merged == sorted(suffix[:depth] for suffix in suffixes)
    common = [len(os.path.commonprefix(pair)) for pair in itertools.pairwise(merged)]
    assert interleave.common_prefixes.tolist() == [0, *common]
    if depth == 1000:
        symbols = np.concatenate([part.symbols for part in parts])[interleave.rows]
        assert symbols.tolist() == bwt.transform(TextBatch.of(texts)).symbols.tolist()


def test_forward_backward_equals_summing_over_all_labellings(monkeypatch):
    monkeypatch.setattr(chains, "LANE_STEPS", 2)
    random = np.random.default_rng(1)
    offsets = np.array([0, 1, 1, 8, 11])
    scores = random.normal(size=(11, 3))
    transitions = 3 * random.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    followers = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        items = np.arange(start, end)
        paths = np.array(list(itertools.product(range(3), repeat=len(items))), int)
        totals = scores[items, paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, chance in zip(paths, np.exp(totals) / np.exp(totals).sum()):
            marginals[items, path] += chance
            np.add.at(followers, (path[:-1], path[1:]), chance)

    posterior = chains.forward_backward(scores, transitions, offsets)

    np.testing.assert_allclose(posterior.marginals, marginals, atol=1e-12)
    np.testing.assert_allclose(posterior.transitions, followers, atol=1e-12)


def test_evidence_carries_through_many_lanes():
    scores = np.zeros((2000, 2))
    scores[0, 0] = 30
    posterior = chains.forward_backward(scores, 30 * np.eye(2), np.array([0, 2000]))
    assert posterior.marginals[-1, 0] > 0.999

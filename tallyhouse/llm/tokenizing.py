"""Tokenization with the `tokenizers` library, encoding each distinct word only once."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import CHUNK_BYTES
from tallyhouse.llm.texts import TextBatch

_BYTES_PER_CALL = 128 << 10
_WORDS_PER_LINE = 64

# Bytes that can start a whitespace character in UTF-8.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class TextEncoder:
    """Encodes texts without special tokens, treating special-token strings as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        self._id_type = np.min_scalar_type(self.id_count - 1)
        self._splits_at_spaces = _splits_at_spaces(json.loads(tokenizer_json))
        self._token_bytes = np.zeros(self.id_count, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: TextBatch) -> list[np.ndarray]:
        """Return each text's token ids, identical to the tokenizer's output for the whole text."""
        if not self._splits_at_spaces or not len(texts.data):
            ids, offsets = self._ask_library(texts)
            return np.split(ids, offsets[1:-1])
        return self._encode_by_word(texts)

    def _encode_by_word(self, texts: TextBatch) -> list[np.ndarray]:
        word_arrays, text_bounds = [], []
        for chunk in texts.chunks(CHUNK_BYTES):
            is_boundary = _word_start_mask(chunk.data)
            is_boundary[chunk.offsets - 1] = False
            is_boundary[chunk.offsets] = True
            word_offsets = np.flatnonzero(is_boundary)
            word_arrays.append(TextBatch(chunk.data, word_offsets).to_arrow())
            text_bounds.append(np.searchsorted(word_offsets, chunk.offsets[1:-1]))
        dict_encoded = pa.chunked_array(word_arrays).dictionary_encode()
        word_tokens = arrays.to_list_array(
            *self._encode_words(TextBatch.of(dict_encoded.chunks[0].dictionary))
        )
        word_idx = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        encoded = []
        for words, start, bounds in zip(
            word_arrays,
            arrays.lengths_to_offsets([*map(len, word_arrays)]),
            text_bounds,
        ):
            ids, offsets = arrays.from_list_array(
                word_tokens.take(word_idx.slice(start, len(words)))
            )
            encoded += np.split(ids, offsets[bounds])
        return encoded

    def _encode_words(self, words: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode words concatenated into lines, then recover word offsets from token byte lengths."""
        starts_line = ~_word_start_mask(words.data)[words.offsets]
        starts_line[:-1] |= words.lengths < 2
        starts_line[::_WORDS_PER_LINE] = True
        ids, _ = self._ask_library(TextBatch(words.data, words.offsets[starts_line]))
        return ids, np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )

    def _ask_library(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for chunk in texts.chunks(_BYTES_PER_CALL):
            strings = [text.decode() for text in chunk]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(e.ids for e in encodings), self._id_type
                )
            )
            counts += map(len, encodings)
        return np.concatenate(ids), arrays.lengths_to_offsets(counts)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space definitely followed by non-whitespace. The mask has one extra final entry.

    The byte-level pre-tokenizer regex always splits there, regardless of the preceding text.
    """
    mask = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == 0x20)
    mask[space_idx] = ~_MAY_BE_SPACE[data[space_idx + 1]]
    return mask


def _splits_at_spaces(config: dict) -> bool:
    """Check for plain byte-level BPE, whose tokens reproduce the text and never span words."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", []))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
    )

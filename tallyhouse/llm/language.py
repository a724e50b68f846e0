"""Word-level language identification with a linear-chain conditional random field (CRF).

Each word's features are its affixes, its byte n-grams and a hash of the whole word. Learned
transition weights link adjacent words, which allows code-switching (Lafferty et al., 2001).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, xxhash64

from tallyhouse.errors import TallyhouseError
from tallyhouse.llm import arrays
from tallyhouse.llm.chains import Posterior, forward_backward
from tallyhouse.llm.tasks import with_text_columns
from tallyhouse.llm.texts import TextBatch, WordSpans
from tallyhouse.llm.training import (
    SampleLimits,
    collect_ordered_sample,
    sample_labelled_docs,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=8_000, text_bytes=8 << 20)
UNDETERMINED = "und"
FEATURE_BITS = 18
# The model is broadcast to every executor and takes 1 MB per language.
MAX_LANGUAGES = 256
AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = (2, 3)

# Mini-batch shape: chains per training step, word runs per chain, and maximum words per run.
_CHAINS, _RUNS, _RUN_WORDS = 64, 3, 40
_LEARNING_RATE, _TRANSITION_RATE = 0.15, 0.5


class _Features(NamedTuple):
    """Feature indices for each distinct word, and the vocabulary index of each occurrence."""

    whole: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray
    occurrences: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF emission weights per hashed feature and language, and transitions per language pair."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Return each text's most likely language and the expected fraction of words in it."""
        words, marginals = self._marginals(texts.lower())
        word_counts = np.diff(words.offsets)
        fractions = (
            arrays.sum_lists(marginals, words.offsets)
            / np.maximum(word_counts, 1)[:, None]
        )
        lang_ids = np.where(
            word_counts > 0, fractions.argmax(axis=1), len(self.languages)
        )
        return self._names(lang_ids), fractions.max(axis=1).clip(0, 1)

    def label(self, texts: TextBatch) -> pa.ListArray:
        """Return each text's lowercased words with their most likely language and probability."""
        texts = texts.lower()
        words, marginals = self._marginals(texts)
        word_strings = (
            texts.cut(words.starts, words.lengths).to_arrow().cast(pa.string())
        )
        columns = [
            word_strings,
            self._names(marginals.argmax(axis=1)),
            marginals.max(axis=1),
        ]
        labelled = pa.StructArray.from_arrays(columns, ["word", "lang", "probability"])
        return arrays.to_list_array(labelled, words.offsets)

    def infer(self, features: _Features, offsets: np.ndarray) -> Posterior:
        byte_scores = sum(
            self.weights.take(indices, axis=0) for indices in features.grams
        )
        scores = arrays.sum_lists(
            byte_scores, arrays.lengths_to_offsets(features.lengths)
        )
        scores += sum(self.weights.take(indices, axis=0) for indices in features.whole)
        return forward_backward(
            scores.take(features.occurrences, 0), self.transitions, offsets
        )

    def _marginals(self, lowercased: TextBatch) -> tuple[WordSpans, np.ndarray]:
        words = lowercased.letter_words()
        if not self.languages:
            return words, np.zeros((len(words.starts), 1))
        features = _extract_features(lowercased, words.starts, words.lengths)
        return words, self.infer(features, words.offsets).marginals.astype(np.float64)

    def _names(self, lang_ids: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(lang_ids)


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS, steps: int = 150
) -> LanguageModel:
    """Train on a sample, capped by `limits`, of the `docs` with a `lang` and at least one letter.

    Each document has a single language, so code-switched chains are synthesised by splicing runs
    of words. Each of the `steps` is an Adagrad update on the conditional likelihood of new chains.
    Rows that share a `doc_id` each contribute their own `lang`; rows with a null id are ignored.
    """
    label = col("lang").cast("string")
    example_id = xxhash64("doc_id", label).alias("doc_id")
    labelled = docs.dropna(subset="doc_id").select(
        example_id, "text", label.alias("label")
    )
    sample = collect_ordered_sample(sample_labelled_docs(labelled, labelled, limits))
    texts = TextBatch.of(sample["text"]).lower()
    words = texts.letter_words()
    nonempty_rows = np.flatnonzero(np.diff(words.offsets))
    languages, lang_ids = np.unique(
        sample["label"].to_numpy()[nonempty_rows], return_inverse=True
    )
    if len(languages) > MAX_LANGUAGES:
        raise TallyhouseError(
            f"{len(languages)} values of lang; a model holds {MAX_LANGUAGES}"
        )
    weights = np.zeros((1 << FEATURE_BITS, len(languages)), np.float32)
    model = LanguageModel(tuple(languages), weights, np.zeros((len(languages),) * 2))
    if len(languages) > 1:
        word_labels = np.repeat(lang_ids, np.diff(words.offsets)[nonempty_rows])
        _train(
            model, texts, words, word_labels, steps, np.random.default_rng(limits.seed)
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the dominant language of the full `text`, and `score`, its word fraction.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties are broken by language sort order. Rows are scored independently, and
    existing columns with either name are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.identify(texts), schema
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose language is identified with at least `min_score`, and fill a null `lang`.

    A model with no languages cannot predict, so every text that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    row = col("row")
    scored = identify_languages(docs.select(struct("*").alias("row"), "text"), model)
    identified = scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    )
    filled_row = row.withField("lang", coalesce(row["lang"], "lang_pred"))
    return identified.select(filled_row.alias("row")).select("row.*")


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `words`: each `word` of the text in order, with its `lang` and `probability`.

    The array is empty for a text that is null or has no letters.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "words array<struct<word: string, lang: string, probability: double>>"
    return with_text_columns(
        docs, lambda texts: [broadcast_model.value.label(texts)], schema
    )


def _extract_features(
    texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> _Features:
    encoded = pa.array(texts.hash(starts, lengths)).dictionary_encode()
    occurrences = encoded.indices.to_numpy()
    vocabulary = encoded.dictionary.to_numpy()
    representatives = np.empty(len(vocabulary), np.int64)
    representatives[occurrences] = np.arange(len(starts))
    starts = starts[representatives]
    lengths = lengths[representatives]
    ends = starts + lengths
    word_features = [vocabulary]
    for size in AFFIX_BYTES:
        affix_lengths = np.minimum(lengths, size)
        word_features += [
            texts.load(starts, affix_lengths),
            texts.load(ends - affix_lengths, affix_lengths),
        ]
    positions = arrays.concat_ranges(starts, lengths)
    byte_windows = texts.load(positions, np.repeat(ends, lengths) - positions)
    ngrams = [byte_windows & np.uint64((1 << 8 * size) - 1) for size in NGRAM_BYTES]
    indices = [
        (
            (values + np.uint64(feature_type << 40)) * arrays.GOLDEN_RATIO_64
            >> (64 - FEATURE_BITS)
        ).view(np.int64)
        for feature_type, values in enumerate([*word_features, *ngrams])
    ]
    word_features, ngrams = np.array(indices[: len(word_features)]), np.array(
        indices[len(word_features) :]
    )
    return _Features(word_features, ngrams, lengths, occurrences)


def _train(
    model: LanguageModel,
    texts: TextBatch,
    words: WordSpans,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    weights = model.weights
    transitions = model.transitions
    weight_accum = np.ones_like(weights)
    transition_accum = np.ones_like(transitions)
    for _ in range(steps):
        word_indices, offsets = _sample_spliced_chains(words, rng)
        features = _extract_features(
            texts, words.starts[word_indices], words.lengths[word_indices]
        )
        targets = labels[word_indices]
        errors, transition_grad = model.infer(features, offsets)
        errors[np.arange(len(targets)), targets] -= 1
        successors = np.delete(np.arange(len(targets)), offsets[:-1])
        np.subtract.at(
            transition_grad, (targets[successors - 1], targets[successors]), 1
        )

        rows, weight_grad = _weight_gradient(features, errors)
        weight_accum[rows] += np.square(weight_grad)
        weights[rows] -= _LEARNING_RATE * weight_grad / np.sqrt(weight_accum[rows])
        transition_accum += np.square(transition_grad)
        transitions -= _TRANSITION_RATE * transition_grad / np.sqrt(transition_accum)


def _sample_spliced_chains(
    words: WordSpans, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices and offsets of chains spliced from randomly sampled word runs."""
    run_starts = rng.integers(len(words.starts), size=_CHAINS * _RUNS)
    text_ends = words.offsets[np.searchsorted(words.offsets, run_starts, "right")]
    run_lengths = np.minimum(
        rng.integers(1, _RUN_WORDS + 1, len(run_starts)), text_ends - run_starts
    )
    return (
        arrays.concat_ranges(run_starts, run_lengths),
        arrays.lengths_to_offsets(run_lengths)[::_RUNS],
    )


def _weight_gradient(
    features: _Features, errors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse gradient: active weight rows and the summed errors of words using each."""
    word_ids = np.arange(len(features.lengths))
    byte_word_ids = arrays.parent_indices(features.lengths)
    feature_word_ids = np.concatenate(
        [word_ids] * len(features.whole) + [byte_word_ids] * len(features.grams)
    )
    rows, inverse = np.unique(
        np.append(features.whole, features.grams), return_inverse=True
    )
    word_errors = [np.bincount(features.occurrences, column) for column in errors.T]
    return rows, np.column_stack(
        [np.bincount(inverse, column[feature_word_ids]) for column in word_errors]
    )

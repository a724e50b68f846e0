"""Text quality scoring: good text compresses better with a dictionary trained on good text."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import compress

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import sigmoid
from tallyhouse.llm.tasks import with_text_columns
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.training import (
    SampleLimits,
    collect_ordered_sample,
    sample_labelled_docs,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=8_000, text_bytes=12 << 20)
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3
# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
COMPRESSION_CHUNK_BYTES = 512

_NUM_FOLDS = 3
_RIDGE_PENALTY = 0.3
# Additive smoothing for size ratios, so a one-byte difference has little effect on short texts.
_DAMPING_BYTES = 16


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two Zstandard dictionaries of equal size, one trained on good texts and one on bad."""

    good: bytes
    bad: bytes

    @classmethod
    def build(cls, texts: list[bytes], is_good: np.ndarray) -> CompressionDictionaries:
        """Train both dictionaries, omitting lines shared between texts to avoid a chance bias."""
        doc_freq = Counter(line for text in texts for line in set(text.split(b"\n")))
        texts = [
            b"\n".join(line for line in text.split(b"\n") if doc_freq[line] == 1)
            for text in texts
        ]
        corpora = [list(compress(texts, mask)) for mask in (is_good, ~is_good)]
        size = min(DICTIONARY_BYTES, *(sum(map(len, corpus)) for corpus in corpora))
        return cls(*(_train_dictionary(corpus, size) for corpus in corpora))

    def measure(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's normalised difference in compressed size, and its redundancy.

        Redundancy is needed to interpret the difference: a repetitive text barely uses either
        dictionary, so its difference resembles that of clean prose.
        """
        good_sizes, bad_sizes = (
            _compressed_sizes(texts, dictionary) for dictionary in (self.good, self.bad)
        )
        raw_sizes = np.array([len(text) for text in texts]) + _DAMPING_BYTES
        difference = (bad_sizes - good_sizes) / (
            bad_sizes + good_sizes + _DAMPING_BYTES
        )
        redundancy = np.log(
            raw_sizes / (np.minimum(good_sizes, bad_sizes) + _DAMPING_BYTES)
        )
        return np.column_stack([difference, redundancy])


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and a logistic regression mapping their features to a probability."""

    dictionaries: CompressionDictionaries
    slopes: np.ndarray
    intercept: float

    def score(self, texts: TextBatch) -> np.ndarray:
        return sigmoid(
            self.dictionaries.measure(list(texts)) @ self.slopes + self.intercept
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> QualityModel:
    """Train on a sample, capped by `limits`, of the `docs` that `labels` marks 1 (good) or 0 (bad).

    The logistic regression is fitted on out-of-fold compression features and reflects the class
    priors. With only one class, every text gets the same score; with no labels, every text
    scores 0.5.
    """
    sample = collect_ordered_sample(sample_labelled_docs(docs, labels, limits))
    texts = list(TextBatch.of(sample["text"]))
    is_good = sample["label"].to_numpy() == 1
    folds = np.where(is_good, is_good.cumsum(), (~is_good).cumsum()) % _NUM_FOLDS
    features = np.zeros((len(texts), 2))
    for fold in np.unique(folds):
        held_out = folds == fold
        fold_dictionaries = CompressionDictionaries.build(
            list(compress(texts, ~held_out)), is_good[~held_out]
        )
        features[held_out] = fold_dictionaries.measure(list(compress(texts, held_out)))
    calibration = _calibrate(features, is_good, sample["weight"].to_numpy())
    return QualityModel(CompressionDictionaries.build(texts, is_good), *calibration)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace `score`, the probability that the full `text` is good.

    Rows are scored independently, including duplicates. A null text is scored as an empty string.
    """
    return with_text_columns(docs, lambda texts: [model.score(texts)], "score double")


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + COMPRESSION_CHUNK_BYTES]
        for start in range(0, len(text), COMPRESSION_CHUNK_BYTES)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little text to train on, so fall back to a raw content dictionary.
        return b"".join(texts)[:size]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )
    return np.array(
        [sum(map(len, map(compressor.compress, _split_chunks(text)))) for text in texts]
    )


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a weighted logistic regression by Newton's method, using Platt's smoothed targets."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    if not num_good or not num_bad:
        return np.zeros(features.shape[1]), float(
            np.log((num_good + 1) / (num_bad + 1))
        )
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    weights = weights / weights.mean()
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])
    coefs = np.zeros(inputs.shape[1])

    def loss(trial_coefs: np.ndarray) -> float:
        logits = inputs @ trial_coefs
        log_loss = weights @ (np.logaddexp(0, logits) - targets * logits)
        return log_loss + _RIDGE_PENALTY / 2 * trial_coefs @ trial_coefs

    while True:
        probs = sigmoid(inputs @ coefs)
        gradient = inputs.T @ (weights * (probs - targets)) + _RIDGE_PENALTY * coefs
        hessian = (inputs.T * weights * probs * (1 - probs)) @ inputs
        step = np.linalg.solve(hessian + _RIDGE_PENALTY * np.eye(len(coefs)), gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-6:
            slopes = coefs[:-1] / std
            return slopes, float(coefs[-1] - slopes @ mean)

"""Toxicity classification with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector. Co-occurring terms add the dot product of their
vectors to a text's score, so an insult and a group name can score higher together than separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    log,
    log1p,
    signum,
    sqrt,
    zeroifnull,
)

from tallyhouse.llm import arrays
from tallyhouse.llm.tasks import CHUNK_BYTES, repartition_if_small, with_text_columns
from tallyhouse.llm.texts import TextBatch
from tallyhouse.llm.training import (
    SampleLimits,
    collect_ordered_sample,
    sample_labelled_docs,
)

DEFAULT_SAMPLE_LIMITS = SampleLimits(rows=20_000, text_bytes=32 << 20)
HASH_BITS = 40
STEM_BYTES = (4, 6, 8)
MAX_TERM_FREQUENCY = 3

_BATCH_ROWS = 256
_TOP_VALUE, _PAIRED_VALUE = 5.0, 2.0
# Z-score thresholds: with so many terms, and even more pairs, these levels occur by chance alone.
_CHANCE_TERM, _CHANCE_PAIR = 3.0, 5.0


@dataclass(frozen=True)
class Hyperparameters:
    """Model size and training settings for the factorization machine.

    The features are the `telling_terms` most strongly associated with toxicity, plus those of the
    `common_terms` that predict it in combination with another term. Other terms are ignored, and
    weights are non-negative, so no number of harmless words can outweigh an insult.
    """

    telling_terms: int = 1024
    common_terms: int = 512
    factors: int = 8
    epochs: int = 10
    min_steps: int = 400
    learning_rate: float = 0.05
    weight_penalty: float = 1e-3
    factor_penalty: float = 1e-2


@dataclass(frozen=True)
class Vocabulary:
    """Maps each selected term hash to its feature index and its feature value per occurrence."""

    columns: arrays.HashTable
    values: np.ndarray

    def find(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature index of each in-vocabulary term occurrence, and per-text offsets."""
        text_idx, terms = _extract_hashed_terms(texts, MAX_TERM_FREQUENCY)
        feature_idx = self.columns.get(terms)
        in_vocab = feature_idx >= 0
        return feature_idx[in_vocab], np.searchsorted(
            text_idx[in_vocab], np.arange(len(texts) + 1)
        )

    def inputs(
        self, feature_idx: np.ndarray, offsets: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Build the dense feature matrix for the given `rows` of the output of `find`."""
        counts = offsets[rows + 1] - offsets[rows]
        columns = feature_idx[arrays.concat_ranges(offsets[rows], counts)]
        matrix = np.zeros((len(rows), len(self.values)), np.float32)
        np.add.at(
            matrix, (arrays.parent_indices(counts), columns), self.values[columns]
        )
        return matrix


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: TextBatch) -> np.ndarray:
        doc_terms = self.vocabulary.find(texts)
        rows = np.arange(len(texts))
        logits = np.zeros(len(texts))
        for batch in arrays.slices_by_size(len(texts), _BATCH_ROWS):
            logits[batch] = self.logits(self.vocabulary.inputs(*doc_terms, rows[batch]))
        return arrays.sigmoid(logits)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Compute logits, with interactions in linear time as (squared sum - sum of squares) / 2."""
        sum_of_squares = np.square(inputs) @ np.square(self.factors).sum(axis=1)
        interactions = (
            np.square(inputs @ self.factors).sum(axis=1) - sum_of_squares
        ) / 2
        return self.bias + inputs @ self.weights + interactions

    def gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean logistic loss with respect to bias, weights and factors."""
        errors = (arrays.sigmoid(self.logits(inputs)) - targets) / len(targets)
        all_pairs_grad = inputs.T @ (errors[:, None] * (inputs @ self.factors))
        self_pairs_grad = (errors @ np.square(inputs))[:, None] * self.factors
        return [errors.sum(), errors @ inputs, all_pairs_grad - self_pairs_grad]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
    settings: Hyperparameters = Hyperparameters(),
) -> ToxicityModel:
    """Fit a model on a sample of `docs`, capped by `limits`, with `labels` of 1 (toxic) or 0.

    Terms are counted on the cluster; only the sample's lists of selected terms reach the driver.
    With a single class, all scores are biased towards it; with no labelled data, they are 0.5.
    """
    sample = sample_labelled_docs(docs, labels, limits)
    vocabulary = _select_vocabulary(sample, settings)
    featurized = with_text_columns(
        sample,
        lambda texts: [arrays.to_list_array(*vocabulary.find(texts))],
        "terms array<int>",
    )
    table = collect_ordered_sample(featurized.select("terms", "label", "lot"))
    targets = (table["label"].to_numpy() == 1).astype(np.float32)
    doc_terms = arrays.from_list_array(table["terms"])
    linear_model = _train(
        vocabulary, doc_terms, targets, replace(settings, factors=0), limits.seed
    )
    vocabulary = _boost_interacting_terms(linear_model, doc_terms, targets)
    return _train(vocabulary, doc_terms, targets, settings, limits.seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the toxicity of the full `text` from 0 to 1 (most toxic).

    A term counts up to `MAX_TERM_FREQUENCY` times, with no length normalization. Rows are scored
    independently; null and empty texts score the same as a text with no in-vocabulary terms.
    """
    return with_text_columns(docs, lambda texts: [model.score(texts)], "score double")


def _extract_hashed_terms(
    texts: TextBatch, mentions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (text index, hash) pairs for words and stems, each up to `mentions` times."""
    texts = texts.lower()
    starts, lengths, offsets = texts.letter_words()
    text_bits = arrays.parent_indices(np.diff(offsets)).astype(np.uint64) << HASH_BITS
    pairs = [text_bits | texts.hash(starts, lengths) >> (64 - HASH_BITS)]
    for stem_length in STEM_BYTES:
        long_idx = np.flatnonzero(lengths > stem_length)
        stems = arrays.mix64(texts.load(starts[long_idx], stem_length))
        pairs.append(text_bits[long_idx] | stems >> (64 - HASH_BITS))
    pairs = np.sort(np.concatenate(pairs))
    pairs = np.append(
        pairs[:mentions], pairs[mentions:][pairs[mentions:] != pairs[:-mentions]]
    )
    return (pairs >> HASH_BITS).view(np.int64), pairs & np.uint64((1 << HASH_BITS) - 1)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for rows in arrays.slices_by_weight(texts.lengths, 4 * CHUNK_BYTES):
            text_idx, terms = _extract_hashed_terms(texts[rows], mentions=1)
            terms, term_idx, counts = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            n_toxic = np.bincount(
                term_idx[is_toxic[rows][text_idx]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms.view(np.int64), "texts": counts, "toxic": n_toxic}
            )


def _select_vocabulary(sample: DataFrame, settings: Hyperparameters) -> Vocabulary:
    """Select terms and scale their feature values by significance and log odds ratio."""
    labelled = sample.select("text", (col("label").cast("int") == 1).alias("toxic"))
    base_rate = labelled.agg((count_if("toxic") + 1) / (count("*") + 2)).first()[0]
    n_texts, n_toxic = col("texts"), col("toxic")
    classes = [(n_toxic, base_rate), (n_texts - n_toxic, 1 - base_rate)]
    deviance = 2 * sum(
        zeroifnull(n * log(n / (n_texts * prior))) for n, prior in classes
    )
    log_odds_ratio = log1p(n_toxic / base_rate) - log1p(
        (n_texts - n_toxic) / (1 - base_rate)
    )
    z_score = signum(log_odds_ratio) * sqrt(F.abs(deviance))
    term_stats = (
        repartition_if_small(labelled)
        .mapInArrow(_count_terms, "term long, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(n_texts > 1)
        .select(
            "term", "texts", z_score.alias("surprise"), log_odds_ratio.alias("shift")
        )
    )
    predictive = term_stats.orderBy(desc("surprise"), "term").limit(
        settings.telling_terms
    )
    common = term_stats.orderBy(desc("texts"), "term").limit(settings.common_terms)
    selected = predictive.union(common).distinct().toArrow().sort_by("term")
    confidence = arrays.sigmoid(2 * (selected["surprise"].to_numpy() - _CHANCE_TERM))
    values = (confidence * selected["shift"].to_numpy().clip(0)).astype(np.float32)
    terms = selected["term"].to_numpy().astype(np.uint64)
    term_to_index = arrays.HashTable(terms, np.arange(len(terms)), -1)
    return Vocabulary(term_to_index, _TOP_VALUE * values / values.max(initial=1))


def _boost_interacting_terms(
    linear_model: ToxicityModel,
    doc_terms: tuple[np.ndarray, np.ndarray],
    targets: np.ndarray,
) -> Vocabulary:
    """Boost the feature values of terms in pairs more toxic than the linear model predicts."""
    vocabulary = linear_model.vocabulary
    rows = np.arange(len(targets))
    count_vocab = replace(vocabulary, values=np.ones_like(vocabulary.values))
    residual_sum, variance = np.zeros(
        (2, len(count_vocab.values), len(count_vocab.values)), np.float32
    )
    for batch in arrays.slices_by_size(len(targets), 4 * _BATCH_ROWS):
        counts = count_vocab.inputs(*doc_terms, rows[batch])
        residuals = targets[batch] - arrays.sigmoid(
            linear_model.logits(counts * vocabulary.values)
        )
        term_residuals = counts * residuals[:, None]
        residual_sum += term_residuals.T @ counts
        variance += term_residuals.T @ term_residuals
    has_interaction = (residual_sum > _CHANCE_PAIR * np.sqrt(variance + 1)).any(axis=1)
    boosted = np.maximum(vocabulary.values, has_interaction * np.float32(_PAIRED_VALUE))
    return replace(vocabulary, values=boosted)


def _train(
    vocabulary: Vocabulary,
    doc_terms: tuple[np.ndarray, np.ndarray],
    targets: np.ndarray,
    settings: Hyperparameters,
    seed: int,
) -> ToxicityModel:
    """Train with mini-batch Adam and linear learning rate decay, oversampling the minority class."""
    rng = np.random.default_rng(seed)
    n_terms = len(vocabulary.values)
    factors = rng.normal(0, 0.01, (n_terms, settings.factors)).astype(np.float32)
    parameters = [np.zeros((), np.float32), np.zeros(n_terms, np.float32), factors]
    model = ToxicityModel(vocabulary, *parameters)
    if not len(targets):
        return model
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    steps = max(
        settings.min_steps, math.ceil(settings.epochs * len(targets) / _BATCH_ROWS)
    )
    row_weights = (
        np.where(targets, targets.mean(), 1 - targets.mean()).astype(float) ** -0.5
    )
    batches = rng.choice(
        len(targets), (steps, _BATCH_ROWS), p=row_weights / row_weights.sum()
    )
    for step, rows in enumerate(batches, 1):
        gradients = model.gradients(vocabulary.inputs(*doc_terms, rows), targets[rows])
        gradients[1] += settings.weight_penalty * model.weights
        gradients[2] += settings.factor_penalty * model.factors
        lr = 2 * settings.learning_rate * (1 - step / steps)
        for param, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (np.square(gradient) - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
        np.maximum(model.weights, 0, out=model.weights)
    return model

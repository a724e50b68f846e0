"""Fraud scoring to prioritize transactions for review, trained on past review verdicts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, log1p

from tallyhouse.functions.money import log_amount
from tallyhouse.models import logistic
from tallyhouse.models.behaviour import SURPRISE_COLUMNS, with_surprise_scores
from tallyhouse.risk.networks import get_latest_verdicts
from tallyhouse.runtime.scratch import materialize

_CATEGORICAL_FEATURES = (
    "channel",
    "txn_type",
    "category_code",
    "status",
    "merchant_name",
)
FEATURES = (*_CATEGORICAL_FEATURES, "size", *SURPRISE_COLUMNS)
REGULARIZATION = 1.0


def build_examples(fact: DataFrame, reviews: DataFrame, cutoff_date: date) -> DataFrame:
    """Return `FEATURES`, `txn_date` and `verdict` for reviewed rows and rows from `cutoff_date` on.

    No feature is derived from reviews, which avoids label leakage.
    """
    passthrough_cols = (*_CATEGORICAL_FEATURES, "txn_date", "amount_usd", "verdict")
    subset = materialize(
        fact.join(get_latest_verdicts(reviews), "txn_id", "left")
        .filter(col("verdict").isNotNull() | (col("txn_date") >= cutoff_date))
        .select("txn_id", "customer_id", "currency", *passthrough_cols)
    )
    log_scores = {name: log1p(name) for name in SURPRISE_COLUMNS}
    return with_surprise_scores(subset, fact, *passthrough_cols).withColumns(
        {"size": log_amount(), **log_scores}
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Train on the rows from `build_examples` that have a verdict, and save the model."""
    logistic.train(
        examples.dropna(subset="verdict"),
        FEATURES,
        "verdict",
        model_dir,
        REGULARIZATION,
    )


def predict(new: DataFrame, model_dir: str) -> DataFrame:
    """Return the `fraud_score` (0 to 1) and verdict, if any, of each row from `build_examples`."""
    return logistic.score(new, model_dir, "fraud_score").select(
        "txn_id", "verdict", "fraud_score"
    )

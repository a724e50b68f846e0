"""Payment failure prediction, using only features available at submission time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import rint, when

from tallyhouse.functions.money import log_amount
from tallyhouse.functions.predicates import failed, is_successful
from tallyhouse.models import logistic

FEATURES = ("channel", "currency", "txn_type", "category_code", "merchant_name", "size")
REGULARIZATION = 8.0

# Log amounts are binned so that similar payments collapse into one weighted training example.
LOG_AMOUNT_BIN_WIDTH = 0.5


def train(fact: DataFrame, model_dir: str) -> None:
    """Train on failed and successful transactions, and save the model."""
    labelled = _build_examples(fact).dropna(subset="failed")
    logistic.train(labelled, FEATURES, "failed", model_dir, REGULARIZATION)


def predict(fact: DataFrame, model_dir: str) -> DataFrame:
    """Return each row's `failure_probability` and its `failed` label (null if not settled)."""
    scored = logistic.score(_build_examples(fact), model_dir, "failure_probability")
    return scored.select("txn_id", "failed", "failure_probability")


def _build_examples(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {
            "size": rint(log_amount() / LOG_AMOUNT_BIN_WIDTH) * LOG_AMOUNT_BIN_WIDTH,
            "failed": when(failed(), True).when(is_successful(), False),
        }
    )

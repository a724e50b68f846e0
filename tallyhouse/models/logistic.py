"""Logistic regression on hashed features, shared by the models that estimate a probability."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Feature hashing needs no vocabulary, so null and unseen values need no special handling and the
# model size does not grow with the number of merchants.
HASHED_FEATURES = 1 << 15

# Relative convergence tolerance for the loss or gradient. The iteration limit is only a safeguard.
TOLERANCE = 1e-6
MAX_ITERATIONS = 2000


def train(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    model_dir: str,
    regularization: float,
) -> None:
    """Fit a model for the boolean `label` and save it to `model_dir`, which must not exist.

    String features are treated as categorical and numeric features as continuous. `regularization`
    is the precision of a Gaussian prior on each weight (L2), which shrinks the weights of rare
    values far more than those of frequent ones. Duplicate examples are aggregated into one
    weighted row to reduce the work per iteration.
    """
    example_counts = examples.groupBy(
        *features, col(label).cast("bigint").alias("label")
    ).count()
    # Add one null-feature example per class so the fit is defined if either or both are missing.
    placeholders = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "1 AS count"
    )
    weighted = materialize(
        example_counts.unionByName(placeholders, allowMissingColumns=True)
    )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=regularization / weighted.agg(F.sum("count")).first()[0],
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = Pipeline(stages=[hasher, regression]).fit(weighted)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The model of %s did not converge in %d iterations", label, MAX_ITERATIONS
        )
    model.save(model_dir)


def score(rows: DataFrame, model_dir: str, name: str) -> DataFrame:
    """Add the saved model's predicted probability for each row as the column `name`."""
    scored = PipelineModel.load(model_dir).transform(rows)
    return scored.select(
        *rows.columns, vector_to_array(col("probability"))[1].alias(name)
    )

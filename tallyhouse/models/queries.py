"""Entry points that run the models on an extract: train before a cutoff date, score the rest."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models import behaviour, category, failure, forecast, fraud, segments
from tallyhouse.runtime.scratch import materialize, scratch_path
from tallyhouse.sources.extracts import (
    read_extract,
    read_extracts,
    create_scratch_warehouse,
)

FIRST_SCORED_DAY = date(2024, 1, 1)
FIRST_FORECAST_DAY = date(2024, 3, 4)


def predict_failure(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the failure probability of each payment on or after `cutoff_date`."""
    train_df, scoring_df = _split_by_date(
        read_extract(spark, data_dir, "fact_history"), cutoff_date
    )
    model_dir = scratch_path(spark, "failure-model")
    failure.train(train_df, model_dir)
    return failure.predict(scoring_df, model_dir)


def score_fraud(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Score each transaction on or after `cutoff_date` for fraud review priority."""
    fact, reviews = read_extracts(spark, data_dir, "fact_history", "txn_reviews")
    train_df, scoring_df = _split_by_date(
        materialize(fraud.build_examples(fact, reviews, cutoff_date)), cutoff_date
    )
    model_dir = scratch_path(spark, "fraud-model")
    fraud.train(train_df, model_dir)
    return fraud.predict(scoring_df, model_dir)


def predict_category(
    spark: SparkSession, data_dir: str, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict a valid category code for each transaction on or after `cutoff_date`."""
    fact, categories = read_extracts(spark, data_dir, "fact_history", "dim_category")
    train_df, scoring_df = _split_by_date(fact, cutoff_date)
    warehouse = create_scratch_warehouse(spark, data_dir)
    votes = warehouse.refresh_table(
        category.CATEGORY_VOTES, category.train(train_df, categories)
    )
    return category.predict(scoring_df, categories, votes)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their mix of purchase categories."""
    fact, categories = read_extracts(spark, data_dir, "fact_history", "dim_category")
    return segments.segment_customers(fact, categories)


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, start_date: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return four weeks of forecast and actual transaction counts per category and day."""
    return forecast.forecast_volume(
        read_extract(spark, data_dir, "fact_history"), start_date
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its customer, and report the main reason."""
    return behaviour.anomaly_scores(read_extract(spark, data_dir, "fact_history"))


def _split_by_date(df: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    return df.filter(col("txn_date") < cutoff_date), df.filter(
        col("txn_date") >= cutoff_date
    )

"""Check that models beat baselines on holdout data, avoid data leakage, and handle edge cases."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.models import category, logistic, queries, segments
from tallyhouse.models.behaviour import anomaly_scores
from tallyhouse.risk.sql import VERDICTS
from tallyhouse.schemas import DIM_CATEGORY
from tests.building import to_sorted_tuples, make_fact_row, make_fact_df, make_dataframe
from tests.comparing import assert_same_rows, connect_duckdb

HISTORY_FILTER = "txn_date < DATE '2024-01-01'"
HISTORY_IDS_SQL = f"SELECT txn_id FROM fact_history WHERE {HISTORY_FILTER}"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def table(data_dir, statement):
    return connect_duckdb(data_dir).execute(statement).df()


def result(query, spark, data_dir):
    return query(spark, data_dir).toArrow().to_pandas(date_as_object=False)


def area_under_roc(scores, labels):
    is_positive = labels.astype(bool)
    rank_sum = scores.rank()[is_positive].sum()
    n_positive = is_positive.sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * (~is_positive).sum()
    )


def mean_squared_error(predictions, labels):
    return ((predictions - labels.astype(float)) ** 2).mean()


def test_failure_model_beats_channel_rate_baseline(spark, data_dir):
    baseline = table(
        data_dir,
        f"""WITH past AS (
                SELECT channel, (status = 'failed')::INT AS bad FROM fact_history
                WHERE {HISTORY_FILTER} AND status IN ('failed', 'success'))
            SELECT txn_id, coalesce(rate, (SELECT avg(bad) FROM past)) AS rate FROM fact_history
            LEFT JOIN (SELECT channel, avg(bad) AS rate FROM past GROUP BY ALL) USING (channel)
            WHERE NOT {HISTORY_FILTER}""",
    )
    predictions = result(queries.predict_failure, spark, data_dir).merge(
        baseline, validate="1:1"
    )
    assert len(predictions) == len(baseline)
    assert predictions.failure_probability.between(0, 1).all()
    predictions = predictions.dropna(subset="failed")
    assert area_under_roc(
        predictions.failure_probability, predictions.failed
    ) > area_under_roc(predictions.rate, predictions.failed)
    assert mean_squared_error(
        predictions.failure_probability, predictions.failed
    ) < mean_squared_error(predictions.rate, predictions.failed)


def test_fraud_model_beats_ranking_by_amount(spark, data_dir):
    holdout = table(
        data_dir,
        f"""SELECT txn_id, amount_usd, verdict AS truth
            FROM fact_history LEFT JOIN ({VERDICTS}) USING (txn_id) WHERE NOT {HISTORY_FILTER}""",
    )
    predictions = result(queries.score_fraud, spark, data_dir).merge(
        holdout, validate="1:1"
    )
    assert len(predictions) == len(holdout)
    assert predictions.fraud_score.between(0, 1).all()
    assert predictions.verdict.astype("boolean").equals(
        predictions.truth.astype("boolean")
    )
    predictions = predictions.dropna(subset="verdict")
    baseline_auc = area_under_roc(predictions.amount_usd, predictions.verdict)
    assert area_under_roc(predictions.fraud_score, predictions.verdict) > max(
        0.8, baseline_auc
    )


def test_category_model_matches_lookup_baseline_and_beats_it_on_unseen_names(
    spark, data_dir
):
    baseline = table(
        data_dir,
        f"""WITH past AS (
                SELECT * FROM fact_history SEMI JOIN dim_category USING (category_code)
                WHERE {HISTORY_FILTER})
            SELECT txn_id, usual IS NULL AND merchant_name IS NOT NULL AS is_new,
                coalesce(usual, (SELECT mode(category_code) FROM past)) AS guess
            FROM fact_history
            LEFT JOIN (SELECT merchant_name, mode(category_code) AS usual FROM past GROUP BY ALL)
                USING (merchant_name)
            WHERE NOT {HISTORY_FILTER}""",
    )
    predictions = result(queries.predict_category, spark, data_dir).merge(
        baseline, validate="1:1"
    )
    assert predictions.predicted_code.notna().sum() == len(baseline)
    predictions = predictions.dropna(subset="known_code")
    model_correct = predictions.predicted_code == predictions.known_code
    lookup_correct = predictions.guess == predictions.known_code
    assert model_correct.mean() >= lookup_correct.mean()
    assert (
        model_correct[predictions.is_new].mean()
        > lookup_correct[predictions.is_new].mean() + 0.3
    )


def test_customer_segments_form_converged_clusters(spark, data_dir):
    purchases = table(
        data_dir,
        """SELECT customer_id, coalesce(category_id, 0) AS slot
           FROM fact_history LEFT JOIN dim_category USING (category_code)
           WHERE status = 'success' AND customer_id <> ''""",
    )
    profiles = pd.crosstab(purchases.customer_id, purchases.slot, normalize="index")
    assignments = (
        result(queries.customer_segments, spark, data_dir)
        .set_index("customer_id")
        .sort_index()
    )
    assert assignments.txns.equals(purchases.groupby("customer_id").size())
    centroids = profiles.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(5))
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.segment],
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    statement = """SELECT category_code, txn_date, count(*)
                   FROM fact_history WHERE status = 'success' GROUP BY ALL"""
    counts = {
        (code, day): n
        for code, day, n in connect_duckdb(data_dir).execute(statement).fetchall()
    }
    start_date = queries.FIRST_FORECAST_DAY
    rows = queries.forecast_daily_volume(spark, data_dir).collect()
    assert len(rows) == 28 * len({code for code, day in counts if day < start_date})
    model_error = naive_error = 0
    for code, day, actual, forecast in rows:
        assert actual == counts.get((code, day), 0)
        assert forecast >= 0
        baseline_date = start_date + timedelta((day - start_date).days % 7 - 7)
        model_error += (forecast - actual) ** 2
        naive_error += (counts.get((code, baseline_date), 0) - actual) ** 2
    assert model_error < 0.75 * naive_error


def test_anomaly_scores_detect_fraud_without_labels(spark, data_dir):
    scores = result(queries.transaction_anomaly_scores, spark, data_dir)
    assert sorted(scores.txn_id) == sorted(
        table(data_dir, "SELECT txn_id FROM fact_history").txn_id
    )
    reviewed = scores.merge(table(data_dir, VERDICTS))
    assert area_under_roc(reviewed.anomaly_score, reviewed.verdict) > 0.8


def test_injected_anomalies_are_detected_with_correct_reason(spark):
    first_day = queries.FIRST_SCORED_DAY
    normal_rows = [
        make_fact_row(first_day + timedelta(n), str(20 + n % 5)) for n in range(200)
    ]
    overrides_by_reason = {
        "amount": {"usd": "9000"},
        "merchant": {"merchant_name": "Elsewhere"},
        "channel": {"channel": "phone"},
        "currency": {"currency": "BRL"},
    }
    anomalous_rows = [
        make_fact_row(
            first_day - timedelta(n), txn_id=reason, **({"usd": "22"} | overrides)
        )
        for n, (reason, overrides) in enumerate(overrides_by_reason.items(), 1)
    ]
    burst_rows = [
        make_fact_row("2023-06-01", "22", txn_id=f"timing {n}") for n in range(6)
    ]
    top_rows = (
        anomaly_scores(make_fact_df(spark, normal_rows + anomalous_rows + burst_rows))
        .orderBy("anomaly_score")
        .tail(10)
    )
    assert [row.main_reason for row in top_rows] == [
        row.txn_id.split()[0] for row in top_rows
    ]


@pytest.mark.parametrize(
    ("query", "output", "changed_table", "change"),
    [
        (
            queries.predict_failure,
            ["txn_id", "failure_probability"],
            "fact_history",
            f"if({HISTORY_FILTER}, status, 'failed') AS status",
        ),
        (
            queries.predict_category,
            ["txn_id", "predicted_code"],
            "fact_history",
            f"if({HISTORY_FILTER}, category_code, 'RENT') AS category_code",
        ),
        (
            queries.score_fraud,
            ["txn_id", "fraud_score"],
            "txn_reviews",
            f"if(txn_id IN ({HISTORY_IDS_SQL}), is_fraud, true) AS is_fraud",
        ),
        (
            queries.forecast_daily_volume,
            ["category_code", "spend_date", "forecast_txns"],
            "fact_history",
            "if(txn_date < DATE '2024-03-04', status, 'failed') AS status",
        ),
    ],
    ids=["failure", "category", "fraud", "forecast"],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward_extract, tmp_path, query, output, changed_table, change
):
    connection = connect_duckdb(awkward_extract)
    for name in ("fact_history", "txn_reviews", "dim_category"):
        columns = f"* REPLACE ({change})" if name == changed_table else "*"
        connection.execute(
            f"COPY (SELECT {columns} FROM {name}) TO '{tmp_path / name}.parquet'"
        )
    original, altered = (
        query(spark, folder).select(output).collect()
        for folder in (awkward_extract, str(tmp_path))
    )
    assert original
    assert all(pd.notna(row[-1]) for row in original)
    assert_same_rows(altered, original)


@pytest.mark.parametrize(
    "query", [queries.customer_segments, queries.transaction_anomaly_scores]
)
def test_edge_case_rows_produce_finite_non_negative_values(
    spark, awkward_extract, query
):
    numeric_values = result(query, spark, awkward_extract).select_dtypes("number")
    assert len(numeric_values)
    assert (np.isfinite(numeric_values) & (numeric_values >= 0)).all(axis=None)


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_failure,
        queries.predict_category,
        queries.score_fraud,
        queries.customer_segments,
        queries.forecast_daily_volume,
        queries.transaction_anomaly_scores,
    ],
)
def test_empty_history_returns_no_rows(spark, empty_extract, query):
    assert query(spark, empty_extract).collect() == []


def test_category_model_keeps_minority_class_votes(spark):
    categories = [{"category_code": code} for code in ("FUEL", "RENT")]
    fact_df = make_fact_df(
        spark, [make_fact_row()] * 200 + [make_fact_row(category_code="RENT")]
    )
    votes_df = category.train(
        fact_df, make_dataframe(spark, DIM_CATEGORY, categories)
    ).where("kind = 'merchant'")
    assert to_sorted_tuples(votes_df, "category_code") == [("FUEL",), ("RENT",)]


@pytest.mark.parametrize(
    ("query", "module"),
    [(queries.score_fraud, logistic), (queries.customer_segments, segments)],
)
def test_training_converges_or_logs_warning(
    spark, data_root, monkeypatch, caplog, query, module
):
    query(spark, str(data_root / "sf0.01"))
    assert "did not converge" not in caplog.text
    monkeypatch.setattr(module, "MAX_ITERATIONS", 1)
    query(spark, str(data_root / "sf0.01"))
    assert "did not converge" in caplog.text

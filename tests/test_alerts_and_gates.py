"""Test alert rules and quality gates on both sides of their thresholds."""

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.errors import GateFailure
from tallyhouse.operators.alerts import AlertRules, alert_summary
from tallyhouse.operators.queries import table_gates


def make_fact_df_with_counts(spark, total, large=0, failed=0, duplicates=0):
    row_id = col("id")
    return spark.range(total).select(
        (row_id < large).alias("is_large_txn"),
        (row_id < duplicates).alias("is_duplicate"),
        when(row_id < failed, "failed").alias("status"),
    )


@pytest.mark.parametrize(
    ("counts", "message"),
    [
        ({"total": 0}, ""),
        ({"total": 60, "large": 50}, ""),
        ({"total": 60, "large": 51}, "High number of large transactions: 51"),
        ({"total": 4, "failed": 1}, ""),
        ({"total": 20_001, "failed": 5_001}, ""),
        ({"total": 100, "failed": 26}, "High failure rate: 26.0%"),
        ({"total": 200, "failed": 53}, "High failure rate: 26.5%"),
        ({"total": 3, "failed": 1}, "High failure rate: 33.33%"),
        ({"total": 5, "duplicates": 1}, "Duplicates found: 1"),
        (
            {"total": 1200, "large": 1200, "failed": 1200, "duplicates": 2},
            "High number of large transactions: 1200; High failure rate: 100.0%; "
            "Duplicates found: 2",
        ),
    ],
)
def test_alert_messages(spark, counts, message):
    summary = alert_summary(make_fact_df_with_counts(spark, **counts)).first()
    assert (summary.alerts, summary.healthy) == (message, not message)


def test_alert_thresholds_are_configurable(spark):
    fact_df = make_fact_df_with_counts(spark, 10, large=3, failed=4, duplicates=1)
    rules = AlertRules(max_large=2, max_failure_percent=40, max_duplicates=1)
    assert (
        alert_summary(fact_df, rules).first().alerts
        == "High number of large transactions: 3"
    )


def test_strict_quality_gate_error_names_empty_table(
    spark, empty_extract, awkward_extract
):
    with pytest.raises(GateFailure, match=r"fact_history \(transform gate\)"):
        table_gates(spark, empty_extract, strict=True)
    assert table_gates(spark, awkward_extract, strict=True).count() == 5

"""Alert job: evaluate the alert rules against the fact table and report the results."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from tallyhouse.operators.alerts import (
    STANDARD_RULES,
    AlertRules,
    alert_summary,
    duplicate_sample,
    top_large_transactions,
)
from tallyhouse.runtime.scratch import materialize
from tallyhouse.runtime.session import side_by_side

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AlertReport:
    """The materialized single-row `alert_summary`, with sample large and duplicate transactions."""

    summary: DataFrame
    largest: list[Row]
    duplicates: list[Row]


def run_alerts(fact: DataFrame, rules: AlertRules = STANDARD_RULES) -> AlertReport:
    """Log the summary and sample transactions. Alerts are warnings and never fail the job."""
    summary, largest, duplicates = side_by_side(
        fact.sparkSession,
        lambda: materialize(alert_summary(fact, rules)),
        top_large_transactions(fact).collect,
        duplicate_sample(fact).collect,
    )
    for row in largest:
        log.info("Large transaction %d: %s of customer %s, %s USD, %s, on %s", *row)
    for row in duplicates:
        log.info("Duplicate transaction %s of customer %s, %s USD, on %s", *row)
    *metrics, alerts, healthy = summary.first()
    log.info(
        "%d transactions: %d large, %s%% failed, %s%% pending, %d duplicates", *metrics
    )
    if not healthy:
        log.warning("Alerts: %s", alerts)
    return AlertReport(summary, largest, duplicates)

"""Daily pipeline orchestration: ingest, transform, analytics and alerts."""

from __future__ import annotations

import json
import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse import schemas
from tallyhouse.functions.money import money_sum
from tallyhouse.plans.alerting import run_alerts
from tallyhouse.plans.analytics import run_analytics
from tallyhouse.plans.ingest import run_ingest
from tallyhouse.plans.setup import run_setup
from tallyhouse.plans.transform import run_transform
from tallyhouse.runtime.files import HadoopFileSystem
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.reports import CATEGORY_REPORT, read_report
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Jobs timestamp rows at a fixed offset from the run time, so a restart writes the same timestamps.
TRANSFORM_SLOT = timedelta(hours=1)
ANALYTICS_SLOT = timedelta(hours=2)


def run_daily_pipeline(
    spark: SparkSession, landing_dir: str, output_dir: str, run_time: datetime
) -> DataFrame:
    """Process the deliveries in `landing_dir` into tables and reports in `output_dir`.

    A new warehouse is initialized first. The run stops at the first error or failed quality gate;
    rerunning with the same run time and files resumes after the last completed job. Returns one
    row of control totals.
    """
    return run_jobs(Warehouse(spark, output_dir), Landing(spark, landing_dir), run_time)


def run_jobs(warehouse: Warehouse, landing: Landing, run_time: datetime) -> DataFrame:
    """Run the pipeline on existing `Warehouse` and `Landing` objects; see `run_daily_pipeline`."""
    if not warehouse.table(schemas.DIM_CATEGORY).exists():
        run_setup(warehouse)
    jobs = {
        "ingest": lambda: run_ingest(warehouse, landing, run_time),
        "transform": lambda: run_transform(warehouse, run_time + TRANSFORM_SLOT),
        "analytics": lambda: run_analytics(warehouse, run_time + ANALYTICS_SLOT),
    }
    progress = RunProgress(warehouse, f"{run_time.isoformat()} {landing.fingerprint()}")
    finished = progress.finished_jobs()
    for name, job in jobs.items():
        if name in finished:
            log.info("Keeping the output of %s from the stopped run", name)
            continue
        job()
        finished.append(name)
        progress.save(finished)

    alerts = run_alerts(warehouse.scan_table(schemas.FACT_TRANSACTIONS))
    progress.save([])
    return control_totals(warehouse, alerts.summary)


def control_totals(warehouse: Warehouse, alert_summary: DataFrame) -> DataFrame:
    """Return one row with the persisted outputs' row counts and USD totals, plus alert status."""
    fact = warehouse.scan_table(schemas.FACT_TRANSACTIONS)
    monthly_mart = warehouse.scan_table(schemas.MONTHLY_MART)
    report = read_report(warehouse.spark, f"{warehouse.export_dir}/{CATEGORY_REPORT}")
    dfs_to_count = {
        "staged_rows": warehouse.scan_table(schemas.RAW_TRANSACTIONS),
        "customer_rows": warehouse.scan_table(schemas.DIM_CUSTOMER),
        "fact_rows": fact,
        "daily_rows": warehouse.scan_table(schemas.DAILY_MART),
        "monthly_rows": monthly_mart,
        "report_rows": report.filter(col("line_no") > 1),
    }
    return alert_summary.select(
        *(df.agg(count("*")).scalar().alias(name) for name, df in dfs_to_count.items()),
        fact.agg(money_sum()).scalar().alias("fact_usd"),
        monthly_mart.agg(money_sum("total_amount_usd")).scalar().alias("success_usd"),
        "total_large",
        "failure_rate",
        "dupe_count",
        "healthy",
    )


class RunProgress:
    """Checkpoint of an unfinished run's completed jobs. Checkpoints from other runs are ignored."""

    def __init__(self, warehouse: Warehouse, run: str):
        self._files = HadoopFileSystem(warehouse.spark, warehouse.root)
        self._path = f"{warehouse.root}/progress.json"
        self._run = run

    def finished_jobs(self) -> list[str]:
        if not self._files.exists(self._path):
            return []
        checkpoint = json.loads(self._files.read_text(self._path))
        return checkpoint["finished"] if checkpoint["run"] == self._run else []

    def save(self, finished: list[str]) -> None:
        checkpoint = json.dumps({"run": self._run, "finished": finished})
        self._files.write_text(self._path, checkpoint, overwrite=True)

"""The command line: the whole day or any one job, for a scheduler to call."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import TallyhouseError
from tallyhouse.plans.alerting import run_alerts
from tallyhouse.plans.analytics import run_analytics
from tallyhouse.plans.daily import run_daily_pipeline
from tallyhouse.plans.ingest import run_ingest
from tallyhouse.plans.loading import reconcile_deliveries, run_load
from tallyhouse.plans.maintenance import run_maintenance
from tallyhouse.plans.publish import MARTS, run_publish
from tallyhouse.plans.setup import run_setup
from tallyhouse.plans.transform import (
    run_incremental_transform,
    run_quarantine,
    run_transform,
)
from tallyhouse.runtime.session import open_session
from tallyhouse.schemas import CORE_TABLES, FACT_TRANSACTIONS, TRACKED_CUSTOMERS
from tallyhouse.sources.database import Database
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality gate or constraint check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.run(open_session(f"tallyhouse {args.command}"), args)
    except TallyhouseError as error:
        log.error("%s stopped: %s", args.command, error)
        return 1
    return 0


def _run_setup(spark: SparkSession, args: Namespace) -> None:
    """create the tables and the standard categories that are absent"""
    run_setup(Warehouse(spark, args.warehouse))


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """load the delivered files into staging and the customer dimension"""
    landing = Landing(spark, args.landing)
    run_ingest(Warehouse(spark, args.warehouse), landing, args.run_time)


def _run_transform(spark: SparkSession, args: Namespace) -> None:
    """build the fact table from staging"""
    job = run_incremental_transform if args.merge else run_transform
    job(Warehouse(spark, args.warehouse), args.run_time)


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """merge new and mended deliveries into the fact table, and account for every delivery"""
    warehouse = Warehouse(spark, args.warehouse)
    screening = run_load(warehouse, Landing(spark, args.landing), args.run_time)
    reconcile_deliveries(warehouse, screening).orderBy("folder").show(
        args.rows, truncate=False
    )


def _run_maintenance(spark: SparkSession, args: Namespace) -> None:
    """compact a table, and print the folders of it that may now be deleted"""
    specs = {spec.name: spec for spec in (*CORE_TABLES, TRACKED_CUSTOMERS)}
    table = Warehouse(spark, args.warehouse).table(specs[args.table])
    for folder in run_maintenance(table, args.keep):
        print(folder)


def _run_quarantine(spark: SparkSession, args: Namespace) -> None:
    """store the staged rows that do not parse, with the reason"""
    run_quarantine(Warehouse(spark, args.warehouse)).groupBy("reason").count().show()


def _run_analytics(spark: SparkSession, args: Namespace) -> None:
    """build both marts and export their reports"""
    run_analytics(Warehouse(spark, args.warehouse), args.run_time, args.merge)


def _run_alerts(spark: SparkSession, args: Namespace) -> None:
    """apply the alert rules to the fact table"""
    fact = Warehouse(spark, args.warehouse).scan_table(FACT_TRANSACTIONS)
    run_alerts(fact).summary.show(vertical=True, truncate=False)


def _run_daily_pipeline(spark: SparkSession, args: Namespace) -> None:
    """run all jobs in order, or go on with a stopped run of the same run time"""
    run_daily_pipeline(spark, args.landing, args.warehouse, args.run_time).show(
        vertical=True
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """copy tables to a database, as TALLYHOUSE_DB_USER with TALLYHOUSE_DB_PASSWORD"""
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    tables = [spec for spec in CORE_TABLES if spec.name in args.tables]
    run_publish(
        Warehouse(spark, args.warehouse), Database(args.url, credentials), tables
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """show the result of a SQL statement on the stored tables"""
    Warehouse(spark, args.warehouse).register_views()
    spark.sql(args.statement).show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """run a ready-made query on an extract"""
    result = args.query(spark, args.extract)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function_name = name.partition(".")
    try:
        return getattr(import_module(f"tallyhouse.{package}.queries"), function_name)
    except (ModuleNotFoundError, AttributeError):
        raise ArgumentTypeError(f"there is no query {name}") from None


def _build_parser() -> ArgumentParser:
    arg_specs = {
        "--warehouse": {"required": True, "help": "folder of the tables and reports"},
        "--landing": {
            "required": True,
            "help": "folder with one sub-folder per delivery",
        },
        "--run-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "time to stamp rows with, such as 2025-01-02T06:00 (default: now)",
        },
        "--merge": {
            "action": "store_true",
            "help": "merge into the stored rows, not replace them",
        },
        "--url": {"required": True, "help": "JDBC address of the database"},
        "--tables": {
            "nargs": "+",
            "choices": [spec.name for spec in CORE_TABLES],
            "default": [spec.name for spec in MARTS],
            "metavar": "TABLE",
            "help": "any of %(choices)s (default: both marts)",
        },
        "table": {"choices": [spec.name for spec in CORE_TABLES]},
        "--keep": {
            "type": int,
            "default": 1,
            "help": "earlier versions to keep for readers",
        },
        "statement": {"help": "Spark SQL that names the tables without their layer"},
        "query": {
            "type": _resolve_query,
            "help": "package.function, such as risk.double_charges",
        },
        "--extract": {
            "required": True,
            "help": "folder with one Parquet dataset per table",
        },
        "--output": {"help": "new folder for the whole result as Parquet"},
        "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    }
    commands = {
        "setup": (_run_setup, ["--warehouse"]),
        "ingest": (_run_ingest, ["--warehouse", "--landing", "--run-time"]),
        "transform": (_run_transform, ["--warehouse", "--run-time", "--merge"]),
        "load": (_run_load, ["--warehouse", "--landing", "--run-time", "--rows"]),
        "maintain": (_run_maintenance, ["table", "--warehouse", "--keep"]),
        "quarantine": (_run_quarantine, ["--warehouse"]),
        "analytics": (_run_analytics, ["--warehouse", "--run-time", "--merge"]),
        "alerts": (_run_alerts, ["--warehouse"]),
        "day": (_run_daily_pipeline, ["--warehouse", "--landing", "--run-time"]),
        "publish": (_publish, ["--warehouse", "--url", "--tables"]),
        "sql": (_run_sql, ["statement", "--warehouse", "--rows"]),
        "query": (_run_query, ["query", "--extract", "--output", "--rows"]),
    }
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser

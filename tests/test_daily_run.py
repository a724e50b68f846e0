"""End-to-end daily pipeline tests on 15 synthetic edge-case records with hand-computed results."""

import logging
from datetime import timedelta
from pathlib import Path

import pytest

from tallyhouse import cli, schemas
from tallyhouse.errors import GateFailure
from tallyhouse.plans import daily
from tallyhouse.plans.alerting import run_alerts
from tallyhouse.plans.ingest import run_ingest
from tallyhouse.plans.transform import (
    run_incremental_transform,
    run_quarantine,
    run_transform,
)
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.reports import CATEGORY_REPORT, MONTHLY_REPORT
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse
from tests.building import (
    RUN_TIME,
    TRANSACTION_HEADER,
    to_sorted_tuples,
    write_delivery,
)

TRANSACTIONS = [
    TRANSACTION_HEADER,
    "T01,A1,C1,2024-01-01,10.00,USD,debit,Shop,GROCERIES,success,pos",
    'T02,A2,C2,2024-01-01,10.01,USD,debit,"Shop, Inc",GROCERIES,success,web',
    "T03,A1,C1,2024-1-2,100,EUR,credit,Shop,GROCERIES,success,mobile",
    "T04,A1,C1,2024-01-02,2.50,GBP,debit,Cafe,DINING,success,pos",
    "T05,A2,C2,2024-01-02,1000.00,USD,debit,Landlord,RENT,success,web",
    "T06,A2,C2,2024-02-29,1000.01,JPY,refund,Exchange,CRYPTO,success,web",
    "T07,A1,C1,2024-02-01,50.00,USD,debit,Pump,FUEL,success,pos",
    "T07,A2,C2,2024-03-05,2000.00,EUR,credit,Payroll,SALARY,failed,branch",
    "T08,A1,C1,2024-02-01,abc,USD,debit,Cafe,DINING,success,pos",
    "T08,A3,C3,2024-02-01,1.50,GBP,debit,,DINING,success,pos",
    "T09,A1,C1,2024-02-02,5000.00,USD,credit,Wire,TRANSFER,failed,web",
    "T09,A1,C1,2024-02-30,1.00,USD,credit,Wire,TRANSFER,success,web",
    "T10,A2,C2,2024-02-03,-20.00,AED,debit,Cash,ATM,pending,atm",
    "T11,A2,C2,2024-02-03,1000,INR,debit,Cash,ATM,SUCCESS,atm",
    "T12,A2,C2,03/02/2024,,USD,debit,Cash,ATM,success,atm",
]
RATES = [
    "currency,rate_to_usd",
    "USD,1.0",
    "EUR,1.08",
    "GBP,1.27",
    "INR,0.012",
    "AED,0.27",
]
CONTROL_TOTALS = [(15, 1, 11, 7, 2, 5, "9299.70", "4293.10", 3, "9.09", 2, False)]


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    landing_path = tmp_path_factory.mktemp("landing")
    write_delivery(landing_path, "north", transactions=TRANSACTIONS, fx_rates=RATES)
    write_delivery(
        landing_path, "south", fx_rates=["currency,rate_to_usd", "GBP,99", "EUR,oops"]
    )
    return str(landing_path)


@pytest.fixture(scope="module")
def loaded(spark, landing_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        to_sorted_tuples(daily.run_daily_pipeline(spark, landing_dir, root, RUN_TIME))
        == CONTROL_TOTALS
    )
    return Warehouse(spark, root)


def read_report(warehouse, name):
    return Path(warehouse.export_dir, name).read_bytes().decode()


def snapshot_warehouse(warehouse):
    tables = [
        to_sorted_tuples(warehouse.scan_table(spec)) for spec in schemas.CORE_TABLES
    ]
    return (
        tables,
        read_report(warehouse, MONTHLY_REPORT),
        read_report(warehouse, CATEGORY_REPORT),
    )


def test_fact_table(loaded):
    fact_df = loaded.scan_table(schemas.FACT_TRANSACTIONS)
    flag_columns = ("is_large_txn", "is_duplicate")
    assert to_sorted_tuples(
        fact_df, "txn_id", "txn_date", "amount_original", "amount_usd", *flag_columns
    ) == [
        ("T01", "2024-01-01", "10.00", "10.00", False, False),
        ("T02", "2024-01-01", "10.01", "10.01", False, False),
        ("T03", "2024-01-02", "100.00", "108.00", False, False),
        ("T04", "2024-01-02", "2.50", "3.17", False, False),
        ("T05", "2024-01-02", "1000.00", "1000.00", False, False),
        ("T06", "2024-02-29", "1000.01", "1000.01", True, False),
        ("T07", "2024-02-01", "50.00", "2160.00", True, True),
        ("T08", "2024-02-01", "1.50", "1.91", False, True),
        ("T09", "2024-02-02", "5000.00", "5000.00", True, False),
        ("T10", "2024-02-03", "-20.00", "-5.40", False, False),
        ("T11", "2024-02-03", "1000.00", "12.00", False, False),
    ]


def test_daily_mart(loaded):
    assert to_sorted_tuples(
        loaded.scan_table(schemas.DAILY_MART).drop("category_name", "updated_at")
    ) == [
        (1, "2024-01-01", "GROCERIES", 2, "20.01", "10.01", "10.01"),
        (2, "2024-01-02", "DINING", 1, "3.17", "3.17", "3.17"),
        (3, "2024-01-02", "GROCERIES", 1, "108.00", "108.00", "108.00"),
        (4, "2024-01-02", "RENT", 1, "1000.00", "1000.00", "1000.00"),
        (5, "2024-02-01", "DINING", 1, "1.91", "1.91", "1.91"),
        (6, "2024-02-01", "FUEL", 1, "2160.00", "2160.00", "2160.00"),
        (7, "2024-02-29", "CRYPTO", 1, "1000.01", "1000.01", "1000.01"),
    ]


def test_reports_match_expected_bytes(loaded):
    assert read_report(loaded, MONTHLY_REPORT) == (
        "txn_year,txn_month,total_txns,total_amount_usd,avg_daily_txns,total_customers,"
        "credit_txns,debit_txns\r\n"
        "2024,1,5,1131.18,2.00,2,1,4\r\n"
        "2024,2,3,3161.92,1.00,3,0,2\r\n"
    )
    assert read_report(loaded, CATEGORY_REPORT) == (
        "category_code,category_name,total_txns,total_spend_usd,avg_txn\r\n"
        "FUEL,Fuel & Gas Stations,1,2160.00,2160.00\r\n"
        "CRYPTO,,1,1000.01,1000.01\r\n"
        "RENT,Rent & Housing,1,1000.00,1000.00\r\n"
        "GROCERIES,Groceries & Supermarkets,3,128.01,59.01\r\n"
        "DINING,Restaurants & Dining,2,5.08,2.54\r\n"
    )


def test_transform_report_and_quarantine(loaded):
    result = run_transform(loaded, RUN_TIME + daily.TRANSFORM_SLOT)
    expected_counters = {
        "rows_read": 15,
        "loaded": 12,
        "duplicates": 3,
        "errors": 3,
        "fact_rows": 11,
    }
    assert result.counters == expected_counters
    assert result.profile == {"total": 11, "large": 3, "duplicates": 2}
    assert [row.currency for row in result.currencies.collect()] == [
        "USD",
        "GBP",
        "AED",
        "EUR",
        "INR",
        "JPY",
    ]
    assert to_sorted_tuples(
        run_quarantine(loaded), "id", "merchant_name", "reason"
    ) == [
        (9, "Cafe", "bad_amount"),
        (12, "Wire", "bad_date"),
        (15, "Cash", "bad_amount"),
    ]


def test_triggered_alert_logs_warning_without_failing(loaded, caplog):
    with caplog.at_level(logging.WARNING, "tallyhouse"):
        result = run_alerts(loaded.scan_table(schemas.FACT_TRANSACTIONS))
    assert [row.txn_id for row in result.largest] == ["T07", "T06"]
    assert [row.txn_id for row in result.duplicates] == ["T07", "T08"]
    assert "Duplicates found: 2" in caplog.text


def test_rerun_reprocesses_idempotently(spark, loaded, landing_dir):
    initial_snapshot = snapshot_warehouse(loaded)
    staging_version = loaded.table(schemas.RAW_TRANSACTIONS).version()
    assert (
        to_sorted_tuples(
            daily.run_daily_pipeline(spark, landing_dir, loaded.root, RUN_TIME)
        )
        == CONTROL_TOTALS
    )
    assert snapshot_warehouse(loaded) == initial_snapshot
    assert (
        loaded.table(schemas.RAW_TRANSACTIONS).version().number
        == staging_version.number + 1
    )


def test_restart_resumes_after_last_completed_job(
    spark, loaded, warehouse, landing_dir, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    for job in ("run_transform", "run_analytics"):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(daily, job, simulate_crash)
            daily.run_daily_pipeline(spark, landing_dir, warehouse.root, RUN_TIME)
    committed_tables = [
        warehouse.table(schemas.RAW_TRANSACTIONS),
        warehouse.table(schemas.FACT_TRANSACTIONS),
    ]
    versions = [table.version() for table in committed_tables]

    daily.run_daily_pipeline(spark, landing_dir, warehouse.root, RUN_TIME)
    assert [table.version() for table in committed_tables] == versions
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


@pytest.mark.parametrize(
    ("records", "empty_table"),
    [
        ([], "raw_transactions"),
        (["T1,A1,C1,someday,5"], "fact_transactions"),
        (
            ["T1,A1,C1,2024-01-01,5,USD,debit,Shop,FUEL,failed,pos"],
            "monthly_txn_volume",
        ),
    ],
)
def test_pipeline_stops_at_first_failed_quality_gate(
    spark, warehouse, tmp_path, records, empty_table
):
    write_delivery(
        tmp_path / "landing", "north", transactions=[TRANSACTION_HEADER, *records]
    )
    with pytest.raises(GateFailure, match=empty_table):
        daily.run_daily_pipeline(
            spark, str(tmp_path / "landing"), warehouse.root, RUN_TIME
        )
    if empty_table == "monthly_txn_volume":
        assert read_report(warehouse, MONTHLY_REPORT).count("\r\n") == 1
    else:
        assert not Path(warehouse.export_dir).exists()


def test_corrected_files_are_reingested(spark, warehouse, tmp_path):
    landing_path = tmp_path / "landing"
    write_delivery(
        landing_path, "north", transactions=[TRANSACTION_HEADER, "T1,A1,C1,someday,5"]
    )
    with pytest.raises(GateFailure):
        daily.run_daily_pipeline(spark, str(landing_path), warehouse.root, RUN_TIME)
    write_delivery(landing_path, "north")
    assert (
        daily.run_daily_pipeline(spark, str(landing_path), warehouse.root, RUN_TIME)
        .first()
        .fact_rows
        == 1
    )


def test_incremental_load_is_idempotent(spark, warehouse, tmp_path):
    daily_batches = (
        ["T1,,,2024-01-01,5", "T2,,,2024-02-01,6"],
        ["T2,,,2024-03-01,7", "T3,,,2024-03-01,8"],
    )
    for day, records in enumerate(daily_batches):
        write_delivery(
            tmp_path / str(day), "north", transactions=[TRANSACTION_HEADER, *records]
        )
        for attempt in range(2):
            run_ingest(warehouse, Landing(spark, str(tmp_path / str(day))), RUN_TIME)
            run_incremental_transform(
                warehouse, RUN_TIME + timedelta(day, minutes=attempt)
            )
    fact_df = warehouse.scan_table(schemas.FACT_TRANSACTIONS)
    assert to_sorted_tuples(
        fact_df, "txn_id", "txn_date", "amount_usd", "is_duplicate", "created_at"
    ) == [
        ("T1", "2024-01-01", "5.00", False, "2025-03-01 06:00:00"),
        ("T2", "2024-02-01", "7.00", True, "2025-03-01 06:00:00"),
        ("T3", "2024-03-01", "8.00", False, "2025-03-02 06:00:00"),
    ]


def test_transform_rejects_fx_rates_from_different_load(loaded, warehouse):
    staged_df = loaded.scan_table(schemas.RAW_TRANSACTIONS)
    warehouse.refresh_table(
        schemas.RAW_TRANSACTIONS, staged_df, LoadId("stopped before the rates")
    )
    with pytest.raises(GateFailure, match="different loads"):
        run_transform(warehouse, RUN_TIME)


def test_cli_runs_each_job_standalone(loaded, warehouse, landing_dir, capsys):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.root])

    assert run_cli("setup") == 0
    assert run_cli("transform") == 1
    assert (
        run_cli("ingest", "--landing", landing_dir, "--run-time", "2025-03-01T06:00")
        == 0
    )
    assert run_cli("transform", "--run-time", "2025-03-01T07:00") == 0
    assert run_cli("analytics", "--run-time", "2025-03-01T08:00") == 0
    assert run_cli("alerts") == 0
    assert run_cli("load", "--landing", landing_dir) == 0
    assert run_cli("maintain", "dim_customer") == 0
    assert run_cli("sql", "SELECT sum(amount_usd) FROM fact_transactions") == 0
    stdout = capsys.readouterr().out
    assert "Duplicates found: 2" in stdout
    assert "9299.70" in stdout
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(loaded)


def test_cli_runs_named_query(spark, awkward_extract, tmp_path):
    output_dir = str(tmp_path / "top")
    args = ["--extract", awkward_extract, "--output", output_dir]
    assert cli.main(["query", "operators.top_categories", *args]) == 0
    assert spark.read.parquet(output_dir).count() == 3
    with pytest.raises(SystemExit):
        cli.main(["query", "operators.nothing", *args])

"""Check that deliveries load into the fact table exactly once and rejected batches change nothing.

All records are synthetic.
"""

from datetime import timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.errors import GateFailure
from tallyhouse.plans import loading
from tallyhouse.plans.ingest import run_ingest
from tallyhouse.plans.transform import run_incremental_transform, run_transform
from tallyhouse.runtime.files import HadoopFileSystem
from tallyhouse.sources.landing import Landing
from tests.building import (
    RUN_TIME,
    TRANSACTION_HEADER,
    to_sorted_tuples,
    write_delivery,
    make_rates_df,
    staged,
    make_staged_row,
)


@pytest.fixture
def send(spark, tmp_path):
    """Provide a helper that writes a delivery of one EUR transaction and returns a new Landing."""

    def send_delivery(folder, txn_id, amount=5, **files):
        records = [TRANSACTION_HEADER, f"{txn_id},,,2024-01-01,{amount},EUR"]
        write_delivery(tmp_path / "landing", folder, transactions=records, **files)
        return Landing(spark, str(tmp_path / "landing"))

    return send_delivery


def get_loaded_transactions(warehouse):
    fact_df = warehouse.scan_table(schemas.FACT_TRANSACTIONS)
    return to_sorted_tuples(fact_df, "txn_id", "amount_usd", "is_duplicate")


def test_incremental_transform_merges_only_new_or_changed_deliveries(warehouse, send):
    def load(landing, transform=run_incremental_transform):
        run_ingest(warehouse, landing, RUN_TIME)
        transform(warehouse, RUN_TIME)
        return [
            txn_id
            for txn_id, _, is_duplicate in get_loaded_transactions(warehouse)
            if not is_duplicate
        ]

    send("north", "N")
    assert load(send("south", "S", fx_rates=None), run_transform) == ["N"]
    send("south", "S")
    send("east", "E")
    assert load(send("north", "N")) == ["E", "N", "S"]
    assert load(send("north", "N", amount=6)) == ["E", "S"]


def test_corrected_delivery_uses_its_own_rates_and_recovers_from_crash(
    warehouse, send, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("power cut")

    send("a", "A", fx_rates=None)
    send("c", "C", customers=None)
    landing = send("b", "B", fx_rates=["currency,rate_to_usd", "EUR,2"])
    loading.run_load(warehouse, landing, RUN_TIME)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(loading, "merge_staged", simulate_crash)
        loading.run_load(warehouse, send("a", "A"), RUN_TIME + timedelta(1))
    for day in (2, 3):
        validation_result = loading.run_load(
            warehouse, send("a", "A"), RUN_TIME + timedelta(day)
        )

    assert get_loaded_transactions(warehouse) == [
        ("A", "5.00", False),
        ("B", "10.00", False),
    ]
    assert to_sorted_tuples(
        loading.reconcile_deliveries(warehouse, validation_result)
    ) == [
        ("a", "ok", str(RUN_TIME + timedelta(2)), 1, 1, 0, "5.00"),
        ("b", "ok", str(RUN_TIME), 1, 1, 0, "10.00"),
        ("c", "missing_file", None, 0, 0, 0, "0.00"),
    ]


def test_ingest_without_valid_deliveries_leaves_tables_unchanged(
    spark, warehouse, send, tmp_path, caplog
):
    run_ingest(warehouse, send("north", "N"), RUN_TIME)
    specs = (schemas.RAW_TRANSACTIONS, schemas.CURRENT_RATES, schemas.DIM_CUSTOMER)
    versions = [warehouse.table(spec).version() for spec in specs]
    write_delivery(tmp_path / "next", "north", fx_rates=None)
    for folder in ("next", "absent"):
        with pytest.raises(GateFailure, match="can be loaded"):
            run_ingest(warehouse, Landing(spark, str(tmp_path / folder)), RUN_TIME)
    assert [warehouse.table(spec).version() for spec in specs] == versions
    assert "north: missing_file fx_rates.csv" in caplog.text


def test_ingest_lists_each_directory_once_and_limits_spark_jobs(
    warehouse, send, jobs_of, monkeypatch
):
    listed_paths = []
    original_list = HadoopFileSystem.list
    landing = send("north", "N")
    monkeypatch.setattr(
        HadoopFileSystem,
        "list",
        lambda fs, path: listed_paths.append(path) or original_list(fs, path),
    )
    assert len(jobs_of(lambda: run_ingest(warehouse, landing, RUN_TIME))) <= 25
    assert listed_paths == [landing.path, f"{landing.path}/north"]


def test_transform_reports_every_currency(spark, warehouse):
    rows = (make_staged_row(i, f"T{i}", currency=f"C{i}") for i in range(600))
    warehouse.refresh_table(schemas.RAW_TRANSACTIONS, staged(spark, *rows))
    assert (
        run_transform(warehouse, RUN_TIME, make_rates_df(spark)).currencies.count()
        == 600
    )

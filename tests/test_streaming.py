"""Test that streams match batch results in any arrival order and are idempotent on replay."""

import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import schemas
from tallyhouse.operators.facts import preview_fact
from tallyhouse.operators.marts import daily_category_spend, monthly_volume
from tallyhouse.plans.ingest import merge_customers
from tallyhouse.sources.extracts import read_extract, read_extracts
from tallyhouse.sources.landing import Landing
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import alerts, facts, ingest, marts, reviews
from tallyhouse.streaming.batches import read_parquet_stream
from tests.building import (
    RUN_TIME,
    TRANSACTION_HEADER,
    make_arrow_table,
    to_sorted_tuples,
    write_delivery,
    make_fact_row,
    make_dataframe,
    make_rates_df,
    make_staged_row,
)


def backdate(path):
    one_year_ago = time.time() - timedelta(365).total_seconds()
    os.utime(path, (one_year_ago, one_year_ago))


class StreamSourceDir:
    """A streaming source directory that tests write to one Parquet file at a time."""

    def __init__(self, spark, folder, spec):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), spec)
        self._spec = spec
        self._paths = (folder / f"{index}.parquet" for index in count())

    def drop(self, *rows):
        path = next(self._paths)
        temp_path = path.with_name("_arriving")
        pq.write_table(make_arrow_table(self._spec, rows), temp_path)
        return temp_path.rename(path)


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda spec: StreamSourceDir(spark, tmp_path / spec.name, spec)


@pytest.fixture
def work_off(warehouse):
    """Run a streaming query to completion, then delete its latest checkpoint commit.

    This simulates a crash between writing a micro-batch and committing it, so each subsequent
    run starts by replaying a batch.
    """

    def run(query):
        query.awaitTermination()
        commit_files = list(Path(warehouse.root).glob("*/*/_stream/commits/*"))
        last_batch_id = max(
            int(path.name) for path in commit_files if path.name.isdigit()
        )
        for path in commit_files:
            if path.name.strip(".").partition(".")[0] == str(last_batch_id):
                path.unlink()

    return run


def split_into_three_batches(folder, table_name):
    rows = pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    return [rows[start::3] for start in range(3)]


def at(**offset):
    return RUN_TIME + timedelta(**offset)


def test_files_are_ingested_once_or_rejected_entirely(
    spark, warehouse, work_off, tmp_path
):
    landing_dir = tmp_path / "landing"
    batches = [
        {
            "b [1]": [TRANSACTION_HEADER, 'T1,"two\nlines"', "", "T2"],
            "c": ["txn_id", "T3"],
        },
        {
            "a": [TRANSACTION_HEADER, "T4"],
            "d": [TRANSACTION_HEADER, "T5", "T" * 51],
            "e": [],
        },
        {},
    ]
    for files in batches:
        for folder, lines in files.items():
            write_delivery(landing_dir, folder, transactions=lines, customers=None)
        work_off(ingest.ingest_files(Landing(spark, str(landing_dir)), warehouse))
    ingested_df = warehouse.scan_table(ingest.ARRIVED_TRANSACTIONS)
    assert to_sorted_tuples(
        ingested_df, "folder", "record_no", "txn_id", "account_id"
    ) == [
        ("a", 1, "T4", ""),
        ("b [1]", 1, "T1", "two\nlines"),
        ("b [1]", 2, "T2", ""),
    ]
    assert to_sorted_tuples(warehouse.scan_table(ingest.REJECTED_FILES)) == [
        ("c", "missing_column"),
        ("d", "too_long"),
    ]


def test_backdated_delivery_is_ingested_once_regardless_of_folder_name(
    spark, warehouse, work_off, tmp_path
):
    landing_dir = tmp_path / "landing {a,b}"
    folder_names = ["_held, [1]", "first", "south 06:00"]
    for batch_folders in (
        folder_names[1:2],
        [*folder_names[::2], "first/too deep"],
        [],
    ):
        for folder in batch_folders:
            write_delivery(landing_dir, folder)
            if folder != "first":
                backdate(landing_dir / folder / "transactions.csv")
        work_off(ingest.ingest_files(Landing(spark, str(landing_dir)), warehouse))
    ingested_df = warehouse.scan_table(ingest.ARRIVED_TRANSACTIONS, "folder")
    assert to_sorted_tuples(ingested_df) == [(name,) for name in folder_names]


def test_backdated_parquet_file_is_ingested_once(warehouse, inbox, work_off):
    source = inbox(schemas.RAW_TRANSACTIONS)
    source.drop(make_staged_row(1, "T"))
    work_off(alerts.monitor_duplicates(source.stream, warehouse))
    backdate(source.drop(make_staged_row(2, "T")))
    for _ in range(2):
        work_off(alerts.monitor_duplicates(source.stream, warehouse))
    assert to_sorted_tuples(
        warehouse.scan_table(alerts.DUPLICATE_ALERTS, "copies")
    ) == [(2,)]


def test_only_month_totals_are_read_twice_per_batch(
    spark, warehouse, inbox, monkeypatch
):
    specs = (schemas.RAW_TRANSACTIONS, schemas.FACT_TRANSACTIONS, schemas.TXN_REVIEWS)
    raw_source, fact_source, review_source = map(inbox, specs)
    reads, original_read = [], Table.read
    monkeypatch.setattr(
        Table,
        "read",
        lambda table, *args: reads.append(table.spec.name)
        or original_read(table, *args),
    )
    for batch_id in range(2):
        reads.clear()
        raw_source.drop(make_staged_row(batch_id, "T", customer_id="C"))
        fact_source.drop(make_fact_row(usd="2000"))
        marts.stream_monthly_volume(
            raw_source.stream, make_rates_df(spark), warehouse
        ).awaitTermination()
        alerts.monitor_duplicates(raw_source.stream, warehouse).awaitTermination()
        reviews.match_reviews(
            fact_source.stream, review_source.stream, warehouse
        ).awaitTermination()
    assert [name for name in set(reads) if reads.count(name) > 1] == [
        marts.MONTH_TOTALS.name
    ]


def test_daily_merge_preserves_stream_record_ordering(
    spark, warehouse, inbox, work_off
):
    source = inbox(schemas.CUSTOMER_FEED)
    unrelated_df = make_dataframe(
        spark, schemas.CUSTOMER_FEED, [{"row_id": 1, "customer_id": "other"}]
    )
    for row_id, city in ((20, "Newer"), (10, "Older")):
        source.drop(
            {"row_id": row_id, "customer_id": "C", "city": city, "loaded_at": RUN_TIME}
        )
        work_off(ingest.upsert_customers(source.stream, warehouse))
        customers_df = merge_customers(warehouse, unrelated_df, ["row_id"], RUN_TIME)
    assert to_sorted_tuples(customers_df, "customer_id", "city") == [
        ("C", "Newer"),
        ("other", None),
    ]


def test_older_customer_record_does_not_overwrite_newer(
    spark, warehouse, inbox, work_off
):
    existing_row = {
        "customer_id": "old",
        "city": "Elm",
        "created_at": at(days=9),
        "updated_at": at(days=9),
    }
    warehouse.refresh_table(
        schemas.DIM_CUSTOMER,
        make_dataframe(spark, schemas.DIM_CUSTOMER, [existing_row]),
    )
    source = inbox(schemas.CUSTOMER_FEED)
    for row_id, city, days in ((20, None, 2), (10, "Oak", 1)):
        record = {"city": city, "loaded_at": at(days=days)}
        source.drop(
            record | {"row_id": row_id, "customer_id": "old"},
            record | {"row_id": row_id + 1},
        )
        work_off(ingest.upsert_customers(source.stream, warehouse))
    customers_df = warehouse.scan_table(schemas.DIM_CUSTOMER)
    assert to_sorted_tuples(
        customers_df, "customer_id", "city", "created_at", "updated_at"
    ) == [
        ("", None, str(at(days=1)), str(at(days=2))),
        ("old", None, str(at(days=9)), str(at(days=2))),
    ]


def test_live_fact_matches_batch_transform(
    spark, warehouse, inbox, work_off, awkward_extract
):
    source = inbox(schemas.RAW_TRANSACTIONS)
    rates_df = make_rates_df(spark, GBP=1.27)
    for rows in split_into_three_batches(awkward_extract, "raw_transactions"):
        source.drop(*rows)
        work_off(facts.upsert_facts(source.stream, rates_df, warehouse))
    expected_df = preview_fact(
        read_extract(spark, awkward_extract, "raw_transactions"), rates_df
    )
    assert to_sorted_tuples(facts.read_live_fact(warehouse)) == to_sorted_tuples(
        expected_df
    )


def test_live_monthly_mart_matches_batch_mart(
    spark, warehouse, inbox, work_off, awkward_extract
):
    source = inbox(schemas.RAW_TRANSACTIONS)
    rates_df = make_rates_df(spark, GBP=1.27)
    for rows in split_into_three_batches(awkward_extract, "raw_transactions"):
        source.drop(*rows)
        work_off(marts.stream_monthly_volume(source.stream, rates_df, warehouse))
    fact_df = preview_fact(
        read_extract(spark, awkward_extract, "raw_transactions"), rates_df
    )
    assert to_sorted_tuples(
        warehouse.scan_table(marts.LIVE_MONTHLY_MART)
    ) == to_sorted_tuples(monthly_volume(fact_df))


def test_late_arriving_first_record_retracts_monthly_total(
    spark, warehouse, inbox, work_off
):
    source = inbox(schemas.RAW_TRANSACTIONS)
    steps = [
        (make_staged_row(5, "T", "7", "2024-03-01"), [(3, "7.00")]),
        (make_staged_row(9, "T", "8", "2024-04-01"), [(3, "8.00")]),
        (make_staged_row(2, "T", "9", "2024-02-01"), [(2, "8.00")]),
        (make_staged_row(1, "T", status="failed"), []),
    ]
    for row, expected_totals in steps:
        source.drop(row)
        work_off(
            marts.stream_monthly_volume(source.stream, make_rates_df(spark), warehouse)
        )
        mart_df = warehouse.scan_table(marts.LIVE_MONTHLY_MART)
        assert (
            to_sorted_tuples(mart_df, "txn_month", "total_amount_usd")
            == expected_totals
        )


def test_live_daily_mart_matches_batch_mart(
    spark, warehouse, inbox, work_off, awkward_extract
):
    fact_df, categories_df = read_extracts(
        spark, awkward_extract, "fact_history", "dim_category"
    )
    source = inbox(schemas.FACT_TRANSACTIONS)
    for rows in split_into_three_batches(awkward_extract, "fact_history"):
        source.drop(*rows)
        work_off(marts.stream_daily_spend(source.stream, categories_df, warehouse))
    expected_df = daily_category_spend(fact_df, categories_df)
    assert to_sorted_tuples(
        warehouse.scan_table(marts.LIVE_DAILY_MART)
    ) == to_sorted_tuples(expected_df)


def test_processing_time_trigger_keeps_running_and_preserves_session_config(
    spark, configure, warehouse, inbox
):
    configure({"spark.sql.shuffle.partitions": "77"})
    source = inbox(schemas.FACT_TRANSACTIONS)
    categories_df = make_dataframe(spark, schemas.DIM_CATEGORY, [])
    query = marts.stream_daily_spend(
        source.stream, categories_df, warehouse, every="1 second"
    )
    try:
        for expected_count in (1, 2):
            source.drop(make_fact_row())
            # The first call may return based on a directory listing that predates the new file.
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                warehouse.scan_table(marts.LIVE_DAILY_MART).first().total_txns
                == expected_count
            )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "77"


def test_duplicate_alerts_use_load_time_not_arrival_order(warehouse, inbox, work_off):
    source = inbox(schemas.RAW_TRANSACTIONS)
    row_ids = count()
    for batch in ([("T", 9), ("once", 1), ("", 4)], [("T", 5)], [("T", 1), (None, 4)]):
        source.drop(
            *(
                make_staged_row(next(row_ids), txn_id, loaded_at=at(days=days))
                for txn_id, days in batch
            )
        )
        work_off(alerts.monitor_duplicates(source.stream, warehouse))
    assert sorted(warehouse.scan_table(alerts.DUPLICATE_ALERTS).collect()) == [
        ("", 2, at(days=4), at(days=4), at(days=4)),
        ("T", 3, at(days=1), at(days=5), at(days=9)),
    ]


def test_failure_windows_include_late_rows_in_any_time_zone(
    warehouse, inbox, work_off, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    source = inbox(schemas.RAW_TRANSACTIONS)
    for loaded_at, status in (
        (datetime(2024, 5, 2, 6), "success"),
        (datetime(2024, 5, 1, 17), "failed"),
    ):
        source.drop(make_staged_row(1, "T", loaded_at=loaded_at, status=status))
        work_off(alerts.monitor_failure_rates(source.stream, warehouse))
    windows_df = warehouse.scan_table(alerts.FAILURE_WINDOWS)
    assert to_sorted_tuples(windows_df, "window_start", "failure_rate", "alert") == [
        ("2024-04-30 18:00:00", "100.00", True),
        ("2024-05-01 00:00:00", "100.00", True),
        ("2024-05-01 06:00:00", "100.00", True),
        ("2024-05-01 12:00:00", "50.00", True),
        ("2024-05-01 18:00:00", "0.00", False),
        ("2024-05-02 00:00:00", "0.00", False),
        ("2024-05-02 06:00:00", "0.00", False),
    ]


def test_one_notice_per_large_successful_txn(
    spark, warehouse, inbox, work_off, awkward_extract
):
    fact_df, customers_df, categories_df = read_extracts(
        spark, awkward_extract, "fact_history", "dim_customer", "dim_category"
    )
    source = inbox(schemas.FACT_TRANSACTIONS)
    for rows in split_into_three_batches(awkward_extract, "fact_history"):
        source.drop(*rows)
        work_off(
            alerts.notify_large_transactions(
                source.stream, customers_df, categories_df, warehouse
            )
        )
    large_txns_df = fact_df.filter("is_large_txn AND status = 'success'")
    expected_df = large_txns_df.join(customers_df, "customer_id", "left").join(
        categories_df, "category_code", "left"
    )
    assert to_sorted_tuples(
        warehouse.scan_table(alerts.LARGE_NOTICES)
    ) == to_sorted_tuples(expected_df, *alerts.LARGE_NOTICES.columns)


def test_reviews_join_transactions_regardless_of_arrival_order(
    warehouse, inbox, work_off
):
    fact_source = inbox(schemas.FACT_TRANSACTIONS)
    review_source = inbox(schemas.TXN_REVIEWS)

    def make_review(review_id, txn_id, **offset):
        return {"review_id": review_id, "txn_id": txn_id, "reviewed_at": at(**offset)}

    def run_and_collect_matches():
        work_off(
            reviews.match_reviews(fact_source.stream, review_source.stream, warehouse)
        )
        return to_sorted_tuples(
            warehouse.scan_table(reviews.REVIEW_MATCHES, "txn_id", "review_id")
        )

    fact_source.drop(
        *(
            make_fact_row(usd="2000", txn_id=txn_id, created_at=RUN_TIME)
            for txn_id in ("early", "missed")
        )
    )
    review_source.drop(
        make_review(1, "late", days=30), make_review(2, None), make_review(3, "small")
    )
    assert run_and_collect_matches() == [("early", None), ("missed", None)]

    fact_source.drop(
        make_fact_row(usd="2000", txn_id="late", created_at=RUN_TIME),
        make_fact_row(txn_id="small"),
    )
    review_source.drop(make_review(4, "early"), make_review(5, "early", days=1))
    review_source.drop(
        make_review(6, "missed", days=30, microseconds=1),
        make_review(7, "missed", microseconds=-1),
    )
    assert run_and_collect_matches() == [
        ("early", 4),
        ("early", 5),
        ("late", 1),
        ("missed", None),
    ]

"""Test delivery parsing and validation. All records are synthetic, many deliberately invalid."""

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.ingest import validate_deliveries
from tallyhouse.schemas import RATES_FILE
from tallyhouse.sources import deliveries
from tallyhouse.sources.landing import Landing
from tests.building import (
    CUSTOMER_HEADER,
    RUN_TIME,
    TRANSACTION_HEADER,
    to_sorted_tuples,
    write_delivery,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path))


def test_deliveries_are_classified_by_first_failed_check(landing, tmp_path):
    too_long = [TRANSACTION_HEADER, "T1,,,,,ELEVEN CHAR"]
    bad_rate = ["currency,rate_to_usd", "EUR,abc"]
    write_delivery(tmp_path, "absent", customers=None, transactions=too_long)
    write_delivery(tmp_path, "bare", transactions=None, customers=None, fx_rates=None)
    write_delivery(
        tmp_path, "case", fx_rates=["Currency,rate_to_usd"], transactions=too_long
    )
    write_delivery(
        tmp_path,
        "headers",
        transactions=[TRANSACTION_HEADER],
        customers=[CUSTOMER_HEADER],
    )
    write_delivery(tmp_path, "long", transactions=too_long, fx_rates=bad_rate)
    write_delivery(
        tmp_path, "padded", transactions=[TRANSACTION_HEADER, "T1,,,x,y,USD" + " " * 20]
    )
    write_delivery(tmp_path, "rate", fx_rates=bad_rate)
    write_delivery(tmp_path, "short", fx_rates=["currency,rate_to_usd", "EUR"])
    write_delivery(tmp_path, "zero_bytes", customers=[])

    assert to_sorted_tuples(
        deliveries.classify_deliveries(landing.required_files(), landing.read())
    ) == [
        ("absent", "missing_file"),
        ("bare", "missing_file"),
        ("case", "missing_column"),
        ("headers", "ok"),
        ("long", "too_long"),
        ("padded", "ok"),
        ("rate", "bad_rate"),
        ("short", "bad_rate"),
        ("zero_bytes", "missing_column"),
    ]


def test_required_file_names_are_case_sensitive(landing, tmp_path):
    write_delivery(tmp_path, "north", fx_rates=None, FX_RATES=["currency,rate_to_usd"])
    write_delivery(tmp_path, "south")
    assert to_sorted_tuples(landing.missing_inputs()) == [("north", "fx_rates.csv")]


def test_columns_are_resolved_from_each_file_header(landing, tmp_path):
    header = "extra,account_type,country,city,phone,email,full_name,customer_id"
    write_delivery(
        tmp_path,
        "a",
        customers=[header, 'x,,,,,," Q, ""R"" ",C9,surplus', "", "x,gold", header],
    )
    write_delivery(
        tmp_path, "b", customers=["customer_id,full_name", "C2,Lacks Columns"]
    )
    customers_df = landing.scan_customers_csv()
    assert to_sorted_tuples(
        customers_df, "folder", "record_no", "customer_id", "full_name", "account_type"
    ) == [
        ("a", 1, "C9", ' Q, "R" ', ""),
        ("a", 2, "", "", "gold"),
        ("a", 3, "customer_id", "full_name", "account_type"),
    ]


def test_special_characters_in_folder_names_are_preserved(landing, tmp_path):
    names = ["a b", "a+b", "50%", "x=1", "[x]*{y}", "_held", ".dot", "Zürich"]
    names = sorted([*names, "south 06:00", "[at] 7:00"])
    for name in names:
        write_delivery(tmp_path, name)
    assert to_sorted_tuples(landing.scan_transactions_csv(), "folder") == [
        (name,) for name in names
    ]
    assert [
        delivery.folder for delivery in validate_deliveries(landing).accepted
    ] == names


def test_load_order_is_by_folder_then_record(landing, tmp_path):
    def make_transaction_lines(*txn_ids):
        return [TRANSACTION_HEADER, *txn_ids]

    write_delivery(
        tmp_path,
        "b",
        transactions=make_transaction_lines("b1", "b2"),
        fx_rates=["rate_to_usd,currency", "2,EUR", " 3e0 ,EUR"],
    )
    write_delivery(
        tmp_path,
        "B",
        transactions=make_transaction_lines("B1"),
        fx_rates=["currency,rate_to_usd", "EUR,1", "eur,4", ",5"],
    )
    write_delivery(
        tmp_path, "a", transactions=make_transaction_lines("refused"), customers=None
    )
    write_delivery(tmp_path, "ab", transactions=make_transaction_lines())

    _, files, _, rejected = validate_deliveries(landing)
    assert rejected == {"a": "missing_file"}
    staged_df = deliveries.stage_transactions(files, RUN_TIME)
    assert to_sorted_tuples(staged_df, "id", "txn_id") == [
        (1, "B1"),
        (2, "b1"),
        (3, "b2"),
    ]
    expected_rates = [("", 5.0), ("EUR", 3.0), ("USD", 1.0), ("eur", 4.0)]
    assert to_sorted_tuples(deliveries.scan_fx_rates(files)) == expected_rates


def test_scan_fx_rates_raises_on_unvalidated_non_numeric_rate(landing, tmp_path):
    write_delivery(
        tmp_path, "a", fx_rates=["currency,rate_to_usd", "EUR,abc", "EUR,1.1"]
    )
    with pytest.raises(PySparkException, match="no number: 'abc'"):
        deliveries.scan_fx_rates(landing.read(RATES_FILE)).collect()


def test_type_violations_include_files_with_missing_columns(landing, tmp_path):
    amounts = [
        "1e13",
        "-9999999999999.995",
        "9999999999999.994",
        "9" * 21,
        "x" * 21,
        "",
    ]
    write_delivery(
        tmp_path, "a", transactions=["amount", *amounts], customers=["phone", "5" * 21]
    )
    assert to_sorted_tuples(deliveries.count_type_violations(landing.read())) == [
        ("a", "customers.csv", "phone", "too_long", 1),
        ("a", "transactions.csv", "amount", "overflow", 3),
        ("a", "transactions.csv", "amount", "too_long", 2),
    ]


def test_flat_landing_folder_is_single_delivery(spark, tmp_path):
    write_delivery(tmp_path, "only [1]", fx_rates=None)
    write_delivery(tmp_path, "neighbour")
    landing = Landing(spark, str(tmp_path / "only [1]"))
    assert to_sorted_tuples(landing.missing_inputs()) == [("only [1]", "fx_rates.csv")]
    assert to_sorted_tuples(landing.scan_transactions_csv(), "folder", "txn_id") == [
        ("only [1]", "T1")
    ]


def test_empty_landing_folder_has_no_deliveries(landing):
    _, files, _, rejected = validate_deliveries(landing)
    assert rejected == {}
    assert deliveries.stage_transactions(files, RUN_TIME).count() == 0

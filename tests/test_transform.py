"""Test deduplication, currency conversion and overflow handling."""

from itertools import product

import pytest
from pyspark.errors import PySparkException

from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.facts import (
    build_fact,
    filter_transactions,
    transform_counters,
)
from tallyhouse.plans.transform import run_transform
from tallyhouse.schemas import FACT_TRANSACTIONS, RAW_TRANSACTIONS
from tests.building import (
    RUN_TIME,
    to_sorted_tuples,
    make_fact_row,
    make_fact_df,
    make_rates_df,
    staged,
    make_staged_row,
)


def test_deduplicates_all_sequences_of_valid_and_invalid_records(spark):
    patterns = [
        "".join(flags)
        for length in range(1, 5)
        for flags in product("vx", repeat=length)
    ]
    rows = [
        make_staged_row(
            100 * pos + i,
            pattern,
            f"{pos}" if flag == "v" else "bad",
            merchant_name=f"m{pos}",
        )
        for i, pattern in enumerate(patterns)
        for pos, flag in enumerate(pattern)
    ]
    fact_df = build_fact(
        staged(spark, *reversed(rows)).repartition(5), make_rates_df(spark), RUN_TIME
    )
    assert to_sorted_tuples(
        fact_df, "txn_id", "merchant_name", "amount_usd", "is_duplicate"
    ) == sorted(
        (
            pattern,
            f"m{pattern.index('v')}",
            f"{pattern.rindex('v')}.00",
            pattern.rindex("v") > 0,
        )
        for pattern in patterns
        if "v" in pattern
    )


def test_null_in_first_record_is_not_filled_from_later_duplicates(spark):
    staged_df = staged(
        spark, make_staged_row(1, "T"), make_staged_row(2, "T", merchant_name="Shop")
    )
    assert (
        build_fact(staged_df, make_rates_df(spark), RUN_TIME).first().merchant_name
        is None
    )


def test_txn_ids_match_exactly_with_null_treated_as_empty_string(spark):
    staged_df = staged(
        spark,
        *(
            make_staged_row(i, txn_id)
            for i, txn_id in enumerate(["T", "t", "T ", "", None])
        ),
    )
    fact_df = build_fact(staged_df, make_rates_df(spark), RUN_TIME)
    assert to_sorted_tuples(fact_df, "txn_id", "is_duplicate") == [
        ("", True),
        ("T", False),
        ("T ", False),
        ("t", False),
    ]
    assert tuple(transform_counters(staged_df).first()) == (5, 5, 1, 0, 4)


def test_large_txn_flag_requires_converted_amount_strictly_above_threshold(spark):
    amounts = [
        ("1000.004", "USD"),
        ("1000.006", None),
        ("600", "GBP"),
        ("600", "gbp"),
        ("-5000", "USD"),
    ]
    rows = (
        make_staged_row(i, f"T{i}", amount, currency=currency)
        for i, (amount, currency) in enumerate(amounts)
    )
    fact_df = build_fact(staged(spark, *rows), make_rates_df(spark, GBP=2.0), RUN_TIME)
    assert [
        is_large for _, is_large in to_sorted_tuples(fact_df, "txn_id", "is_large_txn")
    ] == [
        False,
        True,
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("amount", "currency"), [("1e13", "TINY"), ("9e12", "HUGE"), ("1e999", "USD")]
)
def test_overflow_in_superseded_record_fails_job(spark, warehouse, amount, currency):
    warehouse.refresh_table(
        FACT_TRANSACTIONS, make_fact_df(spark, [make_fact_row(txn_id="kept")])
    )
    duplicate_rows = [
        make_staged_row(1, "T"),
        make_staged_row(2, "T", amount, currency=currency),
        make_staged_row(3, "T"),
    ]
    warehouse.refresh_table(RAW_TRANSACTIONS, staged(spark, *duplicate_rows))
    with pytest.raises(PySparkException, match="staged row 2 overflows"):
        run_transform(warehouse, RUN_TIME, make_rates_df(spark, TINY=0.001, HUGE=2.0))
    assert to_sorted_tuples(warehouse.scan_table(FACT_TRANSACTIONS, "txn_id")) == [
        ("kept",)
    ]


def test_invalid_row_with_overflow_is_skipped_without_error(spark):
    staged_df = staged(
        spark,
        make_staged_row(1, "T1"),
        make_staged_row(2, "T2", "1e13", txn_date="never"),
    )
    fact_df = build_fact(staged_df, make_rates_df(spark), RUN_TIME)
    assert to_sorted_tuples(fact_df, "txn_id", "amount_usd") == [("T1", "1.00")]


def test_defaults_fill_only_missing_columns(spark):
    input_df = make_fact_df(spark, [make_fact_row(usd="2000")]).drop(
        "is_duplicate", "created_at"
    )
    result = apply_defaults(input_df, FACT_TRANSACTIONS, RUN_TIME).first()
    assert (result.is_large_txn, result.is_duplicate, result.created_at) == (
        True,
        False,
        RUN_TIME,
    )


def test_filter_transactions_combines_predicates(spark):
    fact_df = make_fact_df(
        spark,
        [
            make_fact_row(usd="2000"),
            make_fact_row(status="SUCCESS"),
            make_fact_row(is_duplicate=True),
        ],
    )
    assert filter_transactions(fact_df).count() == 3
    assert filter_transactions(fact_df, status="success").count() == 2
    assert (
        filter_transactions(
            fact_df, status="success", large=False, duplicate=True
        ).count()
        == 1
    )

"""Check which values dimension and mart upserts overwrite or preserve, and their idempotency."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse import schemas
from tallyhouse.errors import ConstraintViolation
from tallyhouse.operators import marts
from tallyhouse.operators.dimensions import (
    STANDARD_CATEGORIES,
    seed_categories,
    upsert_customers,
)
from tallyhouse.plans.analytics import DROPPED_DAILY_ROWS, merge_daily_mart
from tallyhouse.plans.setup import run_setup
from tests.building import (
    RUN_TIME,
    to_sorted_tuples,
    make_fact_row,
    make_fact_df,
    make_dataframe,
)

OLD_TIMESTAMP = datetime(2020, 1, 1)
NEXT_DAY = RUN_TIME + timedelta(1)


def make_category_df(spark, name):
    row = {"category_id": 7, "category_code": "FUEL", "category_name": name}
    return make_dataframe(spark, schemas.DIM_CATEGORY, [row])


def test_customer_upsert_applies_latest_record_including_nulls(spark):
    old_values = {
        "city": "Elm",
        "phone": "555",
        "created_at": OLD_TIMESTAMP,
        "updated_at": OLD_TIMESTAMP,
    }
    existing_df = make_dataframe(
        spark,
        schemas.DIM_CUSTOMER,
        [old_values | {"customer_id": key} for key in ("C1", "C2")],
    )
    records = [
        {"row_id": 2, "customer_id": "C2", "city": ""},
        {"row_id": 1, "customer_id": "C2", "city": "Oak", "phone": "556"},
        {"row_id": 3, "customer_id": None, "city": "Ash"},
    ]
    feed_df = make_dataframe(spark, schemas.CUSTOMER_FEED, records)
    merged_df = upsert_customers(existing_df, feed_df, ["row_id"], RUN_TIME)
    assert to_sorted_tuples(
        merged_df, "customer_id", "city", "phone", "created_at", "updated_at"
    ) == [
        ("", "Ash", None, str(RUN_TIME), str(RUN_TIME)),
        ("C1", "Elm", "555", str(OLD_TIMESTAMP), str(OLD_TIMESTAMP)),
        ("C2", "", None, str(OLD_TIMESTAMP), str(RUN_TIME)),
    ]
    assert to_sorted_tuples(
        upsert_customers(merged_df, feed_df, ["row_id"], RUN_TIME)
    ) == to_sorted_tuples(merged_df)


def test_seeding_preserves_existing_categories(spark):
    seeded_df = seed_categories(make_category_df(spark, None))
    added_codes = [code for code, _, _ in STANDARD_CATEGORIES if code != "FUEL"]
    assert to_sorted_tuples(seeded_df, "category_id", "category_code") == list(
        enumerate(["FUEL", *added_codes], 7)
    )
    assert to_sorted_tuples(seeded_df)[0] == (7, "FUEL", None, None)
    assert to_sorted_tuples(seed_categories(seeded_df)) == to_sorted_tuples(seeded_df)


def test_setup_creates_missing_tables_and_preserves_existing_data(spark, warehouse):
    warehouse.refresh_table(
        schemas.FACT_TRANSACTIONS, make_fact_df(spark, [make_fact_row()])
    )
    for _ in range(2):
        run_setup(warehouse)
    assert all(warehouse.table(spec).exists() for spec in schemas.CORE_TABLES)
    assert warehouse.scan_table(schemas.FACT_TRANSACTIONS).count() == 1
    assert to_sorted_tuples(
        warehouse.scan_table(schemas.DIM_CATEGORY, "category_id")
    ) == [(n,) for n in range(1, 14)]


def test_daily_mart_upsert_preserves_id_and_category_name(spark):
    initial_fact_df = make_fact_df(
        spark,
        [
            make_fact_row("2024-01-02"),
            make_fact_row("2024-01-02", category_code=None),
            make_fact_row("2024-01-03"),
        ],
    )
    updated_fact_df = make_fact_df(
        spark,
        [
            make_fact_row("2024-01-01"),
            make_fact_row("2024-01-02", "7"),
            make_fact_row("2024-01-02", "8", category_code=None),
        ],
    )
    mart_df = marts.build_mart_rows(
        marts.daily_category_spend(initial_fact_df, make_category_df(spark, "Old")),
        schemas.DAILY_MART,
        RUN_TIME,
    )
    daily_spend_df = marts.daily_category_spend(
        updated_fact_df, make_category_df(spark, "New")
    )
    merged_df = marts.upsert_daily_mart(mart_df, daily_spend_df, NEXT_DAY)
    columns = ("id", "spend_date", "category_name", "total_amount_usd", "updated_at")
    assert to_sorted_tuples(merged_df, *columns) == [
        (1, "2024-01-02", None, "8.00", str(NEXT_DAY)),
        (2, "2024-01-02", "Old", "7.00", str(NEXT_DAY)),
        (3, "2024-01-03", "Old", "10.00", str(RUN_TIME)),
        (4, "2024-01-01", "New", "10.00", str(NEXT_DAY)),
    ]
    assert to_sorted_tuples(
        marts.upsert_daily_mart(merged_df, daily_spend_df, NEXT_DAY)
    ) == to_sorted_tuples(merged_df)


def test_daily_mart_merge_deduplicates_existing_rows_keeping_lowest_id(
    spark, warehouse, tmp_path
):
    id_day_pairs = [(5, 1), (3, 1), (7, 9), (8, 9)]
    rows = (
        {"id": row_id, "spend_date": date(2024, 1, day)} for row_id, day in id_day_pairs
    )
    duplicates_df = make_dataframe(spark, schemas.DAILY_MART, rows)
    with pytest.raises(ConstraintViolation):
        warehouse.refresh_table(schemas.DAILY_MART, duplicates_df)
    duplicates_df.write.parquet(str(tmp_path / "inherited"))
    warehouse.table(schemas.DAILY_MART).create(str(tmp_path / "inherited"))
    fact_df = make_fact_df(
        spark, [make_fact_row(category_code=None), make_fact_row(category_code="")]
    )
    warehouse.refresh_table(schemas.FACT_TRANSACTIONS, fact_df)

    merged_rows = to_sorted_tuples(
        merge_daily_mart(warehouse, RUN_TIME), "id", "category_code", "total_txns"
    )

    assert merged_rows == [(3, None, 1), (7, None, None), (9, "", 1)]
    assert to_sorted_tuples(warehouse.scan_table(DROPPED_DAILY_ROWS, "id")) == [
        (5,),
        (8,),
    ]


def test_duplicate_category_code_uses_name_with_lowest_id(spark):
    categories_df = make_category_df(spark, "Another").union(
        make_category_df(spark, "First").replace(7, 2)
    )
    daily_spend_df = marts.daily_category_spend(
        make_fact_df(spark, [make_fact_row()]), categories_df
    )
    assert to_sorted_tuples(daily_spend_df, "category_name", "total_txns") == [
        ("First", 1)
    ]


def test_daily_average_uses_integer_division_by_active_days(spark):
    rows = [make_fact_row(day) for day in ["2024-01-01"] * 3 + ["2024-01-31"] * 2]
    volume_df = marts.monthly_volume(
        make_fact_df(spark, [*rows, make_fact_row("2024-01-15", status="failed")])
    )
    assert to_sorted_tuples(volume_df, "total_txns", "avg_daily_txns") == [(5, "2.00")]

"""Check parsing and rounding functions against Python's built-in parsers and arithmetic."""

import math
import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallyhouse.functions.dates import timestamp_ntz_literal, weekday_name
from tallyhouse.functions.money import money_mean, percentage, round_half_even
from tallyhouse.functions.parsing import (
    normalize_numeric_string,
    parse_day,
    parse_number,
    parse_money,
)
from tallyhouse.functions.text import ascii_lower, exceeds_varchar_length, folded

batch_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def parse_float_in_python(text):
    try:
        return float(text)
    except ValueError:
        return None


def parse_date_in_python(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_round_half_even_uses_exact_binary_value(spark):
    values = [2.5 * 1.27, 1.5 * 1.27, 0.125, 0.375, -0.125, 0.005, 0.015, 2.675]
    expected = ["3.17", "1.91", "0.12", "0.38", "-0.12", "0.01", "0.01", "2.67"]
    assert evaluate(spark, round_half_even, values) == [
        Decimal(text) for text in expected
    ]


def test_round_half_even_matches_python_near_ties_at_every_magnitude(spark):
    rng = random.Random(1)
    ties = [
        (rng.randrange(-(10**n), 10**n) + 0.5) / 100
        for n in range(1, 15)
        for _ in range(500)
    ]
    values = [
        math.nextafter(tie, target)
        for tie in ties
        for target in (-math.inf, tie, math.inf)
    ]
    assert evaluate(spark, round_half_even, values) == [
        Decimal(f"{x:.2f}") for x in values
    ]


@batch_settings
@given(st.lists(st.floats(-9e12, 9e12), min_size=100, max_size=200))
def test_round_half_even_matches_python_for_arbitrary_doubles(spark, values):
    assert evaluate(spark, round_half_even, values) == [
        Decimal(f"{x:.2f}") for x in values
    ]


def test_round_half_even_returns_null_for_unrepresentable_values(spark):
    values = [1e13, -1e13, 1e300, math.inf, math.nan, None]
    assert evaluate(spark, round_half_even, values) == [None] * len(values)


def test_percentage(spark):
    percentages = evaluate(
        spark, lambda total: percentage(lit(1), total), [32, 3, 1, 0]
    )
    assert percentages == [Decimal("3.12"), Decimal("33.33"), Decimal("100.00"), None]


def test_mean_is_rounded_only_once(spark):
    amount = when(col("id") < 10_000, 0.01).otherwise(0).cast("decimal(15,2)")
    amounts_df = spark.range(20_001).select(amount.alias("amount_usd"))
    assert amounts_df.agg(money_mean()).first()[0] == Decimal("0.00")


def test_parse_number_matches_python_float(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("0129.._+-eE \t\n", k=rng.randrange(7)))
        for _ in range(30_000)
    ]
    assert evaluate(spark, parse_number, texts) == [
        parse_float_in_python(text) for text in texts
    ]


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    texts = [
        "NaN",
        "inf",
        "-Infinity",
        "12d",
        "12f",
        "0x1p3",
        "1,000",
        "$5",
        "٤٢",
        "\xa05",
        None,
    ]
    assert evaluate(spark, parse_number, texts) == [None] * len(texts)


def test_parse_money_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 1_0.e1 ": Decimal("100.00"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
        "9999999999999.994": Decimal("9999999999999.99"),
        "9999999999999.995": None,
        "1e999": None,
    }
    amounts = evaluate(
        spark, lambda text: parse_money(normalize_numeric_string(text)), list(expected)
    )
    assert amounts == list(expected.values())


def test_parse_day_matches_python_strptime(spark):
    years = ["2024", "2023", "1900", "1582", "0001", "0000", "24", "+12024", " 2024"]
    months = ["1", "01", "02", "10", "12", "13", "0", "001", " 1", ""]
    days = [
        "5",
        "05",
        " 5",
        "10",
        "29",
        "30",
        "31",
        "32",
        "0",
        " 0",
        "5 ",
        "05\n",
        "05 10:00",
        "",
    ]
    texts = [
        f"{year}-{month}-{day}" for year in years for month in months for day in days
    ]
    texts += ["2024", "20240105", "05/01/2024", ""]
    assert evaluate(spark, parse_day, texts) == [
        parse_date_in_python(text) for text in texts
    ]


def test_weekday_names(spark):
    names = evaluate(
        spark, lambda text: weekday_name(parse_day(text)), ["2024-1-1", "2024-1-7", ""]
    )
    assert names == ["Monday", "Sunday", None]


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = datetime(2024, 3, 10, 2, 30)
    assert (
        spark.range(1).select(timestamp_ntz_literal(timestamp)).first()[0] == timestamp
    )


def test_varchar_length_counts_code_points_and_ignores_trailing_spaces(spark):
    texts = ["abc  ", " abc", "😀😀😀", "abc\t"]
    assert evaluate(spark, lambda text: exceeds_varchar_length(text, 3), texts) == [
        False,
        True,
        False,
        True,
    ]


def test_case_and_accent_folding(spark):
    assert evaluate(spark, ascii_lower, ["ÉCOLE"]) == ["École"]
    names = ["CAFÉ", "cafe\N{COMBINING ACUTE ACCENT}", "МИР", "商店"]
    assert evaluate(spark, folded, names) == ["cafe", "cafe", "мир", "商店"]

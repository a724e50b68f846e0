"""Row-level transformations: parse, validate, convert to USD and flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    dayofmonth,
    format_string,
    month,
    raise_error,
    when,
    year,
)

from tallyhouse.functions.dates import weekday_name
from tallyhouse.functions.money import round_half_even
from tallyhouse.functions.parsing import (
    normalize_numeric_string,
    parse_day,
    parse_money,
)
from tallyhouse.operators.rates import join_fx_rates
from tallyhouse.schemas import MONEY_TYPE

LARGE_THRESHOLD_USD = 1000


def parse_amounts(staged: DataFrame) -> DataFrame:
    """Parse `amount` as a double (`amount_value`) and to the cent (`amount_original`), or null."""
    normalized_amount = col("amount_number")
    return (
        staged.withColumn("amount_number", normalize_numeric_string(col("amount")))
        .withColumn("amount_value", normalized_amount.cast("double"))
        .withColumn("amount_original", parse_money(normalized_amount))
        .drop("amount_number")
    )


def parse_dates(staged: DataFrame) -> DataFrame:
    """Parse `txn_date` as a date. Invalid values become null."""
    return staged.withColumn("txn_date", parse_day(col("txn_date")))


def add_date_parts(rows: DataFrame) -> DataFrame:
    """Add the year, month, day and weekday name of `txn_date`."""
    txn_date = col("txn_date")
    return rows.withColumns(
        {
            "txn_year": year(txn_date),
            "txn_month": month(txn_date),
            "txn_day": dayofmonth(txn_date),
            "txn_weekday": weekday_name(txn_date),
        }
    )


def rejection_reason() -> Column:
    """Return a staged row's first failed check ('bad_amount', then 'bad_date'), or null if valid."""
    bad_amount = normalize_numeric_string(col("amount")).isNull()
    bad_date = parse_day(col("txn_date")).isNull()
    return when(bad_amount, "bad_amount").when(bad_date, "bad_date")


def split_valid_invalid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into valid rows and rejected rows with a `reason`. Values are unchanged."""
    reason = rejection_reason()
    rejected = staged.filter(reason.isNotNull()).withColumn("reason", reason)
    return staged.filter(reason.isNull()), rejected


def convert_to_usd(df: DataFrame) -> DataFrame:
    """Add `amount_usd`: `amount_value` times `rate_to_usd` as doubles, rounded to the cent."""
    converted = df.withColumn("amount_usd", col("amount_value") * col("rate_to_usd"))
    return converted.withColumn("amount_usd", round_half_even(col("amount_usd")))


def flag_large(rows: DataFrame, threshold: float = LARGE_THRESHOLD_USD) -> DataFrame:
    """Add `is_large_txn`: whether `amount_usd` is strictly above the threshold."""
    return rows.withColumn("is_large_txn", col("amount_usd") > threshold)


def parse_and_convert(staged: DataFrame, rates: DataFrame) -> DataFrame:
    """Parse staged rows, convert them to USD and add `is_valid`. `amount_usd` is null if invalid.

    A valid row whose amount overflows `MONEY_TYPE` fails the job, because dropping it would
    silently corrupt every total.
    """
    converted = convert_to_usd(join_fx_rates(parse_dates(parse_amounts(staged)), rates))
    is_valid = col("amount_value").isNotNull() & col("txn_date").isNotNull()
    in_range = col("amount_original").isNotNull() & col("amount_usd").isNotNull()
    error_message = format_string(
        f"staged row %d overflows {MONEY_TYPE}: %s", "id", "amount"
    )
    checked_amount = when(in_range, col("amount_usd")).otherwise(
        raise_error(error_message)
    )
    return converted.withColumns(
        {"is_valid": is_valid, "amount_usd": when(is_valid, checked_amount)}
    )

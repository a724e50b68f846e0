"""Parse raw strings into numbers and dates.

Spark's casts accept formats that are invalid in source data (`12d`, `0x1p3`, `NaN`, a bare year,
a time of day), so values are validated with a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, when

from tallyhouse.schemas import MONEY_TYPE

_DIGITS_PATTERN = r"[0-9]++(?:_[0-9]++)*+"
_NUMBER_PATTERN = rf"\A\s*+[+-]?(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:[eE][+-]?{_DIGITS_PATTERN})?\s*+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-(?:[0-9]{1,2}| [0-9])\z"


def normalize_numeric_string(text: Column) -> Column:
    """Strip underscores from a numeric string so it can be cast, or return null if it is invalid.

    A valid number has ASCII digits with an optional sign, decimal point and exponent.
    Surrounding whitespace and single underscores between digits are allowed.
    """
    return when(text.rlike(_NUMBER_PATTERN), replace(text, lit("_")))


def parse_number(text: Column) -> Column:
    """Parse a string as a double, or return null if it is not a valid number."""
    return normalize_numeric_string(text).cast("double")


def parse_money(numeric_string: Column) -> Column:
    """Cast `normalize_numeric_string` output to money, ties away from zero; null on overflow."""
    # The decimal cast fails on extreme exponents even when the value is zero (0e99).
    is_near_zero = F.abs(numeric_string.cast("double")) < 0.001
    return when(is_near_zero, lit("0")).otherwise(numeric_string).try_cast(MONEY_TYPE)


def parse_day(text: Column) -> Column:
    """Parse a year-month-day string as a date; return null for other formats or invalid dates."""
    return when(text.rlike(_DATE_PATTERN), replace(text, lit(" ")).try_cast("date"))

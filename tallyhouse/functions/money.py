"""Monetary sums, means and percentages, accurate to two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    log1p,
    rint,
    signum,
    try_divide,
    when,
)

from tallyhouse.schemas import MONEY_TYPE, PERCENT_TYPE, TOTAL_TYPE


def round_half_even(value: Column, result_type: str = MONEY_TYPE) -> Column:
    """Round a double's exact binary value to two decimals, ties to even; null on overflow.

    Spark's `round` and `bround` use the decimal string form, so both round 2.50 * 1.27 to 3.18
    although the double is just below 3.175. Scaling by 100 can only change the result when the
    product is an exact tie. The multiplication's rounding error then breaks the tie, and is
    recovered exactly by splitting the factor into high and low parts (Dekker, 1971).
    """
    nearest_int = rint(value)
    fraction = value - nearest_int
    scaled = fraction * 100
    high_bits = fraction.cast("float").cast("double")
    error = (high_bits * 100 - scaled) + (fraction - high_bits) * 100
    tie_breaker = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(error) * 0.25
    ).otherwise(0.0)
    rounded_fraction = rint(scaled + tie_breaker).try_cast("tinyint") * lit(
        "0.01"
    ).cast("decimal(2,2)")
    return (nearest_int.try_cast("bigint") + rounded_fraction).try_cast(result_type)


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` to two decimals, or null if `total` is 0."""
    return round_half_even(try_divide(part, total) * 100, PERCENT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def log_amount(column: str = "amount_usd") -> Column:
    """Return `log1p` of the absolute amount, to compare amounts by ratio rather than difference."""
    return log1p(F.abs(col(column).cast("double")))


def coalesce_zero(total: Column) -> Column:
    """Replace a null monetary total with 0 and cast to `TOTAL_TYPE`."""
    return coalesce(total, lit(0)).cast(TOTAL_TYPE)


def money_sum(column: str = "amount_usd", where: Column | None = None) -> Column:
    """Sum a money column over the rows matching `where`, returning 0 if there are none."""
    amount = col(column)
    return coalesce_zero(F.sum(amount if where is None else when(where, amount)))


def money_mean(column: str = "amount_usd") -> Column:
    """Average a money column and round to two decimals, ties away from zero.

    `avg` would first round to six decimals, which can cause a double-rounding error at a half cent.
    """
    return F.round(F.sum(column) / count(column), 2).cast(MONEY_TYPE)

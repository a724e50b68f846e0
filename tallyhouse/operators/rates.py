"""Exchange rate lookups: latest rates and point-in-time (as-of) rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.money import round_half_even
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.merging import latest_per_key
from tallyhouse.schemas import TOTAL_TYPE

# A currency without a rate is treated as USD.
DEFAULT_RATE = 1.0


def current_rates(rate_history: DataFrame) -> DataFrame:
    """Return the most recently loaded `rate_to_usd` for each `currency`."""
    return latest_per_key(rate_history, ["currency"], ["line_no"], ["rate_to_usd"])


def join_fx_rates(
    df: DataFrame, rates: DataFrame, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Add `rate_to_usd` by exact match on `currency`, using `default_rate` for unmatched rows."""
    joined = df.join(
        broadcast_if_small(rates.select("currency", "rate_to_usd")), "currency", "left"
    )
    return joined.withColumn("rate_to_usd", coalesce("rate_to_usd", lit(default_rate)))


def join_rates_as_of(fact: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Add the `rate_to_usd` effective on `txn_date`, and the `rate_date` on which it was loaded.

    Each rate is exploded to one row per day until the next rate, which turns the as-of lookup into
    an equi-join. A currency's latest rate is open-ended and is joined on currency only.
    """
    load_date = col("loaded_at").cast("date").alias("rate_date")
    closing_rates = latest_per_key(
        rate_history, ["currency", load_date], ["loaded_at", "line_no"], ["rate_to_usd"]
    )
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    periods = closing_rates.withColumns(
        {"rate": struct("rate_date", "rate_to_usd"), "until": next_date}
    )
    effective_date = explode(sequence("rate_date", date_sub("until", 1)))
    daily_rates = periods.select("currency", effective_date.alias("txn_date"), "rate")
    latest_rates = periods.filter(col("until").isNull()).select(
        "currency", col("rate").alias("final")
    )

    rate = coalesce(
        "rate", when(col("final.rate_date") <= col("txn_date"), col("final"))
    )
    return (
        fact.join(broadcast_if_small(daily_rates), ["currency", "txn_date"], "left")
        .join(broadcast_if_small(latest_rates), "currency", "left")
        .select(
            *fact.columns,
            rate["rate_date"].alias("rate_date"),
            coalesce(rate["rate_to_usd"], lit(DEFAULT_RATE)).alias("rate_to_usd"),
        )
    )


def revalue_transactions(fact: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Revalue each transaction at its as-of rate and compute the difference from `amount_usd`."""
    unrounded_usd = col("amount_original").cast("double") * col("rate_to_usd")
    return (
        join_rates_as_of(fact, rate_history)
        .withColumn("worth", unrounded_usd)
        .withColumn("revalued_usd", round_half_even(col("worth"), TOTAL_TYPE))
        .withColumn(
            "difference_usd", (col("revalued_usd") - col("amount_usd")).cast(TOTAL_TYPE)
        )
        .select("txn_id", "rate_date", "rate_to_usd", "revalued_usd", "difference_usd")
    )

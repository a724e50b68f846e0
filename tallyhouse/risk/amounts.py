"""Amount outlier detection with adaptive thresholds per customer or category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    max_by,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    try_multiply,
    try_subtract,
    when,
)

from tallyhouse.functions.predicates import is_debit, is_successful
from tallyhouse.functions.text import filled
from tallyhouse.operators.joins import broadcast_if_small, salted_join
from tallyhouse.operators.ordering import (
    lower_median,
    magnitude_bucket,
    add_running_totals,
)
from tallyhouse.runtime.scratch import materialize

# Maximum number of debits per customer to collect and sort in a single array.
MAX_ARRAY_DEBITS = 20_000


def detect_customer_outliers(
    fact: DataFrame,
    min_debits: int = 10,
    mad_multiplier: int = 10,
    max_array_debits: int = MAX_ARRAY_DEBITS,
) -> DataFrame:
    """Find debits more than `mad_multiplier` MADs above their customer's median.

    The median and the median absolute deviation (MAD) are exact, even for customers with too many
    debits for a single array.
    """
    debits = fact.filter(is_successful() & is_debit() & filled("customer_id"))
    debit_counts = debits.groupBy("customer_id").count()
    hot_keys = broadcast_if_small(
        materialize(debit_counts.filter(col("count") > max_array_debits))
    )
    stats = _median_and_mad_by_sorting(
        debits.join(hot_keys, "customer_id", "left_anti"), min_debits
    )
    if not hot_keys.isEmpty():
        hot_key_debits = debits.join(hot_keys, "customer_id", "left_semi")
        stats = stats.unionByName(
            _median_and_mad_by_histogram(hot_key_debits, min_debits)
        )

    baselines = materialize(stats).filter(col("deviation_usd") > 0)
    return (
        salted_join(debits, baselines, ["customer_id"], "txn_id")
        .filter(
            col("amount_usd")
            > col("median_usd") + col("deviation_usd") * mad_multiplier
        )
        .select(
            "txn_id",
            "customer_id",
            "txn_date",
            "amount_usd",
            "median_usd",
            "deviation_usd",
        )
    )


def compute_sigma_clipped_thresholds(fact: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each category's converged sigma-clipping threshold (mean + `sigmas` * stddev).

    No iteration is needed, because clipping always retains a prefix of the sorted amounts. A prefix
    is stable if its maximum is within its own threshold. Adding an amount above the threshold only
    raises it, so clipping never removes values from the largest stable prefix and converges exactly
    there. Running totals over the distinct amounts evaluate all prefixes at once.
    """
    amount = col("amount_usd")
    histogram = (
        fact.filter(is_successful() & (amount > 0))
        .groupBy("category_code", amount)
        .count()
    )
    cents = (amount * 100).cast("decimal(15,0)")
    frequency = col("count").cast("decimal(15,0)")
    prefix_sums = add_running_totals(
        histogram,
        keys=["category_code"],
        block=magnitude_bucket(amount),
        order=[amount],
        measures={
            "n": col("count"),
            "sum": cents * frequency,
            "squares": cents * cents * frequency,
        },
    )
    # Scale the mean and standard deviation by n to stay in integer arithmetic as long as possible.
    n, total = col("n"), col("sum")
    scaled_variance = _difference_of_products(n, col("squares"), total, total)
    scaled_margin = sqrt(greatest(scaled_variance, lit(0.0))) * sigmas
    stable_n = when((n * cents - total).cast("double") <= scaled_margin, n)
    threshold = (total.cast("double") + scaled_margin) / n / 100
    return prefix_sums.groupBy("category_code").agg(
        F.max(n).alias("txns"),
        F.max(stable_n).alias("kept_txns"),
        (F.max(n) - F.max(stable_n)).alias("outlier_txns"),
        max_by(threshold, stable_n).alias("threshold_usd"),
    )


def _median_and_mad_by_sorting(debits: DataFrame, min_debits: int) -> DataFrame:
    def array_lower_median(values: Column) -> Column:
        return sort_array(values)[shiftright(size("amounts") - 1, 1)]

    abs_deviations = transform(
        "amounts", lambda amount: F.abs(amount - col("median_usd"))
    )
    return (
        debits.groupBy("customer_id")
        .agg(collect_list("amount_usd").alias("amounts"))
        .filter(size("amounts") >= min_debits)
        .withColumn("median_usd", array_lower_median(col("amounts")))
        .select(
            "customer_id",
            "median_usd",
            array_lower_median(abs_deviations).alias("deviation_usd"),
        )
    )


def _median_and_mad_by_histogram(debits: DataFrame, min_debits: int) -> DataFrame:
    histogram = materialize(debits.groupBy("customer_id", "amount_usd").count())
    medians = lower_median(
        histogram, ["customer_id"], "amount_usd", "count", min_debits
    )
    abs_deviations = (
        histogram.join(broadcast_if_small(materialize(medians)), "customer_id")
        .withColumnRenamed("median", "median_usd")
        .withColumn("distance", F.abs(col("amount_usd") - col("median_usd")))
    )
    stats = lower_median(
        abs_deviations, ["customer_id", "median_usd"], "distance", "count"
    )
    return stats.withColumnRenamed("median", "deviation_usd")


def _difference_of_products(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Return a * b - c * d as a double, with no cancellation error if the products fit a decimal."""
    exact = try_subtract(try_multiply(a, b), try_multiply(c, d))
    return coalesce(exact.cast("double"), a.cast("double") * b - c.cast("double") * d)

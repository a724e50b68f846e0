"""Validate deliveries and read their records in a deterministic order.

Records load by folder name, then by position in the file. This order determines the staging ids
and which record takes precedence for each customer or currency.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.parsing import (
    normalize_numeric_string,
    parse_number,
    parse_money,
)
from tallyhouse.functions.text import exceeds_varchar_length
from tallyhouse.operators.constraints import apply_defaults
from tallyhouse.operators.merging import latest_per_key
from tallyhouse.schemas import (
    CUSTOMERS_FILE,
    RATES_FILE,
    RAW_TRANSACTIONS,
    TRANSACTIONS_FILE,
    FileSpec,
)
from tallyhouse.sources.landing import DeliveredFiles, extract_field_columns

LOAD_ORDER = ("folder", "record_no")


class Delivery(NamedTuple):
    """A valid delivery, with its transaction file digest and staging id range."""

    folder: str
    digest: int
    first_id: int
    staged_rows: int


def classify_deliveries(required_files: DataFrame, files: DeliveredFiles) -> DataFrame:
    """Return the first matching `verdict` per `folder`. Each delivery is validated independently.

    `required_files` lists each expected `folder` and `file_name`, and whether it is `present`.
    """
    return inspect_deliveries(required_files, files).select("folder", "verdict")


def inspect_deliveries(required_files: DataFrame, files: DeliveredFiles) -> DataFrame:
    """Return the same verdicts as `classify_deliveries`, along with file statistics.

    Adds the transaction file's `digest` and `record_count`, and the `customers` record count.
    """

    def exceeds_max_length(spec: FileSpec) -> Column:
        values = extract_field_columns(spec)
        return reduce(
            or_,
            (
                exceeds_varchar_length(values[name], n)
                for name, n in spec.widths.items()
            ),
        )

    def when_file(spec: FileSpec, value: Column) -> Column:
        return when(col("file_name") == spec.name, value)

    bad_rate = when_file(
        RATES_FILE,
        normalize_numeric_string(
            extract_field_columns(RATES_FILE)["rate_to_usd"]
        ).isNull(),
    )
    length_checks = (
        when_file(spec, exceeds_max_length(spec))
        for spec in (TRANSACTIONS_FILE, CUSTOMERS_FILE)
    )
    record_checks = files.bound_to(files.headers).select(
        "folder", coalesce(*length_checks).alias("too_long"), bad_rate.alias("bad_rate")
    )
    verdict = (
        when(~bool_and("present"), "missing_file")
        .when(count_if("has_columns") < count("present"), "missing_column")
        .when(bool_or("too_long"), "too_long")
        .when(bool_or("bad_rate"), "bad_rate")
        .otherwise("ok")
    )
    transaction_stats = (
        F.max(when_file(TRANSACTIONS_FILE, col(name))).alias(name)
        for name in ("digest", "record_count")
    )
    customer_count = F.max(when_file(CUSTOMERS_FILE, col("record_count"))).alias(
        "customers"
    )
    return (
        required_files.unionByName(files.headers, allowMissingColumns=True)
        .unionByName(record_checks, allowMissingColumns=True)
        .groupBy("folder")
        .agg(verdict.alias("verdict"), *transaction_stats, customer_count)
    )


def stage_transactions(files: DeliveredFiles, run_time: datetime) -> DataFrame:
    """Assign transactions a 1-based `id` in load order, keeping invalid and duplicate records."""
    preceding_files = Window.orderBy("folder").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = zeroifnull(F.sum("record_count").over(preceding_files))
    headers = files.headers_of(TRANSACTIONS_FILE).filter("has_columns").coalesce(1)
    numbered = files.bound_to(headers.withColumn("offset", offset)).select(
        (col("offset") + col("record_no")).alias("id"),
        *extract_field_columns(TRANSACTIONS_FILE).values(),
    )
    return apply_defaults(numbered, RAW_TRANSACTIONS, run_time)


def scan_fx_rates(files: DeliveredFiles) -> DataFrame:
    """Return the latest `rate_to_usd` for each `currency`. A non-numeric rate raises an error."""
    raw_rate = col("rate_to_usd")
    error_message = format_string(
        "%s has a rate that is no number: '%s'", "folder", raw_rate
    )
    rates = files.rows(RATES_FILE).withColumn(
        "rate_to_usd", coalesce(parse_number(raw_rate), raise_error(error_message))
    )
    return latest_per_key(rates, ["currency"], LOAD_ORDER, ["rate_to_usd"])


def count_type_violations(files: DeliveredFiles) -> DataFrame:
    """Count length violations ('too_long') and amount overflows ('overflow') by file and column."""

    def label_violation(condition: Column, column: str, kind: str) -> Column:
        labels = struct(lit(column).alias("column_name"), lit(kind).alias("kind"))
        return when(condition, labels)

    def find_violations(spec: FileSpec, *extra_checks: Column) -> DataFrame:
        length_checks = [
            label_violation(
                exceeds_varchar_length(col(column), width), column, "too_long"
            )
            for column, width in spec.widths.items()
        ]
        return files.rows(spec, include_incomplete=True).select(
            "folder",
            lit(spec.name).alias("file_name"),
            inline(array_compact(array(*length_checks, *extra_checks))),
        )

    amount = normalize_numeric_string(col("amount"))
    overflow = label_violation(
        amount.isNotNull() & parse_money(amount).isNull(), "amount", "overflow"
    )
    violations = find_violations(TRANSACTIONS_FILE, overflow).union(
        find_violations(CUSTOMERS_FILE)
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("n"))

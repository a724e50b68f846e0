"""Table constraints that Parquet does not enforce: column types, lengths, defaults and keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import compress
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, to_json, when

from tallyhouse.errors import ConstraintViolation, ColumnLengthViolation
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import exceeds_varchar_length
from tallyhouse.schemas import TableSpec

AUDIT_COLUMNS = ("loaded_at", "created_at", "updated_at")
FLAG_COLUMNS = ("is_large_txn", "is_duplicate")


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select only the table's columns, in schema order, and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in spec.types.items()
        )
    )


def apply_defaults(df: DataFrame, spec: TableSpec, run_time: datetime) -> DataFrame:
    """Conform to the schema, defaulting missing audit columns to `run_time` and flags to false."""
    defaults = {
        **dict.fromkeys(AUDIT_COLUMNS, timestamp_ntz_literal(run_time)),
        **dict.fromkeys(FLAG_COLUMNS, lit(False)),
    }
    existing_cols = set(df.columns)
    missing_cols = {
        name: value for name, value in defaults.items() if name not in existing_cols
    }
    return conform_to_schema(df.withColumns(missing_cols), spec)


def find_key_violations(
    df: DataFrame,
    key: Sequence[str],
    is_primary: bool = True,
    nulls_match: bool = False,
) -> DataFrame:
    """Return violating key values with their `kind` ('repeated' or 'null_key') and row count `n`."""
    has_null = reduce(or_, (col(column).isNull() for column in key))
    is_duplicate = (col("n") > 1) & (~has_null | nulls_match)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias("n"))
        .filter(is_duplicate | has_null if is_primary else is_duplicate)
        .select(
            *key, when(has_null, "null_key").otherwise("repeated").alias("kind"), "n"
        )
    )


def enforce_keys(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ConstraintViolation`, with an example, if a primary or unique key is violated."""
    if not spec.keys:
        return
    violation_dfs = (
        find_key_violations(df, key, key == spec.primary_key, spec.nulls_match)
        for key in spec.keys
    )
    violations = reduce(
        DataFrame.union,
        (key_df.select(to_json(struct("*"))) for key_df in violation_dfs),
    )
    if example := violations.first():
        count = violations.count()
        raise ConstraintViolation(
            f"{spec.qualified_name}: {count} bad keys, such as {example[0]}"
        )


def enforce_widths(df: DataFrame, spec: TableSpec) -> None:
    """Raise `ColumnLengthViolation` if any string exceeds its column's maximum length."""
    max_lengths = {
        name: length for name, length in spec.widths.items() if name in df.columns
    }
    too_long = [
        exceeds_varchar_length(col(name), length)
        for name, length in max_lengths.items()
    ]
    any_too_long = reduce(or_, too_long, lit(False))
    invalid_count, *column_counts = df.agg(
        count_if(any_too_long), *map(count_if, too_long)
    ).first()
    if invalid_count:
        raise ColumnLengthViolation(
            spec.qualified_name,
            invalid_count,
            list(compress(max_lengths, column_counts)),
        )

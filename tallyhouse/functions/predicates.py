"""Transaction predicates. Matching is exact and case-sensitive: 'SUCCESS' is not 'success'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col


def is_successful() -> Column:
    return col("status") == "success"


def failed() -> Column:
    return col("status") == "failed"


def pending() -> Column:
    return col("status") == "pending"


def is_debit() -> Column:
    return col("txn_type") == "debit"


def is_credit() -> Column:
    return col("txn_type") == "credit"

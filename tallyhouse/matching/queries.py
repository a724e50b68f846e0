"""Entry points that run the matching jobs on an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.matching import customers, merchants
from tallyhouse.sources.extracts import read_extract


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate registrations: customers in the same city with near-identical names."""
    return customers.find_similar_names(read_extract(spark, data_dir, "dim_customer"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records linked by shared email addresses or phone numbers."""
    return customers.identity_clusters(read_extract(spark, data_dir, "dim_customer"))


def merchant_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from name variant to canonical merchant, so reports aggregate correctly."""
    return merchants.resolve_merchants(read_extract(spark, data_dir, "fact_history"))

"""Read extracts: folders with one Parquet dataset per table, used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.runtime.files import escape_glob
from tallyhouse.runtime.scratch import scratch_path
from tallyhouse.sources.warehouse import Warehouse

EXTRACT_TABLES = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "landing_lines": schemas.LANDING_LINES,
    "customer_feed": schemas.CUSTOMER_FEED,
    "fx_rates": schemas.RATE_HISTORY,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_category": schemas.DIM_CATEGORY,
    "fact_history": schemas.FACT_TRANSACTIONS,
    "txn_reviews": schemas.TXN_REVIEWS,
    "prior_daily_mart": schemas.DAILY_MART,
    "prior_monthly_mart": schemas.MONTHLY_MART,
}


def read_extract(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet` with that table's fixed schema."""
    path = escape_glob(f"{data_dir}/{table_name}.parquet")
    return spark.read.schema(EXTRACT_TABLES[table_name].ddl).parquet(path)


def read_extracts(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from an extract, in the given order."""
    return [read_extract(spark, data_dir, name) for name in table_names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given tables. The extract is never modified."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    for name in table_names:
        warehouse.table(EXTRACT_TABLES[name]).create(f"{data_dir}/{name}.parquet")
    return warehouse

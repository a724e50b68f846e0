"""Track the deliveries loaded into the fact table, so that each is applied exactly once.

A delivery is identified by its folder name and transaction file digest. Deliveries are registered
under a load id before the load is written, and count as applied once the fact table records that
id. The fact table commits the load id atomically with the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.schemas import DELIVERY_LEDGER, FACT_TRANSACTIONS, STAGED_DELIVERIES
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.tables import LoadId
from tallyhouse.sources.warehouse import Warehouse


def deliveries_to_df(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    columns = {
        name: [getattr(delivery, name) for delivery in deliveries]
        for name in Delivery._fields
    }
    return spark.createDataFrame(pa.table(columns), STAGED_DELIVERIES.ddl).coalesce(1)


def read_applied_deliveries(warehouse: Warehouse) -> DataFrame:
    """Return the ledger entries for deliveries committed to the fact table."""
    committed_loads = warehouse.table(FACT_TRANSACTIONS).version().loads
    return warehouse.scan_table(DELIVERY_LEDGER).filter(
        col("load").isin(list(committed_loads))
    )


def pending(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> list[Delivery]:
    """Return the deliveries that have not yet been applied to the fact table."""
    incoming = deliveries_to_df(warehouse.spark, deliveries)
    unapplied = incoming.join(
        read_applied_deliveries(warehouse), ["folder", "digest"], "left_anti"
    )
    return sorted(Delivery(**row.asDict()) for row in unapplied.collect())


def register_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery], run_time: datetime
) -> LoadId:
    """Record deliveries in the ledger before they are applied, and return the load id to use."""
    load_id = LoadId(
        hashlib.sha256(repr((deliveries, run_time)).encode()).hexdigest()[:32]
    )
    audit_columns = {
        "load": lit(load_id.source),
        "applied_at": timestamp_ntz_literal(run_time),
    }
    entries = deliveries_to_df(warehouse.spark, deliveries).withColumns(audit_columns)
    warehouse.table(DELIVERY_LEDGER).append(entries, load_id)
    return load_id

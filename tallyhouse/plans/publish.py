"""Publish warehouse tables to a relational database for SQL-only clients."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from tallyhouse.schemas import DAILY_MART, MONTHLY_MART, TableSpec
from tallyhouse.sources.database import Database
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MARTS = (DAILY_MART, MONTHLY_MART)


def run_publish(
    warehouse: Warehouse, database: Database, tables: Sequence[TableSpec] = MARTS
) -> None:
    """Copy `tables` to the database sequentially, overwriting tables of the same name."""
    for spec in tables:
        row_count = database.replace_table(warehouse.scan_table(spec), spec.name)
        log.info("Published %d rows of %s", row_count, spec.qualified_name)

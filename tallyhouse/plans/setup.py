"""Initialize a warehouse before its first load."""

from __future__ import annotations

from tallyhouse.operators.dimensions import seed_categories
from tallyhouse.schemas import CORE_TABLES, DIM_CATEGORY
from tallyhouse.sources.warehouse import Warehouse


def run_setup(warehouse: Warehouse) -> None:
    """Create any missing layers, tables and standard categories, preserving existing rows."""
    for spec in CORE_TABLES:
        warehouse.table(spec).create()
    warehouse.refresh_table(
        DIM_CATEGORY, seed_categories(warehouse.scan_table(DIM_CATEGORY))
    )

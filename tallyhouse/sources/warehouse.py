"""Storage layout for the staging, warehouse and mart layers and the exported reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import CORE_TABLES, TableSpec
from tallyhouse.sources.tables import LoadId, Table


class Warehouse:
    """Stores tables in `<root>/<layer>/<name>` and reports in `<root>/exports`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.export_dir = f"{root}/exports"

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def scan_table(self, spec: TableSpec, *columns: str) -> DataFrame:
        """Read the given columns of a table, or all columns if none are given."""
        rows = self.table(spec).read()
        return rows.select(*columns) if columns else rows

    def refresh_table(
        self,
        spec: TableSpec,
        rows: DataFrame,
        load: LoadId | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Atomically create or overwrite the table and return its new contents."""
        table = self.table(spec)
        table.replace(rows, load, strict)
        return table.read()

    def register_views(self) -> None:
        """Register the current snapshot of each core table as a temp view for `spark.sql`."""
        for spec in CORE_TABLES:
            self.scan_table(spec).createOrReplaceTempView(spec.name)

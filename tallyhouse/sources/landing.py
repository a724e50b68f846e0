"""Read the landing folder, which has one subfolder of CSV files per delivery.

A landing folder that directly contains delivery files is treated as a single delivery.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    expr,
    get,
    lit,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.runtime.files import FileEntry, HadoopFileSystem
from tallyhouse.runtime.scratch import materialize
from tallyhouse.schemas import (
    CUSTOMERS_FILE,
    DELIVERY_FILES,
    TRANSACTIONS_FILE,
    FileSpec,
)
from tallyhouse.sources.csv_records import read_records, split_fields

FILE_KEY = ["folder", "file_name"]


@dataclass(frozen=True)
class DeliveredFiles:
    """A snapshot of CSV files, read once so that validation and loading see the same data.

    `records` has `folder`, `file_name`, `record_no` (1-based) and `fields`. `headers` has one row
    per non-empty file: `folder`, `file_name`, `record_count`, a content `digest`, `has_columns`
    and `layout`. `layout` holds each required column's index in the file, or null if the column
    is missing. For duplicate column names, the last occurrence is used.
    """

    records: DataFrame
    headers: DataFrame
    file_count: int

    @classmethod
    def read(cls, spark: SparkSession, paths: Sequence[str]) -> DeliveredFiles:
        """Parse the files into scratch tables. A file's parent folder identifies its delivery."""
        # A plus sign is literal in a URI path, but `url_decode` would decode it as a space.
        relative_path = url_decode(
            F.replace(substring_index("path", "/", -2), lit("+"), lit("%2B"))
        )
        parsed = read_records(spark, paths).select(
            *_file_key(relative_path),
            "record_no",
            split_fields(col("record")).alias("fields"),
        )
        records = materialize(parsed, partition_by="file_name")
        is_header = col("record_no") == 0
        required_cols_sql = ", ".join(
            f"{spec.name!r}, array{spec.columns}" for spec in DELIVERY_FILES
        )
        index_sql = (
            "int(size(header) - nullif(array_position(reverse(header), name), 0))"
        )
        headers = (
            records.groupBy(*FILE_KEY)
            .agg(
                get(collect_list(when(is_header, col("fields"))), 0).alias("header"),
                F.max("record_no").alias("record_count"),
                bit_xor(xxhash64("record_no", "fields")).alias("digest"),
            )
            .withColumn(
                "layout",
                expr(
                    f"transform(map({required_cols_sql})[file_name], name -> {index_sql})"
                ),
            )
            .withColumn(
                "has_columns", expr("forall(layout, index -> index IS NOT NULL)")
            )
        )
        return cls(
            records.filter(~is_header), materialize(headers.drop("header")), len(paths)
        )

    def only(self, folders: Sequence[str]) -> DeliveredFiles:
        """Return a copy filtered to the given delivery folders."""
        return replace(
            self, headers=self.headers.filter(col("folder").isin(list(folders)))
        )

    def headers_of(self, spec: FileSpec) -> DataFrame:
        return self.headers.filter(col("file_name") == spec.name)

    def bound_to(self, headers: DataFrame) -> DataFrame:
        """Inner join the records to `headers` on the file key."""
        return self.records.join(broadcast_if_small(headers, self.file_count), FILE_KEY)

    def rows(self, spec: FileSpec, include_incomplete: bool = False) -> DataFrame:
        """Return `folder`, `record_no` and the spec's columns, resolved from each file's header.

        Files missing a required column are skipped unless `include_incomplete` is set.
        """
        headers = self.headers_of(spec).filter(
            col("has_columns") | lit(include_incomplete)
        )
        return self.bound_to(headers).select(
            "folder", "record_no", *extract_field_columns(spec).values()
        )


def extract_field_columns(spec: FileSpec) -> dict[str, Column]:
    """Extract columns from records joined to their headers. Empty and missing fields become ''."""
    return {
        name: expr(f"coalesce(get(fields, layout[{index}]), '')").alias(name)
        for index, name in enumerate(spec.columns)
    }


class Landing:
    """A landing folder whose listing is cached on first access. Only executors read the files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)

    @cached_property
    def deliveries(self) -> dict[str, list[FileEntry]]:
        """Mapping from each delivery name to the required files present in that delivery."""
        entries = self._files.list(self.path)
        if root_files := _filter_required_files(entries):
            return {self.path.rpartition("/")[2]: root_files}
        folders = (entry for entry in entries if entry.is_folder)
        return {
            folder.name: _filter_required_files(self._files.list(folder.path))
            for folder in folders
        }

    def paths(self, *specs: FileSpec) -> list[str]:
        """Return the paths of files matching `specs` (default: all three) in every delivery."""
        names = {spec.name for spec in specs or DELIVERY_FILES}
        return [
            file.path
            for files in self.deliveries.values()
            for file in files
            if file.name in names
        ]

    def lacking(self, folder: str) -> list[str]:
        """Return the names of the required files missing from a delivery."""
        present = {file.name for file in self.deliveries[folder]}
        return [spec.name for spec in DELIVERY_FILES if spec.name not in present]

    def required_files(self) -> DataFrame:
        """Return one row per delivery and required file: `folder`, `file_name` and `present`."""
        schema = pa.schema(
            {"folder": pa.string(), "file_name": pa.string(), "present": pa.bool_()}
        )
        rows = [
            dict(
                zip(
                    schema.names,
                    (folder, spec.name, spec.name not in self.lacking(folder)),
                )
            )
            for folder in self.deliveries
            for spec in DELIVERY_FILES
        ]
        return self.spark.createDataFrame(pa.Table.from_pylist(rows, schema))

    def missing_inputs(self) -> DataFrame:
        """Return the `folder` and `file_name` of every missing required file."""
        return self.required_files().filter(~col("present")).drop("present")

    def read(self, *specs: FileSpec) -> DeliveredFiles:
        """Read the files matching `specs` (default: all three) from every delivery."""
        return DeliveredFiles.read(self.spark, self.paths(*specs))

    def scan_transactions_csv(self) -> DataFrame:
        """Read transaction records from all deliveries, regardless of validation status."""
        return self.read(TRANSACTIONS_FILE).rows(TRANSACTIONS_FILE)

    def scan_customers_csv(self) -> DataFrame:
        """Read customer records from all deliveries, regardless of validation status."""
        return self.read(CUSTOMERS_FILE).rows(CUSTOMERS_FILE)

    def fingerprint(self) -> str:
        """Return a digest that changes when a required file is added, removed or redelivered."""
        return hashlib.sha256(repr(self.deliveries).encode()).hexdigest()


def parse_file_listing(listing: DataFrame) -> DataFrame:
    """Parse each `path` in a file listing into `folder` and `file_name`, marked as `present`."""
    return listing.select(*_file_key(col("path")), lit(True).alias("present"))


def _filter_required_files(entries: Sequence[FileEntry]) -> list[FileEntry]:
    names = {spec.name for spec in DELIVERY_FILES}
    return [entry for entry in entries if entry.name in names and not entry.is_folder]


def _file_key(path: Column) -> list[Column]:
    folder = substring_index(substring_index(path, "/", -2), "/", 1)
    return [folder.alias("folder"), substring_index(path, "/", -1).alias("file_name")]

"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files first, so a failed job would lose the data. Instead,
each write goes to a new folder, its key constraints are validated, and only then is it committed
by a small version file:

    <table>/write=<unique>/...     immutable data files
    <table>/_versions/<n>.json     the folders of version n; the highest n is current

Merges are merge-on-read: they write only inserted and updated rows, and record the replaced rows
in a separate delete folder. Readers filter out the replaced rows with a single anti-join.

A table supports one writer at a time and any number of readers. Never delete version files.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, map_from_arrays

from tallyhouse.operators.constraints import (
    conform_to_schema,
    enforce_keys,
    enforce_widths,
)
from tallyhouse.operators.joins import semi_join_on_keys
from tallyhouse.runtime.files import HadoopFileSystem, OwnedFolder, escape_glob
from tallyhouse.runtime.session import side_by_side
from tallyhouse.schemas import TableSpec

# Once a table has this many folders, a write first compacts the most recent small ones.
MAX_FOLDERS = 24

# A row takes about four times as many bytes in a shuffle as in a file, so partitions of at least
# this size are each compacted by a separate, shuffle-free job into files of about FILE_BYTES.
LARGE_PARTITION_BYTES = 1 << 20
FILE_BYTES = 64 << 20

# For the same reason, a merge of at least this many rows is written unclustered, then compacted.
LARGE_MERGE_ROWS = 1_000_000

_COMPRESSION = "zstd"

# Write folders are named like partitions so that Spark discovers the real partitions below them.
_WRITE = "write"

_written_in_this_run: dict[str, OwnedFolder] = {}


class LoadId(NamedTuple):
    """Idempotency key for a write: batch number `sequence` from `source`."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data paths and the latest batch committed from each source.

    `paths` are ordered oldest first and are relative to the table, except for external data.
    `replaced` maps a merge's path to its delete folder, which holds the older rows that the merge
    replaced, matched on `merge_key`.
    """

    number: int = 0
    paths: Sequence[str] = ()
    loads: Mapping[str, int] = field(default_factory=dict)
    replaced: Mapping[str, str] = field(default_factory=dict)
    merge_key: Sequence[str] = ()

    def holds(self, load: LoadId | None) -> bool:
        return load is not None and self.loads.get(load.source, -1) >= load.sequence

    def plus(self, path: str, replaced: str | None = None) -> TableVersion:
        delete_paths = {**self.replaced, path: replaced} if replaced else self.replaced
        return replace(self, paths=[*self.paths, path], replaced=delete_paths)

    def only(self, paths: Sequence[str]) -> TableVersion:
        delete_paths = {
            path: self.replaced[path] for path in paths if path in self.replaced
        }
        return replace(self, paths=paths, replaced=delete_paths)


class Table:
    """A versioned table with a fixed schema. A table that was never written reads as empty.

    Every write accepts `strict`, which rejects the whole write if any input string is too long.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._files = HadoopFileSystem(spark, path)
        self.path = self._files.qualified(path)

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, by default the current one. Version 0 means no table yet."""
        if number is None:
            number = self._current_number()
        if number == 0:
            return TableVersion()
        metadata = json.loads(self._files.read_text(self._version_file(number)))
        del metadata["schema"]
        return TableVersion(**metadata)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later commits do not affect it."""
        return self._read(version or self.version(), lambda path: [path])

    def read_last_change(self) -> DataFrame:
        """Read the rows that the latest merge or append added (`sign` 1) and replaced (-1)."""
        version = self.version()
        last_write = version.only(version.paths[-1:])
        added = self._scan(last_write.paths).withColumn("sign", lit(1))
        return added.union(
            self._scan(last_write.replaced.values()).withColumn("sign", lit(-1))
        )

    def create(self, external_path: str | None = None) -> None:
        """Create the table if absent, either empty or referencing Parquet at `external_path`."""
        if not self.exists():
            paths = (
                [HadoopFileSystem(self.spark, external_path).qualified(external_path)]
                if external_path
                else []
            )
            self._publish(TableVersion(paths=paths))

    def replace(
        self,
        rows: DataFrame,
        load: LoadId | None = None,
        strict: bool = False,
        keyed: bool = False,
    ) -> None:
        """Overwrite the table with `rows` and reset its load history to just `load`.

        `keyed` skips key validation, for rows that were just grouped or numbered by the key.
        """
        if strict:
            enforce_widths(rows, self.spec)
        self._publish(
            TableVersion(self._current_number(), [self._write(rows, keyed=keyed)]), load
        )

    def append(
        self, rows: DataFrame, load: LoadId | None = None, strict: bool = False
    ) -> None:
        """Append `rows` to the table."""
        if base := self._begin(rows, load, strict):
            self._publish(base.plus(self._write(rows, beside=base)), load)

    def merge(
        self,
        source: DataFrame,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        load: LoadId | None = None,
        strict: bool = False,
        offered_rows: int | None = None,
    ) -> None:
        """Replace the existing rows that match `source` on `key` with `merge_fn(matched)`.

        Matching is null-safe, and `merge_fn` may insert rows for any source key. No other rows are
        written. Pass the source row count as `offered_rows`, if known, to avoid an extra scan.
        """
        base = self._begin(source, load, strict)
        if not base:
            return
        if base.replaced and list(base.merge_key) != list(key):
            base = self._fold(base, 0)
        base = replace(base, merge_key=list(key))
        if self.spec.partition_by and offered_rows is None:
            offered_rows = source.count()
        matched, delete_path = self._scan([]), None
        if base.paths:
            rows_to_replace = semi_join_on_keys(
                self.read(base), source, key, offered_rows
            )
            delete_path = self._write(rows_to_replace, keyed=True)
            matched = self._scan([delete_path])

        # Only a unique key that does not include the merge key can conflict with an unmatched row.
        may_conflict = any(
            not set(key) <= set(unique_key) for unique_key in self.spec.keys
        )
        write = (
            partial(self._write, beside=base, replaced=delete_path)
            if may_conflict
            else self._write
        )
        rows = conform_to_schema(merge_fn(matched), self.spec)
        if self.spec.partition_by and offered_rows >= LARGE_MERGE_ROWS:
            uncompacted_path = write(rows)
            path = self._compacted(TableVersion(paths=[uncompacted_path]))
            _written_in_this_run.pop(self._located(uncompacted_path)).remove()
        else:
            path = write(self.clustered(rows))
        self._publish(base.plus(path, delete_path), load)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        load: LoadId | None = None,
        strict: bool = False,
    ) -> None:
        """Insert `changes`, replacing all existing rows with the same keys."""
        self.merge(changes, key, lambda matched: changes, load, strict)

    def compact(self) -> None:
        """Compact the small files left by appends and merges into one folder, applying deletes."""
        base = self.version()
        if len(base.paths) > 1:
            self._publish(self._fold(base, 0))

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition is written as a few evenly sized files."""
        return (
            rows.hint("rebalance", *self.spec.partition_by)
            if self.spec.partition_by
            else rows
        )

    def unused_folders(self, keep: int = 0) -> list[str]:
        """List write folders not referenced by the current or the previous `keep` versions."""
        current = self._current_number()
        retained = map(self.version, range(max(current - keep, 0), current + 1))
        referenced = {
            _top_level_folder(path)
            for v in retained
            for path in (*v.paths, *v.replaced.values())
        }
        write_folders = (
            entry
            for entry in self._files.list(self.path)
            if _is_managed_path(entry.name)
        )
        return [entry.path for entry in write_folders if entry.name not in referenced]

    def expire(self, keep: int = 0) -> list[str]:
        """Delete the unused folders written by this run and return the remaining unused ones.

        Deleting those is left to the storage owner. Must not run concurrently with a write.
        """
        for path in self.unused_folders(keep):
            if path in _written_in_this_run:
                _written_in_this_run.pop(path).remove()
        return self.unused_folders(keep)

    def _begin(
        self, source: DataFrame, load: LoadId | None, strict: bool
    ) -> TableVersion | None:
        """Return a write's base version, compacted if needed, or None if `load` is committed."""
        base = self.version()
        if base.holds(load):
            return None
        if strict:
            enforce_widths(source, self.spec)
        if len(base.paths) < MAX_FOLDERS:
            return base
        # Recompact a folder only with at least as much newer data, to bound write amplification.
        sizes = [self._files.size(self._located(path)) for path in base.paths]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return self._fold(base, start)

    def _fold(self, base: TableVersion, start: int) -> TableVersion:
        """Return an equivalent version with the folders from index `start` compacted into one."""
        older = base.only(base.paths[:start])
        newer = base.only(base.paths[start:])
        deletes = TableVersion(paths=list(newer.replaced.values()))
        delete_path = (
            self._compacted(deletes) if older.paths and deletes.paths else None
        )
        return older.plus(self._compacted(newer), delete_path)

    def _compacted(self, version: TableVersion) -> str:
        """Rewrite `version` to a new folder with a few files per partition and return its name.

        Deletes are recorded in the replaced row's partition, so partitions can be rewritten
        independently. Only small partitions are shuffled, unless the version includes external
        data, whose layout is unknown. In that case all of them are.
        """
        list_partitions = cache(self._partitions)
        sizes = Counter()
        if all(map(_is_managed_path, version.paths)):
            for path in version.paths:
                for name in list_partitions(path):
                    sizes[name] += self._files.size(self._located(path + name))
        large_partitions = [
            name for name, size in sizes.most_common() if size >= LARGE_PARTITION_BYTES
        ]

        def read_partitions(names: set[str]) -> DataFrame:
            return self._read(
                version,
                lambda path: [
                    path + suffix for suffix in list_partitions(path) & names
                ],
            )

        def compact_partition(name: str, folder: str) -> None:
            rows = read_partitions({name}).drop(*self.spec.partition_by)
            num_files = min(math.ceil(sizes[name] / FILE_BYTES), len(rows.inputFiles()))
            rows.coalesce(num_files).write.parquet(
                folder + name, compression=_COMPRESSION
            )

        with self._new_folder() as output_folder:
            small_partitions = sizes.keys() - large_partitions
            if small_partitions or not large_partitions:
                remaining_rows = (
                    read_partitions(small_partitions)
                    if large_partitions
                    else self.read(version)
                )
                self._store(
                    remaining_rows.hint("rebalance", *self.spec.partition_by),
                    output_folder,
                )
            jobs = (
                partial(compact_partition, name, self._located(output_folder))
                for name in large_partitions
            )
            side_by_side(
                self.spark, *jobs, at_once=self.spark.sparkContext.defaultParallelism
            )
        return output_folder

    def _partitions(self, path: str) -> set[str]:
        """List the partition path suffixes under a write folder, such as '/year=1/month=2'."""
        suffixes = {""}
        for column in self.spec.partition_by:
            suffixes = {
                f"{suffix}/{entry.name}"
                for suffix in suffixes
                for entry in self._files.list(self._located(path + suffix))
                if entry.name.startswith(f"{column}=")
            }
        return suffixes

    def _read(
        self, version: TableVersion, within: Callable[[str], Sequence[str]]
    ) -> DataFrame:
        """Read `version` with deletes applied, scanning the paths `within` selects per folder."""
        write_order = {
            scan_path: i
            for i, path in enumerate(version.paths)
            for scan_path in within(path)
        }
        delete_order = {
            scan_path: version.paths.index(path)
            for path, delete_path in version.replaced.items()
            for scan_path in within(delete_path)
        }
        if not delete_order:
            return self._scan(write_order)
        rows = self._scan(write_order, _age(write_order)).alias("rows")
        deletes = self._scan(delete_order, _age(delete_order)).alias("gone")
        key_conditions = [
            expr(f"rows.{name} <=> gone.{name}") for name in version.merge_key
        ]
        current = rows.join(
            deletes, [*key_conditions, expr("rows._age < gone._age")], "left_anti"
        )
        return current.drop("_age").toDF(*self.spec.columns)

    def _scan(self, paths: Collection[str], *extra_columns: Column) -> DataFrame:
        managed_paths = [path for path in paths if _is_managed_path(path)]
        external_paths = [path for path in paths if not _is_managed_path(path)]
        scans = [
            self.spark.read.schema(f"{self.spec.ddl}, {_WRITE} string").load(
                [escape_glob(self._located(path)) for path in group],
                "parquet",
                **options,
            )
            for group, options in (
                (managed_paths, {"basePath": self.path}),
                (external_paths, {}),
            )
            if group
        ]
        if not scans:
            null_columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.spec.types.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
        return reduce(
            DataFrame.union,
            (scan.select(*self.spec.columns, *extra_columns) for scan in scans),
        )

    def _write(
        self,
        rows: DataFrame,
        beside: TableVersion = TableVersion(),
        replaced: str | None = None,
        keyed: bool = False,
    ) -> str:
        """Write rows to a new folder and, unless `keyed`, validate keys across it and `beside`."""
        with self._new_folder() as folder:
            self._store(rows, folder)
            if self.spec.keys and not keyed:
                enforce_keys(self.read(beside.plus(folder, replaced)), self.spec)
        return folder

    def _store(self, rows: DataFrame, path: str) -> None:
        conform_to_schema(rows, self.spec).write.parquet(
            self._located(path),
            partitionBy=self.spec.partition_by,
            compression=_COMPRESSION,
        )

    @contextmanager
    def _new_folder(self) -> Iterator[str]:
        """Yield the name of a new write folder, and delete the folder if the block raises."""
        folder = self._files.new_folder(self.path, f"{_WRITE}=w")
        try:
            yield folder.path.rpartition("/")[2]
        except Exception:
            folder.remove()
            raise
        _written_in_this_run[folder.path] = folder

    def _publish(self, pending: TableVersion, load: LoadId | None = None) -> None:
        """Commit `pending`, which still carries its base version's number, as the next version."""
        loads = {**pending.loads, load.source: load.sequence} if load else pending.loads
        version = replace(pending, number=pending.number + 1, loads=loads)
        metadata_json = json.dumps(
            {**asdict(version), "schema": self.spec.ddl}, indent=1
        )
        self._files.write_text(self._version_file(version.number), metadata_json)

    def _current_number(self) -> int:
        """Find the latest version by exponential search. Numbers have no gaps, so skip listing."""
        number, step = 0, 1
        while step:
            if self._files.exists(self._version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

    def _located(self, path: str) -> str:
        return f"{self.path}/{path}" if _is_managed_path(path) else path

    def _version_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"


def _is_managed_path(path: str) -> bool:
    return path.startswith(f"{_WRITE}=")


def _top_level_folder(path: str) -> str:
    return path.partition("/")[0]


def _age(write_order: Mapping[str, int]) -> Column:
    """Return the index of each row's write. External data has no write folder and sorts first."""
    index_by_id = {
        _top_level_folder(path).partition("=")[2]: i
        for path, i in write_order.items()
        if _is_managed_path(path)
    }
    lookup = map_from_arrays(lit(list(index_by_id)), lit(list(index_by_id.values())))
    return coalesce(lookup[col(_WRITE)], lit(-1)).alias("_age")

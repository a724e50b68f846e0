"""Test that table writes are atomic."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tallyhouse.errors import (
    ConstraintViolation,
    TallyhouseError,
    ColumnLengthViolation,
)
from tallyhouse.plans.maintenance import run_maintenance
from tallyhouse.runtime.scratch import materialize, scratch_path, short_lived_scratch
from tallyhouse.schemas import DIM_CUSTOMER, TableSpec
from tallyhouse.sources import tables
from tallyhouse.sources.tables import LoadId, Table
from tests.building import to_sorted_tuples, make_dataframe

SPEC = TableSpec(
    "test",
    "things",
    {"id": "bigint", "code": "string", "part": "int"},
    primary_key=("id",),
    unique_key=("code",),
    partition_by=("part",),
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "odd [name] 100%"), SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(
        spark, SPEC, (dict(zip(SPEC.columns, row)) for row in values)
    )


def rows_on_disk(table):
    files = Path(table.path.removeprefix("file:")).rglob("part-*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


def count_files_per_partition(table, subdir=""):
    files = Path(table.path.removeprefix("file:"), subdir).rglob("part-*.parquet")
    return sorted(Counter(file.parent for file in files).values())


def make_incompressible_df(spark, num_rows, partition_expr="id % 2"):
    """Build a DataFrame that compresses poorly: 20,000 rows take over a megabyte."""
    return spark.range(num_rows).selectExpr(
        "id", "sha2(string(id), 512) code", f"int({partition_expr}) part"
    )


def test_unwritten_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(SPEC.types.items())
    assert table.read().count() == 0


def test_replace_preserves_snapshot_for_existing_readers(table, rows):
    table.replace(rows((1, "a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert to_sorted_tuples(snapshot_df) == [(1, "a", 1)]
    assert to_sorted_tuples(table.read()) == [(2, "a", 1)]
    assert table.unused_folders() == [
        f"{table.path}/{path}" for path in table.version(1).paths
    ]


def test_create_preserves_existing_rows(table, rows):
    table.replace(rows((1, "a", 1)))
    table.create()
    assert table.read().count() == 1


def test_failed_write_rolls_back_without_orphan_files(spark, table, rows):
    table.replace(rows((1, "a", 1)))
    failing_col = when(col("id") == 900, raise_error("disk on fire")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(1000).select(
                "id", failing_col.alias("code"), lit(1).alias("part")
            )
        )
    assert to_sorted_tuples(table.read()) == [(1, "a", 1)]
    assert table.unused_folders() == []


@pytest.mark.parametrize(
    "bad", [[(2, "b", 1), (2, "c", 2)], [(None, "b", 1)], [(2, "b", 1), (3, "b", 1)]]
)
def test_key_constraint_violations_are_not_committed(table, rows, bad):
    table.replace(rows((1, "a", 1)))
    with pytest.raises(ConstraintViolation, match="test.things"):
        table.replace(rows(*bad))
    assert to_sorted_tuples(table.read()) == [(1, "a", 1)]


def test_unique_key_allows_multiple_nulls(table, rows):
    table.replace(rows((1, None, 1), (2, None, None)))
    assert to_sorted_tuples(table.read()) == [(1, None, 1), (2, None, None)]


def test_append_validates_keys_against_existing_rows(table, rows):
    table.append(rows((1, "a", 1)))
    with pytest.raises(ConstraintViolation):
        table.append(rows((1, "b", 2)))


def test_upsert_validates_unique_key_against_unchanged_rows(table, rows):
    table.replace(rows((1, "a", 1), (2, "b", 2)))
    with pytest.raises(ConstraintViolation):
        table.upsert(rows((2, "a", 2)), ["id"])


def test_writes_are_idempotent_per_load_id(table, rows):
    for sequence in (0, 1, 1, 0):
        table.append(rows((sequence, None, 1)), LoadId("feed", sequence))
    table.compact()
    table.upsert(rows((1, "again", 1)), ["id"], LoadId("feed", 1))
    assert to_sorted_tuples(table.read()) == [(0, None, 1), (1, None, 1)]
    assert len(table.version().paths) == 1


@pytest.mark.parametrize("history", [1_000, 10_000])
def test_merge_write_volume_is_independent_of_table_size(spark, table, rows, history):
    table.replace(spark.range(history).selectExpr("id", "id AS code", "id % 3 AS part"))
    table.upsert(rows((1, "moved", 7), (2, "moved too", None), (-1, "new", 0)), ["id"])
    assert rows_on_disk(table) == history + 3 + 2
    assert table.read().count() == history + 1
    assert to_sorted_tuples(table.read().filter("id < 3 AND part > 0")) == [
        (1, "moved", 7)
    ]
    expected_changes = [(-1, 1), (1, -1), (1, 1), (2, -1), (2, 1)]
    assert to_sorted_tuples(table.read_last_change(), "id", "sign") == expected_changes


def test_small_writes_are_compacted_without_rewriting_base_files(
    spark, table, rows, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.replace(spark.range(5_000).selectExpr("id", "id AS code", "0 AS part"))
    for step, updated_id in enumerate([1, 2, 1, 3]):
        table.upsert(rows((updated_id, f"step {step}", 0)), ["id"])
    assert len(table.version().paths) == 3
    assert table.version().paths[0] == table.version(1).paths[0]
    expected_codes = [("0",), ("4",), ("step 1",), ("step 2",), ("step 3",)]
    assert to_sorted_tuples(table.read().filter("id < 5"), "code") == expected_codes


def test_merges_support_different_keys_and_null_safe_matching(table, rows):
    table.replace(rows((1, "a", 1), (2, None, 1)))
    table.upsert(rows((1, "b", 1)), ["id"])
    table.upsert(rows((3, None, 2)), ["code"])
    assert to_sorted_tuples(table.read()) == [(1, "b", 1), (3, None, 2)]


def test_maintenance_preserves_retained_versions_and_folders_from_other_runs(
    table, rows
):
    table.replace(rows((9, "gone", 1)))
    table.replace(rows((1, "a", 1), (2, "b", 1)))
    table.upsert(rows((2, "c", 1)), ["id"], LoadId("feed"))
    other_run_dir = Path(table.path.removeprefix("file:"), "write=wkilled")
    other_run_dir.mkdir()
    snapshot_df = table.read()

    assert run_maintenance(table, keep=1) == [f"file:{other_run_dir}"]
    assert (
        to_sorted_tuples(snapshot_df)
        == to_sorted_tuples(table.read())
        == [(1, "a", 1), (2, "c", 1)]
    )
    assert rows_on_disk(table) == 6
    compacted_version = table.version()
    assert run_maintenance(table, keep=0) == [f"file:{other_run_dir}"]
    assert rows_on_disk(table) == 2
    assert table.version() == compacted_version and compacted_version.holds(
        LoadId("feed")
    )


@pytest.mark.parametrize("partition_by, files", [(("part",), [1, 1]), ((), [1])])
def test_large_partitions_are_compacted_without_a_shuffle(
    spark, tmp_path, rows, jobs_of, partition_by, files
):
    table = Table(
        spark, str(tmp_path), SPEC.variant("things", partition_by=partition_by)
    )
    table.replace(make_incompressible_df(spark, 40_000))
    table.upsert(rows((1, "moved", 0), (2, "corrected", 0), (-1, "new", 1)), ["id"])
    rows_before = sorted(table.read().collect())

    job_ids = jobs_of(partial(run_maintenance, table, keep=0))
    tracker = spark.sparkContext.statusTracker()
    assert {len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids} == {1}
    assert sorted(table.read().collect()) == rows_before
    assert rows_on_disk(table) == len(rows_before) == 40_001
    assert count_files_per_partition(table) == files


def test_compaction_handles_rows_moved_between_large_small_and_null_partitions(
    spark, table, rows, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(tables, "FILE_BYTES", 1 << 20)
    table.replace(
        make_incompressible_df(spark, 40_000, "nullif(id % 2, 0)").union(
            rows((-1, "alone", 5))
        )
    )
    table.upsert(rows((1, "away", 7), (2, "away too", 1), (-1, "joined", None)), ["id"])
    table.upsert(rows((1, "back", 1), (3, "small", 8)), ["id"])
    rows_before = sorted(table.read().collect())

    assert run_maintenance(table, keep=0) == []
    assert sorted(table.read().collect()) == rows_before
    assert rows_on_disk(table) == len(rows_before) == 40_001
    assert (
        len(count_files_per_partition(table)) == 3
        and max(count_files_per_partition(table)) <= 2
    )


def test_compaction_rolls_back_when_one_partition_fails(
    spark, table, rows, monkeypatch
):
    table.replace(make_incompressible_df(spark, 40_000))
    table.append(rows((-1, "new", 1)))
    version_before = table.version()
    original_side_by_side = tables.side_by_side

    def failing_job():
        raise OSError("disk on fire")

    def run_with_failing_last_job(session, *jobs, **options):
        return original_side_by_side(session, *jobs[:-1], failing_job, **options)

    monkeypatch.setattr(tables, "side_by_side", run_with_failing_last_job)
    with pytest.raises(OSError, match="disk on fire"):
        table.compact()
    assert table.version() == version_before and table.unused_folders() == []
    assert table.read().count() == rows_on_disk(table) == 40_001


def test_large_merge_validates_constraints_and_writes_one_file_per_partition(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "LARGE_MERGE_ROWS", 40_000)
    table.replace(rows((1, "old", 9), (-1, "stays", 9)))
    updates_df = make_incompressible_df(spark, 40_000, "if(id % 9000 = 0, 5, id % 2)")
    table.upsert(updates_df, ["id"])
    assert count_files_per_partition(table, table.version().paths[-1]) == [1, 1, 1]
    assert table.unused_folders() == []
    with pytest.raises(ConstraintViolation):
        table.upsert(updates_df.union(rows((-2, "stays", 0))), ["id"])
    assert sorted(table.read().collect()) == [(-1, "stays", 9), *updates_df.collect()]


def test_strict_write_rejects_entire_batch_on_length_violation(spark, warehouse):
    table = warehouse.table(DIM_CUSTOMER)
    valid_row = {"customer_id": "C1", "phone": "😀" * 20 + "  "}
    invalid_batch = [
        {"customer_id": "C2", "phone": "5" * 21, "city": "x" * 51},
        {"customer_id": "C3"},
    ]
    invalid_batch_df = make_dataframe(spark, DIM_CUSTOMER, invalid_batch)
    table.replace(make_dataframe(spark, DIM_CUSTOMER, [valid_row]), strict=True)
    for write in (
        table.replace,
        table.append,
        partial(table.upsert, key=["customer_id"]),
    ):
        with pytest.raises(ColumnLengthViolation) as exc_info:
            write(invalid_batch_df, strict=True)
        assert (exc_info.value.rows, exc_info.value.columns) == (1, ["phone", "city"])
    assert to_sorted_tuples(table.read(), "phone") == [(valid_row["phone"],)]
    table.append(invalid_batch_df)
    assert table.read().count() == 3


def test_external_parquet_is_read_in_place_and_not_modified(table, rows, tmp_path):
    source_dir = tmp_path / "source"
    rows((1, "a", 1), (2, "b", 2)).write.parquet(str(source_dir))
    files_before = sorted(source_dir.iterdir())
    table.create(str(source_dir))
    table.append(rows((3, "c", 3)))
    table.upsert(rows((1, "z", 1)), ["id"])
    assert to_sorted_tuples(table.read()) == [(1, "z", 1), (2, "b", 2), (3, "c", 3)]
    assert sorted(source_dir.iterdir()) == files_before


def test_merge_fails_when_concurrent_writer_commits_first(table, rows):
    updates_df = rows((8, "slower", 1))

    def simulate_concurrent_write(matched_df):
        table.replace(rows((7, "faster", 1)))
        return updates_df

    with pytest.raises(FileExistsError):
        table.merge(updates_df, ["id"], simulate_concurrent_write)
    assert to_sorted_tuples(table.read()) == [(7, "faster", 1)]


def test_short_lived_scratch_removes_only_its_own_data(spark):
    long_lived_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        assert materialize(spark.range(2)).count() == 2
        scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file:")).parent
        assert scratch_dir.exists()
    assert not scratch_dir.exists()
    assert long_lived_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(TallyhouseError, match="spark.checkpoint.dir"):
        scratch_path(spark, "probe")

"""Helpers for running vectorized code in Spark tasks and managing intermediate results."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.texts import TextBatch
from tallyhouse.runtime.files import HadoopFileSystem, escape_glob
from tallyhouse.runtime.scratch import scratch_path, short_lived_scratch
from tallyhouse.runtime.session import get_shuffle_parallelism

CHUNK_BYTES = 1 << 20

# Tables with fewer bytes per core are repartitioned, as they may be a single row group.
_MIN_BYTES_PER_CORE = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so it need not be installed."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{scratch_path(spark, package_dir.name)}.zip"
        HadoopFileSystem(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it is too small to use them all otherwise."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return df.repartition(cores) if size_bytes < cores * _MIN_BYTES_PER_CORE else df


def block_count(spark: SparkSession, total_size: int | None, block_size: int) -> int:
    """Return the number of blocks needed for `total_size`, at least one per shuffle partition."""
    return max(
        get_shuffle_parallelism(spark), math.ceil((total_size or 0) / block_size)
    )


def lot(seed: int, *columns: Column | str) -> Column:
    """Hash `columns` to a pseudo-random number in [0, 1), stable across runs and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of `columns`, wide enough to distinguish trillions of rows."""
    halves = (lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2))
    return unhex(concat(*halves))


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[TextBatch], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `compute` to each chunk of whole texts.

    A null `text` is treated as empty and invalid UTF-8 as U+FFFD. Existing columns with the same
    names are replaced, and all others are preserved.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in TextBatch.of(batch).chunks(chunk_bytes):
                values = [
                    pa.array(col, field.type)
                    for col, field in zip(compute(chunk), fields)
                ]
                yield pa.StructArray.from_arrays(values, fields=fields)

    # Mark the UDF nondeterministic, or the optimizer copies it into every filter on its results.
    computed = compute_udf.asNondeterministic()(
        make_valid_utf8(F.col("text").cast("string"))
    )
    tmp_col = unused_column_name(docs)
    unpacked = {name: F.col(tmp_col)[name] for name in schema.names}
    return (
        repartition_if_small(docs)
        .withColumn(tmp_col, computed)
        .withColumns(unpacked)
        .drop(tmp_col)
    )


def unused_column_name(df: DataFrame, prefix: str = "added") -> str:
    """Return a column name longer than any in `df`, so it cannot collide."""
    return prefix + "_" * max(map(len, df.columns))


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join `lookup_df`, matching its first column to `key`, and add its other columns.

    The added columns are null for unmatched rows and replace columns of the same names.
    `lookup_df` should be materialized: both sides are then reshuffled, so AQE can split a hot key.
    """
    lookup_key, *names = lookup_df.columns
    join_key = unused_column_name(df, "key")
    tmp_col = unused_column_name(df)
    packed = lookup_df.select(
        F.col(lookup_key).alias(join_key), struct(*names).alias(tmp_col)
    )
    joined = df.withColumn(join_key, key).join(packed, join_key, "left")
    return joined.withColumns({name: F.col(tmp_col)[name] for name in names}).drop(
        join_key, tmp_col
    )


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` in shared scratch storage and delete its temporary files."""
    ship_library(spark)
    path = scratch_path(spark, "result")
    with short_lived_scratch(spark), _eager_shuffle_cleanup(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(escape_glob(path))


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files once it is materialized, not at a later GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

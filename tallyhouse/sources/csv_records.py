"""Read CSV files as numbered records, parallelizing even within a single large file.

Spark's CSV source is unsuitable for deliveries: it applies the first file's header to all files,
and in multiline mode it reads each file in a single task. Instead, files are read as text, split
by split, and window functions identify the lines that continue a quoted field.

Each line, and each split as a whole, is described by two flags: whether it ends inside quotes
when it starts outside them (`opens`), and when it starts inside them (`stays`). Each split is
evaluated for both start states; a pass over the one-row summaries of a file's splits then
resolves the actual state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.runtime.files import load_files

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"[^,]*+|(?!")[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?:{_FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}\z'
_SPLIT_KEY = ["path", "split_start"]


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per non-empty record: `path` (a URI), `record_no` and `record`.

    `record_no` is 0 for a file's first record, its header. `record` is the text without the
    line terminator, which may be LF or CRLF.
    """
    lines = _number_records(_read_lines(spark, paths))
    sorted_lines = array_sort(collect_list(struct("split_start", "position", "text")))
    multiline = (
        lines.filter("is_fragment")
        .groupBy("path", "record_no")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    single_line = lines.filter(~col("is_fragment") & col("has_text")).select(
        *multiline.columns
    )
    text = col("text")
    record = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return single_line.union(multiline).select(
        "path", "record_no", record.alias("record")
    )


def split_fields(record: Column) -> Column:
    """Split a record into fields. Quoted fields may contain commas, doubled quotes and newlines."""

    def unquote(field: Column) -> Column:
        # After the opening quote, each match unescapes a doubled quote or drops the closing quote.
        value = regexp_replace(
            field, r'(?:\A"|\G)([^"]*+)(?:"(")|"?((?s:.*)))', "$1$2$3"
        )
        return when(field.startswith('"'), value).otherwise(field)

    pattern = lit(rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)')
    fields = transform(regexp_extract_all(concat(lit(","), record), pattern), unquote)
    return when(record.contains('"'), fields).otherwise(split(record, ","))


def format_record(columns: Sequence[str]) -> Column:
    """Format columns as a CSV record, with minimal quoting and nulls as empty fields."""

    def format_field(column: str) -> Column:
        text = coalesce(col(column).cast("string"), lit(""))
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike('[,"\r\n]'), quoted).otherwise(text)

    return concat_ws(",", *map(format_field, columns))


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    # `position` only orders lines within a split, so the ordering is stable across task retries.
    lines = load_files(spark.read.format("text").option("lineSep", "\n"), paths).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )
    text = col("text")
    has_quote = text.contains('"')
    return lines.repartition(*_SPLIT_KEY).withColumns(
        {
            "has_text": ~text.isin("", "\r"),
            "opens": has_quote & text.rlike(_ENDS_IN_QUOTES_PATTERN),
            "stays": ~has_quote | concat(lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add each line's `record_no` and flag the fragments of multiline records."""
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    lines = _propagate_quote_state(lines, split_window)
    lines = lines.join(_compute_split_start_states(lines), _SPLIT_KEY)
    split_state = col("split_begins_in_quotes")
    running_window = split_window.rowsBetween(Window.unboundedPreceding, 0)
    records_started = count_if(_begins_record(split_state)).over(running_window)
    return lines.withColumns(
        {
            "record_no": col("earlier_records") + records_started - 1,
            "is_fragment": _begins_in_quotes(split_state)
            | _ends_in_quotes(split_state),
        }
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state and the number of records that start before it."""
    outside, inside = lit(False), lit(True)
    splits = lines.groupBy(*_SPLIT_KEY).agg(
        max_by(_ends_in_quotes(outside), "position").alias("opens"),
        max_by(_ends_in_quotes(inside), "position").alias("stays"),
        count_if(_begins_record(outside)).alias("if_outside"),
        count_if(_begins_record(inside)).alias("if_inside"),
    )
    file_window = Window.partitionBy("path").orderBy("split_start")
    in_quotes = _begins_in_quotes(outside)
    record_count = when(in_quotes, col("if_inside")).otherwise(col("if_outside"))
    running_total = F.sum(record_count).over(
        file_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return _propagate_quote_state(splits, file_window).select(
        *_SPLIT_KEY,
        in_quotes.alias("split_begins_in_quotes"),
        (running_total - record_count).alias("earlier_records"),
    )


def _propagate_quote_state(segments: DataFrame, order: WindowSpec) -> DataFrame:
    """Accumulate the quote state transitions of the preceding segments in a window.

    A segment (a line or a split) preserves the state, flips it, or forces it to a fixed value.
    `flipped` is true if the number of preceding flips is odd. `forced` is the effective initial
    state of the window implied by the last forcing segment, or null if there is none.
    """
    opens, stays = col("opens"), col("stays")
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    with_flips = segments.withColumn(
        "flipped", count_if(opens & ~stays).over(preceding) % 2 == 1
    )
    forced = when(opens == stays, opens != col("flipped"))
    return with_flips.withColumn(
        "forced", last(forced, ignorenulls=True).over(preceding)
    )


def _begins_in_quotes(initial_state: Column) -> Column:
    return coalesce("forced", initial_state) != col("flipped")


def _ends_in_quotes(initial_state: Column) -> Column:
    return when(_begins_in_quotes(initial_state), col("stays")).otherwise(col("opens"))


def _begins_record(initial_state: Column) -> Column:
    return col("has_text") & ~_begins_in_quotes(initial_state)

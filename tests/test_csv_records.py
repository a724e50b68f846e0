"""The CSV reader matches Python's `csv` module regardless of input split boundaries."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.sources.csv_records import format_record, read_records, split_fields


def read_back(spark, input_dir):
    records_df = read_records(spark, [str(path) for path in input_dir.iterdir()])
    rows = records_df.select("path", "record_no", split_fields(col("record"))).collect()
    return sorted(
        (path.rpartition("/")[2], record_no, fields) for path, record_no, fields in rows
    )


def expected_records(file_contents):
    return sorted(
        (name, record_no, fields)
        for name, text in file_contents.items()
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    )


def write_files(output_dir, file_contents):
    for name, text in file_contents.items():
        (output_dir / name).write_bytes(text.encode())


@pytest.mark.parametrize("split_bytes", ["128m", "97b"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_well_formed_files(spark, configure, tmp_path, split_bytes, line_end):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(3)
    fragments = ["a", " ", ",", '"', "\n", "\n\n", "\r\n", "\\", "é", "😀", "x\n" * 120]
    file_contents = {}
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator=line_end).writerows(
            [
                "".join(rng.choices(fragments, k=rng.randrange(3)))
                for _ in range(rng.randrange(5))
            ]
            for _ in range(40)
        )
        file_contents[f"{quoting}.csv"] = buffer.getvalue()
    write_files(tmp_path, file_contents)
    assert read_back(spark, tmp_path) == expected_records(file_contents)


@pytest.mark.parametrize("split_bytes", ["128m", "61b"])
def test_parses_files_with_malformed_quoting(spark, configure, tmp_path, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(4)
    # Random input that is deliberately malformed CSV.
    file_contents = {
        f"{n}.csv": "".join(rng.choices('aa,,"\n ', k=500)) + "z" for n in range(8)
    }
    write_files(tmp_path, file_contents)
    assert read_back(spark, tmp_path) == expected_records(file_contents)


def test_quote_in_unquoted_field_does_not_merge_records(spark, tmp_path):
    write_files(tmp_path, {"a.csv": 'item,size\nnail,5"\nscrew,3\n'})
    fields = [fields for _, _, fields in read_back(spark, tmp_path)]
    assert fields == [["item", "size"], ["nail", '5"'], ["screw", "3"]]


def test_parses_very_long_fields(spark, tmp_path):
    value = 'a"b,' * 50_000
    write_files(tmp_path, {"a.csv": '"' + value.replace('"', '""') + '",end\n'})
    assert read_back(spark, tmp_path) == [("a.csv", 0, [value, "end"])]


def test_format_record_matches_csv_module(spark):
    values = [
        "plain",
        " padded ",
        "#hash",
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r",
        "",
        None,
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    columns = {f"c{i}": lit(value) for i, value in enumerate(values)}
    record = (
        spark.range(1)
        .withColumns(columns)
        .select(format_record(list(columns)))
        .first()[0]
    )
    assert record + "\r\n" == buffer.getvalue()

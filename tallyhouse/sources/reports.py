"""Export reports as single CSV files for use in spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.marts import category_summary, monthly_report
from tallyhouse.runtime.files import HadoopFileSystem, escape_glob
from tallyhouse.sources.csv_records import format_record, read_records

MONTHLY_REPORT = "monthly_volume_report.csv"
CATEGORY_REPORT = "top_categories_report.csv"


def export_monthly_csv(monthly_mart: DataFrame, export_dir: str) -> str:
    """Export the monthly mart in calendar order and return the file's path."""
    return write_report(monthly_report(monthly_mart), export_dir, MONTHLY_REPORT)


def export_categories_csv(daily_mart: DataFrame, export_dir: str) -> str:
    """Export the daily mart's totals per category, highest spend first; return the file's path."""
    return write_report(category_summary(daily_mart), export_dir, CATEGORY_REPORT)


def write_report(report: DataFrame, export_dir: str, file_name: str) -> str:
    """Write a report, sorted by its `place` column, as one UTF-8 file with CRLF line endings.

    The file atomically replaces any previous export. Records are formatted here because Spark's
    CSV writer alters line breaks inside values. A single task writes the file, which is fine for
    reports with one row per month or category.
    """
    spark = report.sparkSession
    columns = [column for column in report.columns if column != "place"]
    header = spark.range(1).select(
        lit(0).alias("place"), lit(",".join(columns)).alias("line")
    )
    lines = header.union(report.select("place", format_record(columns)))

    fs = HadoopFileSystem(spark, export_dir)
    temp_dir = fs.new_folder(export_dir, "_draft-")
    output_path = f"{export_dir}/{file_name}"
    try:
        sorted_lines = lines.repartition(1).sortWithinPartitions("place").select("line")
        sorted_lines.write.text(temp_dir.path, compression="none", lineSep="\r\n")
        (part_file,) = fs.find_files(f"{escape_glob(temp_dir.path)}/part-*")
        fs.rename(part_file, output_path, overwrite=True)
    finally:
        temp_dir.remove()
    return output_path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file's records, header included, as `line_no` (1-based) and `line_text`."""
    return read_records(spark, [path]).select(
        (col("record_no") + 1).alias("line_no"), col("record").alias("line_text")
    )

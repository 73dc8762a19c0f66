"""CSV files whose quoted fields may hold line breaks, read as records however the files are split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.running import total_before
from spokewise.sources.price_files import read_text_lines
from spokewise.sources.weather_csv import parse_weather_csv


def csv_records(lines: DataFrame, lines_per_task: int = 100_000) -> DataFrame:
    """Join the physical lines of ``lines(source_file, line_no, line)`` into records.

    Returns source_file, record_no (from 1, the header included) and record, with '\\n' for each line
    break in it. A line continues the record before it if an odd number of quotes comes before it in its
    file; a doubled quote counts twice and changes nothing. These numbers are carried from one
    range of lines to the next, so large files are read by many tasks. Empty lines between
    records are skipped. A quote that is never closed makes the rest of its file one record.
    """
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    lines = total_before(lines.select("source_file", "line_no", "line"), "source_file", "line_no", quotes, "_quotes", lines_per_task)
    lines = lines.withColumn("_starts", F.col("_quotes") % 2 == 0).drop("_quotes").where("not _starts or line <> ''")
    lines = total_before(lines, "source_file", "line_no", F.col("_starts").cast("long"), "_records", lines_per_task)
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (lines.groupBy("source_file", (F.col("_records") + F.col("_starts").cast("long")).alias("record_no")).agg(parts.alias("parts"))
            .select("source_file", "record_no", F.array_join("parts.line", "\n").alias("record")))


def parse_weather_records(records: DataFrame) -> DataFrame:
    """Typed weather rows of ``csv_records``; ``record_no`` now counts from 1 behind the header.

    Fields are matched to each file's header by name; a column that a file lacks is null.
    """
    parsed = parse_weather_csv(records.withColumnsRenamed({"record_no": "line_no", "record": "line"}))
    return parsed.withColumn("line_no", F.col("line_no") - 1).withColumnRenamed("line_no", "record_no")


def read_weather_exports(spark: SparkSession, path: str) -> DataFrame:
    """All weather exports below ``path`` (any Hadoop-compatible path) as one table, one row per record."""
    return parse_weather_records(csv_records(read_text_lines(spark, path)))

"""Bike price files: headed text whose fields are split by ',', ';' or '|'."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.text import PRICE_DELIMITERS, field_at, split_fields
from spokewise.session import shared_dir

PRICE_FIELDS = 3


def split_price_lines(lines: DataFrame, delimiters: str = PRICE_DELIMITERS,
                      keep_line: bool = False) -> DataFrame:
    """Split each data line of ``lines(source_file, line_no, line)`` into three text fields.

    Line 1 of every file is its header and is skipped. The line splits at every
    delimiter into at most three fields, so the third keeps later delimiters
    ('8,B,800,25' gives '800,25'). Short rows are padded with nulls, empty fields
    are null, and nothing is trimmed. ``keep_line`` also keeps the raw line.
    """
    parts = split_fields(F.col("line"), delimiters, PRICE_FIELDS)
    extra = ["line"] if keep_line else []
    return (lines.where(F.col("line_no") > 1)
            .select("source_file", "line_no",
                    field_at(parts, 0).alias("bike_id"),
                    field_at(parts, 1).alias("manufacturer"),
                    field_at(parts, 2).alias("price_text"), *extra))


def read_whole_files(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Read every file of ``folder`` (any Hadoop-compatible URI) as one row per file.

    Columns: file_name (base name), byte_length, line_count (CR LF terminated lines)
    and content (the bytes decoded as UTF-8). Whole-file reads suit files of
    modest size; large line files belong in ``read_text_lines``.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(folder)
    content = F.decode(F.col("content"), "UTF-8")
    crlf = F.lit("\r\n")
    line_count = (F.length(content) - F.length(F.replace(content, crlf, F.lit("")))) / 2
    return files.select(
        F.regexp_extract("path", r"[^/]+$", 0).alias("file_name"),
        F.col("length").alias("byte_length"),
        line_count.cast("bigint").alias("line_count"),
        content.alias("content"),
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read headed text files line by line, keeping file order.

    Returns source_file (the full path, as files of different folders may share a
    name), line_no (1-based within each file) and line. Line numbers
    come from each split's block offset and the row position within the split, so
    a file read in many splits still numbers its lines in order; only the per-file
    line offsets of splits (one row per split) meet in a window.
    """
    shared_dir(spark)
    # Stored once, so that numbering and result see the same splits.
    raw = (spark.read.text(path)
           .select(F.col("_metadata.file_path").alias("source_file"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.regexp_replace("value", "\r$", "").alias("line")).checkpoint())
    per_split = (raw.groupBy("source_file", "block_start")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row")))
    w = Window.partitionBy("source_file").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("source_file", "block_start", "first_row",
                               F.coalesce(F.sum("n").over(w), F.lit(0)).alias("lines_before"))
    return (raw.join(offsets, ["source_file", "block_start"])
            .select("source_file",
                    (F.col("lines_before") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
                    "line"))

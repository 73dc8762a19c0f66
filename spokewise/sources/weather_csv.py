"""Quoted weather CSV downloads, one row per physical line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.numbers import AMOUNT
from spokewise.functions.text import csv_fields
from spokewise.operators.joins import broadcast_if_bounded

# At most this many files are broadcast as a header lookup; beyond it the
# header table is joined by a shuffle on the file name.
MAX_BROADCAST_FILES = 200_000


def parse_weather_csv(lines: DataFrame) -> DataFrame:
    """Typed rows of every data line of ``lines(source_file, line_no, line)``.

    Each file's line 1 is its header; data fields are matched to it by name, so
    files may order or add columns freely. Quoted fields keep their commas and
    ``""`` unescapes to ``"``. Empty fields are null.
    """
    parsed = lines.select("source_file", "line_no", csv_fields(F.col("line")).alias("fields"))
    headers = (parsed.where(F.col("line_no") == 1)
               .select("source_file", F.col("fields").alias("header")))
    data = parsed.where(F.col("line_no") > 1)
    joined = data.join(broadcast_if_bounded(headers, MAX_BROADCAST_FILES), "source_file", "left")

    def pick(name: str):
        return F.get(F.col("fields"), F.array_position(F.col("header"), F.lit(name)).cast("int") - 1)

    return joined.select(
        "source_file", "line_no",
        pick("name").alias("city"),
        pick("datetime").try_cast("date").alias("date"),
        pick("temp").try_cast(AMOUNT).alias("temperature"),
        pick("conditions").alias("conditions"),
        pick("description").alias("description"),
    )

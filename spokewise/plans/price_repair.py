"""Repair of price lines that split wrongly: the reading that fits the other lines best."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.numbers import PRICE_EUR, parse_decimal_comma
from spokewise.functions.text import PRICE_DELIMITERS
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.sources.price_files import split_price_lines

# A price as the files write it: digits with one decimal point.
POINTED_PRICE = r"\A([0-9]+\.[0-9]*|\.[0-9]+)\z"
# The price at the end of a line, after a delimiter; its point may have become a comma.
PRICE_AT_END = rf"(?s)\A(.*){PRICE_DELIMITERS}([0-9]+[.,][0-9]*|[.,][0-9]+)\z"


def line_readings(line: Column) -> Column:
    """Every way to read a line as id, maker and price: an array of bike_id, manufacturer, price_text and edits.

    The id ends at the first delimiter or at a slash before it; the price follows a delimiter, and what lies between
    is the maker. ``edits`` counts what must have gone wrong: a slash for a delimiter, each delimiter within the maker,
    a comma for the decimal point.
    """
    head, price = F.regexp_extract(line, PRICE_AT_END, 1), F.regexp_extract(line, PRICE_AT_END, 2)
    before = F.split(F.split(head, PRICE_DELIMITERS, 2)[0], "/")

    def reading(end: Column) -> Column:
        bike_id = F.array_join(F.slice(before, F.lit(1), end), "/")
        between = F.substring(head, F.length(bike_id) + 2, F.length(head))
        maker = F.regexp_replace(between, PRICE_DELIMITERS, "")
        edits = F.length(between) - F.length(maker) + (end < F.size(before)).cast("int") + price.contains(",").cast("int")
        return F.struct(bike_id.alias("bike_id"), maker.alias("manufacturer"), price.alias("price_text"), edits.alias("edits"))

    readings = F.transform(F.sequence(F.lit(1), F.size(before)), reading)
    return F.filter(readings, lambda r: (r.bike_id != "") & (r.manufacturer != ""))


def repair_price_lines(price_lines: DataFrame) -> DataFrame:
    """Typed price lines in which wrongly split ones are restored, marked ``repaired``.

    A line is sound if it has an id, a maker and a price with a decimal point, and stays as ``split_price_lines``
    reads it. Of the readings of any other line, one whose maker stands on sound lines wins, then the one with the fewest
    edits, then the more frequent maker. Lines without any reading stay as they are split. Each row of the
    input but the files' headers gives one row.
    """
    split = split_price_lines(price_lines, keep_line=True)
    is_sound = F.coalesce(F.col("bike_id").isNotNull() & F.col("manufacturer").isNotNull() & F.col("price_text").rlike(POINTED_PRICE), F.lit(False))
    sound, other = split.where(is_sound), split.where(~is_sound)
    makers = broadcast_if_bounded(sound.groupBy("manufacturer").agg(F.count("*").alias("lines")))
    # A reading depends on the text alone, so lines that repeat are read once.
    readings = other.select("line").distinct().select("line", F.inline(line_readings(F.col("line")))).join(makers, "manufacturer", "left")
    fit = F.struct(F.col("lines").isNotNull(), -F.col("edits"), "lines", "bike_id")
    best = readings.groupBy("line").agg(F.max_by(F.struct("bike_id", "manufacturer", "price_text"), fit).alias("best"))
    restored = other.join(best, "line", "left").select(
        "source_file", "line_no",
        *(F.when(F.col("best").isNull(), other[name]).otherwise(F.col(f"best.{name}")).alias(name) for name in ("bike_id", "manufacturer", "price_text")),
        F.col("best").isNotNull().alias("repaired"))
    both = sound.select("source_file", "line_no", "bike_id", "manufacturer", "price_text", F.lit(False).alias("repaired")).union(restored)
    return both.select("source_file", "line_no", "bike_id", "manufacturer",
                       parse_decimal_comma(F.col("price_text"), PRICE_EUR).alias("price_eur"), "repaired")

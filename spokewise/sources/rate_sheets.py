"""Daily exchange-rate sheets.

A sheet is one text document per requested day: a banner line 'dd.mm.yyyy #n'
naming the publication day, a header line, then one pipe-separated line per
currency: country|currency|amount|code|rate, where rate is the CZK price of
``amount`` units written with a decimal comma.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokewise.functions.numbers import QUOTE, RATE, parse_decimal_comma, round_significant, unit_rate

RATE_DIGITS = 10  # significant digits kept in a per-unit rate
SHEET_FIELD_SEP = r"\|"


def sheet_lines(body: Column) -> Column:
    """Non-empty lines of a body split at '\\n', a trailing '\\r' dropped."""
    lines = F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    return F.filter(lines, lambda l: l != "")


def latest_fetches(sheets: DataFrame) -> DataFrame:
    """One row per request_date: the fetch with the greatest fetched_at."""
    latest = F.max_by(F.struct("fetched_at", "body"), F.col("fetched_at"))
    return (sheets.groupBy("request_date").agg(latest.alias("s"))
            .select("request_date", "s.fetched_at", "s.body"))


def explode_sheet_lines(sheets: DataFrame) -> DataFrame:
    """One row per currency line (line 3 onward), with the banner and the fetch identity."""
    with_lines = sheets.select("request_date", "fetched_at", sheet_lines(F.col("body")).alias("lines"))
    return (with_lines
            .select("request_date", "fetched_at", F.get("lines", 0).alias("banner"),
                    F.posexplode("lines").alias("pos", "line"))
            .where(F.col("pos") >= 2)
            .select("request_date", "fetched_at", "banner",
                    F.split("line", SHEET_FIELD_SEP, -1).alias("f")))


def parse_rate_sheet_rows(sheets: DataFrame) -> DataFrame:
    """Typed currency lines of every fetched sheet, with banner date and sheet number."""
    rows = explode_sheet_lines(sheets)
    banner_date = F.substring_index("banner", " ", 1)
    return rows.select(
        "request_date", "fetched_at",
        F.try_to_timestamp(banner_date, F.lit("dd.MM.yyyy")).cast("date").alias("banner_date"),
        F.regexp_extract("banner", r"#\s*([0-9]+)", 1).try_cast("int").alias("sheet_no"),
        F.get("f", 0).alias("country"),
        F.get("f", 1).alias("currency"),
        F.get("f", 2).try_cast("bigint").alias("units"),
        F.get("f", 3).alias("currency_code"),
        parse_decimal_comma(F.get("f", 4), QUOTE).alias("quote"),
    )


def per_unit_rates(sheets: DataFrame) -> DataFrame:
    """date, currency_code, rate from one fetch per day.

    rate = quote / amount, rounded to ten significant digits (ties to even);
    an amount of 0 or an unparseable number gives a null rate.
    """
    rows = explode_sheet_lines(sheets)
    quote = parse_decimal_comma(F.get("f", 4), DecimalType(24, 12))
    units = F.get("f", 2).try_cast("bigint")
    rate = round_significant(unit_rate(quote, units), RATE_DIGITS, max_exponent=11)
    return rows.select(F.col("request_date").alias("date"),
                       F.get("f", 3).alias("currency_code"),
                       rate.try_cast(RATE).alias("rate"))

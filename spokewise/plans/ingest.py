"""Ingest jobs: raw feeds to one typed row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import as_date
from spokewise.functions.numbers import PRICE_EUR, parse_decimal_comma
from spokewise.operators.dedup import keep_last
from spokewise.plans.params import RATES_END, RATES_START
from spokewise.sources.price_files import split_price_lines
from spokewise.sources.rate_sheets import latest_fetches, parse_rate_sheet_rows, per_unit_rates
from spokewise.sources.tables import read_table
from spokewise.sources.weather_csv import parse_weather_csv

FILE_ORDER = ("source_file", "line_no")


def typed_price_lines(price_lines: DataFrame) -> DataFrame:
    """Split price lines with bike_id, manufacturer and an exact decimal price.

    A decimal comma is read as the decimal point; a missing or non-numeric price
    is null. No range check.
    """
    return split_price_lines(price_lines).select(
        "source_file", "line_no", "bike_id", "manufacturer",
        parse_decimal_comma(F.col("price_text"), PRICE_EUR).alias("price_eur"))


def ingest_bike_prices(price_lines: DataFrame) -> DataFrame:
    """One row per bike id (exact text; null ids form one group): its last line in file order."""
    last = keep_last(typed_price_lines(price_lines), ["bike_id"], FILE_ORDER)
    return last.select("bike_id", "manufacturer", "price_eur")


def ingest_rate_sheets(sheets: DataFrame, start=RATES_START, end=RATES_END) -> DataFrame:
    """One per-unit CZK rate per requested day in [start, end] and currency code.

    Only each day's latest fetch counts; rows carry the requested day, never the
    banner's publication day. An empty sheet gives no rows.
    """
    wanted = sheets.where(F.col("request_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return per_unit_rates(latest_fetches(wanted))


def ingest_weather(weather_lines: DataFrame) -> DataFrame:
    """One row per (city, date): the last line in file order, with conditions and description."""
    parsed = parse_weather_csv(weather_lines)
    last = keep_last(parsed, ["city", "date"], FILE_ORDER)
    return last.select("city", "date", "temperature", "conditions", "description")


def split_price_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_price_lines(read_table(spark, tables_dir, "bike_price_lines"))


def ingest_bike_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines"))


def ingest_rate_sheets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_rate_sheets(read_table(spark, tables_dir, "rate_sheets"))


def ingest_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_weather(read_table(spark, tables_dir, "weather_lines"))


def parse_rate_sheet_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rate_sheet_rows(read_table(spark, tables_dir, "rate_sheets"))


def parse_weather_csv_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_weather_csv(read_table(spark, tables_dir, "weather_lines"))


# Expected-result SQL (DuckDB, feed tables as views) stating what the ingest jobs return.

SPLIT_PRICE_LINES_SQL = r"""
SELECT source_file, line_no,
       nullif(p.a, '') AS bike_id, nullif(p.b, '') AS manufacturer, nullif(p.c, '') AS price_text
FROM (SELECT source_file, line_no,
             regexp_extract(line, '^([^,;|]*)(?:[,;|]([^,;|]*))?(?:[,;|](.*))?$', ['a', 'b', 'c']) AS p
      FROM bike_price_lines WHERE line_no > 1)
"""

INGEST_BIKE_PRICES_SQL = f"""
SELECT bike_id, manufacturer, TRY_CAST(replace(price_text, ',', '.') AS DECIMAL(31,14)) AS price_eur
FROM ({SPLIT_PRICE_LINES_SQL}) s
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY source_file DESC, line_no DESC) = 1
"""

SHEET_LINES_SQL = r"""
SELECT request_date, fetched_at,
       list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                   lambda l: l <> '') AS ls
FROM rate_sheets
"""

def ingest_rate_sheets_sql(start: str = "2023-01-01", end: str = "2024-12-31") -> str:
    """Expected-result SQL of ``ingest_rate_sheets`` for request days in [start, end] (ISO dates)."""
    return f"""
WITH latest AS (
  SELECT * FROM ({SHEET_LINES_SQL}) x
  WHERE request_date BETWEEN DATE '{start}' AND DATE '{end}'
  QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC) = 1),
rows AS (SELECT request_date, string_split(l, '|') AS f
         FROM (SELECT request_date, unnest(ls[3:]) AS l FROM latest)),
q AS (SELECT request_date, f[4] AS code,
             TRY_CAST(replace(f[5], ',', '.') AS DOUBLE) / NULLIF(TRY_CAST(f[3] AS BIGINT), 0) AS x
      FROM rows)
SELECT request_date AS date, code AS currency_code,
       CAST(CASE WHEN x = 0 THEN 0 ELSE round(x, CAST(9 - floor(log10(abs(x))) AS INTEGER)) END
            AS DECIMAL(18,12)) AS rate
FROM q
"""


INGEST_RATE_SHEETS_SQL = ingest_rate_sheets_sql()

PARSE_RATE_SHEET_ROWS_SQL = f"""
WITH lines AS ({SHEET_LINES_SQL}),
rows AS (SELECT request_date, fetched_at, ls[1] AS banner, string_split(l, '|') AS f
         FROM (SELECT request_date, fetched_at, ls, unnest(ls[3:]) AS l FROM lines))
SELECT request_date, fetched_at,
       CAST(TRY_STRPTIME(split_part(banner, ' ', 1), '%d.%m.%Y') AS DATE) AS banner_date,
       TRY_CAST(regexp_extract(banner, '#\\s*([0-9]+)', 1) AS INTEGER) AS sheet_no,
       f[1] AS country, f[2] AS currency, TRY_CAST(f[3] AS BIGINT) AS units, f[4] AS currency_code,
       TRY_CAST(replace(f[5], ',', '.') AS DECIMAL(12,3)) AS quote
FROM rows
"""

# Weather downloads share one header: name,datetime,tempmax,tempmin,temp,feelslike,
# humidity,precip,windspeed,conditions,description (eleven fields).
_CSV_FIELD = '("(?:[^"]|"")*"|[^,]*)'
_WEATHER_LINE = "^" + ",".join([_CSV_FIELD] * 11) + "$"


def _unquoted(field: str) -> str:
    return (f"nullif(CASE WHEN {field} LIKE '\"%\"' AND length({field}) >= 2 "
            f"THEN replace(substring({field}, 2, length({field}) - 2), '\"\"', '\"') ELSE {field} END, '')")


PARSE_WEATHER_CSV_SQL = f"""
SELECT source_file, line_no,
       {_unquoted('p.name')} AS city,
       TRY_CAST({_unquoted('p.datetime')} AS DATE) AS date,
       TRY_CAST({_unquoted('p.temp')} AS DECIMAL(38,9)) AS temperature,
       {_unquoted('p.conditions')} AS conditions,
       {_unquoted('p.description')} AS description
FROM (SELECT source_file, line_no,
             regexp_extract(line, '{_WEATHER_LINE}',
                            ['name', 'datetime', 'tempmax', 'tempmin', 'temp', 'feelslike', 'humidity',
                             'precip', 'windspeed', 'conditions', 'description']) AS p
      FROM weather_lines WHERE line_no > 1)
"""

INGEST_WEATHER_SQL = f"""
SELECT city, date, temperature, conditions, description
FROM ({PARSE_WEATHER_CSV_SQL}) w
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY source_file DESC, line_no DESC) = 1
"""


def ingest_bike_price_files(spark: SparkSession, path: str) -> DataFrame:
    """Ingest price files straight from storage: numbered lines, then ``ingest_bike_prices``.

    File order is the order of the file names, then of lines within a file.
    """
    from spokewise.sources.price_files import read_text_lines
    return ingest_bike_prices(read_text_lines(spark, path))

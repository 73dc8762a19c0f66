"""Reports over exchange-rate sheets and prices valued through the rates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokewise.functions.dates import as_date, iso_weekday
from spokewise.functions.numbers import PRICE_EUR, RATE, convert_currency
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.enrich import CZK_SQL, MAX_BROADCAST_DAYS, day_rates
from spokewise.plans.ingest import (
    SHEET_LINES_SQL, INGEST_BIKE_PRICES_SQL, INGEST_RATE_SHEETS_SQL, PARSE_RATE_SHEET_ROWS_SQL, ingest_bike_prices,
    ingest_rate_sheets,
)
from spokewise.plans.params import CURRENCY, RATES_END, RATES_START
from spokewise.sources.feeds import RATE_FEED_TEMPLATE, calendar_days_between, day_sequence, request_urls
from spokewise.sources.rate_sheets import latest_fetches, parse_rate_sheet_rows, sheet_lines
from spokewise.schemas import CURRENCIES
from spokewise.session import new_run_dir
from spokewise.sinks import write_table
from spokewise.sources.tables import read_table

VALUATION_DAY = dt.date(2024, 6, 28)   # day on which bikes are priced in every currency
# Most currencies quoted on one sheet that are broadcast to every bike.
MAX_BROADCAST_CODES = 100_000


def monthly_rate_summary(rates: DataFrame) -> DataFrame:
    """Per month and currency: days, low, high, mean and the last rate of the month."""
    quoted = rates.where(F.col("rate").isNotNull())
    return (quoted.groupBy(F.trunc("date", "month").alias("month"), "currency_code")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"),
                 F.avg(F.col("rate").cast("double")).alias("mean_rate"),
                 F.max_by("rate", "date").alias("last_rate")))


def rate_day_over_day_change(rates: DataFrame) -> DataFrame:
    """Each rate against the previous day that has a rate for the same currency.

    The window holds one currency's days, so its size is bounded by the calendar,
    not by data volume.
    """
    quoted = rates.where(F.col("rate").isNotNull()).select("date", "currency_code", "rate")
    w = Window.partitionBy("currency_code").orderBy("date")
    prev = quoted.select("*", F.lag("date").over(w).alias("prev_date"),
                         F.lag("rate").over(w).alias("prev_rate"))
    return prev.select(
        "date", "currency_code", "rate", "prev_date", "prev_rate",
        (F.col("rate") - F.col("prev_rate")).cast(RATE).alias("change"),
        (F.try_divide(F.col("rate"), F.col("prev_rate")).cast("double") - F.lit(1.0)).alias("change_ratio"))


def currency_mapping(sheet_rows: DataFrame) -> DataFrame:
    """Each currency code with its names from its latest sheet, and its first and last day."""
    latest = F.max_by(F.struct("currency", "country"), F.struct("request_date", "fetched_at"))
    return (sheet_rows.groupBy("currency_code")
            .agg(latest.alias("names"),
                 F.min("request_date").alias("first_date"),
                 F.max("request_date").alias("last_date"))
            .select("currency_code", F.col("names.currency").alias("currency"),
                    F.col("names.country").alias("country"), "first_date", "last_date"))


def sheet_banner_mismatch(sheets: DataFrame) -> DataFrame:
    """Fetches whose banner names another publication day than the requested day."""
    rows = parse_rate_sheet_rows(sheets).select("request_date", "fetched_at", "banner_date").distinct()
    return (rows.where(F.col("banner_date") != F.col("request_date"))
            .select("request_date", "fetched_at", "banner_date",
                    F.datediff("request_date", "banner_date").cast("int").alias("lag_days"),
                    iso_weekday(F.col("request_date")).alias("weekday")))


def missing_rate_days(spark: SparkSession, sheets: DataFrame, start=RATES_START,
                      end=RATES_END) -> DataFrame:
    """(day, currency) pairs in [start, end] without a usable rate, and why.

    Every currency seen in the span gets the whole calendar, generated per
    currency on the executors and matched to the rates and sheets by equi-joins.
    """
    start_d, end_d = as_date(start), as_date(end)
    rates = ingest_rate_sheets(sheets, start_d, end_d)
    codes = rates.select("currency_code").distinct()
    grid = codes.select("currency_code",
                        F.explode(day_sequence(start_d, end_d)).alias("date"))
    in_span = sheets.where(F.col("request_date").between(F.lit(start_d), F.lit(end_d)))
    sheet_state = latest_fetches(in_span).select(
        F.col("request_date").alias("date"),
        (F.size(sheet_lines(F.col("body"))) > 2).alias("_has_lines"))
    quoted = rates.select("date", "currency_code", F.col("rate").isNotNull().alias("_has_rate"))
    joined = (grid.join(quoted, ["date", "currency_code"], "left")
              .join(broadcast_if_bounded(sheet_state, MAX_BROADCAST_DAYS), "date", "left"))
    reason = (F.when(F.col("_has_lines").isNull(), F.lit("no_sheet"))
              .when(~F.col("_has_lines"), F.lit("empty_sheet"))
              .when(F.col("_has_rate").isNull(), F.lit("not_quoted"))
              .when(~F.col("_has_rate"), F.lit("null_rate")))
    return (joined.select("date", "currency_code", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def bike_value_by_day(bikes: DataFrame, rates: DataFrame, currency: str = CURRENCY) -> DataFrame:
    """Every bike priced in CZK on every day that has a ``currency`` rate.

    The output is one row per bike and rate day by definition. Each bike row is
    expanded over the rate span on its own executor and matched to the day's rate
    by an equi-join on the date, so no pair is built and then thrown away beyond
    the days of the span.
    """
    day_rate = day_rates(rates, currency)
    span = day_rate.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    per_day = bikes.select("bike_id", "price_eur", F.explode(F.sequence(lo, hi)).alias("date"))
    valued = per_day.join(broadcast_if_bounded(day_rate, MAX_BROADCAST_DAYS), "date")
    return valued.select("bike_id", "date", "price_eur", "rate",
                         convert_currency(F.col("price_eur"), F.col("rate")).alias("price_czk"))


def bike_price_cross_currency(bikes: DataFrame, rates: DataFrame, day=VALUATION_DAY,
                              currency: str = CURRENCY) -> DataFrame:
    """Each bike's price on ``day`` in every currency quoted that day, through CZK.

    price = price_eur x rate(currency) / rate(code), rounded to cents, halves away
    from zero. No rows when ``day`` has no ``currency`` rate.
    """
    day_d = as_date(day)
    on_day = rates.where((F.col("date") == F.lit(day_d)) & F.col("rate").isNotNull())
    base = on_day.where(F.col("currency_code") == F.lit(currency)).select(F.col("rate").alias("_base"), "date")
    quoted = on_day.select("date", "currency_code", "rate").join(base, "date")
    stamped = bikes.select("bike_id", "price_eur", F.lit(day_d).alias("date"))
    joined = stamped.join(broadcast_if_bounded(quoted, MAX_BROADCAST_CODES), "date")
    return joined.select("bike_id", "currency_code", cross_rate_price(F.col("price_eur"), F.col("_base"),
                                                                      F.col("rate")).alias("price"))


def cross_rate_price(price, base_rate, rate):
    """price x base_rate / rate rounded to cents, halves away from zero, as decimal(38,2).

    A decimal quotient keeps too few digits to tell a tie from a near-tie. So the
    division is done in whole numbers, first for the price's whole part, then for
    what is left of it together with the fraction; no intermediate passes 38 digits.
    """
    def whole(value, digits: int):
        return value.cast(DecimalType(digits, 0))

    def divided(value, by):
        return (value - value % by) / by

    cents_scale, price_scale, rate_scale = (F.lit(Decimal(10) ** n) for n in (2, PRICE_EUR.scale, RATE.scale))
    size = F.abs(price)
    units = whole(F.floor(size), PRICE_EUR.precision - PRICE_EUR.scale)
    fraction = whole((size - units) * price_scale, PRICE_EUR.scale)
    base, by = whole(base_rate * rate_scale, RATE.precision), F.nullif(whole(rate * rate_scale, RATE.precision), F.lit(0))
    product = units * base
    rest = (whole(product % by, RATE.precision) * price_scale + fraction * base) * cents_scale
    share = by * price_scale
    cents = divided(product, by) * cents_scale + divided(rest, share) + F.when((rest % share) * 2 >= share, 1).otherwise(0)
    return (F.when(price < 0, -cents).otherwise(cents).cast(DecimalType(38, 0)) / cents_scale).cast(DecimalType(38, 2))


def _sheets(spark, d):
    return read_table(spark, d, "rate_sheets")


def monthly_rate_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rate_summary(ingest_rate_sheets(_sheets(spark, tables_dir)))


def rate_day_over_day_change_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rate_day_over_day_change(ingest_rate_sheets(_sheets(spark, tables_dir)))


def refresh_currencies(spark: SparkSession, sheets: DataFrame, target: DataFrame | None, root: str,
                       now=None) -> DataFrame:
    """Upsert the currency mapping into the currencies target on currency_code.

    ``target`` None means the currencies table is still empty. Returns the
    mapping; the new target is written below ``root``.
    """
    from spokewise.plans.upserts import upsert_table
    mapping = currency_mapping(parse_rate_sheet_rows(sheets))
    stored = write_table(mapping, f"{root.rstrip('/')}/currency_mapping")
    mapping = spark.read.parquet(stored)
    upsert_table(spark, CURRENCIES, CURRENCIES.empty(spark) if target is None else target,
                 mapping.select(*CURRENCIES.data_columns), root, now)
    return mapping


def currency_mapping_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency mapping, also upserted into a fresh currencies target."""
    return refresh_currencies(spark, _sheets(spark, tables_dir), None, new_run_dir(spark, "currencies"))


def sheet_banner_mismatch_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sheet_banner_mismatch(_sheets(spark, tables_dir))


def missing_rate_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_rate_days(spark, _sheets(spark, tables_dir))


def bike_value_by_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_value_by_day(ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines")),
                             ingest_rate_sheets(_sheets(spark, tables_dir)))


def bike_price_cross_currency_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_price_cross_currency(ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines")),
                                     ingest_rate_sheets(_sheets(spark, tables_dir)))


def request_day_bounds(sheets: DataFrame) -> DataFrame:
    return sheets.agg(F.min("request_date").alias("start"), F.max("request_date").alias("end"))


def calendar_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last requested sheet day."""
    return calendar_days_between(request_day_bounds(_sheets(spark, tables_dir)))


def sheet_request_urls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_urls(calendar_days_from_tables(spark, tables_dir), RATE_FEED_TEMPLATE)



# Expected-result SQL (DuckDB, feed tables as views) stating what the rate reports return.
_RATES = f"({INGEST_RATE_SHEETS_SQL})"
_SPAN_DAYS = """(SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31',
                                               INTERVAL 1 DAY)) AS DATE) AS date)"""

MONTHLY_RATE_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, currency_code, count(*) AS days,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(CAST(rate AS DOUBLE)) AS mean_rate,
       arg_max(rate, date) AS last_rate
FROM {_RATES} r WHERE rate IS NOT NULL GROUP BY 1, 2
"""

RATE_DAY_OVER_DAY_CHANGE_SQL = f"""
SELECT date, currency_code, rate, lag(date) OVER w AS prev_date, lag(rate) OVER w AS prev_rate,
       CAST(rate - lag(rate) OVER w AS DECIMAL(18,12)) AS change,
       CAST(rate AS DOUBLE) / CAST(lag(rate) OVER w AS DOUBLE) - 1 AS change_ratio
FROM {_RATES} r WHERE rate IS NOT NULL
WINDOW w AS (PARTITION BY currency_code ORDER BY date)
"""

CURRENCY_MAPPING_SQL = f"""
WITH p AS ({PARSE_RATE_SHEET_ROWS_SQL}),
g AS (SELECT currency_code, min(request_date) AS first_date, max(request_date) AS last_date FROM p GROUP BY 1),
l AS (SELECT currency_code, currency, country FROM p
      QUALIFY row_number() OVER (PARTITION BY currency_code ORDER BY request_date DESC, fetched_at DESC) = 1)
SELECT g.currency_code, l.currency, l.country, g.first_date, g.last_date
FROM g JOIN l ON g.currency_code IS NOT DISTINCT FROM l.currency_code
"""

SHEET_BANNER_MISMATCH_SQL = f"""
SELECT DISTINCT request_date, fetched_at, banner_date, CAST(request_date - banner_date AS INTEGER) AS lag_days,
       CAST(isodow(request_date) AS INTEGER) AS weekday
FROM ({PARSE_RATE_SHEET_ROWS_SQL}) p WHERE banner_date <> request_date
"""

MISSING_RATE_DAYS_SQL = f"""
WITH r AS {_RATES}, codes AS (SELECT DISTINCT currency_code FROM r), days AS {_SPAN_DAYS},
latest AS (SELECT request_date, ls FROM ({SHEET_LINES_SQL}) s
           WHERE request_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
           QUALIFY row_number() OVER (PARTITION BY request_date ORDER BY fetched_at DESC) = 1)
SELECT days.date, codes.currency_code,
       CASE WHEN latest.request_date IS NULL THEN 'no_sheet'
            WHEN len(latest.ls) <= 2 THEN 'empty_sheet'
            WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.date = days.date AND r.currency_code = codes.currency_code)
                 THEN 'not_quoted'
            ELSE 'null_rate' END AS reason
FROM days CROSS JOIN codes LEFT JOIN latest ON latest.request_date = days.date
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.date = days.date AND r.currency_code = codes.currency_code
                                    AND r.rate IS NOT NULL)
"""

BIKE_VALUE_BY_DAY_SQL = f"""
WITH b AS ({INGEST_BIKE_PRICES_SQL}), r AS (SELECT date, rate FROM {_RATES} x WHERE currency_code = 'EUR')
SELECT b.bike_id, r.date, b.price_eur, r.rate, {CZK_SQL} AS price_czk FROM b CROSS JOIN r
"""

BIKE_PRICE_CROSS_CURRENCY_SQL = f"""
WITH b AS ({INGEST_BIKE_PRICES_SQL}),
r AS (SELECT currency_code, rate FROM {_RATES} x WHERE date = DATE '2024-06-28' AND rate IS NOT NULL),
e AS (SELECT rate AS eur FROM r WHERE currency_code = 'EUR')
SELECT b.bike_id, r.currency_code,
       CAST(round(CAST(b.price_eur AS DOUBLE) * CAST(e.eur AS DOUBLE) / CAST(r.rate AS DOUBLE), 2)
            AS DECIMAL(38,2)) AS price
FROM b CROSS JOIN r CROSS JOIN e
"""

CALENDAR_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS day_index
FROM (SELECT unnest(generate_series(CAST(min(request_date) AS TIMESTAMP), CAST(max(request_date) AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS d FROM rate_sheets)
"""

SHEET_REQUEST_URLS_SQL = f"""
SELECT date, strftime(date, '%d.%m.%Y') AS date_text,
       'https://rates.example.test/daily.txt?date=' || strftime(date, '%d.%m.%Y') AS url
FROM ({CALENDAR_DAYS_SQL}) c
"""

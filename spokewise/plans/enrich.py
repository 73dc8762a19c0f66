"""Enrichment: daily usage with the day's temperature, the bike's maker and its CZK price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.numbers import convert_currency
from spokewise.operators.joins import broadcast_all_if_bounded
from spokewise.plans.ingest import (
    INGEST_BIKE_PRICES_SQL, INGEST_RATE_SHEETS_SQL, INGEST_WEATHER_SQL, ingest_bike_prices, ingest_rate_sheets,
    ingest_weather,
)
from spokewise.plans.params import CITY, CURRENCY
from spokewise.plans.usage import DAILY_ROUND_TRIP_USAGE_SQL, daily_round_trip_usage
from spokewise.sources.tables import read_table

# Per-day lookups (one rate or temperature per day) stay far below this; the bike
# list grows with the fleet and falls back to a shuffle join past it.
MAX_BROADCAST_DAYS = 100_000
MAX_BROADCAST_BIKES = 2_000_000

ENRICHED_COLUMNS = ("date", "station_id", "station_name", "bike_id", "minutes_in_use",
                    "temperature", "manufacturer", "bike_price_czk")


def day_rates(rates: DataFrame, currency: str = CURRENCY) -> DataFrame:
    return rates.where(F.col("currency_code") == F.lit(currency)).select("date", "rate")


def day_weather(weather: DataFrame, city: str = CITY) -> DataFrame:
    return weather.where(F.col("city") == F.lit(city)).select("date", "temperature")


def enrich_usage(usage: DataFrame, bikes: DataFrame, rates: DataFrame, weather: DataFrame,
                 currency: str = CURRENCY, city: str = CITY, max_broadcast_days: int = MAX_BROADCAST_DAYS,
                 max_broadcast_bikes: int = MAX_BROADCAST_BIKES) -> DataFrame:
    """Usage rows whose bike, ``currency`` rate day and ``city`` weather day all exist.

    bike_price_czk = price_eur x rate rounded to a whole number, halves away from
    zero, as decimal(38,9); a null price or rate gives null and the row stays.
    Usage is aggregated before it gets here, so the joins see one row per
    bike-station-day, not per trip.
    """
    rate_side, weather_side, bike_side = broadcast_all_if_bounded([
        (day_rates(rates, currency), max_broadcast_days),
        (day_weather(weather, city), max_broadcast_days),
        (bikes.select("bike_id", "manufacturer", "price_eur"), max_broadcast_bikes)])
    joined = (usage.join(rate_side, "date").join(weather_side, "date").join(bike_side, "bike_id"))
    return joined.select("date", "station_id", "station_name", "bike_id", "minutes_in_use",
                         "temperature", "manufacturer",
                         convert_currency(F.col("price_eur"), F.col("rate")).alias("bike_price_czk"))


def enriched_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: usage from trips and stations, enriched from the three ingests."""
    usage = daily_round_trip_usage(read_table(spark, tables_dir, "trips"),
                                   read_table(spark, tables_dir, "stations"))
    bikes = ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines"))
    rates = ingest_rate_sheets(read_table(spark, tables_dir, "rate_sheets"))
    weather = ingest_weather(read_table(spark, tables_dir, "weather_lines"))
    return enrich_usage(usage, bikes, rates, weather)


enrich_usage_from_tables = enriched_from_tables


def latest_rate_lookup(rates: DataFrame, last_day, currency: str = CURRENCY) -> DataFrame:
    """date -> (rate_date, rate): the latest non-null ``currency`` rate on or before each day.

    Each rate day is valid until the day before the next rate day (the last one
    until ``last_day``); the intervals are expanded into one row per day, so the
    usage side meets them with a plain equi-join on the date. The window holds one
    currency's rate days, bounded by the calendar.
    """
    quoted = rates.where((F.col("currency_code") == F.lit(currency)) & F.col("rate").isNotNull())
    w = Window.partitionBy("currency_code").orderBy("date")
    valid = quoted.select(F.col("date").alias("rate_date"), "rate",
                          F.coalesce(F.date_sub(F.lead("date").over(w), 1), last_day).alias("valid_to"))
    return valid.select(F.explode(F.sequence("rate_date", F.greatest("rate_date", "valid_to"))).alias("date"),
                        "rate_date", "rate")


def usage_with_latest_rate(usage: DataFrame, bikes: DataFrame, rates: DataFrame, weather: DataFrame,
                           currency: str = CURRENCY, city: str = CITY, last_day=None) -> DataFrame:
    """Like ``enrich_usage`` but each day uses the latest rate published on or before it,
    so weekends and feed gaps keep their rows; ``rate_date`` names the rate used.

    ``last_day`` (a date or a date column) must be on or after the last date wanted; by
    default it is the last day with weather, beyond which no usage row is kept anyway.
    """
    if last_day is None:
        last_day = day_weather(weather, city).agg(F.max("date")).scalar()
    elif not isinstance(last_day, Column):
        last_day = F.lit(last_day)
    lookup, weather_side, bike_side = broadcast_all_if_bounded([
        (latest_rate_lookup(rates, last_day, currency), MAX_BROADCAST_DAYS),
        (day_weather(weather, city), MAX_BROADCAST_DAYS),
        (bikes.select("bike_id", "manufacturer", "price_eur"), MAX_BROADCAST_BIKES)])
    joined = usage.join(lookup, "date").join(weather_side, "date").join(bike_side, "bike_id")
    return joined.select(*ENRICHED_COLUMNS[:-1],
                         convert_currency(F.col("price_eur"), F.col("rate")).alias("bike_price_czk"),
                         "rate_date")


def usage_with_latest_rate_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    usage = daily_round_trip_usage(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations"))
    return usage_with_latest_rate(usage,
                                  ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines")),
                                  ingest_rate_sheets(read_table(spark, tables_dir, "rate_sheets")),
                                  ingest_weather(read_table(spark, tables_dir, "weather_lines")))


# Expected-result SQL (DuckDB, feed tables as views) stating what the enrichment jobs return.

# price x rate, rounded half away from zero; prices of 10^9 EUR and more drop
# decimals past the sixth first, to stay inside DuckDB's 38 digits.
CZK_SQL = """CAST(CASE WHEN abs(b.price_eur) < 1000000000 THEN round(b.price_eur * r.rate, 0)
     ELSE round(CAST(b.price_eur AS DECIMAL(31,6)) * r.rate, 0) END AS DECIMAL(38,9))"""

ENRICH_USAGE_SQL = f"""
WITH u AS ({DAILY_ROUND_TRIP_USAGE_SQL}), b AS ({INGEST_BIKE_PRICES_SQL}),
     r AS ({INGEST_RATE_SHEETS_SQL}), w AS ({INGEST_WEATHER_SQL})
SELECT u.date, u.station_id, u.station_name, u.bike_id, u.minutes_in_use, w.temperature, b.manufacturer,
       {CZK_SQL} AS bike_price_czk
FROM u JOIN b ON u.bike_id = b.bike_id
       JOIN r ON u.date = r.date AND r.currency_code = 'EUR'
       JOIN w ON u.date = w.date AND w.city = 'Lakemont, TX, United States'
"""

USAGE_WITH_LATEST_RATE_SQL = f"""
WITH u AS ({DAILY_ROUND_TRIP_USAGE_SQL}), b AS ({INGEST_BIKE_PRICES_SQL}),
     r AS (SELECT date, rate FROM ({INGEST_RATE_SHEETS_SQL}) x WHERE currency_code = 'EUR' AND rate IS NOT NULL),
     w AS ({INGEST_WEATHER_SQL})
SELECT u.date, u.station_id, u.station_name, u.bike_id, u.minutes_in_use, w.temperature, b.manufacturer,
       {CZK_SQL} AS bike_price_czk, r.date AS rate_date
FROM u JOIN b ON u.bike_id = b.bike_id
       ASOF JOIN r ON u.date >= r.date
       JOIN w ON u.date = w.date AND w.city = 'Lakemont, TX, United States'
"""

"""Reports over daily usage and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.plans.enrich import ENRICH_USAGE_SQL, enriched_from_tables
from spokewise.plans.usage import DAILY_ROUND_TRIP_USAGE_SQL, daily_round_trip_usage_from_tables

# Presentation orders: usage by date, station name, bike; enriched by date, station id, bike.
USAGE_REPORT_ORDER = ("date", "station_name", "bike_id")
ENRICHED_REPORT_ORDER = ("date", "station_id", "bike_id")

TOP_BIKES = 3
BUSIEST_DAYS = 20
PREVIEW_ROWS = 10


def station_daily_minutes(usage: DataFrame) -> DataFrame:
    """Per (date, station_id): minutes, distinct bikes and usage rows."""
    return (usage.groupBy("date", "station_id")
            .agg(F.sum("minutes_in_use").alias("total_minutes"),
                 F.count_distinct("bike_id").alias("bikes"),
                 F.count(F.lit(1)).alias("usage_rows")))


def top_bikes_per_station(usage: DataFrame, k: int = TOP_BIKES) -> DataFrame:
    """The ``k`` bikes with the most minutes per station; ties by bike id.

    The rank filter becomes a per-partition group limit ahead of the shuffle, so
    a busy station sends only its local top ``k`` per task.
    """
    totals = (usage.groupBy("station_id", "bike_id")
              .agg(F.sum("minutes_in_use").alias("total_minutes"))
              .where(F.col("total_minutes").isNotNull()))
    w = Window.partitionBy("station_id").orderBy(F.col("total_minutes").desc(), F.col("bike_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("station_id", F.col("rank").cast("int"), "bike_id", "total_minutes"))


def busiest_station_days(usage: DataFrame, k: int = BUSIEST_DAYS) -> DataFrame:
    """The ``k`` station-days with the most minutes (ties: earlier date, lower id)."""
    order = [F.col("total_minutes").desc(), F.col("date").asc(), F.col("station_id").asc()]
    top = (station_daily_minutes(usage).where(F.col("total_minutes").isNotNull())
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "date", "station_id", "total_minutes")


def in_report_order(df: DataFrame, columns=USAGE_REPORT_ORDER) -> DataFrame:
    """Sort for presentation only (ascending, nulls first); stored tables are not sorted."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in columns])


def preview_usage(usage: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """First ``n`` usage rows by date, station name, bike id (nulls first), for a log preview."""
    return in_report_order(usage, USAGE_REPORT_ORDER).limit(n)


def _per_bike_day(enriched: DataFrame, *keys: str) -> DataFrame:
    """One row per bike and day (and ``keys``): its minutes and its one price that day."""
    return (enriched.groupBy("date", *keys, "bike_id")
            .agg(F.sum("minutes_in_use").alias("minutes"),
                 F.max("bike_price_czk").alias("price")))


def manufacturer_daily_minutes(enriched: DataFrame) -> DataFrame:
    """Per (date, manufacturer): minutes, distinct bikes, and their value counted once per bike."""
    return (_per_bike_day(enriched, "manufacturer").groupBy("date", "manufacturer")
            .agg(F.sum("minutes").alias("total_minutes"),
                 F.count("bike_id").alias("bikes"),
                 F.sum("price").alias("total_price_czk")))


def daily_fleet_value(enriched: DataFrame) -> DataFrame:
    """Per date: priced bikes used, their total CZK value (each bike once), and minutes."""
    return (_per_bike_day(enriched).groupBy("date")
            .agg(F.count("bike_id").alias("bikes"),
                 F.sum("price").alias("fleet_value_czk"),
                 F.sum("minutes").alias("total_minutes")))


def usage_by_temperature_band(enriched: DataFrame) -> DataFrame:
    """Minutes per one-degree band (floor of the temperature); null temperatures form a band."""
    return (enriched.groupBy(F.floor("temperature").cast("int").alias("band"))
            .agg(F.count_distinct("date").alias("days"),
                 F.sum("minutes_in_use").alias("total_minutes"))
            .withColumn("minutes_per_day", F.col("total_minutes").cast("double") / F.col("days")))


def temperature_usage_regression(enriched: DataFrame) -> DataFrame:
    """Least-squares line of daily minutes on the day's temperature, with r2.

    Sums of x, y, xy and squares are combined across tasks by the built-in
    regression aggregates; no data leaves the executors.
    """
    daily = (enriched.groupBy("date")
             .agg(F.sum("minutes_in_use").alias("y"), F.max("temperature").alias("x"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull())
             .select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")))
    return daily.agg(F.count(F.lit(1)).alias("days"),
                     F.regr_slope("y", "x").alias("slope"),
                     F.regr_intercept("y", "x").alias("intercept"),
                     F.regr_r2("y", "x").alias("r2"))


def station_daily_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_minutes(daily_round_trip_usage_from_tables(spark, tables_dir))


def top_bikes_per_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_bikes_per_station(daily_round_trip_usage_from_tables(spark, tables_dir))


def busiest_station_days_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_station_days(daily_round_trip_usage_from_tables(spark, tables_dir))


def preview_usage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_usage(daily_round_trip_usage_from_tables(spark, tables_dir))


def manufacturer_daily_minutes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manufacturer_daily_minutes(enriched_from_tables(spark, tables_dir))


def daily_fleet_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_fleet_value(enriched_from_tables(spark, tables_dir))


def usage_by_temperature_band_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_by_temperature_band(enriched_from_tables(spark, tables_dir))


def temperature_usage_regression_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_usage_regression(enriched_from_tables(spark, tables_dir))


# Expected-result SQL (DuckDB, feed tables as views) stating what the usage reports return.
_USAGE = f"({DAILY_ROUND_TRIP_USAGE_SQL})"
_ENRICHED = f"({ENRICH_USAGE_SQL})"

STATION_DAILY_MINUTES_SQL = f"""
SELECT date, station_id, CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes,
       count(DISTINCT bike_id) AS bikes, count(*) AS usage_rows
FROM {_USAGE} u GROUP BY 1, 2
"""

TOP_BIKES_PER_STATION_SQL = f"""
WITH t AS (SELECT station_id, bike_id, CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes
           FROM {_USAGE} u GROUP BY 1, 2 HAVING sum(minutes_in_use) IS NOT NULL)
SELECT station_id, CAST(rank AS INTEGER) AS rank, bike_id, total_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY total_minutes DESC, bike_id) AS rank FROM t)
WHERE rank <= 3
"""

BUSIEST_STATION_DAYS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, date, station_id) AS INTEGER) AS rank,
       date, station_id, total_minutes
FROM ({STATION_DAILY_MINUTES_SQL}) s WHERE total_minutes IS NOT NULL
QUALIFY rank <= 20
"""

PREVIEW_USAGE_SQL = f"""
SELECT * FROM {_USAGE} u
ORDER BY date NULLS FIRST, station_name NULLS FIRST, bike_id NULLS FIRST LIMIT 10
"""

MANUFACTURER_DAILY_MINUTES_SQL = f"""
WITH e AS {_ENRICHED},
m AS (SELECT date, manufacturer, CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes,
             count(DISTINCT bike_id) AS bikes FROM e GROUP BY 1, 2),
p AS (SELECT date, manufacturer, sum(bike_price_czk) AS total_price_czk
      FROM (SELECT DISTINCT date, manufacturer, bike_id, bike_price_czk FROM e) GROUP BY 1, 2)
SELECT m.date, m.manufacturer, m.total_minutes, m.bikes, CAST(p.total_price_czk AS DECIMAL(38,9)) AS total_price_czk
FROM m JOIN p ON m.date = p.date AND m.manufacturer IS NOT DISTINCT FROM p.manufacturer
"""

DAILY_FLEET_VALUE_SQL = f"""
WITH e AS {_ENRICHED},
m AS (SELECT date, count(DISTINCT bike_id) AS bikes, CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes
      FROM e GROUP BY 1),
p AS (SELECT date, sum(bike_price_czk) AS v FROM (SELECT DISTINCT date, bike_id, bike_price_czk FROM e) GROUP BY 1)
SELECT m.date, m.bikes, CAST(p.v AS DECIMAL(38,9)) AS fleet_value_czk, m.total_minutes
FROM m JOIN p ON m.date = p.date
"""

USAGE_BY_TEMPERATURE_BAND_SQL = f"""
SELECT CAST(floor(temperature) AS INTEGER) AS band, count(DISTINCT date) AS days,
       CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes,
       CAST(sum(minutes_in_use) AS DOUBLE) / count(DISTINCT date) AS minutes_per_day
FROM {_ENRICHED} e GROUP BY 1
"""

TEMPERATURE_USAGE_REGRESSION_SQL = f"""
WITH d AS (SELECT date, CAST(sum(minutes_in_use) AS DOUBLE) AS y, CAST(max(temperature) AS DOUBLE) AS x
           FROM {_ENRICHED} e GROUP BY date)
SELECT count(*) AS days, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
FROM d WHERE x IS NOT NULL AND y IS NOT NULL
"""

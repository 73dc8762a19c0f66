"""Reports over the weather downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import as_date
from spokewise.plans.ingest import INGEST_WEATHER_SQL, PARSE_WEATHER_CSV_SQL, ingest_weather
from spokewise.plans.params import RATES_END, RATES_START
from spokewise.sources.feeds import day_sequence
from spokewise.sources.tables import read_table
from spokewise.sources.weather_csv import parse_weather_csv


def weather_city_monthly(weather: DataFrame) -> DataFrame:
    """Monthly mean, low and high daily temperature per city."""
    known = weather.where(F.col("temperature").isNotNull())
    return (known.groupBy("city", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.avg(F.col("temperature").cast("double")).alias("mean_temp"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp")))


def weather_conflicting_reports(parsed: DataFrame) -> DataFrame:
    """City-days reported on several lines, the spread of temperatures, and the kept one."""
    kept = F.max_by("temperature", F.struct("source_file", "line_no"))
    return (parsed.groupBy("city", "date")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("temperature").alias("distinct_temps"),
                 F.min("temperature").alias("min_temp"),
                 F.max("temperature").alias("max_temp"),
                 kept.alias("kept_temp"))
            .where(F.col("reports") >= 2))


def weather_coverage_gaps(weather: DataFrame, start=RATES_START, end=RATES_END) -> DataFrame:
    """City-days in [start, end] with no weather row ('missing') or no temperature."""
    start_d, end_d = as_date(start), as_date(end)
    cities = weather.select("city").where(F.col("city").isNotNull()).distinct()
    grid = cities.select("city", F.explode(day_sequence(start_d, end_d)).alias("date"))
    have = weather.select("city", "date", F.col("temperature").isNotNull().alias("_temp"))
    reason = (F.when(F.col("_temp").isNull(), F.lit("missing"))
              .when(~F.col("_temp"), F.lit("no_temperature")))
    return (grid.join(have, ["city", "date"], "left")
            .select("city", "date", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def weather_city_monthly_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_city_monthly(ingest_weather(read_table(spark, tables_dir, "weather_lines")))


def weather_conflicting_reports_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_conflicting_reports(parse_weather_csv(read_table(spark, tables_dir, "weather_lines")))


def weather_coverage_gaps_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_coverage_gaps(ingest_weather(read_table(spark, tables_dir, "weather_lines")))


# Expected-result SQL (DuckDB, feed tables as views) stating what the weather reports return.
_WEATHER = f"({INGEST_WEATHER_SQL})"

WEATHER_CITY_MONTHLY_SQL = f"""
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       avg(CAST(temperature AS DOUBLE)) AS mean_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM {_WEATHER} w WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

WEATHER_CONFLICTING_REPORTS_SQL = f"""
WITH p AS ({PARSE_WEATHER_CSV_SQL}),
g AS (SELECT city, date, count(*) AS reports, count(DISTINCT temperature) AS distinct_temps,
             min(temperature) AS min_temp, max(temperature) AS max_temp
      FROM p GROUP BY 1, 2 HAVING count(*) >= 2),
k AS (SELECT city, date, temperature AS kept_temp FROM p
      QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY source_file DESC, line_no DESC) = 1)
SELECT g.*, k.kept_temp FROM g
JOIN k ON g.city IS NOT DISTINCT FROM k.city AND g.date IS NOT DISTINCT FROM k.date
"""

WEATHER_COVERAGE_GAPS_SQL = f"""
WITH w AS {_WEATHER}, cities AS (SELECT DISTINCT city FROM w WHERE city IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY))
                AS DATE) AS date)
SELECT c.city, d.date, CASE WHEN w.city IS NULL THEN 'missing' ELSE 'no_temperature' END AS reason
FROM cities c CROSS JOIN days d LEFT JOIN w ON w.city = c.city AND w.date = d.date
WHERE w.city IS NULL OR w.temperature IS NULL
"""

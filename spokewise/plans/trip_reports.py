"""Reports over trip records: deliveries, timing, stations and bikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, iso_weekday, utc_date, utc_hour
from spokewise.functions.text import integer_text_value, is_integer_text
from spokewise.plans.ingest import INGEST_BIKE_PRICES_SQL, ingest_bike_prices
from spokewise.plans.params import BIKE_TYPE
from spokewise.plans.usage import keep_last_trip_version, malformed_end_station
from spokewise.sources.tables import read_table

# Accuracy settings of the approximate reports.
# HLL sketch size (log2 of buckets): exact while a group is small (the sketch keeps
# its coupons), about 0.8% relative standard error once it turns into a dense sketch.
DISTINCT_SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000          # percentile_approx: rank error <= 1 / accuracy of the group
HEAVY_STATION_SHARE = 0.01          # a heavy station starts at least this share of all trips


def duplicate_trip_deliveries(trips: DataFrame) -> DataFrame:
    """Trips delivered more than once: copies versus corrected versions."""
    d = F.col("duration_minutes")
    return (trips.groupBy("trip_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("loaded_at").alias("versions"),
                 F.min("loaded_at").alias("first_loaded"),
                 F.max("loaded_at").alias("last_loaded"),
                 F.coalesce(F.min(d) != F.max(d), F.lit(False)).alias("duration_changed"))
            .where(F.col("deliveries") >= 2))


def late_trip_arrivals(trips: DataFrame) -> DataFrame:
    """Per UTC start day, records that arrived 24 hours or more after the trip ended."""
    # A trip whose end is past the range of timestamps cannot have ended before it was loaded.
    minutes = F.greatest(F.coalesce(F.col("duration_minutes"), F.lit(0)), F.lit(0))
    end_micros = F.try_add(F.unix_micros("start_time"), F.try_multiply(minutes, F.lit(60_000_000)))
    delay = F.try_subtract(F.unix_micros("loaded_at"), end_micros)
    late = trips.select(utc_date(F.col("start_time")).alias("date"), delay.alias("delay"), "loaded_at") \
        .where(F.col("delay") >= F.lit(MICROS_PER_DAY))
    return (late.groupBy("date")
            .agg(F.count(F.lit(1)).alias("late_rows"),
                 F.floor(F.max("delay") / F.lit(MICROS_PER_HOUR)).cast("bigint").alias("max_delay_hours"),
                 F.max("loaded_at").alias("last_loaded")))


def malformed_end_station_trips(trips: DataFrame) -> DataFrame:
    """Trips whose end station id is non-null text that is not an integer."""
    return trips.where(malformed_end_station()).select(
        "trip_id", "bike_id", "start_time", "start_station_id", "end_station_id", "loaded_at")


def station_rename_history(latest_trips: DataFrame) -> DataFrame:
    """Each (station id, name) seen in trips with first and last use."""
    named = latest_trips.where(F.col("start_station_name").isNotNull())
    per_name = (named.groupBy("start_station_id", "start_station_name")
                .agg(F.min("start_time").alias("first_start"),
                     F.max("start_time").alias("last_start"),
                     F.count(F.lit(1)).alias("trips")))
    # One row per name after the aggregate, so counting rows per station counts names.
    names = F.count(F.lit(1)).over(Window.partitionBy("start_station_id"))
    return per_name.select("*", names.alias("names_for_station"))


def hourly_start_profile(trips: DataFrame, bike_type: str = BIKE_TYPE) -> DataFrame:
    """Distinct trips and their minutes by ISO weekday and UTC hour of start."""
    of_type = F.coalesce(F.col("bike_type") == F.lit(bike_type), F.lit(False))
    return (keep_last_trip_version(trips, ["start_time", of_type.alias("of_type"), "duration_minutes"])
            .groupBy(iso_weekday(utc_date(F.col("start_time"))).alias("weekday"),
                     utc_hour(F.col("start_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if("of_type").alias("electric_trips"),
                 F.sum("duration_minutes").alias("total_minutes")))


def round_trip_share_by_station(trips: DataFrame) -> DataFrame:
    """Per start station, the share of distinct trips that end where they started."""
    end_id = integer_text_value(F.col("end_station_id"))
    unknown = F.col("end_station_id").isNull() | ~F.coalesce(is_integer_text(F.col("end_station_id")), F.lit(False))
    is_round = F.coalesce(end_id == F.col("start_station_id"), F.lit(False))
    latest = keep_last_trip_version(trips, ["start_station_id", is_round.alias("is_round"), unknown.alias("unknown")])
    return (latest.groupBy("start_station_id")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if("is_round").alias("round_trips"),
                 F.count_if("unknown").alias("unknown_end"))
            .withColumn("round_trip_share", F.col("round_trips").cast("double") / F.col("trips")))


def bike_lifetime_summary(latest_trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """Per bike: trips, minutes, first and last use, stations, and its listed maker and price."""
    per_bike = (latest_trips.groupBy("bike_id")
                .agg(F.count(F.lit(1)).alias("trips"),
                     F.sum("duration_minutes").alias("total_minutes"),
                     F.min("start_time").alias("first_start"),
                     F.max("start_time").alias("last_start"),
                     F.count_distinct("start_station_id").alias("stations")))
    listed = bikes.select("bike_id", "manufacturer", "price_eur")
    return per_bike.join(listed, "bike_id", "left")


def approx_distinct_bikes_per_station_day(trips: DataFrame) -> DataFrame:
    """Exact trips and approximate distinct bikes per UTC start day and station.

    Distinct bikes come from mergeable HLL sketches, combined on every mapper
    before the shuffle, so memory per group stays bounded however hot a station is.
    """
    sketch = F.hll_sketch_agg("bike_id", DISTINCT_SKETCH_LG_K)
    return (trips.groupBy(utc_date(F.col("start_time")).alias("date"), "start_station_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.hll_sketch_estimate(sketch).alias("approx_bikes")))


def trip_duration_quantiles(latest_trips: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per bike type."""
    q = F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (latest_trips.where(F.col("duration_minutes").isNotNull())
            .groupBy("bike_type")
            .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
            .select("bike_type", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def heavy_start_stations(trips: DataFrame, share: float = HEAVY_STATION_SHARE) -> DataFrame:
    """Stations starting at least ``share`` of all trips rows.

    Counts per station are exact: a grouped count combines on every mapper, so
    even a station holding a third of all rows costs one small partial row per
    task. The total is a scalar subquery over the same scan.
    """
    total = trips.agg(F.count(F.lit(1))).scalar()
    per_station = trips.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    return (per_station.where(F.col("approx_trips") >= total * F.lit(share))
            .select("start_station_id", "approx_trips",
                    (F.col("approx_trips").cast("double") / total).alias("share")))


def _trips(spark, tables_dir):
    return read_table(spark, tables_dir, "trips")


def duplicate_trip_deliveries_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_trip_deliveries(_trips(spark, tables_dir))


def late_trip_arrivals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_trip_arrivals(_trips(spark, tables_dir))


def malformed_end_station_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a malformed end station id, written to the trip quarantine table."""
    from spokewise.plans.quality import write_quarantine
    return write_quarantine(spark, malformed_end_station_trips(_trips(spark, tables_dir)), "trips")


def station_rename_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = keep_last_trip_version(_trips(spark, tables_dir), ["start_station_id", "start_station_name", "start_time"])
    return station_rename_history(latest)


def hourly_start_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_start_profile(_trips(spark, tables_dir))


def round_trip_share_by_station_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return round_trip_share_by_station(_trips(spark, tables_dir))


def bike_lifetime_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = keep_last_trip_version(_trips(spark, tables_dir),
                                    ["bike_id", "duration_minutes", "start_time", "start_station_id"])
    return bike_lifetime_summary(latest,
                                 ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines")))


def approx_distinct_bikes_per_station_day_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_bikes_per_station_day(_trips(spark, tables_dir))


def trip_duration_quantiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_quantiles(keep_last_trip_version(_trips(spark, tables_dir),
                                                          ["bike_type", "duration_minutes"]))


def heavy_start_stations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_start_stations(_trips(spark, tables_dir))


# Expected-result SQL (DuckDB, feed tables as views) stating what the trip reports return.
_LATEST_TRIPS = """(SELECT * FROM trips
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1)"""

DUPLICATE_TRIP_DELIVERIES_SQL = """
SELECT trip_id, count(*) AS deliveries, count(DISTINCT loaded_at) AS versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       coalesce(min(duration_minutes) <> max(duration_minutes), false) AS duration_changed
FROM trips GROUP BY trip_id HAVING count(*) >= 2
"""

LATE_TRIP_ARRIVALS_SQL = """
WITH d AS (
  SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date, loaded_at,
         CAST(epoch_us(loaded_at) AS HUGEINT) - (CAST(epoch_us(start_time) AS HUGEINT)
           + CAST(greatest(coalesce(duration_minutes, 0), 0) AS HUGEINT) * 60000000) AS delay
  FROM trips)
SELECT date, count(*) AS late_rows, CAST(max(delay) // 3600000000 AS BIGINT) AS max_delay_hours,
       max(loaded_at) AS last_loaded
FROM d WHERE delay >= 86400000000 GROUP BY date
"""

MALFORMED_END_STATION_TRIPS_SQL = """
SELECT trip_id, bike_id, start_time, start_station_id, end_station_id, loaded_at FROM trips
WHERE end_station_id IS NOT NULL AND NOT regexp_full_match(end_station_id, '[+-]?[0-9]+')
"""

STATION_RENAME_HISTORY_SQL = f"""
WITH g AS (
  SELECT start_station_id, start_station_name, min(start_time) AS first_start, max(start_time) AS last_start,
         count(*) AS trips
  FROM {_LATEST_TRIPS} k WHERE start_station_name IS NOT NULL GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY start_station_id) AS names_for_station FROM g
"""

HOURLY_START_PROFILE_SQL = f"""
SELECT CAST(isodow(start_time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(start_time AT TIME ZONE 'UTC') AS INTEGER) AS hour,
       count(*) AS trips, count(*) FILTER (WHERE bike_type = 'electric') AS electric_trips,
       CAST(sum(duration_minutes) AS BIGINT) AS total_minutes
FROM {_LATEST_TRIPS} k GROUP BY 1, 2
"""

ROUND_TRIP_SHARE_BY_STATION_SQL = f"""
WITH g AS (
  SELECT start_station_id, count(*) AS trips,
         count(*) FILTER (WHERE regexp_full_match(end_station_id, '[+-]?[0-9]+')
                          AND TRY_CAST(end_station_id AS BIGINT) = start_station_id) AS round_trips,
         count(*) FILTER (WHERE end_station_id IS NULL
                          OR NOT regexp_full_match(end_station_id, '[+-]?[0-9]+')) AS unknown_end
  FROM {_LATEST_TRIPS} k GROUP BY 1)
SELECT *, CAST(round_trips AS DOUBLE) / trips AS round_trip_share FROM g
"""

BIKE_LIFETIME_SUMMARY_SQL = f"""
WITH g AS (
  SELECT bike_id, count(*) AS trips, CAST(sum(duration_minutes) AS BIGINT) AS total_minutes,
         min(start_time) AS first_start, max(start_time) AS last_start,
         count(DISTINCT start_station_id) AS stations
  FROM {_LATEST_TRIPS} k GROUP BY 1),
b AS ({INGEST_BIKE_PRICES_SQL})
SELECT g.*, b.manufacturer, b.price_eur FROM g LEFT JOIN b ON g.bike_id = b.bike_id
"""

HEAVY_START_STATIONS_SQL = """
WITH c AS (SELECT start_station_id, count(*) AS n FROM trips GROUP BY 1),
     t AS (SELECT count(*) AS total FROM trips)
SELECT start_station_id, n AS approx_trips, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE n >= 0.01 * total
"""

# Exact counterparts of the approximate reports, for measuring their error.
EXACT_DISTINCT_BIKES_PER_STATION_DAY_SQL = """
SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date, start_station_id, count(*) AS trips,
       count(DISTINCT bike_id) AS bikes
FROM trips GROUP BY 1, 2
"""

EXACT_DURATIONS_BY_BIKE_TYPE_SQL = f"""
SELECT bike_type, list_sort(list(duration_minutes)) AS durations
FROM {_LATEST_TRIPS} k WHERE duration_minutes IS NOT NULL GROUP BY bike_type
"""

"""Daily round-trip usage: minutes each bike was ridden on trips that started and
ended at the same active station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date, utc_timestamp_lit
from spokewise.functions.text import integer_text_value, is_integer_text
from spokewise.operators.dedup import all_fixed_width, dealt_by, keep_last
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.params import BIKE_TYPE, SINCE, STATION_STATUS
from spokewise.sources.tables import read_table

USAGE_KEYS = ("date", "station_id", "station_name", "bike_id")
# Stations are a catalogue; at most this many active rows are broadcast.
MAX_BROADCAST_STATIONS = 1_000_000


def end_station_value() -> Column:
    return integer_text_value(F.col("end_station_id"))


def malformed_end_station() -> Column:
    """A non-null end station id that is not integer text."""
    return F.col("end_station_id").isNotNull() & ~F.coalesce(is_integer_text(F.col("end_station_id")), F.lit(False))


def counts_toward_usage(since=SINCE, bike_type: str = BIKE_TYPE) -> Column:
    """Whether a trip counts toward usage before the station check: the bike type
    matches exactly, the trip starts on or after ``since``, and the end station
    id is integer text equal to the start station."""
    return ((F.col("bike_type") == F.lit(bike_type)) & (F.col("start_time") >= utc_timestamp_lit(since))
            & (end_station_value() == F.col("start_station_id")))


def counting_trips(trips: DataFrame, since=SINCE, bike_type: str = BIKE_TYPE) -> DataFrame:
    return trips.where(counts_toward_usage(since, bike_type))


def active_station_ids(stations: DataFrame, status: str = STATION_STATUS) -> DataFrame:
    """One row per stations row with exactly ``status``; a repeated id repeats."""
    return stations.where(F.col("status") == F.lit(status)).select(
        F.col("station_id").alias("start_station_id"))


def check_end_stations(trips: DataFrame) -> None:
    """Fail when any trip has a malformed end station id (strict mode)."""
    bad = trips.where(malformed_end_station()).select("trip_id", "end_station_id").limit(1).collect()
    if bad:
        raise ValueError(f"trip {bad[0]['trip_id']} has end station id {bad[0]['end_station_id']!r}, "
                         "which is not integer text")


def daily_round_trip_usage(trips: DataFrame, stations: DataFrame, since=SINCE,
                           bike_type: str = BIKE_TYPE, status: str = STATION_STATUS,
                           strict: bool = False) -> DataFrame:
    """date, station_id, station_name, bike_id, minutes_in_use.

    Every delivered trips row counts (re-deliveries included). A counting trip
    joins every active stations row of its start station, so a station listed
    twice counts it twice. Minutes sum per UTC start day, station id, station name
    (null names form a group) and bike; a trip past midnight counts wholly on its
    start day. With ``strict`` a malformed end station id anywhere fails the job;
    otherwise such rows drop.
    """
    if strict:
        check_end_stations(trips)
    active = broadcast_if_bounded(active_station_ids(stations, status), MAX_BROADCAST_STATIONS, within=stations)
    counted = counting_trips(trips, since, bike_type).join(active, "start_station_id")
    return (counted.groupBy(utc_date(F.col("start_time")).alias("date"),
                            F.col("start_station_id").alias("station_id"),
                            F.col("start_station_name").alias("station_name"),
                            "bike_id")
            .agg(F.sum("duration_minutes").alias("minutes_in_use")))


def keep_last_trip_version(trips: DataFrame, columns=None) -> DataFrame:
    """One row per trip_id: the delivery with the greatest loaded_at.

    All columns are kept unless ``columns`` names or computes the ones a report needs;
    they are then projected before the shuffle. Reports that need no text avoid a sort. Deliveries equal in trip_id and
    loaded_at are copies, so the choice does not depend on the projection. Rows with text are dealt out by trip before
    they are sorted: a trip has few deliveries, so sorting each scanned split first would take much memory and drop little.
    """
    if columns is not None:
        trips = trips.select("trip_id", "loaded_at", *[c for c in columns if not isinstance(c, str) or c not in ("trip_id", "loaded_at")])
    if not all_fixed_width(trips):
        trips = dealt_by(trips, "trip_id", within=trips)
    return keep_last(trips, ["trip_id"], ["loaded_at"], ties_are_copies=True)


def daily_round_trip_usage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_round_trip_usage(read_table(spark, tables_dir, "trips"),
                                  read_table(spark, tables_dir, "stations"))


def keep_last_trip_version_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_last_trip_version(read_table(spark, tables_dir, "trips"))


# Expected-result SQL (DuckDB, feed tables as views) stating what the usage jobs return.

DAILY_ROUND_TRIP_USAGE_SQL = """
SELECT CAST(t.start_time AT TIME ZONE 'UTC' AS DATE) AS date, t.start_station_id AS station_id,
       t.start_station_name AS station_name, t.bike_id,
       CAST(sum(t.duration_minutes) AS BIGINT) AS minutes_in_use
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE s.status = 'active' AND t.bike_type = 'electric'
  AND t.start_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND regexp_full_match(t.end_station_id, '[+-]?[0-9]+')
  AND TRY_CAST(t.end_station_id AS BIGINT) = t.start_station_id
GROUP BY 1, 2, 3, 4
"""

KEEP_LAST_TRIP_VERSION_SQL = """
SELECT trip_id, subscriber_type, bike_id, bike_type, start_time, start_station_id, start_station_name,
       end_station_id, end_station_name, duration_minutes, loaded_at
FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY loaded_at DESC) = 1
"""

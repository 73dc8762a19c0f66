"""Reports on stations over time: their stock, the bikes moved between them, and what usage counts there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.operators.dedup import dealt_by
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.params import BIKE_TYPE, SINCE, STATION_STATUS
from spokewise.plans.usage import (
    DAILY_ROUND_TRIP_USAGE_SQL, KEEP_LAST_TRIP_VERSION_SQL, MAX_BROADCAST_STATIONS, active_station_ids, counting_trips,
    counts_toward_usage, end_station_value, keep_last_trip_version,
)
from spokewise.sources.tables import read_table

YEAR_10000_MICROS = 253_402_300_800_000_000


def usage_overcount(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Minutes that daily usage counts too often, per date and station.

    ``repeated_station_minutes`` come from stations listed more than once as active,
    ``redelivered_minutes`` from copies and replaced versions of trips. Only places
    with either are returned.
    """
    def minutes(rows: DataFrame, name: str) -> DataFrame:
        return (rows.where("counts").groupBy(utc_date(F.col("start_time")).alias("date"), F.col("start_station_id").alias("station_id"))
                .agg(F.coalesce(F.sum("duration_minutes"), F.lit(0)).alias(name)))

    trips = trips.select("trip_id", "loaded_at", "start_time", "start_station_id", "duration_minutes",
                         F.coalesce(counts_toward_usage(), F.lit(False)).alias("counts"))
    latest = keep_last_trip_version(trips)
    listed = active_station_ids(stations).groupBy(F.col("start_station_id").alias("station_id")).agg(F.count("*").alias("listings"))
    sums = (minutes(trips, "delivered").join(broadcast_if_bounded(listed, MAX_BROADCAST_STATIONS, within=stations), "station_id")
            .join(minutes(latest, "latest"), ["date", "station_id"], "left"))
    true = F.coalesce("latest", F.lit(0))
    return (sums.select("date", "station_id", (F.col("delivered") * F.col("listings")).alias("counted_minutes"),
                        true.alias("true_minutes"),
                        (F.col("delivered") * (F.col("listings") - 1)).alias("repeated_station_minutes"),
                        (F.col("delivered") - true).alias("redelivered_minutes"))
            .where("repeated_station_minutes <> 0 or redelivered_minutes <> 0"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Moves between trips: a bike's next trip starts elsewhere than its last one ended.

    An unknown end station counts no move. One row per pair of stations with the number
    of moves, the bikes moved and the last time a trip revealed a move.
    """
    latest = keep_last_trip_version(trips, ["bike_id", "start_time", "start_station_id", end_station_value().alias("end_station")])
    latest = dealt_by(latest, "bike_id", within=trips)
    before = Window.partitionBy("bike_id").orderBy("start_time", "trip_id")
    moves = latest.select("bike_id", "start_time", F.lag("end_station").over(before).alias("from_station_id"),
                          F.col("start_station_id").alias("to_station_id")).where("from_station_id <> to_station_id")
    return (moves.groupBy("from_station_id", "to_station_id")
            .agg(F.count("*").alias("moves"), F.count_distinct("bike_id").alias("bikes"), F.max("start_time").alias("last_seen")))


def station_stock_needs(trips: DataFrame) -> DataFrame:
    """Bikes and free docks that a station needs at midnight to serve the whole day.

    They are the greatest excess of departures over returns, and of returns over
    departures, at any moment since midnight. What happens at one instant counts
    together. A return belongs to the day on which it happens.
    """
    latest = keep_last_trip_version(trips, ["start_time", "start_station_id", end_station_value().alias("end_station"),
                                            "duration_minutes"])
    ridden = F.try_multiply(F.greatest(F.coalesce("duration_minutes", F.lit(0)), F.lit(0)), F.lit(60_000_000))
    start = F.unix_micros("start_time")
    departures = latest.select(F.col("start_station_id").alias("station_id"), start.alias("at"), F.lit(1).alias("out"), F.lit(0).alias("back"))
    returns = (latest.select(F.col("end_station").alias("station_id"), F.try_add(start, ridden).alias("at"), F.lit(0).alias("out"),
                             F.lit(1).alias("back"))
               .where(F.col("station_id").isNotNull() & (F.col("at") < YEAR_10000_MICROS)))
    moments = departures.union(returns).groupBy("station_id", "at").agg(F.sum("out").alias("out"), F.sum("back").alias("back"))
    moments = moments.withColumn("date", utc_date(F.timestamp_micros("at")))
    so_far = Window.partitionBy("station_id", "date").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moments.withColumn("missing", F.sum(F.col("out") - F.col("back")).over(so_far)).groupBy("station_id", "date")
            .agg(F.sum("out").alias("departures"), F.sum("back").alias("returns"),
                 F.greatest(F.max("missing"), F.lit(0)).alias("bikes_needed"),
                 F.greatest(-F.min("missing"), F.lit(0)).alias("docks_needed")))


def usage_by_station_status_period(trips: DataFrame, status_log: DataFrame, since=SINCE, bike_type: str = BIKE_TYPE,
                                   status: str = STATION_STATUS) -> DataFrame:
    """Daily round-trip usage at stations that were active on the day of the trip.

    A station's status on a day is that of its last log entry before the day's end,
    whose time is returned as ``status_since``. Stations without an entry by then don't
    count. A trip counts once, however often the log repeats an entry.
    """
    daily = (status_log.groupBy("station_id", utc_date(F.col("changed_at")).alias("first_day"))
             .agg(F.max("changed_at").alias("status_since"), F.max_by(F.struct("status"), "changed_at").alias("last")))
    following = F.lead("first_day").over(Window.partitionBy("station_id").orderBy("first_day"))
    active = (daily.select("station_id", "first_day", following.alias("next_day"), "status_since", F.col("last.status").alias("status"))
              .where(F.col("status") == F.lit(status)).drop("status"))
    day = utc_date(F.col("start_time"))
    counted = counting_trips(trips, since, bike_type).join(
        broadcast_if_bounded(active, MAX_BROADCAST_STATIONS, within=status_log),
        (F.col("start_station_id") == F.col("station_id")) & (day >= F.col("first_day"))
        & (F.col("next_day").isNull() | (day < F.col("next_day"))))
    return (counted.groupBy(day.alias("date"), "station_id", F.col("start_station_name").alias("station_name"), "bike_id")
            .agg(F.sum("duration_minutes").alias("minutes_in_use"), F.max("status_since").alias("status_since")))


def usage_overcount_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_overcount(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations"))


def bike_relocations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_relocations(read_table(spark, tables_dir, "trips"))


def station_stock_needs_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_stock_needs(read_table(spark, tables_dir, "trips"))


def usage_by_station_status_period_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_by_station_status_period(read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "station_status_log"))


# Expected-result SQL (DuckDB, feed tables as views) stating what the reports return.

_COUNTING_SQL = """bike_type = 'electric' AND start_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
  AND regexp_full_match(end_station_id, '[+-]?[0-9]+') AND TRY_CAST(end_station_id AS BIGINT) = start_station_id"""

USAGE_OVERCOUNT_SQL = f"""
WITH active AS (SELECT DISTINCT station_id FROM stations WHERE status = 'active'),
counted AS (SELECT date, station_id, coalesce(sum(minutes_in_use), 0) AS n FROM ({DAILY_ROUND_TRIP_USAGE_SQL}) GROUP BY ALL),
once AS (SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date, start_station_id AS station_id,
                coalesce(sum(duration_minutes), 0) AS n
         FROM trips WHERE {_COUNTING_SQL} AND start_station_id IN (FROM active) GROUP BY ALL),
latest AS (SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date, start_station_id AS station_id,
                  coalesce(sum(duration_minutes), 0) AS n
           FROM ({KEEP_LAST_TRIP_VERSION_SQL}) WHERE {_COUNTING_SQL} AND start_station_id IN (FROM active) GROUP BY ALL)
SELECT date, station_id, CAST(counted.n AS BIGINT) AS counted_minutes, CAST(coalesce(latest.n, 0) AS BIGINT) AS true_minutes,
       CAST(counted.n - once.n AS BIGINT) AS repeated_station_minutes,
       CAST(once.n - coalesce(latest.n, 0) AS BIGINT) AS redelivered_minutes
FROM counted JOIN once USING (date, station_id) LEFT JOIN latest USING (date, station_id)
WHERE counted.n <> once.n OR once.n <> coalesce(latest.n, 0)
"""

_END_STATION_SQL = "CASE WHEN regexp_full_match(end_station_id, '[+-]?[0-9]+') THEN TRY_CAST(end_station_id AS BIGINT) END"

BIKE_RELOCATIONS_SQL = f"""
SELECT from_station_id, to_station_id, count(*) AS moves, count(DISTINCT bike_id) AS bikes, max(start_time) AS last_seen
FROM (SELECT bike_id, start_time, start_station_id AS to_station_id,
             lag({_END_STATION_SQL}) OVER (PARTITION BY bike_id ORDER BY start_time, trip_id) AS from_station_id
      FROM ({KEEP_LAST_TRIP_VERSION_SQL}))
WHERE from_station_id <> to_station_id GROUP BY ALL
"""

STATION_STOCK_NEEDS_SQL = f"""
WITH latest AS ({KEEP_LAST_TRIP_VERSION_SQL}),
events AS (SELECT start_station_id AS station_id, epoch_us(start_time) AS instant, 1 AS gone, 0 AS back FROM latest
           UNION ALL SELECT {_END_STATION_SQL}, epoch_us(start_time) + greatest(coalesce(duration_minutes, 0), 0) * 60000000, 0, 1
           FROM latest WHERE {_END_STATION_SQL} IS NOT NULL AND coalesce(duration_minutes, 0) < 4000000000),
moments AS (SELECT station_id, instant, CAST(make_timestamp(instant) AS DATE) AS date, sum(gone) AS gone, sum(back) AS back FROM events
            WHERE instant < {YEAR_10000_MICROS} GROUP BY ALL),
running AS (SELECT *, sum(gone - back) OVER (PARTITION BY station_id, date ORDER BY instant) AS missing FROM moments)
SELECT station_id, date, CAST(sum(gone) AS BIGINT) AS departures, CAST(sum(back) AS BIGINT) AS returns,
       CAST(greatest(max(missing), 0) AS BIGINT) AS bikes_needed, CAST(greatest(-min(missing), 0) AS BIGINT) AS docks_needed
FROM running GROUP BY ALL
"""

USAGE_BY_STATION_STATUS_PERIOD_SQL = f"""
WITH counting AS (SELECT *, CAST(start_time AT TIME ZONE 'UTC' AS DATE) AS date FROM trips WHERE {_COUNTING_SQL}),
places AS (SELECT DISTINCT date, start_station_id FROM counting),
deciding AS (SELECT date, start_station_id, max(changed_at) AS status_since, arg_max(coalesce(status, ''), changed_at) AS status
             FROM places JOIN station_status_log ON station_id = start_station_id
                  AND changed_at < ((date + 1)::TIMESTAMP AT TIME ZONE 'UTC') GROUP BY ALL)
SELECT date, start_station_id AS station_id, start_station_name AS station_name, bike_id,
       CAST(sum(duration_minutes) AS BIGINT) AS minutes_in_use, status_since
FROM counting JOIN deciding USING (date, start_station_id) WHERE status = 'active' GROUP BY ALL
"""

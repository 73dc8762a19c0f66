"""Incremental usage refreshes: recompute only the days that new trip records touch.

``incremental_usage_refresh`` recomputes the days touched since a load mark and
upserts them. ``replay_daily_refreshes`` gives the usage target as it would stand
had that refresh run once per load day, in order; it is computed in one pass over
the trips instead of one job per day. ``replay_daily_refreshes_stepwise`` runs the
days one by one (resumable), for audits and small spans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_DAY, as_utc_datetime, utc_date, utc_midnight_after, utc_timestamp_lit
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.operators.upsert import upsert, upsert_result_sql
from spokewise.plans.enrich import MAX_BROADCAST_DAYS
from spokewise.plans.params import BIKE_TYPE, SINCE, STATION_STATUS
from spokewise.plans.upserts import read_date_partitioned, upsert_touched_days, write_date_partitioned
from spokewise.plans.usage import (
    DAILY_ROUND_TRIP_USAGE_SQL, MAX_BROADCAST_STATIONS, active_station_ids, counting_trips, daily_round_trip_usage,
)
from spokewise.schemas import USAGE
from spokewise.session import new_run_dir, shared_dir
from spokewise.sinks import StepJournal, write_table
from spokewise.sources.tables import read_table

LOAD_MARK = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)  # default: trips loaded after this are new
# Key of the replayed usage upsert: a renamed station's rows stay apart.
REPLAY_KEYS = ("date", "station_id", "station_name", "bike_id")
USAGE_VALUES = ("station_name", "minutes_in_use")


def touched_days(trips: DataFrame, loaded_after) -> DataFrame:
    """UTC start days of trips rows loaded after ``loaded_after``."""
    return (trips.where(F.col("loaded_at") > utc_timestamp_lit(loaded_after))
            .select(utc_date(F.col("start_time")).alias("date")).distinct())


def usage_for_days(trips: DataFrame, stations: DataFrame, days: DataFrame, **usage_args) -> DataFrame:
    """Daily usage over all trips rows, restricted to ``days`` before aggregating."""
    day_side = broadcast_if_bounded(days.select(F.col("date").alias("_day")), MAX_BROADCAST_DAYS)
    first, last = day_side.agg(F.min(F.unix_date("_day")), F.max(F.unix_date("_day"))).first()
    if first is not None:
        # Plain bounds reach the scan, which then skips the files of all other times.
        start, end = (F.timestamp_micros(F.lit(day * MICROS_PER_DAY)) for day in (first, last + 1))
        trips = trips.where((F.col("start_time") >= start) & (F.col("start_time") < end))
    restricted = trips.join(day_side, utc_date(F.col("start_time")) == F.col("_day"), "left_semi")
    return daily_round_trip_usage(restricted, stations, **usage_args)


def incremental_usage_refresh(spark: SparkSession, trips: DataFrame, stations: DataFrame, target_path: str,
                              root: str, mark=LOAD_MARK, now=None) -> DataFrame:
    """Recompute usage for days touched by trips loaded after ``mark`` and upsert it in place.

    The usage target at ``target_path`` is partitioned by day, so only the
    touched days are read and rewritten. The run folder ``root`` keeps the
    staged batch, the journal and the new mark (the greatest loaded_at read, or ``mark`` if nothing is newer).
    Returns the whole new target.
    """
    root = root.rstrip("/")
    source = usage_for_days(trips, stations, touched_days(trips, mark))
    upsert_touched_days(spark, USAGE, target_path, source, root, now)
    newest = trips.where(F.col("loaded_at") > utc_timestamp_lit(mark)).agg(F.max("loaded_at").alias("mark"))
    newest.select(F.coalesce("mark", utc_timestamp_lit(mark)).alias("mark")).coalesce(1).write.mode("overwrite").parquet(f"{root}/mark")
    return read_date_partitioned(spark, USAGE, target_path)


def recorded_mark(spark: SparkSession, root: str):
    """The mark an earlier incremental run recorded in ``root`` (the greatest loaded_at it read)."""
    row = spark.read.parquet(f"{root.rstrip('/')}/mark").first()
    return None if row is None else row["mark"]


def incremental_usage_refresh_from_tables(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Start a day-partitioned usage target from the stored history, then refresh it incrementally."""
    root = new_run_dir(spark, "incremental_usage")
    target = write_date_partitioned(read_table(spark, tables_dir, "usage_history").select(*USAGE.schema.fieldNames()),
                                    f"{root}/targets/usage")
    return incremental_usage_refresh(spark, read_table(spark, tables_dir, "trips"),
                                     read_table(spark, tables_dir, "stations"), target, root, now=now)


def _key_cols() -> list[Column]:
    return [F.col(k) for k in REPLAY_KEYS]


def replay_daily_refreshes(trips: DataFrame, stations: DataFrame, history: DataFrame,
                           since=SINCE, bike_type: str = BIKE_TYPE,
                           status: str = STATION_STATUS, first: dt.date | None = None,
                           last: dt.date | None = None) -> DataFrame:
    """The usage target after one usage refresh per load day, in load-day order.

    ``first`` and ``last`` limit the load days that are replayed; ``history`` is then the
    target as the load days before ``first`` left it.

    The refresh of load day L (at L+1 00:00 UTC) recomputes, from rows loaded
    before then, the start days of rows loaded on L, and upserts them on
    (date, station_id, station_name, bike_id). Folded over all days this means:

    * a group with a station name is last refreshed on the last load day touching
      its date, with the sum over all its rows; an existing row keeps created_at,
      a new group is created on its first counting load day;
    * a group with a null station name never matches, so every refresh from its
      first counting load day onward inserts it again, with the sum so far;
    * other target rows stay as they are.

    All of it is grouped aggregation, equi-joins on the date and windows over one
    group's load days.
    """
    shared_dir(trips.sparkSession)
    load_day = utc_date(F.col("loaded_at")).alias("load_day")
    start_day = utc_date(F.col("start_time")).alias("date")
    if last is not None:
        trips = trips.where(load_day <= F.lit(last))
    # (start day, load day) pairs and per-load-day sums feed several branches;
    # both are far smaller than the trips, so they are computed once and stored.
    replayed = trips if first is None else trips.where(load_day >= F.lit(first))
    touches = replayed.select(start_day, load_day).distinct().checkpoint()
    last_touch = touches.groupBy("date").agg(F.max("load_day").alias("last_load"))

    active = broadcast_if_bounded(active_station_ids(stations, status), MAX_BROADCAST_STATIONS, within=stations)
    counted = (counting_trips(trips, since, bike_type).join(active, "start_station_id")
               .select(start_day, F.col("start_station_id").alias("station_id"),
                       F.col("start_station_name").alias("station_name"), "bike_id", load_day,
                       "duration_minutes"))
    per_load = (counted.groupBy(*REPLAY_KEYS, "load_day")
                .agg(F.sum("duration_minutes").alias("s"), F.count("duration_minutes").alias("c"))
                .checkpoint())
    groups = (per_load.groupBy(*REPLAY_KEYS)
              .agg(F.min("load_day").alias("first_load"), F.sum("s").alias("minutes_in_use")))

    # Groups with a station name: one final value, refreshed on the date's last load day.
    named = (groups.where(F.col("station_name").isNotNull())
             .join(broadcast_if_bounded(last_touch, MAX_BROADCAST_DAYS), "date")
             .select(*REPLAY_KEYS, "minutes_in_use",
                     utc_midnight_after(F.col("first_load")).alias("created_at"),
                     utc_midnight_after(F.col("last_load")).alias("updated_at")))
    hist = history.select(*USAGE.schema.fieldNames())
    matched = named.select(*REPLAY_KEYS, F.col("minutes_in_use").alias("_new_minutes"),
                           F.col("updated_at").alias("_new_updated"), F.lit(True).alias("_hit"))
    hist_after = (hist.join(matched, list(REPLAY_KEYS), "left")
                  .select(*[F.when(F.col("_hit"), F.col("_new_minutes")).otherwise(F.col(c)).alias(c)
                            if c == "minutes_in_use" else
                            F.when(F.col("_hit"), F.col("_new_updated")).otherwise(F.col(c)).alias(c)
                            if c == "updated_at" else F.col(c)
                            for c in USAGE.schema.fieldNames()]))
    inserted = named.join(hist.select(*REPLAY_KEYS).distinct(), list(REPLAY_KEYS), "left_anti")

    # Groups without a station name: a new row on every refresh from the first counting day.
    unnamed_groups = groups.where(F.col("station_name").isNull()).select(*REPLAY_KEYS, "first_load")
    probes = (unnamed_groups.join(touches, "date").where(F.col("load_day") >= F.col("first_load"))
              .select(*REPLAY_KEYS, "load_day", F.lit(None).cast("bigint").alias("s"),
                      F.lit(None).cast("bigint").alias("c"), F.lit(True).alias("probe")))
    loads = (per_load.where(F.col("station_name").isNull())
             .select(*REPLAY_KEYS, "load_day", "s", "c", F.lit(False).alias("probe")))
    w = (Window.partitionBy(*_key_cols()).orderBy("load_day", "probe")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = loads.unionByName(probes).select(
        "*", F.sum("s").over(w).alias("cum_s"), F.sum("c").over(w).alias("cum_c"))
    repeats = running.where(F.col("probe")).select(
        *REPLAY_KEYS, F.when(F.col("cum_c") > 0, F.col("cum_s")).alias("minutes_in_use"),
        utc_midnight_after(F.col("load_day")).alias("created_at"),
        utc_midnight_after(F.col("load_day")).alias("updated_at"))

    columns = USAGE.schema.fieldNames()
    return (hist_after.select(*columns)
            .unionByName(inserted.select(*columns))
            .unionByName(repeats.select(*columns)))


def replay_in_spans(spark: SparkSession, trips: DataFrame, stations: DataFrame, history: DataFrame, root: str,
                    span_days: int = 366, until: int | None = None) -> DataFrame:
    """``replay_daily_refreshes`` in spans of load days, writing the target after each span.

    Finished spans are journaled below ``root``, so a stopped replay resumes after the
    last of them. ``until`` stops after that many spans. Returns the written target.
    """
    root, journal = root.rstrip("/"), StepJournal(spark, root)
    day, end = trips.select(F.min(utc_date(F.col("loaded_at"))), F.max(utc_date(F.col("loaded_at")))).first()
    target, spans = history.select(*USAGE.schema.fieldNames()), 0
    while day is not None and day <= end and spans != until:
        last = day + dt.timedelta(days=span_days - 1)
        step = f"loaded_to_{last}"
        if not journal.is_done(step):
            write_table(replay_daily_refreshes(trips, stations, target, first=day, last=last), f"{root}/target/{step}")
            journal.mark(step)
        target = spark.read.parquet(f"{root}/target/{step}")
        day, spans = last + dt.timedelta(days=1), spans + 1
    return target


def replay_daily_refreshes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_in_spans(spark, read_table(spark, tables_dir, "trips"), read_table(spark, tables_dir, "stations"),
                           read_table(spark, tables_dir, "usage_history"), new_run_dir(spark, "replay"))


def replay_daily_refreshes_stepwise(spark: SparkSession, trips: DataFrame, stations: DataFrame,
                                    history: DataFrame, root: str, load_days=None) -> DataFrame:
    """Replay the usage refresh one load day at a time, writing the target after each day.

    Finished days are journaled, so a stopped replay resumes after the last
    finished day. ``load_days`` defaults to every UTC day on which trips were loaded.
    Each day is one upsert job: meant for short spans and for auditing the
    one-pass ``replay_daily_refreshes``.
    """
    root = root.rstrip("/")
    journal = StepJournal(spark, root)
    if load_days is None:
        load_days = [r["d"] for r in trips.select(utc_date(F.col("loaded_at")).alias("d"))
                     .distinct().orderBy("d").collect()]
    current = history.select(*USAGE.schema.fieldNames())
    for day in sorted(load_days):
        step = f"day_{day.isoformat()}"
        out = f"{root}/target/{step}"
        if not journal.is_done(step):
            now = as_utc_datetime(day + dt.timedelta(days=1))
            loaded_on = trips.where(utc_date(F.col("loaded_at")) == F.lit(day))
            visible = trips.where(F.col("loaded_at") < utc_timestamp_lit(now))
            days = loaded_on.select(utc_date(F.col("start_time")).alias("date")).distinct()
            source = usage_for_days(visible, stations, days)
            staged = f"{root}/staging/{step}"
            write_table(source, staged)
            write_table(upsert(current, spark.read.parquet(staged), REPLAY_KEYS, USAGE_VALUES, now), out)
            journal.mark(step)
        current = spark.read.parquet(out)
    return current


# Expected-result SQL (DuckDB, feed tables as views): the usage target after the
# incremental refresh with the default mark at 2025-03-01 00:00 UTC.
INCREMENTAL_USAGE_REFRESH_SQL = upsert_result_sql(
    "SELECT * FROM usage_history",
    f"""SELECT * FROM ({DAILY_ROUND_TRIP_USAGE_SQL}) u WHERE u.date IN (
          SELECT CAST(start_time AT TIME ZONE 'UTC' AS DATE) FROM trips
          WHERE loaded_at > TIMESTAMPTZ '2024-10-01 00:00:00+00')""",
    USAGE.keys, USAGE.values, USAGE.schema.fieldNames(), "TIMESTAMPTZ '2025-03-01 00:00:00+00'")

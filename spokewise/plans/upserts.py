"""Upsert jobs: stage a freshly computed batch, merge it into a stored target, write the result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from spokewise.functions.dates import time_or_now
from spokewise.operators.upsert import upsert, upsert_into, upsert_result_sql
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.ingest import INGEST_BIKE_PRICES_SQL, ingest_bike_prices
from spokewise.plans.usage import DAILY_ROUND_TRIP_USAGE_SQL, daily_round_trip_usage
from spokewise.schemas import BIKES, USAGE, TableSpec
from spokewise.session import new_run_dir
from spokewise.sinks import StepJournal, write_table, write_table_counted
from spokewise.sources.tables import read_table


log = logging.getLogger("spokewise")


def upsert_table(spark: SparkSession, spec: TableSpec, target: DataFrame, source: DataFrame,
                 root: str, now=None, also_staged: tuple[str, ...] = (), target_dir: str | None = None) -> DataFrame:
    """Stage ``source``, merge it into ``target`` at ``now`` (the current time unless given) and write the new target.

    The merge runs from the staged copy, so its size check and the merge read the
    same rows without recomputing them. A multiple match fails the write job
    before anything is committed. ``also_staged`` names columns of ``source`` that only the
    staging table keeps. The new target goes to ``target_dir``, by default below ``root``; it has to be
    another folder than the one ``target`` reads. Returns the written target.
    """
    root = root.rstrip("/")
    staged = f"{root}/staging/{spec.name}"
    rows = write_table_counted(source.select(*spec.data_columns, *also_staged), staged)
    log.info("staged %s: %d rows", spec.name, rows)
    merged = upsert(target.select(*spec.schema.fieldNames()), spark.read.parquet(staged),
                    spec.keys, spec.values, time_or_now(now), source_rows=rows)
    path = write_table(merged, target_dir or f"{root}/targets/{spec.name}")
    return spark.read.parquet(path)


def upsert_bikes_from_tables(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Merge the ingested price files into the stored bike registry."""
    return upsert_table(spark, BIKES, read_table(spark, tables_dir, "bike_registry"),
                        ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines")),
                        new_run_dir(spark, "upsert_bikes"), now)


def upsert_usage_from_tables(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Merge recomputed daily usage into the stored usage history (minutes replaced)."""
    usage = daily_round_trip_usage(read_table(spark, tables_dir, "trips"),
                                   read_table(spark, tables_dir, "stations"))
    return upsert_table(spark, USAGE, read_table(spark, tables_dir, "usage_history"), usage,
                        new_run_dir(spark, "upsert_usage"), now)


# Expected-result SQL (DuckDB, feed tables as views) stating what the upsert jobs return,
# with ``now`` at 2025-03-01 00:00 UTC.
NOW_SQL = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"

UPSERT_BIKES_SQL = upsert_result_sql("SELECT * FROM bike_registry", INGEST_BIKE_PRICES_SQL, BIKES.keys,
                                        BIKES.values, BIKES.schema.fieldNames(), NOW_SQL)

UPSERT_USAGE_SQL = upsert_result_sql("SELECT * FROM usage_history", DAILY_ROUND_TRIP_USAGE_SQL, USAGE.keys,
                                        USAGE.values, USAGE.schema.fieldNames(), NOW_SQL)


PERIOD = "period"          # partition column of period-partitioned targets
DEFAULT_GRAIN = "month"    # one folder per month; "day" gives one per day
MAX_BROADCAST_PERIODS = 100_000
FILES_PER_PERIOD = 8


def with_period(df: DataFrame, grain: str = DEFAULT_GRAIN) -> DataFrame:
    """Add the partition column: the row's date, or the first day of its month."""
    period = F.col("date") if grain == "day" else F.trunc("date", grain)
    return df.withColumn(PERIOD, period)


def by_period(df: DataFrame, keys=("station_id", "bike_id")) -> DataFrame:
    """Deal rows out by period and a few hash buckets of ``keys``: a period makes few
    files, while a very large one is still written by several tasks."""
    return df.repartition(PERIOD, F.pmod(F.hash(*[k for k in keys if k in df.columns]), F.lit(FILES_PER_PERIOD)))


def write_date_partitioned(df: DataFrame, path: str, grain: str = DEFAULT_GRAIN) -> str:
    """Write a date-keyed target partitioned by period (month or day of its ``date``)."""
    by_period(with_period(df, grain)).write.mode("overwrite").partitionBy(PERIOD).parquet(path)
    return path


def read_periods(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """A period-partitioned target with its partition column; it may be empty."""
    return spark.read.schema(StructType([*spec.schema.fields, StructField(PERIOD, DateType())])).parquet(path)


def read_date_partitioned(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    return read_periods(spark, spec, path).select(*spec.schema.fieldNames())


def upsert_touched_days(spark: SparkSession, spec: TableSpec, target_path: str, source: DataFrame, root: str,
                        now=None, journal: StepJournal | None = None, grain: str = DEFAULT_GRAIN) -> str:
    """Upsert ``source`` into a period-partitioned target, rewriting only the periods it touches.

    The target's keys include the date, so rows of other periods can neither
    match nor change. The touched periods are read (pruned by a semi-join on the
    partition column), merged, staged, and then published with dynamic partition
    overwrite. Staging and publishing are journaled separately: a stopped run
    publishes the staged periods again instead of merging twice. ``grain`` must
    be the one the target was written with.
    """
    root = root.rstrip("/")
    journal = journal or StepJournal(spark, root)
    staged_source = f"{root}/staging/{spec.name}_source"
    staged_periods = f"{root}/staging/{spec.name}_periods"
    if not journal.is_done("merge_periods"):
        rows = write_table_counted(source.select(*spec.data_columns), staged_source)
        src = spark.read.parquet(staged_source)
        periods = with_period(src.select("date"), grain).select(PERIOD).distinct()
        current = read_periods(spark, spec, target_path)
        touched = current.join(broadcast_if_bounded(periods, MAX_BROADCAST_PERIODS), current[PERIOD].eqNullSafe(periods[PERIOD]), "left_semi")
        merged = upsert_into(spec, touched.select(*spec.schema.fieldNames()), src, time_or_now(now), source_rows=rows)
        by_period(with_period(merged, grain)).write.mode("overwrite").partitionBy(PERIOD).parquet(
            staged_periods)
        journal.mark("merge_periods", rows=rows)
    if not journal.is_done("publish_periods"):
        # The staged files are dealt out by period already.
        (read_periods(spark, spec, staged_periods).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PERIOD).parquet(target_path))
        journal.mark("publish_periods")
    return target_path

"""Daily usage from a trip stream in which a corrected trip replaces its earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from spokewise.functions.dates import utc_date
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.params import BIKE_TYPE, SINCE, STATION_STATUS
from spokewise.plans.upserts import PERIOD, by_period, with_period
from spokewise.plans.usage import MAX_BROADCAST_STATIONS, USAGE_KEYS, active_station_ids, counting_trips, counts_toward_usage
from spokewise.schemas import USAGE
from spokewise.sinks import StepJournal
from spokewise.streaming.feeds import run_to_end
from spokewise.streaming.trips import BATCH, RANGE, RANGE_FILE, dealt_by_range, publish_ranges, trip_range

TRIP_COLUMNS = ("trip_id", "loaded_at", "start_time", "start_station_id", "start_station_name", "end_station_id", "bike_id",
                "bike_type", "duration_minutes")
SUMS = ("minutes", "trips", "timed")  # minutes, counting trips and those of them that have a duration
GROUPS = StructType([*(f for f in USAGE.schema.fields if f.name in USAGE_KEYS), *(StructField(name, LongType()) for name in SUMS),
                     StructField(PERIOD, DateType())])


def counted_part(trips: DataFrame, since=SINCE, bike_type: str = BIKE_TYPE) -> DataFrame:
    """``TRIP_COLUMNS`` of ``trips``; versions that don't count keep only their ``trip_id`` and ``loaded_at``."""
    counts = counts_toward_usage(since, bike_type)
    return trips.select("trip_id", "loaded_at", *(F.when(counts, F.col(name)).alias(name) for name in TRIP_COLUMNS[2:]))


def merge_versions(before: DataFrame, received: DataFrame) -> DataFrame:
    """The latest version of every trip, from the landed trips ``before`` and those ``received``, both with their ``RANGE``.

    ``is_new`` says whether it was received; ``old`` is then the landed version that it replaces.
    A version that isn't later than the landed one changes nothing.
    """
    both = before.withColumn("is_new", F.lit(False)).unionByName(received.withColumn("is_new", F.lit(True)))
    landed = F.when(~F.col("is_new"), F.struct(*TRIP_COLUMNS))
    return (dealt_by_range(both).groupBy(RANGE, RANGE_FILE, "trip_id")
            .agg(F.max_by(F.struct(*TRIP_COLUMNS[1:], "is_new"), F.struct("loaded_at", ~F.col("is_new"))).alias("last"),
                 F.first(landed, ignorenulls=True).alias("old"))
            .select("trip_id", "last.*", F.when(F.col("last.is_new"), F.col("old")).alias("old"), RANGE))


def signed_changes(merged: DataFrame) -> DataFrame:
    """What ``merge_versions`` changed: replaced versions with sign -1, new ones with 1."""
    versions = F.array(F.struct(F.lit(1).alias("sign"), F.struct(*TRIP_COLUMNS).alias("trip")),
                       F.struct(F.lit(-1).alias("sign"), F.col("old").alias("trip")))
    return merged.where("is_new").select(F.inline(versions)).where("trip is not null").select("sign", "trip.*")


def usage_changes(signed: DataFrame, stations: DataFrame, since=SINCE, bike_type: str = BIKE_TYPE, status: str = STATION_STATUS) -> DataFrame:
    """How much signed trips add to or take from each usage group (``SUMS``), by the conditions of daily usage."""
    active = broadcast_if_bounded(active_station_ids(stations, status), MAX_BROADCAST_STATIONS, within=stations)
    counted = counting_trips(signed, since, bike_type).join(active, "start_station_id")
    timed = F.when(F.col("duration_minutes").isNotNull(), F.col("sign")).otherwise(0)
    return (counted.groupBy(utc_date(F.col("start_time")).alias("date"), F.col("start_station_id").alias("station_id"),
                            F.col("start_station_name").alias("station_name"), "bike_id")
            .agg(F.coalesce(F.sum(F.col("duration_minutes") * F.col("sign")), F.lit(0)).alias("minutes"),
                 F.sum("sign").alias("trips"), F.sum(timed).alias("timed")))


def maintain_corrected_usage(trips_stream: DataFrame, stations: DataFrame, root: str, checkpoint_dir: str,
                             available_now: bool = True, trips_per_range: int = 5_000_000, **usage_args):
    """Keep daily round-trip usage current while each trip counts once, by its latest version received so far.

    Versions may arrive in any order and however late. Below ``root`` lie the latest version of every trip
    (of trips that don't count only when it was loaded), in ranges of ``trips_per_range`` ids, and the sums of every usage group, in months. A batch subtracts the versions it
    replaces, adds its own, and rewrites only the ranges and months it touches. It stages all that before it
    publishes any, so a stopped batch is published again and never counted twice. The groups it changed are
    kept in ``changes``, those left without trips included.
    """
    root = root.rstrip("/")
    landed = StructType([*(trips_stream.schema[name] for name in TRIP_COLUMNS), StructField(RANGE, LongType())])
    merged = StructType([*landed.fields, StructField("is_new", BooleanType()), StructField("old", StructType(landed.fields[:-1]))])
    tables = {"trips": (landed, RANGE), "usage": (GROUPS, PERIOD)}
    conditions = {name: value for name, value in usage_args.items() if name != "status"}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Two staging folders take turns: the last batch's may still have to be published again.
        spark, journal, staged = batch.sparkSession, StepJournal(batch.sparkSession, root), f"{root}/staging/{batch_id % 2}"

        def stored(name: str, folder: str = root) -> DataFrame:
            return spark.read.schema(tables[name][0]).parquet(f"{folder}/{name}")

        if not journal.is_done(f"merged_{batch_id}"):
            for name, (schema, part) in tables.items():
                spark.createDataFrame([], schema).write.mode("ignore").partitionBy(part).parquet(f"{root}/{name}")
            received = counted_part(batch, **conditions).withColumn(RANGE, trip_range(trips_per_range))
            before = stored("trips").join(broadcast_if_bounded(received.select(RANGE).distinct()), RANGE, "left_semi")
            (merge_versions(before, received).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(RANGE).parquet(f"{staged}/trips"))
            signed = signed_changes(spark.read.schema(merged).parquet(f"{staged}/trips"))
            with_period(usage_changes(signed, stations, **usage_args)).write.mode("overwrite").parquet(f"{staged}/changes")
            changes = spark.read.parquet(f"{staged}/changes")
            groups = stored("usage").join(broadcast_if_bounded(changes.select(PERIOD).distinct()), PERIOD, "left_semi")
            keys = [*USAGE_KEYS, PERIOD]
            totals = (groups.withColumn("changed", F.lit(False)).unionByName(changes.withColumn("changed", F.lit(True)))
                      .groupBy(*keys).agg(*(F.sum(name).alias(name) for name in SUMS), F.max("changed").alias("changed")))
            totals.write.mode("overwrite").parquet(f"{staged}/usage")
            (as_usage(spark.read.parquet(f"{staged}/usage").where("changed")).write.mode("overwrite")
             .parquet(f"{root}/changes/{BATCH}={batch_id}"))
            journal.mark(f"merged_{batch_id}")
        publish_ranges(spark, landed, f"{staged}/trips", f"{root}/trips")
        (by_period(stored("usage", staged)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PERIOD).parquet(f"{root}/usage"))

    writer = trips_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    return run_to_end(writer, available_now)


def as_usage(groups: DataFrame) -> DataFrame:
    """Usage rows with ``trips``, the number of counting trips; minutes are null where none of them has a duration."""
    return groups.select(*USAGE_KEYS, F.when(F.col("timed") > 0, F.col("minutes")).alias("minutes_in_use"), "trips")


def corrected_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily usage as of the last batch; groups that lost all their trips have no row."""
    return as_usage(spark.read.schema(GROUPS).parquet(f"{root.rstrip('/')}/usage").where("trips > 0")).drop("trips")

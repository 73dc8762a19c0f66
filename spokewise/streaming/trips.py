"""Streaming trip landing and continuously maintained daily usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spokewise.operators.dedup import keep_last
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.usage import USAGE_KEYS, daily_round_trip_usage
from spokewise.sinks import StepJournal
from spokewise.streaming.feeds import run_to_end

BATCH = "batch_id"
RANGE = "trip_range"
RANGE_FILE = "range_file"
FILES_PER_RANGE = 8
MAX_BROADCAST_RANGES = 100_000


def trip_range(trips_per_range: int) -> Column:
    """The range of ids a trip belongs to; trips without an id have their own."""
    return F.coalesce(F.floor(F.col("trip_id") / trips_per_range), F.lit(-1))


def dealt_by_range(trips: DataFrame) -> DataFrame:
    """``trips`` dealt out by ``RANGE`` and ``RANGE_FILE``: what is then grouped by both and the trip needs no further shuffle."""
    return trips.withColumn(RANGE_FILE, F.pmod("trip_id", F.lit(FILES_PER_RANGE))).repartition(RANGE, RANGE_FILE)


def publish_ranges(spark: SparkSession, schema: StructType, staged: str, table: str) -> None:
    """Replace the ranges of ``table`` that are staged, one by one, so that their rows are only copied."""
    ranges = spark.read.schema(schema).parquet(staged).select(RANGE).distinct().collect()
    columns = StructType([field for field in schema.fields if field.name != RANGE])
    for row in ranges:
        folder = f"{RANGE}={row[RANGE]}"
        spark.read.schema(columns).parquet(f"{staged}/{folder}").write.mode("overwrite").parquet(f"{table}/{folder}")


def last_done(journal: StepJournal, step: str) -> int:
    """The greatest batch for which ``step`` is done, or -1."""
    return max((int(name.rpartition("_")[2]) for name in journal.finished() if name.startswith(f"{step}_")), default=-1)


def land_trip_stream(trips_stream: DataFrame, landed_dir: str, checkpoint_dir: str,
                     available_now: bool = True, trips_per_range: int = 5_000_000):
    """Land streamed trip records in a table that holds one row per trip, its latest version.

    Corrections are accepted however late they arrive: there is no watermark and no
    state. Batches are stored as received and merged into the table together: once all that
    has landed is processed, or, in a stream that goes on, when they outgrow the table. The
    table is partitioned by ranges of ``trips_per_range`` trip ids, and a merge rewrites only the
    ranges it touches. Merged ranges are staged and journaled before they are published, so a
    stopped merge publishes them again and loses nothing. Merged batches stay in ``received``.
    """
    landed_dir, spark = landed_dir.rstrip("/"), trips_stream.sparkSession
    stored = StructType([*trips_stream.schema.fields, StructField(RANGE, LongType())])
    spark.createDataFrame([], stored).write.mode("ignore").partitionBy(RANGE).parquet(f"{landed_dir}/trips")
    spark.createDataFrame([], trips_stream.schema).write.mode("ignore").parquet(f"{landed_dir}/received/{BATCH}=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{landed_dir}/received/{BATCH}={batch_id}")
        if not available_now:
            table, received = _table_and_received(batch.sparkSession, landed_dir)
            if received.count() >= table.count():
                merge_received(batch.sparkSession, landed_dir, trips_per_range)

    writer = (trips_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    query = run_to_end(writer, available_now)
    if available_now:
        merge_received(spark, landed_dir, trips_per_range)
    return query


def _table_and_received(spark: SparkSession, landed_dir: str) -> tuple[DataFrame, DataFrame]:
    """The landed table with ``RANGE``, and the batches that it doesn't hold yet with ``BATCH``."""
    received = spark.read.parquet(f"{landed_dir}/received")
    stored = StructType([*received.drop(BATCH).schema.fields, StructField(RANGE, LongType())])
    published = last_done(StepJournal(spark, landed_dir), "published")
    return spark.read.schema(stored).parquet(f"{landed_dir}/trips"), received.where(F.col(BATCH) > published)


def merge_received(spark: SparkSession, landed_dir: str, trips_per_range: int) -> None:
    """Merge the batches received since the last merge into the landed table."""
    journal, staged = StepJournal(spark, landed_dir), f"{landed_dir}/staging/merged"
    table, received = _table_and_received(spark, landed_dir)
    merged = last_done(journal, "staged")
    if merged > last_done(journal, "published"):  # stopped while it was published
        publish_ranges(spark, table.schema, staged, f"{landed_dir}/trips")
        journal.mark(f"published_{merged}")
        table, received = _table_and_received(spark, landed_dir)
    last = received.agg(F.max(BATCH)).first()[0]
    if last is None:
        return
    new = received.drop(BATCH).withColumn(RANGE, trip_range(trips_per_range))
    touched = broadcast_if_bounded(new.select(RANGE).distinct(), MAX_BROADCAST_RANGES)
    before = table.join(touched, RANGE, "left_semi")
    latest = keep_last(dealt_by_range(before.unionByName(new)), [RANGE, RANGE_FILE, "trip_id"], ["loaded_at"]).drop(RANGE_FILE)
    latest.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(RANGE).parquet(staged)
    journal.mark(f"staged_{last}")
    publish_ranges(spark, table.schema, staged, f"{landed_dir}/trips")
    journal.mark(f"published_{last}")


def landed_trips(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed trips: per trip_id the delivered row with the greatest loaded_at, batches not merged yet included."""
    table, received = _table_and_received(spark, landed_dir.rstrip("/"))
    if received.isEmpty():
        return table.drop(RANGE)
    return keep_last(table.drop(RANGE).unionByName(received.drop(BATCH)), ["trip_id"], ["loaded_at"])


def maintain_daily_usage(trips_stream: DataFrame, stations: DataFrame, updates_dir: str,
                         checkpoint_dir: str, available_now: bool = True, **usage_args):
    """Keep daily round-trip usage current as trip records stream in.

    A streaming aggregation (update mode, no watermark, so late rows update old
    days however late) emits each batch's changed groups with their running
    totals; ``current_daily_usage`` reads the latest value of every group. Group
    state lives in the checkpoint, so a restart resumes where it stopped.
    """
    updates_dir = updates_dir.rstrip("/")
    usage = daily_round_trip_usage(trips_stream, stations, **usage_args)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates_dir}/{BATCH}={batch_id}")

    writer = (usage.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return run_to_end(writer, available_now)


def current_daily_usage(spark: SparkSession, updates_dir: str) -> DataFrame:
    """Latest emitted value of every usage group."""
    updates = spark.read.parquet(updates_dir)
    return keep_last(updates, list(USAGE_KEYS), [BATCH]).drop(BATCH)

"""Rate sheets turned into the keyed rates table as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources.rate_sheets import latest_fetches, per_unit_rates
from spokewise.streaming.feeds import run_to_end

BATCH = "batch_id"


def land_rate_stream(sheets_stream: DataFrame, landed_dir: str, checkpoint_dir: str,
                     available_now: bool = True):
    """Parse each micro-batch of fetched sheets into per-unit rates.

    Each batch records its fetches (so an empty later sheet still replaces a
    day) and the rates of its latest fetch per day; ``current_rates`` keeps, per
    day, only the rows of that day's latest fetch across all batches.
    """
    landed_dir = landed_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        latest = latest_fetches(batch)
        latest.select("request_date", "fetched_at").write.mode("overwrite").parquet(
            f"{landed_dir}/fetches/{BATCH}={batch_id}")
        rates = per_unit_rates(latest).join(
            latest.select(F.col("request_date").alias("date"), "fetched_at"), "date")
        rates.write.mode("overwrite").parquet(f"{landed_dir}/rates/{BATCH}={batch_id}")

    writer = (sheets_stream.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return run_to_end(writer, available_now)


def current_rates(spark: SparkSession, landed_dir: str) -> DataFrame:
    """date, currency_code, rate from the latest landed fetch of every day."""
    landed_dir = landed_dir.rstrip("/")
    fetches = spark.read.parquet(f"{landed_dir}/fetches")
    latest = fetches.groupBy(F.col("request_date").alias("date")).agg(F.max("fetched_at").alias("fetched_at"))
    rates = spark.read.parquet(f"{landed_dir}/rates").drop(BATCH)
    return rates.join(latest, ["date", "fetched_at"]).select("date", "currency_code", "rate")



"""Streaming reads of landed feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_landing_stream(spark: SparkSession, folder: str, schema: StructType | str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_to_end(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` process everything landed, then stop."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query

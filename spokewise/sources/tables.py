"""Stored tables: one Parquet dataset per table name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds and prior targets the jobs read, by table name.
FEED_TABLES = ("trips", "stations", "station_status_log", "bike_price_lines", "rate_sheets", "weather_lines",
               "bike_registry", "usage_history")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def sql_source(spark: SparkSession, text: str, tables: dict[str, DataFrame] | None = None,
               params: dict | None = None) -> DataFrame:
    """Run a stored SQL query over named DataFrames and use its result as a frame.

    ``tables`` are registered as temporary views under their names; ``params``
    bind named ``:markers`` in the text. The result stays distributed.
    """
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or {})

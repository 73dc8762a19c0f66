"""Whole load jobs: compute a feed's rows, replace its staging table and upsert it into its target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.plans.enrich import enrich_usage_from_tables
from spokewise.plans.ingest import ingest_bike_prices_from_tables, ingest_rate_sheets_from_tables, ingest_weather_from_tables
from spokewise.plans.upserts import upsert_table
from spokewise.plans.usage import daily_round_trip_usage_from_tables
from spokewise.schemas import BIKES, ENRICHED, RATES, USAGE, WEATHER, TableSpec
from spokewise.session import new_run_dir


def load_table(spark: SparkSession, spec: TableSpec, source: DataFrame, root: str, target: DataFrame | None = None,
               now=None) -> DataFrame:
    """Stage ``source``, log its row count and upsert it into ``target`` (empty if None) below ``root``.

    Columns that the target doesn't have are kept in the staging table only. Returns the staged rows.
    """
    extra = tuple(c for c in source.columns if c not in spec.data_columns)
    upsert_table(spark, spec, spec.empty(spark) if target is None else target, source, root, now, also_staged=extra)
    return spark.read.parquet(f"{root.rstrip('/')}/staging/{spec.name}").select(*source.columns)


def load_bike_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, BIKES, ingest_bike_prices_from_tables(spark, tables_dir), new_run_dir(spark, "load_bikes"))


def load_rate_sheets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, RATES, ingest_rate_sheets_from_tables(spark, tables_dir), new_run_dir(spark, "load_rates"))


def load_weather_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, WEATHER, ingest_weather_from_tables(spark, tables_dir), new_run_dir(spark, "load_weather"))


def load_daily_usage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, USAGE, daily_round_trip_usage_from_tables(spark, tables_dir), new_run_dir(spark, "load_usage"))


def load_enriched_usage_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, ENRICHED, enrich_usage_from_tables(spark, tables_dir), new_run_dir(spark, "load_enriched"))

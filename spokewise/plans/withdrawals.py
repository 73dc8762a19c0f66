"""Taking back a price file after it was loaded."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import time_or_now, utc_timestamp_lit
from spokewise.functions.numbers import convert_currency
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.enrich import day_rates
from spokewise.plans.ingest import ingest_bike_prices, typed_price_lines
from spokewise.plans.params import CURRENCY
from spokewise.schemas import BIKES, ENRICHED, TableSpec
from spokewise.sinks import write_table

log = logging.getLogger("spokewise")


def prices_without(price_lines: DataFrame, source_file: str) -> DataFrame:
    """For each bike id on a line of ``source_file``, what the other files say last: is_listed, manufacturer and price_eur."""
    lines, is_withdrawn = price_lines.where(F.col("source_file").isNotNull()), F.col("source_file") == F.lit(source_file)
    ids = broadcast_if_bounded(typed_price_lines(lines.where(is_withdrawn)).select(F.col("bike_id").alias("withdrawn_id")).distinct())
    left = ingest_bike_prices(lines.where(~is_withdrawn)).withColumn("is_listed", F.lit(True))
    return ids.join(left, F.col("withdrawn_id").eqNullSafe(F.col("bike_id")), "left").select(
        "withdrawn_id", F.coalesce("is_listed", F.lit(False)).alias("is_listed"), F.col("manufacturer").alias("left_manufacturer"),
        F.col("price_eur").alias("left_price"))


def _corrected(spec: TableSpec, rows: DataFrame, values: dict[str, Column], now) -> DataFrame:
    """``rows``, joined with ``prices_without``, with new ``values`` where the file had a say; ``updated_at`` moves if one differs."""
    is_touched, same = F.col("is_listed").isNotNull(), F.lit(True)
    for name, value in values.items():
        same &= F.col(name).eqNullSafe(value)
    new = {name: F.when(is_touched, value).otherwise(F.col(name)) for name, value in values.items()}
    new["updated_at"] = F.when(is_touched & ~same, utc_timestamp_lit(now)).otherwise(F.col("updated_at"))
    return rows.where(F.coalesce("is_listed", F.lit(True))).withColumns(new).select(*spec.schema.fieldNames())


def withdraw_price_file(spark: SparkSession, price_lines: DataFrame, source_file: str, bikes: DataFrame, enriched: DataFrame,
                        rates: DataFrame, root: str, now=None, currency: str = CURRENCY) -> tuple[DataFrame, DataFrame]:
    """Correct the bikes and the enriched target as if ``source_file`` had never arrived; return both as written below ``root``.

    Bikes on its lines take maker and price from their last line in the other files of ``price_lines``; those
    without one leave both targets. Only rows whose maker or price differs get ``now`` as ``updated_at``. A file
    withdrawn before, or one that never arrived, changes nothing, so a stopped run can be repeated with the old targets or
    with new ones.
    """
    now, root = time_or_now(now), root.rstrip("/")
    left = broadcast_if_bounded(prices_without(price_lines, source_file))
    listed = bikes.join(left, F.col("bike_id").eqNullSafe(F.col("withdrawn_id")), "left")
    differs = ~(F.col("manufacturer").eqNullSafe(F.col("left_manufacturer")) & F.col("price_eur").eqNullSafe(F.col("left_price")))
    counts = listed.agg(F.count_if(F.col("is_listed") & differs).alias("changed"), F.count_if(~F.col("is_listed")).alias("gone")).first()
    log.info("withdrew %s: %d bikes changed, %d left", source_file, counts["changed"], counts["gone"])
    write_table(_corrected(BIKES, listed, {"manufacturer": F.col("left_manufacturer"), "price_eur": F.col("left_price")}, now),
                f"{root}/targets/{BIKES.name}")

    rate = broadcast_if_bounded(day_rates(rates, currency))
    priced = enriched.join(left, F.col("bike_id") == F.col("withdrawn_id"), "left").join(rate, "date", "left")
    write_table(_corrected(ENRICHED, priced, {"manufacturer": F.col("left_manufacturer"),
                                              "bike_price_czk": convert_currency(F.col("left_price"), F.col("rate"))}, now),
                f"{root}/targets/{ENRICHED.name}")
    return tuple(spark.read.parquet(f"{root}/targets/{spec.name}") for spec in (BIKES, ENRICHED))

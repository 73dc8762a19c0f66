"""Forecast each active station's daily round-trip minutes from weather and calendar.

Training rows are station-days: every station that is active or has usage, on every
day of the usage span (a day without usage is 0 minutes), with the city's temperature
that day and calendar features. A linear model (the station's mean before ``cutoff``,
ISO weekday and month as one-hot features, temperature and its square) is fitted by
Spark ML on the days before ``cutoff`` and scores every station-day; the days from ``cutoff`` on are
held out for measuring accuracy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import iso_weekday
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.enrich import MAX_BROADCAST_DAYS, day_weather
from spokewise.plans.ingest import ingest_weather
from spokewise.plans.params import CITY
from spokewise.plans.usage import active_station_ids, daily_round_trip_usage
from spokewise.session import shared_dir
from spokewise.sources.tables import read_table

FORECAST_CUTOFF = dt.date(2024, 7, 1)   # first held-out day
REGULARISATION = 0.1


def station_day_features(usage: DataFrame, weather: DataFrame, stations: DataFrame | None = None,
                         city: str = CITY) -> DataFrame:
    """For the stations of ``usage`` and the active ones of ``stations``: date, station_id, minutes (0 on days without usage), temperature, weekday, month."""
    shared_dir(usage.sparkSession)
    # One row per station-day; stored once because the span, the station list and
    # the grid all read it.
    per_day = usage.groupBy("date", "station_id").agg(F.sum("minutes_in_use").alias("minutes")).checkpoint()
    span = per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    places = per_day.select("station_id")
    if stations is not None:
        places = places.union(active_station_ids(stations))
    grid = places.distinct().select("station_id", F.explode(F.sequence(lo, hi)).alias("date"))
    temps = broadcast_if_bounded(day_weather(weather, city), MAX_BROADCAST_DAYS)
    mean_temp = day_weather(weather, city).agg(F.avg(F.col("temperature").cast("double"))).scalar()
    return (grid.join(per_day, ["date", "station_id"], "left").join(temps, "date", "left")
            .select("date", "station_id",
                    F.coalesce(F.col("minutes"), F.lit(0)).cast("double").alias("minutes"),
                    F.coalesce(F.col("temperature").cast("double"), mean_temp).alias("temperature"),
                    iso_weekday(F.col("date")).alias("weekday"),
                    F.month("date").alias("month")))


def forecast_pipeline() -> Pipeline:
    cats = ["weekday", "month"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats]
                                + ["station_mean", "temperature", "temperature_sq"],
                                outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="minutes", regParam=REGULARISATION,
                             elasticNetParam=0.0, solver="auto")
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def daily_minutes_forecast(usage: DataFrame, weather: DataFrame, cutoff=FORECAST_CUTOFF,
                           city: str = CITY, stations: DataFrame | None = None) -> DataFrame:
    """Per station-day: actual and predicted minutes, and whether the day was held out."""
    held_out = F.col("date") >= F.lit(cutoff)
    rows = station_day_features(usage, weather, stations, city)
    means = rows.where(~held_out).groupBy("station_id").agg(F.avg("minutes").alias("station_mean"))
    rows = (rows.join(means, "station_id", "left").fillna(0.0, ["station_mean"])
            .withColumn("temperature_sq", F.col("temperature") * F.col("temperature")))
    model = forecast_pipeline().fit(rows.where(~held_out))
    scored = model.transform(rows)
    return scored.select("date", "station_id", "temperature", "weekday",
                         F.col("minutes").cast("bigint").alias("actual_minutes"),
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_minutes"),
                         F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Root mean squared error of the forecast, and of each station's training mean, per split."""
    means = (forecast.where(F.col("split") == "train").groupBy("station_id")
             .agg(F.avg("actual_minutes").alias("station_mean")))
    err = forecast.join(means, "station_id", "left")
    return (err.groupBy("split")
            .agg(F.sqrt(F.avg(F.pow(F.col("predicted_minutes") - F.col("actual_minutes"), 2))).alias("rmse"),
                 F.sqrt(F.avg(F.pow(F.coalesce(F.col("station_mean"), F.lit(0.0)) - F.col("actual_minutes"), 2)))
                 .alias("baseline_rmse"),
                 F.count(F.lit(1)).alias("rows")))


def daily_minutes_forecast_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = read_table(spark, tables_dir, "stations")
    usage = daily_round_trip_usage(read_table(spark, tables_dir, "trips"), stations)
    return daily_minutes_forecast(usage, ingest_weather(read_table(spark, tables_dir, "weather_lines")), stations=stations)


def forecast_accuracy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_accuracy(daily_minutes_forecast_from_tables(spark, tables_dir))

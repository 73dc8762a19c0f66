"""Listed bikes that an unlisted, ridden bike id may be a misspelling of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.ingest import INGEST_BIKE_PRICES_SQL, ingest_bike_prices
from spokewise.plans.quality import UNPRICED_BIKES_SQL, unpriced_bikes
from spokewise.plans.usage import KEEP_LAST_TRIP_VERSION_SQL, daily_round_trip_usage, keep_last_trip_version
from spokewise.sources.tables import read_table


def _spellings(ids: DataFrame, name: str, whole: str, shortened: str) -> DataFrame:
    """Every id with the texts it shares with ids one character apart, as (kind, place, text).

    Ids that differ in one character are equal without it: both lack the character at the same place ('replaced').
    An id with one more character than another equals it without that one, at whatever place.
    """
    places = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    without = F.transform(F.when(F.length(name) > 0, places).otherwise(F.array().cast("array<int>")), lambda k: F.struct(
        k.alias("place"), F.concat(F.substring(name, F.lit(1), k - 1), F.substr(F.col(name), k + 1)).alias("text")))
    keys = F.concat(
        F.transform(without, lambda w: F.struct(F.lit("replaced").alias("kind"), w["place"].alias("place"), w["text"].alias("text"))),
        F.array_distinct(F.transform(without, lambda w: F.struct(F.lit(shortened).alias("kind"), F.lit(0).alias("place"), w["text"].alias("text")))),
        F.array(F.struct(F.lit(whole).alias("kind"), F.lit(0).alias("place"), F.col(name).alias("text"))))
    return ids.select(name, F.inline(keys))


def one_edit_pairs(ids: DataFrame, listed: DataFrame) -> DataFrame:
    """All pairs of a ``bike_id`` of ``ids`` and a ``listed_bike_id`` of ``listed`` that are one character apart.

    One character more, fewer or replaced; null ids match nothing. Only ids that share a shortened
    spelling meet, so no id is compared with all others.
    """
    # What is whole on one side is shortened on the other.
    own = broadcast_if_bounded(_spellings(ids.where("bike_id is not null").select("bike_id").distinct(), "bike_id", "fewer", "more"))
    other = _spellings(listed.where("listed_bike_id is not null").select("listed_bike_id").distinct(), "listed_bike_id", "more", "fewer")
    return other.join(own, ["kind", "place", "text"]).where("bike_id <> listed_bike_id").select("bike_id", "listed_bike_id").distinct()


def bike_matches(unlisted: DataFrame, bikes: DataFrame, trips: DataFrame) -> DataFrame:
    """Listed bikes one character apart from each ``bike_id`` of ``unlisted``, with how often they seem to be ridden.

    ``listed_trips`` counts the last versions of the trips under exactly that id; a listed bike
    without any is the likelier match.
    """
    listed = bikes.select(F.col("bike_id").alias("listed_bike_id"), "manufacturer", "price_eur")
    pairs = broadcast_if_bounded(one_edit_pairs(unlisted, listed))
    ridden = (keep_last_trip_version(trips, ["bike_id"]).withColumnRenamed("bike_id", "listed_bike_id")
              .join(pairs.select("listed_bike_id"), "listed_bike_id", "left_semi").groupBy("listed_bike_id").agg(F.count("*").alias("listed_trips")))
    return (listed.join(pairs, "listed_bike_id").join(ridden, "listed_bike_id", "left").fillna(0, ["listed_trips"])
            .select("bike_id", "listed_bike_id", "manufacturer", "price_eur", "listed_trips"))


def unpriced_bike_matches_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, bikes = read_table(spark, tables_dir, "trips"), ingest_bike_prices(read_table(spark, tables_dir, "bike_price_lines"))
    return bike_matches(unpriced_bikes(daily_round_trip_usage(trips, read_table(spark, tables_dir, "stations")), bikes), bikes, trips)


# Expected-result SQL (DuckDB, feed tables as views), comparing all pairs.
UNPRICED_BIKE_MATCHES_SQL = f"""
WITH b AS ({INGEST_BIKE_PRICES_SQL}), u AS ({UNPRICED_BIKES_SQL}),
     t AS (SELECT bike_id, count(*) AS n FROM ({KEEP_LAST_TRIP_VERSION_SQL}) GROUP BY bike_id)
SELECT u.bike_id, b.bike_id AS listed_bike_id, b.manufacturer, b.price_eur, coalesce(t.n, 0) AS listed_trips
FROM u JOIN b ON levenshtein(u.bike_id, b.bike_id) = 1 LEFT JOIN t ON t.bike_id = b.bike_id
"""

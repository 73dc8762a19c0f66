"""How long each bike was really out per day: overlapping trips counted once, long ones split at midnight."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import MICROS_PER_DAY
from spokewise.plans.usage import KEEP_LAST_TRIP_VERSION_SQL, keep_last_trip_version
from spokewise.sources.tables import read_table

MICROS_PER_MINUTE = 60_000_000


def trip_days(trips: DataFrame) -> DataFrame:
    """bike_id, day (number since 1970), start and end in microseconds: each trip's last version, cut at midnight UTC.

    A trip lasts its ``duration_minutes``, but never beyond its ``loaded_at``, as only finished trips are
    reported. Trips without a positive duration are left out.
    """
    start, loaded, minutes = F.unix_micros("start_time"), F.unix_micros("loaded_at"), F.col("duration_minutes")
    # Compared in minutes first, so that an absurd duration doesn't overflow.
    end = F.when(minutes > (loaded - start) / MICROS_PER_MINUTE, loaded).otherwise(start + minutes * MICROS_PER_MINUTE)
    day = F.col("day") * MICROS_PER_DAY
    return (keep_last_trip_version(trips, ["bike_id", "start_time", "duration_minutes"])
            .where("duration_minutes > 0 and start_time < loaded_at").select("bike_id", start.alias("start"), end.alias("end"))
            .withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / MICROS_PER_DAY), F.floor((F.col("end") - 1) / MICROS_PER_DAY))))
            .select("bike_id", "day", F.greatest("start", day).alias("start"), F.least("end", day + MICROS_PER_DAY).alias("end")))


def bike_daily_occupancy(trips: DataFrame) -> DataFrame:
    """Per bike and UTC day: the trips it was out on, the seconds covered by any of them, and the sum of their lengths.

    Taken by their start, each trip covers what lies behind the latest end of those before it. A
    window holds the trips of one bike on one day.
    """
    earlier = Window.partitionBy("bike_id", "day").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_from = F.greatest("start", F.max("end").over(earlier))  # greatest() passes over the null of the first trip

    def seconds(micros: Column, dtype: str) -> Column:
        return (micros.cast("decimal(25,0)") * F.lit(Decimal("0.000001"))).cast(dtype)

    return (trip_days(trips).withColumn("new", F.greatest(F.col("end") - covered_from, F.lit(0))).groupBy("bike_id", "day")
            .agg(F.count("*").alias("trips"), F.sum("new").alias("busy"), F.sum(F.col("end") - F.col("start")).alias("all"))
            .select("bike_id", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "trips",
                    seconds(F.col("busy"), "decimal(11,6)").alias("busy_seconds"), seconds(F.col("all"), "decimal(38,6)").alias("trip_seconds")))


def bike_daily_occupancy_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_daily_occupancy(read_table(spark, tables_dir, "trips"))


# Expected-result SQL (DuckDB, feed tables as views): every moment at which a trip of the bike-day starts or ends
# begins a stretch, which is busy if some trip covers it.
BIKE_DAILY_OCCUPANCY_SQL = f"""
WITH v AS (SELECT bike_id, epoch_us(start_time) AS s, least(epoch_us(loaded_at), epoch_us(start_time) + CAST(duration_minutes AS HUGEINT) * 60000000) AS e
           FROM ({KEEP_LAST_TRIP_VERSION_SQL}) WHERE duration_minutes > 0 AND start_time < loaded_at),
     d AS (SELECT bike_id, s, CAST(e AS BIGINT) AS e, unnest(range(s // 86400000000, (CAST(e AS BIGINT) - 1) // 86400000000 + 1)) AS day FROM v),
     c AS (SELECT bike_id, day, greatest(s, day * 86400000000) AS s, least(e, (day + 1) * 86400000000) AS e FROM d),
     m AS (SELECT bike_id, day, moment, sum(sum(n)) OVER w AS running, lead(moment) OVER w - moment AS length
           FROM (SELECT bike_id, day, s AS moment, 1 AS n FROM c UNION ALL SELECT bike_id, day, e, -1 FROM c)
           GROUP BY bike_id, day, moment WINDOW w AS (PARTITION BY bike_id, day ORDER BY moment)),
     b AS (SELECT bike_id, day, sum(length) AS busy FROM m WHERE running > 0 GROUP BY bike_id, day)
SELECT c.bike_id, DATE '1970-01-01' + CAST(c.day AS INTEGER) AS date, count(*) AS trips,
       CAST(CAST(any_value(b.busy) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(11,6)) AS busy_seconds,
       CAST(CAST(sum(e - s) AS DECIMAL(20,0)) / 1000000 AS DECIMAL(38,6)) AS trip_seconds
FROM c JOIN b USING (bike_id, day) GROUP BY c.bike_id, c.day
"""

"""Data-quality reports: what the ingests and joins reject, repeat or drop, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_timestamp_lit
from spokewise.functions.text import integer_text_value, is_integer_text
from spokewise.operators.dedup import keep_last
from spokewise.operators.joins import broadcast_all_if_bounded, broadcast_if_bounded
from spokewise.operators.upsert import upsert_changes
from spokewise.plans.enrich import MAX_BROADCAST_BIKES, MAX_BROADCAST_DAYS, day_rates, day_weather
from spokewise.plans.ingest import (
    INGEST_BIKE_PRICES_SQL, INGEST_RATE_SHEETS_SQL, INGEST_WEATHER_SQL, SPLIT_PRICE_LINES_SQL, ingest_bike_prices,
    ingest_rate_sheets, ingest_weather,
)
from spokewise.plans.params import BIKE_TYPE, CITY, CURRENCY, SINCE, STATION_STATUS
from spokewise.plans.usage import (
    DAILY_ROUND_TRIP_USAGE_SQL, MAX_BROADCAST_STATIONS, active_station_ids, daily_round_trip_usage,
)
from spokewise.sources.price_files import split_price_lines
from spokewise.session import new_run_dir, shared_dir
from spokewise.sinks import write_table
from spokewise.sources.tables import read_table

PRICE_LOW, PRICE_HIGH = 100, 1000   # the normal EUR price range of a bike
# Digits with at most one decimal point, and at least one digit.
PLAIN_DECIMAL = r"\A([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _first_reason(*cases: tuple[Column, str], default: str | None = None) -> Column:
    expr = None
    for cond, label in cases:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def price_line_quarantine(price_lines: DataFrame) -> DataFrame:
    """Price lines that do not parse cleanly, with the first failed check."""
    split = split_price_lines(price_lines, keep_line=True)
    price = F.col("price_text")
    reason = _first_reason(
        (price.isNull(), "short_row"),
        (F.col("bike_id").isNull() | F.col("manufacturer").isNull(), "missing_field"),
        (~F.translate(price, ",", ".").rlike(PLAIN_DECIMAL), "bad_price"),
        (price.contains(","), "decimal_comma"),
        (~price.contains("."), "no_decimal_point"),
    )
    return (split.select("source_file", "line_no", "line", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def conflicting_bike_prices(price_lines: DataFrame) -> DataFrame:
    """Bike ids on two or more lines: line count, distinct makers, and the winning line."""
    split = split_price_lines(price_lines)
    order = F.struct("source_file", "line_no")
    winner = F.max_by(F.struct("source_file", "line_no", "manufacturer"), order)
    return (split.groupBy("bike_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("manufacturer").alias("manufacturers"),
                 winner.alias("w"))
            .where(F.col("lines") >= 2)
            .select("bike_id", "lines", "manufacturers",
                    F.col("w.source_file").alias("winner_file"),
                    F.col("w.line_no").alias("winner_line"),
                    F.col("w.manufacturer").alias("winner_manufacturer")))


def price_outlier_bikes(bikes: DataFrame, low=PRICE_LOW, high=PRICE_HIGH) -> DataFrame:
    """Ingested bikes whose kept price is missing or outside [low, high]."""
    price = F.col("price_eur")
    issue = (F.when(price.isNull(), F.lit("missing"))
             .when((price < F.lit(low)) | (price > F.lit(high)), F.lit("out_of_range")))
    return (bikes.select("bike_id", "manufacturer", "price_eur", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def trip_rejection_summary(trips: DataFrame, stations: DataFrame, since=SINCE,
                           bike_type: str = BIKE_TYPE, status: str = STATION_STATUS) -> DataFrame:
    """Trips rows by the first usage condition they fail ('used' when none)."""
    active = active_station_ids(stations, status).distinct().withColumn("_active", F.lit(True))
    active_side = broadcast_if_bounded(active, MAX_BROADCAST_STATIONS, within=stations)
    flagged = trips.join(active_side, "start_station_id", "left")
    end = F.col("end_station_id")
    reason = _first_reason(
        (~F.coalesce(F.col("bike_type") == F.lit(bike_type), F.lit(False)), "not_electric"),
        (F.col("start_time") < utc_timestamp_lit(since), "before_since"),
        (end.isNull(), "no_end_station"),
        (~is_integer_text(end), "bad_end_station"),
        (~F.coalesce(integer_text_value(end) == F.col("start_station_id"), F.lit(False)), "one_way"),
        (F.col("_active").isNull(), "station_not_active"),
        default="used",
    )
    return (flagged.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("trip_rows"), F.sum("duration_minutes").alias("minutes")))


def usage_key_conflicts(usage: DataFrame) -> DataFrame:
    """Usage rows sharing (date, station_id, bike_id), with their station names."""
    return (usage.groupBy("date", "station_id", "bike_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("station_name")).alias("names"),
                 F.sum("minutes_in_use").alias("total_minutes"))
            .where(F.col("rows") >= 2)
            .select("date", "station_id", "bike_id", "rows", "names", "total_minutes"))


def enrichment_drop_report(usage: DataFrame, bikes: DataFrame, rates: DataFrame, weather: DataFrame,
                           currency: str = CURRENCY, city: str = CITY) -> DataFrame:
    """Usage rows and minutes by the first enrichment join that drops them ('kept' otherwise)."""
    known_bikes = bikes.select("bike_id").distinct().withColumn("_bike", F.lit(True))
    rate_days = day_rates(rates, currency).select("date").distinct().withColumn("_rate", F.lit(True))
    weather_days = day_weather(weather, city).select("date").distinct().withColumn("_weather", F.lit(True))
    rate_side, weather_side, bike_side = broadcast_all_if_bounded(
        [(rate_days, MAX_BROADCAST_DAYS), (weather_days, MAX_BROADCAST_DAYS), (known_bikes, MAX_BROADCAST_BIKES)])
    flagged = (usage.join(rate_side, "date", "left").join(weather_side, "date", "left")
               .join(bike_side, "bike_id", "left"))
    reason = _first_reason((F.col("_bike").isNull(), "no_bike"),
                           (F.col("_rate").isNull(), "no_rate"),
                           (F.col("_weather").isNull(), "no_weather"),
                           default="kept")
    return (flagged.groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("usage_rows"), F.sum("minutes_in_use").alias("minutes")))


def unpriced_bikes(usage: DataFrame, bikes: DataFrame) -> DataFrame:
    """Bikes with usage but no price line (exact id text), which enrichment drops."""
    priced = broadcast_if_bounded(bikes.select("bike_id"), MAX_BROADCAST_BIKES)
    return (usage.join(priced, "bike_id", "left_anti").groupBy("bike_id")
            .agg(F.count_distinct("date").alias("usage_days"),
                 F.sum("minutes_in_use").alias("total_minutes")))


def station_status_conflicts(stations: DataFrame, status: str = STATION_STATUS) -> DataFrame:
    """Station ids listed more than once or with a status other than exactly active/closed."""
    odd = ~F.coalesce(F.col("status").isin("active", "closed"), F.lit(False))
    return (stations.groupBy("station_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("status")).alias("statuses"),
                 F.count_if(F.col("status") == F.lit(status)).alias("counted_as_active"),
                 F.bool_or(odd).alias("_odd"))
            .where((F.col("rows") >= 2) | F.col("_odd"))
            .drop("_odd"))


def station_catalogue(stations: DataFrame) -> DataFrame:
    """The current station catalogue: per station_id its row with the latest modified_at.

    Listing a station twice multiplies its trips in daily usage; this is the
    one-row-per-station view to audit that against.
    """
    return keep_last(stations, ["station_id"], ["modified_at"])


def station_status_history(stations: DataFrame) -> DataFrame:
    """Per station, each listed status with the time range it held.

    Copies are dropped; a row holds from its modified_at until the next
    modified_at of the same station (null for the current row). The window holds
    one station's catalogue rows, never trip volume.
    """
    rows = stations.select("station_id", "status", "modified_at").distinct()
    w = Window.partitionBy("station_id").orderBy("modified_at")
    return rows.select("station_id", "status", F.col("modified_at").alias("valid_from"),
                       F.lead("modified_at").over(w).alias("valid_to"),
                       F.lead("modified_at").over(w).isNull().alias("is_current"))


def bike_registry_changes(registry: DataFrame, bikes: DataFrame) -> DataFrame:
    """What the next bikes upsert would do to each bike."""
    changes = upsert_changes(registry, bikes, ["bike_id"], ["manufacturer", "price_eur"])
    return changes.select("bike_id", "change",
                          F.col("old.manufacturer").alias("old_manufacturer"),
                          F.col("new.manufacturer").alias("new_manufacturer"),
                          F.col("old.price_eur").alias("old_price_eur"),
                          F.col("new.price_eur").alias("new_price_eur"))


def usage_history_changes(history: DataFrame, usage: DataFrame) -> DataFrame:
    """What the next usage upsert would do to each usage key."""
    changes = upsert_changes(history, usage, ["date", "station_id", "bike_id"],
                             ["station_name", "minutes_in_use"])
    return changes.select("date", "station_id", "bike_id", "change",
                          F.col("old.minutes_in_use").alias("old_minutes"),
                          F.col("new.minutes_in_use").alias("new_minutes"))


def prepared_row_counts(bikes: DataFrame, rates: DataFrame, weather: DataFrame,
                        usage: DataFrame) -> DataFrame:
    """Row counts of the four prepared (staged) datasets, computed in one job."""
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count")
    return (counted(bikes, "bikes").unionByName(counted(rates, "rates"))
            .unionByName(counted(weather, "weather")).unionByName(counted(usage, "usage")))


def _usage(spark, d):
    return daily_round_trip_usage(read_table(spark, d, "trips"), read_table(spark, d, "stations"))


def _bikes(spark, d):
    return ingest_bike_prices(read_table(spark, d, "bike_price_lines"))


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write rejected rows to the quarantine table ``name`` and return the stored rows."""
    root = root or new_run_dir(spark, "quarantine")
    return spark.read.parquet(write_table(rows, f"{root.rstrip('/')}/{name}"))


def price_line_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad price lines, written to the price-line quarantine table."""
    return write_quarantine(spark, price_line_quarantine(read_table(spark, tables_dir, "bike_price_lines")),
                            "price_lines")


def conflicting_bike_prices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_bike_prices(read_table(spark, tables_dir, "bike_price_lines"))


def price_outlier_bikes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outlier_bikes(_bikes(spark, tables_dir))


def trip_rejection_summary_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_rejection_summary(read_table(spark, tables_dir, "trips"),
                                  read_table(spark, tables_dir, "stations"))


def usage_key_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_key_conflicts(_usage(spark, tables_dir))


def enrichment_drop_report_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrichment_drop_report(_usage(spark, tables_dir), _bikes(spark, tables_dir),
                                  ingest_rate_sheets(read_table(spark, tables_dir, "rate_sheets")),
                                  ingest_weather(read_table(spark, tables_dir, "weather_lines")))


def unpriced_bikes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpriced_bikes(_usage(spark, tables_dir), _bikes(spark, tables_dir))


def station_status_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_status_conflicts(read_table(spark, tables_dir, "stations"))


def station_catalogue_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_catalogue(read_table(spark, tables_dir, "stations"))


def station_status_history_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_status_history(read_table(spark, tables_dir, "stations"))


def bike_registry_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bike_registry_changes(read_table(spark, tables_dir, "bike_registry"), _bikes(spark, tables_dir))


def usage_history_changes_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    shared_dir(spark)
    # The comparison reads the usage several times; stored, it costs one pass over the trips.
    return usage_history_changes(read_table(spark, tables_dir, "usage_history"), _usage(spark, tables_dir).checkpoint())


def prepared_row_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared_row_counts(_bikes(spark, tables_dir),
                               ingest_rate_sheets(read_table(spark, tables_dir, "rate_sheets")),
                               ingest_weather(read_table(spark, tables_dir, "weather_lines")),
                               _usage(spark, tables_dir))


# Expected-result SQL (DuckDB, feed tables as views) stating what the quality reports return.
_BIKES = f"({INGEST_BIKE_PRICES_SQL})"
_USAGE = f"({DAILY_ROUND_TRIP_USAGE_SQL})"

PRICE_LINE_QUARANTINE_SQL = r"""
WITH s AS (
  SELECT source_file, line_no, line,
         nullif(p.a, '') AS bike_id, nullif(p.b, '') AS manufacturer, nullif(p.c, '') AS price_text
  FROM (SELECT source_file, line_no, line,
               regexp_extract(line, '^([^,;|]*)(?:[,;|]([^,;|]*))?(?:[,;|](.*))?$', ['a', 'b', 'c']) AS p
        FROM bike_price_lines WHERE line_no > 1)),
r AS (
  SELECT source_file, line_no, line,
         CASE WHEN price_text IS NULL THEN 'short_row'
              WHEN bike_id IS NULL OR manufacturer IS NULL THEN 'missing_field'
              WHEN NOT regexp_full_match(replace(price_text, ',', '.'), '[0-9]+\.?[0-9]*|\.[0-9]+') THEN 'bad_price'
              WHEN contains(price_text, ',') THEN 'decimal_comma'
              WHEN NOT contains(price_text, '.') THEN 'no_decimal_point' END AS reason
  FROM s)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CONFLICTING_BIKE_PRICES_SQL = f"""
WITH s AS ({SPLIT_PRICE_LINES_SQL}),
g AS (SELECT bike_id, count(*) AS lines, count(DISTINCT manufacturer) AS manufacturers
      FROM s GROUP BY bike_id HAVING count(*) >= 2),
w AS (SELECT bike_id, source_file, line_no, manufacturer FROM s
      QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY source_file DESC, line_no DESC) = 1)
SELECT g.bike_id, g.lines, g.manufacturers, w.source_file AS winner_file, w.line_no AS winner_line,
       w.manufacturer AS winner_manufacturer
FROM g JOIN w ON g.bike_id IS NOT DISTINCT FROM w.bike_id
"""

PRICE_OUTLIER_BIKES_SQL = f"""
SELECT bike_id, manufacturer, price_eur,
       CASE WHEN price_eur IS NULL THEN 'missing' ELSE 'out_of_range' END AS issue
FROM {_BIKES} b WHERE price_eur IS NULL OR price_eur < 100 OR price_eur > 1000
"""

TRIP_REJECTION_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT station_id FROM stations WHERE status = 'active'),
r AS (
  SELECT t.duration_minutes,
         CASE WHEN t.bike_type IS NULL OR t.bike_type <> 'electric' THEN 'not_electric'
              WHEN t.start_time < TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 'before_since'
              WHEN t.end_station_id IS NULL THEN 'no_end_station'
              WHEN NOT regexp_full_match(t.end_station_id, '[+-]?[0-9]+') THEN 'bad_end_station'
              WHEN TRY_CAST(t.end_station_id AS BIGINT) IS DISTINCT FROM t.start_station_id THEN 'one_way'
              WHEN a.station_id IS NULL THEN 'station_not_active'
              ELSE 'used' END AS reason
  FROM trips t LEFT JOIN a ON t.start_station_id = a.station_id)
SELECT reason, count(*) AS trip_rows, CAST(sum(duration_minutes) AS BIGINT) AS minutes FROM r GROUP BY reason
"""

USAGE_KEY_CONFLICTS_SQL = f"""
SELECT date, station_id, bike_id, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(station_name) FILTER (WHERE station_name IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS names,
       CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes
FROM {_USAGE} u GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

ENRICHMENT_DROP_REPORT_SQL = f"""
WITH u AS {_USAGE}, b AS {_BIKES},
r AS (SELECT DISTINCT date FROM ({INGEST_RATE_SHEETS_SQL}) x WHERE currency_code = 'EUR'),
w AS (SELECT DISTINCT date FROM ({INGEST_WEATHER_SQL}) y WHERE city = 'Lakemont, TX, United States'),
c AS (
  SELECT u.minutes_in_use,
         CASE WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.bike_id = u.bike_id) THEN 'no_bike'
              WHEN NOT EXISTS (SELECT 1 FROM r WHERE r.date = u.date) THEN 'no_rate'
              WHEN NOT EXISTS (SELECT 1 FROM w WHERE w.date = u.date) THEN 'no_weather'
              ELSE 'kept' END AS reason
  FROM u)
SELECT reason, count(*) AS usage_rows, CAST(sum(minutes_in_use) AS BIGINT) AS minutes FROM c GROUP BY reason
"""

UNPRICED_BIKES_SQL = f"""
WITH b AS {_BIKES}
SELECT bike_id, count(DISTINCT date) AS usage_days, CAST(sum(minutes_in_use) AS BIGINT) AS total_minutes
FROM {_USAGE} u WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.bike_id = u.bike_id) GROUP BY bike_id
"""

STATION_STATUS_CONFLICTS_SQL = """
SELECT station_id, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(status) FILTER (WHERE status IS NOT NULL))),
                CAST([] AS VARCHAR[])) AS statuses,
       count(*) FILTER (WHERE status = 'active') AS counted_as_active
FROM stations GROUP BY station_id
HAVING count(*) >= 2 OR bool_or(status IS NULL OR status NOT IN ('active', 'closed'))
"""

BIKE_REGISTRY_CHANGES_SQL = f"""
WITH b AS {_BIKES}
SELECT t.bike_id,
       CASE WHEN b.bike_id IS NULL THEN 'untouched'
            WHEN t.manufacturer IS NOT DISTINCT FROM b.manufacturer
                 AND t.price_eur IS NOT DISTINCT FROM b.price_eur THEN 'unchanged'
            ELSE 'update' END AS change,
       t.manufacturer AS old_manufacturer, b.manufacturer AS new_manufacturer,
       t.price_eur AS old_price_eur, b.price_eur AS new_price_eur
FROM bike_registry t LEFT JOIN b ON t.bike_id = b.bike_id
UNION ALL
SELECT b.bike_id, 'insert', NULL, b.manufacturer, NULL, b.price_eur FROM b
WHERE NOT EXISTS (SELECT 1 FROM bike_registry t WHERE t.bike_id = b.bike_id)
"""

USAGE_HISTORY_CHANGES_SQL = f"""
WITH u AS {_USAGE},
s AS (SELECT date, station_id, bike_id, count(*) AS n, any_value(station_name) AS sn,
             any_value(minutes_in_use) AS m FROM u GROUP BY 1, 2, 3)
SELECT h.date, h.station_id, h.bike_id,
       CASE WHEN s.n IS NULL THEN 'untouched' WHEN s.n > 1 THEN 'conflict'
            WHEN h.station_name IS NOT DISTINCT FROM s.sn AND h.minutes_in_use IS NOT DISTINCT FROM s.m
                 THEN 'unchanged'
            ELSE 'update' END AS change,
       h.minutes_in_use AS old_minutes, CASE WHEN s.n = 1 THEN s.m END AS new_minutes
FROM usage_history h
LEFT JOIN s ON h.date = s.date AND h.station_id = s.station_id AND h.bike_id = s.bike_id
UNION ALL
SELECT u.date, u.station_id, u.bike_id, 'insert', NULL, u.minutes_in_use FROM u
WHERE NOT EXISTS (SELECT 1 FROM usage_history h
                  WHERE h.date = u.date AND h.station_id = u.station_id AND h.bike_id = u.bike_id)
"""

PREPARED_ROW_COUNTS_SQL = f"""
SELECT 'bikes' AS dataset, count(*) AS row_count FROM {_BIKES} b
UNION ALL SELECT 'rates', count(*) FROM ({INGEST_RATE_SHEETS_SQL}) r
UNION ALL SELECT 'weather', count(*) FROM ({INGEST_WEATHER_SQL}) w
UNION ALL SELECT 'usage', count(*) FROM {_USAGE} u
"""

STATION_CATALOGUE_SQL = """
SELECT * FROM stations QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY modified_at DESC) = 1
"""

STATION_STATUS_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT station_id, status, modified_at FROM stations)
SELECT station_id, status, modified_at AS valid_from,
       lead(modified_at) OVER (PARTITION BY station_id ORDER BY modified_at) AS valid_to,
       lead(modified_at) OVER (PARTITION BY station_id ORDER BY modified_at) IS NULL AS is_current
FROM r
"""

"""From a web feed to its target in one job: request, land, ingest, upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import as_date, time_or_now, utc_timestamp_lit
from spokewise.plans.ingest import ingest_rate_sheets, ingest_weather
from spokewise.plans.upserts import upsert_table
from spokewise.schemas import RATES, WEATHER
from spokewise.sources.csv_records import csv_records
from spokewise.sources.feeds import RATE_FEED_TEMPLATE, calendar_days, land_documents, request_urls

# Request address of a city's weather between two days; the city is URL-encoded.
WEATHER_FEED_TEMPLATE = "https://weather.example.test/history?city={city}&from={start}&to={end}"


def fetch_rates_to_target(spark: SparkSession, fetch, root: str, start, end, target: DataFrame | None = None, now=None,
                          template: str = RATE_FEED_TEMPLATE, pause_seconds: float = 0.2, partitions: int = 8,
                          retries: int = 2) -> DataFrame:
    """Fetch the rate sheet of every day from ``start`` to ``end`` and upsert the rates into ``target``.

    Sheets are landed below ``root``; run again after a FetchError, the job requests only
    the days that are missing. ``target`` None is an empty target. Returns the new one.
    """
    requests = request_urls(calendar_days(spark, start, end), template).select(F.col("date").alias("request_date"), "url")
    sheets = land_documents(spark, requests, fetch, f"{root}/landed", partitions, pause_seconds, retries, now)
    return upsert_table(spark, RATES, RATES.empty(spark) if target is None else target,
                        ingest_rate_sheets(sheets, start, end), root, now)


def renew_rates_in_target(spark: SparkSession, fetch, root: str, start, end, target: DataFrame, now=None,
                          template: str = RATE_FEED_TEMPLATE, pause_seconds: float = 0.2, partitions: int = 8,
                          retries: int = 2) -> DataFrame:
    """Fetch the sheets from ``start`` to ``end`` again, landed or not, and upsert what they now say into ``target``.

    So corrections published after a day was first fetched arrive. New sheets land beside the old ones below ``root``.
    Days without an answer and currencies a new sheet lacks keep their rates. Returns the new target, which
    is written apart from those of earlier runs.
    """
    now = time_or_now(now)
    requests = request_urls(calendar_days(spark, start, end), template).select(F.col("date").alias("request_date"), "url")
    sheets = land_documents(spark, requests, fetch, f"{root}/landed", partitions, pause_seconds, retries, now, renew=True)
    return upsert_table(spark, RATES, target, ingest_rate_sheets(sheets.where(F.col("fetched_at") == utc_timestamp_lit(now)), start, end),
                        root, now, target_dir=f"{root}/targets/rates_{now:%Y%m%dT%H%M%S%f}")


def weather_requests(cities: DataFrame, start, end, template: str = WEATHER_FEED_TEMPLATE) -> DataFrame:
    """city and url: one request for the whole span for each distinct ``city``."""
    before, _, after = template.replace("{start}", str(as_date(start))).replace("{end}", str(as_date(end))).partition("{city}")
    return cities.select("city").distinct().select("city", F.concat(F.lit(before), F.url_encode("city"), F.lit(after)).alias("url"))


def fetch_weather_to_target(spark: SparkSession, fetch, root: str, cities: DataFrame, start, end, target: DataFrame | None = None,
                            now=None, template: str = WEATHER_FEED_TEMPLATE, pause_seconds: float = 0.2,
                            partitions: int = 8, retries: int = 2) -> DataFrame:
    """Download each city's weather from ``start`` to ``end`` and upsert it into ``target``.

    Works and resumes like ``fetch_rates_to_target``. Where downloads of a city overlap, the newest one counts.
    The staging table also keeps the conditions and the description.
    """
    documents = land_documents(spark, weather_requests(cities, start, end, template), fetch, f"{root}/landed", partitions,
                               pause_seconds, retries, now)
    # Files count in the order of their names, so each download is named by its time first.
    download = F.concat_ws(" ", F.lpad(F.unix_micros("fetched_at").cast("string"), 20, "0"), "url")
    lines = documents.select(download.alias("source_file"), F.posexplode(F.split("body", "\r?\n")).alias("line_no", "line"))
    weather = ingest_weather(csv_records(lines).withColumnsRenamed({"record_no": "line_no", "record": "line"}))
    return upsert_table(spark, WEATHER, WEATHER.empty(spark) if target is None else target, weather, root, now,
                        also_staged=("conditions", "description"))

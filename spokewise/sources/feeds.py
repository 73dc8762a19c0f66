"""Dated document feeds: the calendar of requested days, their request addresses,
and a parallel, paced fetch that lands every document once."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from spokewise.functions.dates import as_date, day_month_year_text, time_or_now, utc_timestamp_lit
from spokewise.session import shared_dir

# Request address of the daily rate sheet; '{d}' becomes the day as dd.mm.yyyy.
RATE_FEED_TEMPLATE = "https://rates.example.test/daily.txt?date={d}"


def calendar_days(spark: SparkSession, start, end) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    ``day_index`` counts from 0 at ``start``. A reversed range gives no rows.
    The days are generated on the executors from one seed row.
    """
    seed = spark.range(1).select(day_sequence(start, end).alias("days"))
    days = seed.select(F.posexplode("days").alias("day_index", "date"))
    return days.select("date", F.col("day_index").cast("int"))


def day_sequence(start, end) -> Column:
    """Array of the days from ``start`` to ``end`` (literal dates), both included; empty if reversed."""
    start_d, end_d = as_date(start), as_date(end)
    if start_d > end_d:
        return F.array().cast("array<date>")
    return F.sequence(F.lit(start_d), F.lit(end_d), F.expr("INTERVAL 1 DAY"))


def calendar_days_between(bounds: DataFrame, start_col: str = "start", end_col: str = "end") -> DataFrame:
    """Calendar days for bounds held in a one-row DataFrame (computed by Spark)."""
    days = bounds.where(F.col(start_col) <= F.col(end_col)).select(
        F.posexplode(F.sequence(F.col(start_col), F.col(end_col), F.expr("INTERVAL 1 DAY")))
        .alias("day_index", "date"))
    return days.select("date", F.col("day_index").cast("int"))


def request_urls(days: DataFrame, template: str = RATE_FEED_TEMPLATE) -> DataFrame:
    """date, date_text ('05.01.2023') and url with '{d}' replaced by date_text."""
    text = day_month_year_text(F.col("date"))
    left, _, right = template.partition("{d}")
    return days.select("date", text.alias("date_text"),
                       F.concat(F.lit(left), text, F.lit(right)).alias("url"))


class FetchError(RuntimeError):
    """Some requests of a landing run failed; what the others got has been landed."""


def await_turn(task: int, tasks: int, pause_seconds: float, first_turn: float) -> None:
    """Sleep until the next turn of ``task``, one of ``tasks`` that share a feed.

    Turns last 1.25 pauses and go round the tasks, counted from the time ``first_turn``. A request may only start
    in the first quarter pause of its turn, so it can't come close to the one of the next turn.
    """
    turn = 1.25 * pause_seconds
    while pause_seconds:
        since = time.time() - first_turn - task * turn
        start = (since // (tasks * turn) + 1) * tasks * turn
        time.sleep(start - since)
        if time.time() - first_turn - task * turn <= start + 0.25 * pause_seconds:
            return


def fetch_documents(requests: DataFrame, fetch: Callable[[str], bytes | str | None],
                    partitions: int = 8, pause_seconds: float = 0.0, retries: int = 2,
                    backoff_seconds: float = 1.0) -> DataFrame:
    """Fetch the ``url`` of every row of ``requests`` on the executors.

    Returns the columns of ``requests`` with ``body`` and ``error``. ``fetch`` returns the
    document (bytes are decoded as UTF-8) or None when the feed has no document for
    that address; such rows are left out. Requests are spread over ``partitions`` tasks, which
    take turns: any two requests, of whatever tasks, start at least ``pause_seconds`` apart (as far as the
    executors' clocks agree). A request that raises is tried again up to ``retries`` times,
    waiting ``backoff_seconds`` doubled each time; then its row has the ``error`` and no body.
    """
    first_turn = time.time()

    def fetch_with_retries(url, task):
        wait = backoff_seconds
        for attempt in range(retries + 1):
            await_turn(task, partitions, pause_seconds, first_turn)
            try:
                document = fetch(url)
                return document.decode("utf-8") if isinstance(document, bytes) else document, None
            except Exception as problem:
                if attempt == retries:
                    return None, f"{type(problem).__name__}: {problem}"
                time.sleep(wait)
                wait *= 2

    def run(batches):
        task = TaskContext.get().partitionId()
        for batch in batches:
            results = [fetch_with_retries(url, task) for url in batch["url"]]
            out = batch.assign(body=[body for body, _ in results], error=[error for _, error in results])
            yield out[out["body"].notna() | out["error"].notna()]

    schema = StructType([*requests.schema.fields, StructField("body", StringType()), StructField("error", StringType())])
    return requests.repartition(partitions, "url").mapInPandas(run, schema)


def land_documents(spark: SparkSession, requests: DataFrame, fetch, landing_dir: str, partitions: int = 8,
                   pause_seconds: float = 0.0, retries: int = 2, now=None, renew: bool = False) -> DataFrame:
    """Fetch and store the documents of ``requests`` below ``landing_dir``, once each.

    Addresses already landed are not requested again, unless ``renew`` asks for all of them;
    their old documents stay beside the new ones. Documents that arrive are landed
    even when other requests fail; then FetchError names the failed addresses, and the
    next run requests only what is missing. Returns the landed documents: the columns
    of ``requests``, ``body`` and ``fetched_at`` (``now``, or the current time).
    """
    landed = f"{landing_dir.rstrip('/')}/documents"
    columns = StructType([*requests.schema.fields, StructField("body", StringType()), StructField("fetched_at", TimestampType())])
    spark.createDataFrame([], columns).write.mode("ignore").parquet(landed)
    missing = requests if renew else (
        requests.join(spark.read.parquet(landed).select("url").distinct(), "url", "left_anti").select(*requests.columns))
    shared_dir(spark)
    # Stored once, so that no address is requested for the landing and again for the errors.
    results = fetch_documents(missing, fetch, partitions, pause_seconds, retries).checkpoint()
    (results.where("error is null").withColumn("fetched_at", utc_timestamp_lit(time_or_now(now)))
     .select(*columns.fieldNames()).write.mode("append").parquet(landed))
    failed = results.where("error is not null")
    some = failed.orderBy("url").limit(20).collect()
    if some:
        raise FetchError(f"{failed.count()} requests failed, such as " + "; ".join(f"{r['url']} ({r['error']})" for r in some))
    return spark.read.parquet(landed)

"""Enrichment kept up to date from changes alone: new trips, and bikes, rates and weather that now say something else."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import as_utc_datetime, time_or_now
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.plans.enrich import enrich_usage
from spokewise.plans.ingest import ingest_bike_prices, ingest_rate_sheets, ingest_weather
from spokewise.plans.params import CITY, CURRENCY
from spokewise.plans.refresh import Feeds
from spokewise.plans.upserts import PERIOD, read_periods, upsert_touched_days, with_period, write_date_partitioned
from spokewise.plans.usage import USAGE_KEYS, active_station_ids, daily_round_trip_usage
from spokewise.schemas import BIKES, ENRICHED_BY_NAME, RATES, USAGE_BY_NAME, WEATHER, TableSpec
from spokewise.session import shared_dir
from spokewise.sinks import StepJournal, write_table

LOOKUPS = (BIKES, RATES, WEATHER)


def _keys_equal(a: DataFrame, b: DataFrame, names) -> Column:
    return reduce(lambda x, y: x & y, [a[name].eqNullSafe(b[name]) for name in names])


def _same_periods(spark: SparkSession, spec: TableSpec, path: str, rows: DataFrame) -> DataFrame:
    """The stored rows of the periods that ``rows`` have dates in; no other partition is read."""
    periods = broadcast_if_bounded(with_period(rows.select("date")).select(PERIOD).distinct())
    stored = read_periods(spark, spec, path)
    return stored.join(periods, stored[PERIOD].eqNullSafe(periods[PERIOD]), "left_semi").select(*spec.data_columns)


def _changed(now: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ between two states of a table."""
    return broadcast_if_bounded(now.subtract(before).union(before.subtract(now)).select(key).distinct())


def current_usage(spark: SparkSession, trips: DataFrame, stations: DataFrame, usage_path: str, since: int | None, until: int) -> DataFrame:
    """Usage groups that got trips loaded after ``since``, up to ``until`` (both in microseconds), with their new minutes.

    Minutes are sums over all deliveries, so the new trips' are added to the stored ones. Without ``since`` all trips count.
    """
    loaded = F.unix_micros("loaded_at")
    if since is None:
        return daily_round_trip_usage(trips.where(loaded <= until), stations)
    fresh = daily_round_trip_usage(trips.where((F.col("loaded_at") > F.timestamp_micros(F.lit(since))) & (loaded <= until)), stations).checkpoint()
    stored = _same_periods(spark, USAGE_BY_NAME, usage_path, fresh)
    total = F.when(fresh.minutes_in_use.isNull() | stored.minutes_in_use.isNull(), F.coalesce(fresh.minutes_in_use, stored.minutes_in_use))
    return fresh.join(stored, _keys_equal(fresh, stored, USAGE_KEYS), "left").select(
        *(fresh[key] for key in USAGE_KEYS), total.otherwise(fresh.minutes_in_use + stored.minutes_in_use).alias("minutes_in_use"))


def refresh_enriched(spark: SparkSession, feeds: Feeds, root: str, now=None) -> DataFrame:
    """Bring the enriched table below ``root`` up to date with ``feeds``, and return it.

    Only rows are redone whose trips, bike price, rate or temperature changed since the last load:
    new ones are inserted and different ones updated at ``now``; all others, also those that the feeds
    no longer give, stay as they are. A load without new input changes nothing. The first one builds the table.

    Usage is kept beside the target, and each load keeps the bikes, rates and weather it used and the
    greatest ``loaded_at`` it read, which is where the next one goes on. A load that was stopped is
    finished first, with its own time. If other stations are active than before, usage is counted anew from all trips.
    """
    shared_dir(spark)
    root, journal = root.rstrip("/"), StepJournal(spark, f"{root.rstrip('/')}/loads")
    paths = {spec.name: f"{root}/{spec.name}" for spec in (USAGE_BY_NAME, ENRICHED_BY_NAME)}
    number = sum(step.startswith("load_") for step in journal.finished())
    load, before = f"{root}/loads/{number}", f"{root}/loads/{number - 1}"
    steps = StepJournal(spark, load)
    if not steps.is_done("begin"):
        until = feeds.trips.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
        if not number:
            for spec in (USAGE_BY_NAME, ENRICHED_BY_NAME):
                write_date_partitioned(spec.empty(spark), paths[spec.name])
        rates = ingest_rate_sheets(feeds.rate_sheets).where(F.col("currency_code") == CURRENCY)
        weather = ingest_weather(feeds.weather_lines).where(F.col("city") == CITY)
        for spec, table in zip(LOOKUPS, (ingest_bike_prices(feeds.price_lines), rates, weather)):
            write_table(table.select(*spec.data_columns), f"{load}/{spec.name}")
        write_table(active_station_ids(feeds.stations), f"{load}/stations")
        steps.mark("begin", until=until or 0, now=time_or_now(now).isoformat())
    begun = steps.finished()["begin"]
    now = as_utc_datetime(begun["now"])

    def kept(name: str, folder: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    if not steps.is_done("usage"):
        same = number and not kept("stations", load).exceptAll(kept("stations", before)).count() \
            and not kept("stations", before).exceptAll(kept("stations", load)).count()
        since = journal.finished()[f"load_{number - 1}"]["until"] if same else None
        write_table(current_usage(spark, feeds.trips, feeds.stations, paths["usage"], since, begun["until"]), f"{load}/changed_usage")
        steps.mark("usage")
    changed = kept("changed_usage", load)
    upsert_touched_days(spark, USAGE_BY_NAME, paths["usage"], changed, f"{load}/usage_upsert", now)

    if not steps.is_done("enriched"):
        touched = changed
        if number:
            usage = read_periods(spark, USAGE_BY_NAME, paths["usage"]).select(*USAGE_BY_NAME.data_columns)
            for spec, key in zip(LOOKUPS, ("bike_id", "date", "date")):
                touched = touched.union(usage.join(_changed(kept(spec.name, load), kept(spec.name, before), key), key, "left_semi")
                                        .select(*touched.columns))
        enriched = enrich_usage(touched.distinct(), *(kept(spec.name, load) for spec in LOOKUPS)).checkpoint()
        stored = _same_periods(spark, ENRICHED_BY_NAME, paths["enriched"], enriched)
        write_table(enriched.join(stored, _keys_equal(enriched, stored, enriched.columns), "left_anti"), f"{load}/changed_enriched")
        steps.mark("enriched")
    upsert_touched_days(spark, ENRICHED_BY_NAME, paths["enriched"], kept("changed_enriched", load), f"{load}/enriched_upsert", now)
    journal.mark(f"load_{number}", until=begun["until"])
    return read_periods(spark, ENRICHED_BY_NAME, paths["enriched"]).drop(PERIOD)

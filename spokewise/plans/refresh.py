"""One full warehouse refresh, resumable step by step.

Order: stage the four ingests (bikes, rates, weather, usage), upsert each staged
table into its raw target, rebuild the enrichment from the upserted targets (not
from the staging tables), stage it and upsert it into the enriched target. The
four stagings do not read each other, nor do the four upserts, so each of those
groups runs as concurrent Spark jobs.

Every step writes its own folder below the run folder and is journaled after the
write. Running the same refresh again with the same run folder and ``now`` skips
journaled steps and reuses their tables; another ``now`` is refused. Upserts read the targets as they were
when the run started, so repeating a step never applies an upsert twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.dates import as_utc_datetime, time_or_now
from spokewise.operators.upsert import upsert_into, upsert_result_sql
from spokewise.plans.enrich import CZK_SQL, enrich_usage
from spokewise.plans.ingest import (
    INGEST_BIKE_PRICES_SQL, INGEST_RATE_SHEETS_SQL, INGEST_WEATHER_SQL, ingest_bike_prices, ingest_rate_sheets,
    ingest_weather,
)
from spokewise.plans.params import CITY, CURRENCY
from spokewise.plans.usage import DAILY_ROUND_TRIP_USAGE_SQL, daily_round_trip_usage
from spokewise.schemas import (
    BIKES, CURRENCIES, ENRICHED, ENRICHED_BY_NAME, RATES, USAGE, USAGE_BY_NAME, WEATHER, TableSpec,
)
from spokewise.session import new_run_dir
from spokewise.sinks import StepJournal, create_tables, write_table_counted
from spokewise.sources.tables import read_table

log = logging.getLogger("spokewise")

# Steps in order, in groups whose steps do not read each other's output.
STEP_GROUPS = (("stage_bikes", "stage_rates", "stage_weather", "stage_usage"),
               ("upsert_bikes", "upsert_rates", "upsert_weather", "upsert_usage"),
               ("stage_enriched",),
               ("upsert_enriched",))
STEPS = tuple(step for group in STEP_GROUPS for step in group)


@dataclass
class Feeds:
    """The raw inputs of a refresh."""
    price_lines: DataFrame
    rate_sheets: DataFrame
    weather_lines: DataFrame
    trips: DataFrame
    stations: DataFrame


@dataclass
class Targets:
    """Targets as they stand before the refresh; None means an empty target."""
    bikes: DataFrame | None = None
    rates: DataFrame | None = None
    weather: DataFrame | None = None
    usage: DataFrame | None = None
    enriched: DataFrame | None = None


class Refresh:
    """A refresh run rooted at ``root``; ``run(until=step)`` stops after that step.

    ``usage`` and ``enriched`` say how the rows of these two targets are matched.
    """

    def __init__(self, spark: SparkSession, feeds: Feeds, targets: Targets, root: str, now,
                 currency: str = CURRENCY, city: str = CITY, usage: TableSpec = USAGE, enriched: TableSpec = ENRICHED):
        self.spark = spark
        self.feeds = feeds
        self.before = targets
        self.root = root.rstrip("/")
        self.now = as_utc_datetime(now)
        self.currency = currency
        self.city = city
        self.usage, self.enriched = usage, enriched
        self.journal = StepJournal(spark, self.root)

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def target_path(self, name: str) -> str:
        return f"{self.root}/targets/{name}"

    def staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.staging_path(name))

    def target(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.target_path(name))

    def _prior(self, spec: TableSpec) -> DataFrame:
        df = getattr(self.before, spec.name)
        return spec.empty(self.spark) if df is None else df.select(*spec.schema.fieldNames())

    def _stage(self, name: str, df: DataFrame) -> dict:
        rows = write_table_counted(df, self.staging_path(name))
        log.info("staged %s: %d rows", name, rows)
        return {"rows": rows}

    def _upsert(self, spec: TableSpec, source: DataFrame, staged_step: str) -> dict:
        staged_rows = self.journal.finished().get(staged_step, {}).get("rows")
        merged = upsert_into(spec, self._prior(spec), source, self.now, source_rows=staged_rows)
        rows = write_table_counted(merged, self.target_path(spec.name))
        log.info("upserted %s: %d rows", spec.name, rows)
        return {"rows": rows}

    def _steps(self) -> dict[str, Callable[[], dict]]:
        f = self.feeds
        return {
            "stage_bikes": lambda: self._stage("bikes", ingest_bike_prices(f.price_lines)),
            "stage_rates": lambda: self._stage("rates", ingest_rate_sheets(f.rate_sheets)),
            "stage_weather": lambda: self._stage("weather", ingest_weather(f.weather_lines)),
            "stage_usage": lambda: self._stage("usage", daily_round_trip_usage(f.trips, f.stations)),
            "upsert_bikes": lambda: self._upsert(BIKES, self.staged("bikes"), "stage_bikes"),
            "upsert_rates": lambda: self._upsert(RATES, self.staged("rates"), "stage_rates"),
            "upsert_weather": lambda: self._upsert(WEATHER, self.staged("weather"), "stage_weather"),
            "upsert_usage": lambda: self._upsert(self.usage, self.staged("usage"), "stage_usage"),
            "stage_enriched": lambda: self._stage("enriched", enrich_usage(
                self.target("usage"), self.target("bikes"), self.target("rates"), self.target("weather"),
                self.currency, self.city)),
            "upsert_enriched": lambda: self._upsert(self.enriched, self.staged("enriched"), "stage_enriched"),
        }

    def _run_step(self, steps: dict, step: str) -> None:
        if not self.journal.is_done(step):
            info = steps[step]()
            self.journal.mark(step, now=self.now.isoformat(), **info)

    def run(self, until: str | None = None, parallel: bool = True) -> dict[str, str]:
        """Run every unfinished step; return the target folders.

        Steps of one group run concurrently (one Spark job per thread) unless
        ``parallel`` is off or ``until`` asks to stop after a given step, in
        which case they run one by one in ``STEPS`` order.
        """
        if until is not None and until not in STEPS:
            raise ValueError(f"unknown step {until!r}")
        begun = {info["now"] for info in self.journal.finished().values()} - {self.now.isoformat()}
        if begun:
            raise ValueError(f"this run began with now = {begun.pop()} and can't go on with {self.now.isoformat()}")
        steps = self._steps()
        if until is not None or not parallel:
            for step in STEPS:
                self._run_step(steps, step)
                if step == until:
                    break
        else:
            with ThreadPoolExecutor(max_workers=max(len(g) for g in STEP_GROUPS)) as pool:
                for group in STEP_GROUPS:
                    for future in [pool.submit(self._run_step, steps, step) for step in group]:
                        future.result()
        return {name: self.target_path(name) for name in ("bikes", "rates", "weather", "usage", "enriched")}


def feeds_from_tables(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(price_lines=read_table(spark, tables_dir, "bike_price_lines"),
                 rate_sheets=read_table(spark, tables_dir, "rate_sheets"),
                 weather_lines=read_table(spark, tables_dir, "weather_lines"),
                 trips=read_table(spark, tables_dir, "trips"),
                 stations=read_table(spark, tables_dir, "stations"))


def prior_targets_from_tables(spark: SparkSession, tables_dir: str) -> Targets:
    """Bikes and usage start from the stored registries; the other targets start empty."""
    return Targets(bikes=read_table(spark, tables_dir, "bike_registry"),
                   usage=read_table(spark, tables_dir, "usage_history"))


def refresh_stored(spark: SparkSession, feeds: Feeds, warehouse: str, now=None, until: str | None = None) -> Refresh:
    """Refresh the targets kept in the folder ``warehouse``, continuing from what the last refresh left.

    The first refresh creates the targets, empty. Each one writes new targets to a folder
    of its own, which count as the stored ones only after its last step. A refresh that
    stopped is resumed with its own time; another ``now`` is refused. ``now`` is the
    current time unless given. Usage and enriched rows are matched by station name too,
    so that refreshes can be repeated when a station is renamed during a day.
    """
    warehouse = warehouse.rstrip("/")
    journal = StepJournal(spark, warehouse)
    done = sum(step.startswith("finished_") for step in journal.finished())
    begun, specs = journal.finished().get(f"begun_{done + 1}"), (BIKES, RATES, WEATHER, USAGE, ENRICHED)
    if begun is None:
        begun = {"now": time_or_now(now).isoformat()}
        journal.mark(f"begun_{done + 1}", **begun)
    stored = f"{warehouse}/refreshes/{done}/targets"
    if not done:
        create_tables(spark, stored, (*specs, CURRENCIES))
    before = Targets(**{spec.name: spark.read.parquet(f"{stored}/{spec.name}") for spec in specs})
    run = Refresh(spark, feeds, before, f"{warehouse}/refreshes/{done + 1}", begun["now"] if now is None else now,
                  usage=USAGE_BY_NAME, enriched=ENRICHED_BY_NAME)
    if run.now.isoformat() != begun["now"]:
        raise ValueError(f"the stopped refresh of {begun['now']} must be finished first")
    run.run(until)
    if until in (None, STEPS[-1]):
        journal.mark(f"finished_{done + 1}", now=begun["now"])
    return run


def superseded_refreshes(spark: SparkSession, warehouse: str, keep: int = 2) -> list[str]:
    """The folders of finished refreshes that no later one reads, oldest first, but for the last ``keep`` of them.

    Each refresh leaves a full copy of the targets. Nothing is removed here: whoever owns the storage
    can delete or archive these folders at any time, also during a refresh.
    """
    if keep < 1:
        raise ValueError("the last refresh holds the stored targets and has to be kept")
    warehouse = warehouse.rstrip("/")
    done = sum(step.startswith("finished_") for step in StepJournal(spark, warehouse).finished())
    return [f"{warehouse}/refreshes/{number}" for number in range(done + 1 - keep)]


def enriched_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What a refresh really changed in the enriched target, whose ``updated_at`` it renews everywhere.

    One row per key that is new ('insert') or has another value ('update'), with the
    names of the changed columns and the minutes and prices before and after. Nulls are
    equal to each other and differ from every value.
    """
    compared = ("minutes_in_use", "temperature", "manufacturer", "bike_price_czk")
    keys = ENRICHED_BY_NAME.keys
    old = before.select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct(*compared).alias("old"))
    same = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared)))
    is_new = F.col("old").isNull()
    return (after.join(old, same, "left")
            .select(*keys, F.when(is_new, "insert").otherwise("update").alias("change"),
                    F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
                    F.col("old.minutes_in_use").alias("old_minutes"), F.col("minutes_in_use").alias("new_minutes"),
                    F.col("old.bike_price_czk").alias("old_price_czk"), F.col("bike_price_czk").alias("new_price_czk"))
            .where((F.col("change") == "insert") | (F.size("changed_columns") > 0)))


def refresh_warehouse(spark: SparkSession, tables_dir: str, now=None, root: str | None = None,
                      until: str | None = None) -> Refresh:
    """Run (or resume, given the same ``root`` and ``now``) a refresh that starts from the stored registries."""
    run = Refresh(spark, feeds_from_tables(spark, tables_dir), prior_targets_from_tables(spark, tables_dir),
                  root or new_run_dir(spark, "refresh"), time_or_now(now))
    run.run(until)
    return run


def refresh_warehouse_from_tables(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Run one full refresh into a fresh run folder; return the enriched target."""
    return refresh_warehouse(spark, tables_dir, now).target("enriched")


# Expected-result SQL (DuckDB, feed tables as views): the enriched target after one refresh
# at 2025-03-01 00:00 UTC; every row is inserted, so both audit columns equal ``now``.
_NOW_SQL = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
REFRESH_WAREHOUSE_SQL = f"""
WITH b AS ({upsert_result_sql("SELECT * FROM bike_registry", INGEST_BIKE_PRICES_SQL, BIKES.keys, BIKES.values,
                                 BIKES.schema.fieldNames(), _NOW_SQL)}),
uu AS ({upsert_result_sql("SELECT * FROM usage_history", DAILY_ROUND_TRIP_USAGE_SQL, USAGE.keys, USAGE.values,
                             USAGE.schema.fieldNames(), _NOW_SQL)}),
r AS ({INGEST_RATE_SHEETS_SQL}), w AS ({INGEST_WEATHER_SQL})
SELECT uu.date, uu.station_id, uu.station_name, uu.bike_id, uu.minutes_in_use, w.temperature, b.manufacturer,
       {CZK_SQL} AS bike_price_czk, {_NOW_SQL} AS created_at, {_NOW_SQL} AS updated_at
FROM uu JOIN b ON uu.bike_id = b.bike_id
        JOIN r ON uu.date = r.date AND r.currency_code = 'EUR'
        JOIN w ON uu.date = w.date AND w.city = 'Lakemont, TX, United States'
"""

"""The day-partitioned upsert rewrites only touched days and equals a full upsert."""

import datetime as dt
import os

import pytest

from spokewise.operators.upsert import upsert
from spokewise.plans.upserts import read_date_partitioned, upsert_touched_days, write_date_partitioned
from spokewise.schemas import USAGE

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def d(n):
    return dt.date(2024, 1, n)


@pytest.mark.parametrize("grain", ["day", "month"])
def test_only_touched_periods_change(spark, tmp_path, grain):
    history = spark.createDataFrame(
        [(d(1), 1, "A", "b1", 10, T0, T0), (d(1), 1, "A", "b2", 5, T0, T0), (d(2), 1, "A", "b1", 7, T0, T0),
         (d(2), 1, None, "b9", 3, T0, T0), (d(3), 2, "B", "b1", 1, T0, T0),
         (dt.date(2023, 12, 31), 1, "A", "b1", 2, T0, T0)], USAGE.schema)
    source = spark.createDataFrame(
        [(d(2), 1, "A", "b1", 8), (d(2), 1, "A", "b3", 4), (d(4), 2, "B", "b2", 6), (d(2), 1, None, "b9", 2)],
        "date date, station_id bigint, station_name string, bike_id string, minutes_in_use bigint")
    target = str(tmp_path / "usage")
    write_date_partitioned(history, target, grain)
    untouched = os.path.join(target, "period=2024-01-01" if grain == "day" else "period=2023-12-01")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}

    upsert_touched_days(spark, USAGE, target, source, str(tmp_path / "run"), T1, grain=grain)

    got = sorted(map(tuple, read_date_partitioned(spark, USAGE, target).collect()), key=repr)
    want = sorted(map(tuple, upsert(history, source, USAGE.keys, USAGE.values, T1).collect()), key=repr)
    assert got == want
    assert {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)} == before


def test_resumed_publish_does_not_merge_twice(spark, tmp_path):
    history = spark.createDataFrame([(d(5), 1, "A", "b1", 10, T0, T0)], USAGE.schema)
    source = spark.createDataFrame([(d(5), 1, None, "b7", 1)],
                                   "date date, station_id bigint, station_name string, bike_id string, "
                                   "minutes_in_use bigint")
    target = str(tmp_path / "usage")
    write_date_partitioned(history, target)
    run = str(tmp_path / "run")
    upsert_touched_days(spark, USAGE, target, source, run, T1)
    upsert_touched_days(spark, USAGE, target, source, run, T1)
    assert read_date_partitioned(spark, USAGE, target).count() == 2


def test_incremental_refresh_records_its_mark(spark, tmp_path):
    from pyspark.sql import functions as F

    from spokewise.plans.incremental import incremental_usage_refresh, recorded_mark
    from spokewise.sources.tables import read_table
    from tests.conftest import tables_dir
    folder = tables_dir("sf0.001")
    trips = read_table(spark, folder, "trips")
    target = write_date_partitioned(read_table(spark, folder, "usage_history").select(*USAGE.schema.fieldNames()),
                                    str(tmp_path / "usage"))
    incremental_usage_refresh(spark, trips, read_table(spark, folder, "stations"), target, str(tmp_path / "run"))
    assert recorded_mark(spark, str(tmp_path / "run")) == trips.agg(F.max("loaded_at")).first()[0]


def test_only_the_touched_span_of_trips_is_scanned(spark, tmp_path):
    from spokewise.plans.incremental import touched_days, usage_for_days
    from spokewise.sources.tables import read_table
    from tests.conftest import tables_dir
    path = str(tmp_path / "trips")
    read_table(spark, tables_dir("sf0.001"), "trips").write.parquet(path)
    trips, stations = spark.read.parquet(path), read_table(spark, tables_dir("sf0.001"), "stations")
    usage = usage_for_days(trips, stations, touched_days(trips, dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)))
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    plan = usage._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(start_time" in plan and "LessThan(start_time" in plan

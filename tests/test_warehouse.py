"""A warehouse kept from one refresh to the next."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.plans.incremental import replay_daily_refreshes, replay_in_spans
from spokewise.plans.refresh import enriched_changes, feeds_from_tables, refresh_stored, superseded_refreshes
from spokewise.sinks import StepJournal
from spokewise.sources.tables import read_table
from tests.conftest import tables_dir

FIRST, SECOND = (dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc) for day in (1, 2))
TARGETS = ("bikes", "rates", "weather", "usage", "enriched")


def without_update_time(df):
    return sorted((tuple(r) for r in df.drop("updated_at").collect()), key=repr)


def test_second_refresh_changes_only_updated_at(spark, tmp_path):
    """With null bike ids left out, which never match and are inserted by every refresh."""
    feeds = feeds_from_tables(spark, tables_dir("sf0.01"))
    feeds.price_lines = feeds.price_lines.where(F.length(F.split("line", "[,;|]")[0]) > 0)
    first = refresh_stored(spark, feeds, str(tmp_path), FIRST)
    second = refresh_stored(spark, feeds, str(tmp_path), SECOND)
    for name in TARGETS:
        before, after = first.target(name), second.target(name)
        assert before.count() > 0
        assert without_update_time(before) == without_update_time(after), name
        assert after.where(F.col("updated_at") != F.lit(SECOND)).count() == 0, name
    assert enriched_changes(first.target("enriched"), second.target("enriched")).count() == 0
    assert superseded_refreshes(spark, str(tmp_path)) == [f"{tmp_path}/refreshes/0"]
    assert superseded_refreshes(spark, str(tmp_path), keep=1) == [f"{tmp_path}/refreshes/0", first.root]
    with pytest.raises(ValueError, match="has to be kept"):
        superseded_refreshes(spark, str(tmp_path), keep=0)


def test_stopped_refresh_is_finished_first(spark, tmp_path):
    feeds = feeds_from_tables(spark, tables_dir("sf0.001"))
    refresh_stored(spark, feeds, str(tmp_path), FIRST, until="stage_enriched")
    with pytest.raises(ValueError, match="must be finished first"):
        refresh_stored(spark, feeds, str(tmp_path), SECOND)
    resumed = refresh_stored(spark, feeds, str(tmp_path))
    assert resumed.now == FIRST and resumed.target("enriched").count() > 0
    assert refresh_stored(spark, feeds, str(tmp_path), SECOND, until="stage_bikes").root != resumed.root


def test_changes_name_the_columns_that_differ(spark):
    schema = ("date string, station_id long, station_name string, bike_id string, minutes_in_use long, temperature double, "
              "manufacturer string, bike_price_czk double")
    before = [("d", 1, None, "a", 5, 1.0, None, 9.0), ("d", 1, "x", "a", 5, None, "m", 9.0), ("d", 2, "x", "b", 1, 1.0, "m", 1.0)]
    after = [("d", 1, None, "a", 6, 1.0, "m", 9.0), ("d", 1, "x", "a", 5, None, "m", 9.0), ("d", 2, "x", "b", 1, 1.0, "m", None),
             ("d", 3, None, "c", None, 1.0, "m", 2.0)]
    got = enriched_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert sorted((tuple(r)[1:] for r in got), key=repr) == [
        (1, None, "a", "update", ["minutes_in_use", "manufacturer"], 5, 6, 9.0, 9.0),
        (2, "x", "b", "update", ["bike_price_czk"], 1, 1, 1.0, None),
        (3, None, "c", "insert", [], None, None, None, 2.0)]


def test_replay_in_spans_resumes_and_equals_one_pass(spark, tmp_path):
    folder = tables_dir("sf0.001")
    trips, stations, history = (read_table(spark, folder, name) for name in ("trips", "stations", "usage_history"))
    replay_in_spans(spark, trips, stations, history, str(tmp_path), span_days=300, until=1)
    assert len(StepJournal(spark, str(tmp_path)).finished()) == 1
    got = replay_in_spans(spark, trips, stations, history, str(tmp_path), span_days=300)
    assert len(StepJournal(spark, str(tmp_path)).finished()) == 3
    want = replay_daily_refreshes(trips, stations, history)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))

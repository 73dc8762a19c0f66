"""Enrichment from changes alone equals a full rebuild, and leaves everything else as it was."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.plans import incremental_enrichment
from spokewise.plans.enrich import enriched_from_tables
from spokewise.plans.incremental_enrichment import refresh_enriched
from spokewise.plans.refresh import feeds_from_tables
from tests.conftest import tables_dir

KEYS = ("date", "station_id", "station_name", "bike_id")
FIRST, SECOND, THIRD = (dt.datetime(2025, month, 1) for month in (1, 2, 3))


def rows(df):
    return {tuple(r[k] for k in KEYS): r.asDict() for r in df.collect()}


def loaded_before(spark, folder, quantile):
    feeds = feeds_from_tables(spark, folder)
    cut = feeds.trips.select(F.percentile_approx(F.unix_micros("loaded_at"), quantile)).first()[0]
    feeds.trips = feeds.trips.where(F.unix_micros("loaded_at") <= cut)
    return feeds


def test_loads_add_up_to_a_full_rebuild(spark, tmp_path, monkeypatch):
    folder, root = tables_dir("odd"), str(tmp_path)
    first = rows(refresh_enriched(spark, loaded_before(spark, folder, 0.6), root, FIRST))
    assert first and {r["updated_at"] for r in first.values()} == {FIRST}

    # The second load stops half-way and is finished, with its time and its trips, by the next call.
    def stop(*args, **kwargs):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch:
        patch.setattr(incremental_enrichment, "enrich_usage", stop)
        with pytest.raises(RuntimeError, match="made-up stop"):
            refresh_enriched(spark, loaded_before(spark, folder, 0.9), root, SECOND)
    second = rows(refresh_enriched(spark, feeds_from_tables(spark, folder), root, THIRD))
    assert {r["updated_at"] for r in second.values()} == {FIRST, SECOND}

    third = rows(refresh_enriched(spark, feeds_from_tables(spark, folder), root, THIRD))
    want = rows(enriched_from_tables(spark, folder))
    assert third.keys() == want.keys()
    for key, row in third.items():
        assert {name: row[name] for name in want[key]} == want[key]
        old = second.get(key)
        assert row == old or (row["updated_at"] == THIRD and row["created_at"] == (old["created_at"] if old else THIRD))

    again = refresh_enriched(spark, feeds_from_tables(spark, folder), root, dt.datetime(2025, 4, 1))
    assert rows(again) == third


def test_a_changed_price_redoes_only_that_bike(spark, tmp_path):
    folder, root = tables_dir("odd"), str(tmp_path)
    before = rows(refresh_enriched(spark, feeds_from_tables(spark, folder), root, FIRST))
    bike = next(r["bike_id"] for r in before.values() if r["bike_price_czk"])
    feeds = feeds_from_tables(spark, folder)
    feeds.price_lines = feeds.price_lines.union(spark.createDataFrame(
        [("zz_new_prices", 1, "header"), ("zz_new_prices", 2, f"{bike};New Maker;1.00")], feeds.price_lines.schema))
    after = rows(refresh_enriched(spark, feeds, root, SECOND))
    redone = {key for key, row in after.items() if row != before[key]}
    assert redone == {key for key in before if key[3] == bike}
    assert {(after[key]["manufacturer"], after[key]["updated_at"], after[key]["created_at"]) for key in redone} == {("New Maker", SECOND, FIRST)}
    assert spark.read.parquet(f"{root}/loads/1/changed_enriched").count() == len(redone)

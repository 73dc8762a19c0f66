"""Stored queries run after those they read; a bad one stops the job before any runs."""

import os

import pytest

from spokewise.plans.enrich import enrich_usage_from_tables
from spokewise.plans.ingest import ingest_bike_prices_from_tables, ingest_rate_sheets_from_tables, ingest_weather_from_tables
from spokewise.plans.stored_queries import WAREHOUSE_QUERIES, read_queries, run_queries
from spokewise.plans.usage_reports import manufacturer_daily_minutes_from_tables
from spokewise.sources.tables import table_path
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stored") / "numbers")
    spark.range(10).write.parquet(path)
    return {"numbers": path}


def test_files_run_in_the_order_of_their_needs(spark, numbers, tmp_path):
    texts = {"c": "select a.id from a join b using (id) where id in (select id from numbers)", "a": "select id from b where id < :most",
             "b": "with b as (select * from numbers) select id from b -- from z", "q": "select :text as text"}
    for name, text in texts.items():
        (tmp_path / f"{name}.sql").write_text(text)
    text = "it's; drop"
    found = run_queries(spark, read_queries(spark, str(tmp_path)), numbers, f"{tmp_path}/out", {"most": 4, "text": text})
    assert sorted(map(tuple, found.collect())) == [("a", ["b"], 1, 4), ("b", ["numbers"], 0, 10), ("c", ["a", "b", "numbers"], 2, 4), ("q", [], 0, 1)]
    assert spark.read.parquet(f"{tmp_path}/out/q").first()["text"] == text


@pytest.mark.parametrize("texts, message", [
    ({"a": "select * from numbers", "b": "select * from nowhere"}, "nowhere"),
    ({"a": "select * from numbers", "b": "select * from c", "c": "select * from b"}, "circle"),
    ({"a": "select * from numbers", "b": "select * from b"}, "circle")])
def test_nothing_runs_if_a_file_cannot(spark, numbers, tmp_path, texts, message):
    with pytest.raises(ValueError, match=message):
        run_queries(spark, texts, numbers, f"{tmp_path}/out")
    assert not os.path.exists(f"{tmp_path}/out")


def test_warehouse_queries_equal_the_jobs(spark, tmp_path):
    folder, tables = tables_dir("odd"), {}
    for name, ingest in (("bikes", ingest_bike_prices_from_tables), ("rates", ingest_rate_sheets_from_tables), ("weather", ingest_weather_from_tables)):
        tables[name] = f"{tmp_path}/{name}"
        ingest(spark, folder).write.parquet(tables[name])
    tables |= {name: table_path(folder, name) for name in ("trips", "stations")}
    run_queries(spark, WAREHOUSE_QUERIES, tables, f"{tmp_path}/out")
    for name, job in (("enriched", enrich_usage_from_tables), ("makers", manufacturer_daily_minutes_from_tables)):
        want = job(spark, folder)
        got = spark.read.parquet(f"{tmp_path}/out/{name}").select(*want.columns)
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))

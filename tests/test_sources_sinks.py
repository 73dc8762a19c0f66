"""Stored SQL sources, typed staging writes, empty targets, quarantine and the currencies target."""

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import DecimalType

from spokewise.plans.rate_reports import refresh_currencies
from spokewise.plans.usage_reports import in_report_order
from spokewise.schemas import TARGETS
from spokewise.sinks import create_tables, write_table
from spokewise.sources.tables import read_table, sql_source
from spokewise.sources.csv_records import read_weather_exports
from tests.conftest import tables_dir


def test_sql_source_binds_views_and_parameters(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "n int, s string")
    got = sql_source(spark, "SELECT s FROM letters WHERE n >= :low ORDER BY n", {"letters": df}, {"low": 2})
    assert [r.s for r in got.collect()] == ["b", "c"]


def test_write_table_casts_only_named_columns(spark, tmp_path):
    df = spark.createDataFrame([("1.25", 7)], "price string, n int")
    path = write_table(df, str(tmp_path / "t"), {"price": DecimalType(31, 14)})
    stored = spark.read.parquet(path)
    assert dict(stored.dtypes) == {"price": "decimal(31,14)", "n": "int"}
    assert stored.first().price == Decimal("1.25")


def test_create_tables_is_idempotent(spark, tmp_path):
    paths = create_tables(spark, str(tmp_path), TARGETS.values())
    assert set(paths) == {"bikes", "rates", "currencies", "weather", "usage", "enriched"}
    for name, path in paths.items():
        stored = spark.read.parquet(path)
        assert stored.count() == 0 and stored.columns[-2:] == ["created_at", "updated_at"]
    assert create_tables(spark, str(tmp_path), TARGETS.values()) == paths


def test_currencies_target_gets_every_code(spark, tmp_path):
    sheets = read_table(spark, tables_dir("sf0.001"), "rate_sheets")
    mapping = refresh_currencies(spark, sheets, None, str(tmp_path), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc))
    target = spark.read.parquet(str(tmp_path / "targets" / "currencies"))
    assert target.count() == mapping.count() > 0
    assert {r.currency_code for r in target.collect()} == {r.currency_code for r in mapping.collect()}


def test_weather_files_read_from_storage(spark, tmp_path):
    # Made-up download, written to a file with CR LF line ends.
    lines = ["name,datetime,temp,conditions,description", '"Town, X",2024-01-01,1.5,"Rain, Fog",Wet',
             '"Town, X",2024-01-02,,Clear,"Said ""fine"""']
    (tmp_path / "w.csv").write_bytes("".join(x + "\r\n" for x in lines).encode())
    got = sorted(tuple(r)[2:] for r in read_weather_exports(spark, str(tmp_path)).collect())
    assert got == [("Town, X", dt.date(2024, 1, 1), Decimal("1.500000000"), "Rain, Fog", "Wet"),
                   ("Town, X", dt.date(2024, 1, 2), None, "Clear", 'Said "fine"')]


def test_report_order_puts_nulls_first(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "b", "2"), (dt.date(2024, 1, 1), None, "9"),
                                (dt.date(2023, 1, 1), "z", "1")], "date date, station_name string, bike_id string")
    assert [r.bike_id for r in in_report_order(df).collect()] == ["1", "9", "2"]

"""Ingest jobs on small hand-written feeds, including malformed rows made up for the tests."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from spokewise.plans.ingest import ingest_bike_prices, ingest_rate_sheets, ingest_weather
from spokewise.sources.price_files import read_text_lines, read_whole_files
from spokewise.sources.rate_sheets import parse_rate_sheet_rows

# Made-up price file with deliberately malformed lines: mixed and wrong delimiters,
# a decimal comma, a price that lost its decimal point, a repeated id.
PRICE_FILE = [
    "bike_id,manufacturer,price_eur",
    "1,FirmA,100.5",
    "2;FirmB|200.25",
    "3|FirmC;300.12345678901234",
    "004G,FirmD,400.0",
    "Dock 5 ,FirmA,500.0",
    "1,FirmB,150.75",
    "6/FirmB;600.5",
    "7,FirmC,700.5",
    "7,FirmC,70050000000000000",
    "8,FirmD,800,25",
]


def price_lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_bike_prices_keep_last_and_parse(spark):
    got = {r["bike_id"]: (r["manufacturer"], r["price_eur"])
           for r in ingest_bike_prices(price_lines(spark, {"a.csv": PRICE_FILE})).collect()}
    assert got == {
        "1": ("FirmB", Decimal("150.75")),
        "2": ("FirmB", Decimal("200.25")),
        "3": ("FirmC", Decimal("300.12345678901234")),
        "004G": ("FirmD", Decimal("400.0")),
        "Dock 5 ": ("FirmA", Decimal("500.0")),
        "6/FirmB": ("600.5", None),
        "7": ("FirmC", Decimal("70050000000000000")),
        "8": ("FirmD", Decimal("800.25")),
    }


def test_keep_last_follows_file_then_line_order(spark):
    files = {"b.csv": ["h", "9,Late,1.0"], "a.csv": ["h", "9,Early,2.0", "9,Middle,3.0"]}
    got = ingest_bike_prices(price_lines(spark, files)).collect()
    assert [(r["bike_id"], r["manufacturer"]) for r in got] == [("9", "Late")]


def test_keep_last_is_independent_of_partitioning(spark):
    lines = [f"{i % 37},M{i},{i}.5" for i in range(2000)]
    df = price_lines(spark, {"x.csv": ["h"] + lines})
    base = sorted(map(tuple, ingest_bike_prices(df).collect()))
    for n in (1, 3, 17):
        assert sorted(map(tuple, ingest_bike_prices(df.repartition(n)).collect())) == base


# Made-up rate sheet requested for 2023-01-02, published on the previous business day.
SHEET = ("30.12.2022 #1\r\ncountry|currency|amount|code|rate\r\nEMU|euro|1|EUR|24,125\r\n"
         "Japan|yen|100|JPY|17,152\nIndonesia|rupiah|1000|IDR|1,449\nTestland|unit|3|TST|1,000\n"
         "Zeroland|zero|0|ZRO|5,000\n")


def test_rate_sheet_per_unit_rates(spark):
    fetched = dt.datetime(2023, 1, 2, 15, tzinfo=dt.timezone.utc)
    sheets = spark.createDataFrame(
        [(dt.date(2023, 1, 2), fetched, SHEET), (dt.date(2023, 1, 3), fetched, ""),
         (dt.date(2023, 1, 2), fetched - dt.timedelta(hours=1), "01.01.2023 #0\nh\nEMU|euro|1|EUR|1,0\n")],
        "request_date date, fetched_at timestamp, body string")
    got = {(r["date"], r["currency_code"]): r["rate"] for r in ingest_rate_sheets(sheets).collect()}
    d = dt.date(2023, 1, 2)
    assert got == {(d, "EUR"): Decimal("24.125"), (d, "JPY"): Decimal("0.17152"), (d, "IDR"): Decimal("0.001449"),
                   (d, "TST"): Decimal("0.3333333333"), (d, "ZRO"): None}
    rows = parse_rate_sheet_rows(sheets.where(F.col("body") == SHEET)).collect()
    assert {(r["banner_date"], r["sheet_no"]) for r in rows} == {(dt.date(2022, 12, 30), 1)}
    assert [r["quote"] for r in rows][:2] == [Decimal("24.125"), Decimal("17.152")]


def test_weather_csv_quotes_and_header_matching(spark):
    # Made-up download whose header differs from the usual column order.
    lines = ['name,datetime,tempmax,temp,conditions,description',
             '"Riverton, TX, United States",2023-01-02,25.0,21.3,"Rain, Overcast","A ""wet"", grey day"',
             '"Riverton, TX, United States",2023-01-03,4.0,-1.5,Clear,Cold',
             '"Riverton, TX, United States",2023-01-04,4.0,,Clear,Cold']
    df = price_lines(spark, {"w.csv": lines})
    got = sorted(tuple(r) for r in ingest_weather(df).collect())
    assert got == [
        ("Riverton, TX, United States", dt.date(2023, 1, 2), Decimal("21.300000000"), "Rain, Overcast",
         'A "wet", grey day'),
        ("Riverton, TX, United States", dt.date(2023, 1, 3), Decimal("-1.500000000"), "Clear", "Cold"),
        ("Riverton, TX, United States", dt.date(2023, 1, 4), None, "Clear", "Cold"),
    ]


def test_text_files_keep_line_order_across_splits(spark, tmp_path):
    lines = ["bike_id,manufacturer,price_eur"] + [f"{i},M,{i}.25" for i in range(30000)]
    (tmp_path / "p.csv").write_bytes("".join(line + "\r\n" for line in lines).encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        read = read_text_lines(spark, str(tmp_path))
        assert read.rdd.getNumPartitions() > 3
        got = [(r["line_no"], r["line"]) for r in read.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]
    whole = read_whole_files(spark, str(tmp_path)).first()
    assert (whole["file_name"], whole["line_count"], whole["byte_length"]) == ("p.csv", len(lines),
                                                                               len(whole["content"].encode()))


def test_price_files_from_storage_equal_stored_lines(spark, tmp_path):
    from spokewise.plans.ingest import ingest_bike_price_files
    from tests.conftest import tables_dir
    lines = spark.read.parquet(f"{tables_dir('sf0.01')}/bike_price_lines.parquet")
    for row in lines.select("source_file").distinct().collect():
        body = [r.line for r in lines.where(lines.source_file == row.source_file).orderBy("line_no").collect()]
        (tmp_path / row.source_file).write_bytes("".join(x + "\r\n" for x in body).encode())
    got = sorted(map(tuple, ingest_bike_price_files(spark, str(tmp_path)).collect()), key=repr)
    want = sorted(map(tuple, ingest_bike_prices(lines).collect()), key=repr)
    assert got == want


_ids = st.sampled_from(["1", "2", "2 ", "B7", "", "x/y"])
_makers = st.sampled_from(["FirmA", "FirmB", ""])
_prices = st.sampled_from(["100.5", "7,25", "", "abc", "70050000000000000"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a.csv", "b.csv", "c.csv"]), _ids, st.sampled_from([",", ";", "|"]),
                          _makers, _prices), min_size=1, max_size=30),
       st.integers(min_value=1, max_value=7))
def test_keep_last_matches_brute_force(spark, rows, parts):
    files: dict[str, list[str]] = {}
    for name, bike, sep, maker, price in rows:
        files.setdefault(name, ["bike_id,manufacturer,price_eur"]).append(f"{bike}{sep}{maker}{sep}{price}")
    expected = {}
    for name in sorted(files):
        for line in files[name][1:]:
            parts_ = re.split(r"[,;|]", line, maxsplit=2) + [None, None]
            bike, maker, price = [p if p != "" else None for p in parts_[:3]]
            try:
                value = Decimal(price.replace(",", ".")) if price is not None else None
            except InvalidOperation:
                value = None
            expected[bike] = (maker, value)
    got = {r.bike_id: (r.manufacturer, r.price_eur)
           for r in ingest_bike_prices(price_lines(spark, files).repartition(parts)).collect()}
    assert got == expected

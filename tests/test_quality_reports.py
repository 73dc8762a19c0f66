"""Quality reports on small hand-written rows, one for each rule."""

import datetime as dt

from spokewise.plans.quality import enrichment_drop_report, price_line_quarantine, trip_rejection_summary
from spokewise.plans.rate_reports import missing_rate_days
from spokewise.plans.station_reports import bike_relocations, station_stock_needs, usage_by_station_status_period, usage_overcount

TRIP = ("trip_id long, bike_id string, bike_type string, start_time timestamp, start_station_id long, start_station_name string, "
        "end_station_id string, duration_minutes long, loaded_at timestamp")
NOON, LOADED = dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 3)


def trips(spark, *rows):
    """Trips given as (bike_type, start_time, start, end, minutes), each delivered once."""
    return spark.createDataFrame([(k, f"b{k}", kind, at, start, "s", end, minutes, LOADED)
                                  for k, (kind, at, start, end, minutes) in enumerate(rows)], TRIP)


def test_first_failed_condition_of_a_trip(spark):
    old = dt.datetime(2020, 12, 31, 23, 59)
    rows = trips(spark, ("classic", old, 1, None, 1), (None, NOON, 1, "1", 2), ("electric", old, 1, None, 4), ("electric", NOON, 1, None, 8),
                 ("electric", NOON, 1, "Shop", 16), ("electric", NOON, 1, "1.0", 32), ("electric", NOON, 1, "2", 64),
                 ("electric", NOON, 2, "2", 128), ("electric", NOON, 1, "+01", None))
    stations = spark.createDataFrame([(1, "active"), (1, "active"), (2, "Active")], "station_id long, status string")
    got = {r.reason: (r.trip_rows, r.minutes) for r in trip_rejection_summary(rows, stations).collect()}
    assert got == {"not_electric": (2, 3), "before_since": (1, 4), "no_end_station": (1, 8), "bad_end_station": (2, 48),
                   "one_way": (1, 64), "station_not_active": (1, 128), "used": (1, None)}


def test_first_fault_of_a_price_line(spark):
    lines = ["bike_id,manufacturer,price_eur", "1,M", ";M;5.0", "2||5.0", "3,M,5.0.0", "4,M,-5.0", "5,M,800,25", "6,M,800", "7|M;8.25"]
    df = spark.createDataFrame([("f", k, line) for k, line in enumerate(lines, 1)], "source_file string, line_no long, line string")
    got = {r.line: r.reason for r in price_line_quarantine(df).collect()}
    assert got == {"1,M": "short_row", ";M;5.0": "missing_field", "2||5.0": "missing_field", "3,M,5.0.0": "bad_price",
                   "4,M,-5.0": "bad_price", "5,M,800,25": "decimal_comma", "6,M,800": "no_decimal_point"}


def test_first_join_that_drops_usage(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 5)]
    usage = spark.createDataFrame([(day[0], "a", 1), (day[0], "x", 2), (day[3], "x", 4), (day[1], "a", 8), (day[2], "a", None)],
                                  "date date, bike_id string, minutes_in_use long")
    bikes = spark.createDataFrame([("a", "M", None)], "bike_id string, manufacturer string, price_eur decimal(31,14)")
    rates = spark.createDataFrame([(day[0], "EUR", None), (day[1], "USD", None), (day[2], "EUR", None)],
                                  "date date, currency_code string, rate decimal(18,12)")
    weather = spark.createDataFrame([("C", day[0], None), ("D", day[2], None)], "city string, date date, temperature decimal(38,9)")
    got = {r.reason: (r.usage_rows, r.minutes) for r in enrichment_drop_report(usage, bikes, rates, weather, "EUR", "C").collect()}
    assert got == {"kept": (1, 1), "no_bike": (2, 6), "no_rate": (1, 8), "no_weather": (1, None)}


def test_why_a_day_has_no_rate(spark):
    head = "01.01.2024 #1\ncountry|currency|amount|code|rate\n"
    bodies = {1: head + "A|a|1|AAA|2,5\nB|b|0|BBB|1,0\n", 2: "", 3: head + "B|b|1|BBB|1,0\n"}
    sheets = spark.createDataFrame([(dt.date(2024, 1, d), LOADED, body) for d, body in bodies.items()],
                                   "request_date date, fetched_at timestamp, body string")
    got = {(r.date.day, r.currency_code): r.reason for r in missing_rate_days(spark, sheets, "2024-01-01", "2024-01-04").collect()}
    assert got == {(1, "BBB"): "null_rate", (2, "AAA"): "empty_sheet", (2, "BBB"): "empty_sheet", (3, "AAA"): "not_quoted",
                   (4, "AAA"): "no_sheet", (4, "BBB"): "no_sheet"}


def test_stock_counts_an_instant_together(spark):
    """A bike returned at the very moment another leaves needs no spare bike; one returned after midnight counts next day."""
    later = NOON + dt.timedelta(minutes=30)
    rows = trips(spark, ("x", NOON, 2, "1", 30), ("x", later, 1, "3", None), ("x", later, 1, None, 5), ("x", NOON, 2, "1", 60 * 13), ("x", NOON, 4, "1", 2**60))
    got = {(r.station_id, r.date.day): tuple(r)[2:] for r in station_stock_needs(rows).collect()}
    assert got == {(1, 1): (2, 1, 1, 0), (1, 2): (0, 1, 0, 1), (2, 1): (2, 0, 2, 0), (3, 1): (0, 1, 0, 1), (4, 1): (1, 0, 1, 0)}


def test_moves_between_trips(spark):
    hour = dt.timedelta(hours=1)
    rows = [(1, "b", NOON, 1, "2"), (2, "b", NOON + hour, 3, "x"), (3, "b", NOON + 2 * hour, 4, "04"), (4, "b", NOON + 3 * hour, 4, "1"), (5, "c", NOON, 3, "2")]
    df = spark.createDataFrame([(i, bike, "x", at, start, "s", end, 1, LOADED) for i, bike, at, start, end in rows], TRIP)
    assert [tuple(r) for r in bike_relocations(df.union(df)).collect()] == [(2, 3, 1, 1, NOON + hour)]


def test_overcount_splits_copies_and_listings(spark):
    df = trips(spark, ("electric", NOON, 1, "1", 10), ("electric", NOON, 2, "2", 5), ("electric", NOON, 3, "3", 7))
    stations = spark.createDataFrame([(1, "active"), (1, "active"), (2, "active"), (3, "active"), (3, "closed")], "station_id long, status string")
    got = sorted(tuple(r)[1:] for r in usage_overcount(df.union(df.where("trip_id < 2")), stations).collect())
    assert got == [(1, 40, 10, 20, 10), (2, 10, 5, 0, 5)]


def test_status_at_the_end_of_the_day_decides(spark):
    log = [(1, "closed", dt.datetime(2023, 1, 1)), (1, "active", dt.datetime(2024, 1, 1, 23)), (1, "active", dt.datetime(2024, 1, 1, 23)),
           (1, None, dt.datetime(2024, 1, 2)), (2, "active", dt.datetime(2024, 1, 2))]
    log = spark.createDataFrame(log, "station_id long, status string, changed_at timestamp")
    day = dt.timedelta(days=1)
    df = trips(spark, ("electric", NOON, 1, "1", 10), ("electric", NOON + day, 1, "1", 5), ("electric", NOON - day, 1, "1", 5), ("electric", NOON, 2, "2", 7))
    got = [(r.station_id, r.date.day, r.minutes_in_use, r.status_since) for r in usage_by_station_status_period(df, log).collect()]
    assert got == [(1, 1, 10, dt.datetime(2024, 1, 1, 23))]

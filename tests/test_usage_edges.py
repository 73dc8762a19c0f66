"""Daily usage, enrichment and the replayed refresh on small trips built by the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from spokewise.plans.enrich import enrich_usage, usage_with_latest_rate
from spokewise.plans.incremental import replay_daily_refreshes, replay_daily_refreshes_stepwise
from spokewise.plans.usage import daily_round_trip_usage, keep_last_trip_version

UTC = dt.timezone.utc
TRIPS = ("trip_id bigint, subscriber_type string, bike_id string, bike_type string, start_time timestamp, "
         "start_station_id bigint, start_station_name string, end_station_id string, end_station_name string, "
         "duration_minutes bigint, loaded_at timestamp")
STATIONS = "station_id bigint, status string"


def ts(day, hour=8, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def trip(tid, bike, start, station, end, minutes, name="S", bike_type="electric", loaded=None):
    return (tid, "annual", bike, bike_type, start, station, name, end, None, minutes,
            loaded or start + dt.timedelta(hours=1))


@pytest.fixture
def small(spark):
    trips = [
        trip(1, "b1", ts(5), 10, "10", 10), trip(2, "b1", ts(5, 9), 10, "010", 15),
        trip(3, "b2", ts(5, 23, 50), 10, "10", 30),
        trip(4, "b3", dt.datetime(2021, 1, 1, tzinfo=UTC), 10, "10", 4),
        trip(5, "b3", dt.datetime(2020, 12, 31, 23, 59, tzinfo=UTC), 10, "10", 4),
        trip(6, "b4", ts(6), 10, "11", 7), trip(7, "b4", ts(6), 10, None, 7),
        trip(8, "b4", ts(6), 10, "10", 7, bike_type="classic"), trip(9, "b4", ts(6), 10, "10", 7, bike_type="Electric"),
        trip(10, "b4", ts(6), 12, "12", 7), trip(11, "b4", ts(6), 13, "13", 7),
        trip(12, "b5", ts(6), 10, "x", 9),
        trip(13, "b6", ts(7), 20, "20", 5), trip(14, "b6", ts(7, 12), 20, "20", 6, name="S renamed"),
        trip(15, "b7", ts(7), 10, "10", None),
    ]
    stations = [(10, "active"), (11, "active"), (12, "closed"), (20, "active"), (20, "active"), (13, "Active")]
    return (spark.createDataFrame(trips, TRIPS), spark.createDataFrame(stations, STATIONS))


def test_usage_cases(small):
    trips, stations = small
    got = sorted(tuple(r) for r in daily_round_trip_usage(trips, stations).collect())
    assert got == [
        (dt.date(2021, 1, 1), 10, "S", "b3", 4),
        (dt.date(2024, 1, 5), 10, "S", "b1", 25),
        (dt.date(2024, 1, 5), 10, "S", "b2", 30),
        (dt.date(2024, 1, 7), 10, "S", "b7", None),
        (dt.date(2024, 1, 7), 20, "S", "b6", 10),
        (dt.date(2024, 1, 7), 20, "S renamed", "b6", 12),
    ]


def test_strict_mode_fails_on_malformed_end_station(small):
    trips, stations = small
    with pytest.raises(ValueError, match="not integer text"):
        daily_round_trip_usage(trips, stations, strict=True)


def test_enrichment_drops_and_rounds(spark, small):
    trips, stations = small
    usage = daily_round_trip_usage(trips, stations)
    bikes = spark.createDataFrame([("b1", "FirmA", Decimal(100)), ("b2", "FirmB", None), ("b6", "FirmC", Decimal(1)),
                                   ("b7", "FirmD", Decimal(2))],
                                  "bike_id string, manufacturer string, price_eur decimal(31,14)")
    rates = spark.createDataFrame([(dt.date(2024, 1, 5), "EUR", Decimal("24.125")), (dt.date(2024, 1, 5), "USD", Decimal(1)),
                                   (dt.date(2024, 1, 6), "EUR", Decimal(25))],
                                  "date date, currency_code string, rate decimal(18,12)")
    weather = spark.createDataFrame([("C", dt.date(2024, 1, 5), Decimal("1.5")), ("C", dt.date(2024, 1, 7), None),
                                     ("D", dt.date(2024, 1, 6), Decimal(3))],
                                    "city string, date date, temperature decimal(38,9)")
    got = sorted(tuple(r) for r in enrich_usage(usage, bikes, rates, weather, "EUR", "C").collect())
    assert got == [(dt.date(2024, 1, 5), 10, "S", "b1", 25, Decimal("1.500000000"), "FirmA", Decimal("2413.000000000")),
                   (dt.date(2024, 1, 5), 10, "S", "b2", 30, Decimal("1.500000000"), "FirmB", None)]
    latest = sorted((r.date, r.bike_id, r.rate_date, r.bike_price_czk)
                    for r in usage_with_latest_rate(usage, bikes, rates, weather, "EUR", "C").collect())
    assert latest == [(dt.date(2024, 1, 5), "b1", dt.date(2024, 1, 5), Decimal("2413.000000000")),
                      (dt.date(2024, 1, 5), "b2", dt.date(2024, 1, 5), None),
                      (dt.date(2024, 1, 7), "b6", dt.date(2024, 1, 6), Decimal("25.000000000")),
                      (dt.date(2024, 1, 7), "b6", dt.date(2024, 1, 6), Decimal("25.000000000")),
                      (dt.date(2024, 1, 7), "b7", dt.date(2024, 1, 6), Decimal("50.000000000"))]


def test_one_pass_replay_equals_day_by_day(spark, tmp_path):
    # Trips loaded over several days, late rows, a renamed station and a null station name.
    rows = [
        trip(1, "b1", ts(1), 10, "10", 10, loaded=ts(1, 12)),
        trip(2, "b1", ts(1, 9), 10, "10", 5, loaded=ts(3, 1)),
        trip(3, "b2", ts(2), 10, "10", 7, name=None, loaded=ts(2, 10)),
        trip(4, "b2", ts(2, 10), 10, "10", 3, name=None, loaded=ts(4, 10)),
        trip(5, "b3", ts(2), 20, "20", 4, loaded=ts(2, 11)),
        trip(6, "b3", ts(2, 13), 20, "20", 6, name="S2", loaded=ts(5, 11)),
        trip(7, "b4", ts(3), 20, "21", 6, loaded=ts(6, 11)),
        trip(8, "b5", ts(4), 10, "10", None, loaded=ts(4, 20)),
        trip(9, "b1", ts(1, 10), 10, "10", 8, loaded=ts(6, 2)),
    ]
    trips = spark.createDataFrame(rows, TRIPS)
    stations = spark.createDataFrame([(10, "active"), (20, "active")], STATIONS)
    history = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 10, "S", "b1", 99, ts(1), ts(1)), (dt.date(2024, 1, 1), 10, "S", "b1", 98, ts(1), ts(1)),
         (dt.date(2024, 1, 2), 10, None, "b2", 1, ts(1), ts(1)), (dt.date(2023, 12, 1), 10, "S", "b9", 5, ts(1), ts(1))],
        "date date, station_id bigint, station_name string, bike_id string, minutes_in_use bigint, "
        "created_at timestamp, updated_at timestamp")
    fast = sorted(tuple(r) for r in replay_daily_refreshes(trips, stations, history).collect())
    slow_df = replay_daily_refreshes_stepwise(spark, trips, stations, history, str(tmp_path / "replay"))
    slow = sorted(tuple(r) for r in slow_df.collect())
    assert fast == slow
    # A second call resumes from the journal and does no day twice.
    again = replay_daily_refreshes_stepwise(spark, trips, stations, history, str(tmp_path / "replay"))
    assert sorted(tuple(r) for r in again.collect()) == slow


def test_a_trip_without_loaded_at_keeps_its_values(spark):
    rows = [(1, None, ts(1), 5), (2, None, ts(2), 6), (2, ts(3), ts(4), 7)]
    trips = spark.createDataFrame(rows, "trip_id bigint, loaded_at timestamp, start_time timestamp, duration_minutes bigint")
    got = keep_last_trip_version(trips, ["duration_minutes"]).collect()
    assert {(r.trip_id, r.loaded_at is None, r.duration_minutes) for r in got} == {(1, True, 5), (2, False, 7)}

"""Streamed usage counts each trip once, by its latest version, whatever the order of deliveries."""

import datetime as dt
import random

from spokewise.plans.usage import daily_round_trip_usage, keep_last_trip_version
from spokewise.streaming.corrected_usage import corrected_usage, maintain_corrected_usage
from spokewise.streaming.feeds import read_landing_stream

SCHEMA = ("trip_id long, loaded_at timestamp, start_time timestamp, start_station_id long, start_station_name string, "
          "end_station_id string, bike_id string, bike_type string, duration_minutes long")


def made_up_trips(rng, n):
    """Versions of 40 trips that move between days, stations, names and bikes, or stop counting."""
    return [(rng.choice([None, *range(40)]), dt.datetime(2024, 3, 1) + dt.timedelta(minutes=k),
             dt.datetime(2024, rng.choice([1, 2]), rng.randrange(1, 4), 12), (station := rng.randrange(1, 4)), rng.choice(["A", "B", None]),
             rng.choice([str(station), str(station), "9", None]), rng.choice(["b1", "b2"]), rng.choice(["electric"] * 4 + ["classic"]),
             rng.choice([None, 5, 7, 0])) for k in range(n)]


def test_any_order_of_deliveries_gives_the_usage_of_the_last_versions(spark, tmp_path):
    rng = random.Random(8)
    stations = spark.createDataFrame([(1, "active"), (2, "active"), (2, "active"), (3, "closed")], "station_id long, status string")
    trips = made_up_trips(rng, 300)
    trips += rng.sample(trips, 60)
    rng.shuffle(trips)
    incoming, root = str(tmp_path / "in"), str(tmp_path / "usage")
    received, state = [], {}
    for part in range(3):
        own = trips[part * 120:(part + 1) * 120]
        received += own
        spark.createDataFrame(own, SCHEMA).coalesce(1).write.mode("append").parquet(incoming)
        stream = read_landing_stream(spark, incoming, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        maintain_corrected_usage(stream, stations, root, str(tmp_path / "checkpoint"), trips_per_range=15)
        want = sorted(map(tuple, daily_round_trip_usage(
            keep_last_trip_version(spark.createDataFrame(received, SCHEMA)), stations).collect()), key=str)
        assert sorted(map(tuple, corrected_usage(spark, root).collect()), key=str) == want
        # Readers of the changes alone arrive at the same usage.
        for row in spark.read.parquet(f"{root}/changes").where(f"batch_id = {part}").collect():
            state[tuple(row[:4])] = row.minutes_in_use if row.trips else "gone"
        assert sorted(((*key, minutes) for key, minutes in state.items() if minutes != "gone"), key=str) == want
    assert "gone" in state.values()


def test_only_counting_trips_are_stored_whole(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    rows = [(1, day, day, 1, "A", "1", "b1", "electric", 5), (2, day, day, 1, "A", "9", "b1", "electric", 5)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "in"))
    stream = read_landing_stream(spark, str(tmp_path / "in"), spark.createDataFrame([], SCHEMA).schema)
    stations = spark.createDataFrame([(1, "active")], "station_id long, status string")
    maintain_corrected_usage(stream, stations, str(tmp_path / "usage"), str(tmp_path / "checkpoint"))
    stored = spark.read.parquet(str(tmp_path / "usage" / "trips"))
    assert {(r.trip_id, r.loaded_at, r.bike_id) for r in stored.collect()} == {(1, day, "b1"), (2, day, None)}

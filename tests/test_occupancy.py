"""Occupied time equals a count of every single minute."""

import datetime as dt
import random
from collections import defaultdict

from spokewise.plans.occupancy import bike_daily_occupancy

SCHEMA = "trip_id long, loaded_at timestamp, bike_id string, start_time timestamp, duration_minutes long"


def test_equals_a_minute_by_minute_count(spark):
    rng, minute = random.Random(9), dt.timedelta(minutes=1)
    trips = []
    for k in range(200):
        start = dt.datetime(2024, 1, 1) + rng.randrange(0, 4 * 1440) * minute
        trips.append((k, start + rng.choice([1, 30, 90, 5000]) * minute, rng.choice(["1", "1 ", "2"]), start,
                      rng.choice([None, 0, -1, 1, 20, 60, 3000, 1 << 62])))
    # A corrected trip counts by its last version, and a delivery repeated changes nothing.
    trips += [(0, dt.datetime(2024, 2, 1), "2", dt.datetime(2024, 1, 20, 23, 30), 30), trips[5]]
    minutes, counts = defaultdict(list), defaultdict(set)
    for trip_id, loaded, bike, start, duration in trips[1:-1]:
        at, end = start, min(loaded, start + min(duration or 0, 10**6) * minute)
        while at < end:
            minutes[bike, at.date()].append(at)
            counts[bike, at.date()].add(trip_id)
            at += minute
    want = {key: (len(counts[key]), 60 * len(set(own)), 60 * len(own)) for key, own in minutes.items()}
    found = bike_daily_occupancy(spark.createDataFrame(trips, SCHEMA))
    assert [f.dataType.simpleString() for f in found.schema][3:] == ["decimal(11,6)", "decimal(38,6)"]
    assert {(r.bike_id, r.date): (r.trips, int(r.busy_seconds), int(r.trip_seconds)) for r in found.collect()} == want
    assert max(busy for _, busy, _ in want.values()) == 86_400


def test_exact_to_the_microsecond(spark):
    start = dt.datetime(2024, 1, 1, 23, 59, 59, 999_999)
    rows = bike_daily_occupancy(spark.createDataFrame([(1, start + dt.timedelta(microseconds=2), "b", start, 5)], SCHEMA)).collect()
    assert sorted((r.date.day, str(r.busy_seconds)) for r in rows) == [(1, "0.000001"), (2, "0.000001")]

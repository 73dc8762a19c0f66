"""Approximate reports stay within their error bounds; the forecast beats a flat guess on held-out days."""

import math

from pyspark.sql import functions as F

from spokewise.plans import forecast, trip_reports
from spokewise.plans.trip_reports import (
    EXACT_DISTINCT_BIKES_PER_STATION_DAY_SQL, EXACT_DURATIONS_BY_BIKE_TYPE_SQL,
)
from tests.compare import duck
from tests.conftest import tables_dir


def test_approx_distinct_bikes_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    got = {(r.date, r.start_station_id): (r.trips, r.approx_bikes)
           for r in trip_reports.approx_distinct_bikes_per_station_day_from_tables(spark, folder).collect()}
    want = {(d, s): (t, b) for d, s, t, b in duck(folder).execute(EXACT_DISTINCT_BIKES_PER_STATION_DAY_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, (trips, bikes) in want.items():
        assert got[key][0] == trips
        assert abs(got[key][1] - bikes) <= max(0.05 * bikes, 0), (key, got[key], bikes)
        assert got[key][1] >= 1


def test_duration_quantiles_within_one_percent_of_rank(spark):
    folder = tables_dir("odd")
    got = {r.bike_type: r for r in trip_reports.trip_duration_quantiles_from_tables(spark, folder).collect()}
    for bike_type, durations in duck(folder).execute(EXACT_DURATIONS_BY_BIKE_TYPE_SQL).fetchall():
        n = len(durations)
        row = got[bike_type]
        assert row.trips == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = durations[max(0, math.floor((q - 0.01) * n) - 1)]
            hi = durations[min(n - 1, math.ceil((q + 0.01) * n))]
            assert lo <= value <= hi, (bike_type, q, value, lo, hi)


def test_forecast_beats_flat_guess_on_held_out_days(spark):
    folder = tables_dir("sf0.01")
    fc = forecast.daily_minutes_forecast_from_tables(spark, folder).cache()
    acc = {r.split: r for r in forecast.forecast_accuracy(fc).collect()}
    train_mean = fc.where(F.col("split") == "train").agg(F.avg("actual_minutes")).first()[0]
    flat = fc.where(F.col("split") == "test").agg(
        F.sqrt(F.avg(F.pow(F.col("actual_minutes") - F.lit(train_mean), 2)))).first()[0]
    assert acc["test"].rows > 0 and acc["train"].rows > 0
    assert acc["test"].rmse < flat
    assert acc["test"].rmse <= 1.05 * acc["test"].baseline_rmse
    assert fc.where(F.col("predicted_minutes") < 0).count() == 0

"""Landed trips: one row per trip, merged once for all batches of a run."""

from spokewise.sinks import StepJournal
from spokewise.streaming.feeds import read_landing_stream
from spokewise.streaming.trips import land_trip_stream, landed_trips

SCHEMA = "trip_id long, loaded_at timestamp, bike_id string"


def test_batches_of_a_run_are_merged_together(spark, tmp_path):
    incoming, landed = str(tmp_path / "in"), str(tmp_path / "landed")
    for run in range(2):
        for part in range(3):
            rows = spark.range(20).selectExpr("if(id = 0, null, id % 15) as trip_id", f"timestamp_seconds(id * 10 + {part + 3 * run}) as loaded_at",
                                              f"concat(id, '-', {part + 3 * run}) as bike_id")
            rows.coalesce(1).write.mode("append").parquet(incoming)
        stream = read_landing_stream(spark, incoming, spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        land_trip_stream(stream, landed, str(tmp_path / "checkpoint"), trips_per_range=4)
        last = 2 + 3 * run
        want = {(None, f"0-{last}"), *((k % 15, f"{k}-{last}") for k in range(5, 20))}
        assert {(r.trip_id, r.bike_id) for r in landed_trips(spark, landed).collect()} == want
        assert spark.read.parquet(f"{landed}/trips").count() == len(want)
    assert sorted(name for name in StepJournal(spark, landed).finished() if name.startswith("staged")) == ["staged_2", "staged_5"]

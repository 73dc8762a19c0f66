"""Trips are dealt out so that no task's share grows with the table."""

from spokewise.operators.dedup import dealt_by
from spokewise.plans.usage import keep_last_trip_version


def test_versions_with_text_are_sorted_only_after_they_are_dealt_out(spark):
    trips = spark.range(100).selectExpr("id div 2 as trip_id", "timestamp_seconds(id) as loaded_at", "cast(id as string) as bike_id")
    latest = keep_last_trip_version(trips)
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")
    assert {(r.trip_id, r.bike_id) for r in latest.collect()} == {(k, str(2 * k + 1)) for k in range(50)}


def test_more_rows_are_dealt_to_more_tasks(spark):
    rows = spark.range(1000)
    assert dealt_by(rows, "id", within=rows, rows_per_task=10).rdd.getNumPartitions() == 100

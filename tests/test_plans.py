"""Physical plans have the shape the jobs are designed for."""

from spokewise.plans import enrich, trip_reports, usage, usage_reports
from tests.conftest import tables_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_usage_pushes_filters_and_prunes_columns(spark):
    text = formatted(usage.daily_round_trip_usage_from_tables(spark, tables_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(bike_type), IsNotNull(start_time)" in text
    assert "EqualTo(bike_type,electric)" in text
    trips_schema = [line for line in text.splitlines() if line.startswith("ReadSchema") and "bike_type" in line][0]
    assert "loaded_at" not in trips_schema and "subscriber_type" not in trips_schema
    assert "BroadcastHashJoin" in text


def test_enrichment_broadcasts_every_dimension_and_has_no_python(spark):
    text = formatted(enrich.enrich_usage_from_tables(spark, tables_dir("sf0.01")))
    assert text.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_reports_stay_in_the_jvm(spark):
    folder = tables_dir("sf0.01")
    for df in (usage_reports.top_bikes_per_station_from_tables(spark, folder),
               trip_reports.hourly_start_profile_from_tables(spark, folder),
               usage_reports.daily_fleet_value_from_tables(spark, folder)):
        text = formatted(df)
        assert "Python" not in text and "Pandas" not in text


def test_top_k_limits_before_the_shuffle(spark):
    text = formatted(usage_reports.top_bikes_per_station_from_tables(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_enrichment_without_broadcast_gives_the_same_rows(spark):
    from spokewise.plans.ingest import ingest_bike_prices, ingest_rate_sheets, ingest_weather
    from spokewise.plans.usage import daily_round_trip_usage
    from spokewise.sources.tables import read_table
    folder = tables_dir("odd")
    args = (daily_round_trip_usage(read_table(spark, folder, "trips"), read_table(spark, folder, "stations")),
            ingest_bike_prices(read_table(spark, folder, "bike_price_lines")),
            ingest_rate_sheets(read_table(spark, folder, "rate_sheets")),
            ingest_weather(read_table(spark, folder, "weather_lines")))
    broadcast = enrich.enrich_usage(*args)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = enrich.enrich_usage(*args, max_broadcast_days=0, max_broadcast_bikes=0)
        assert "SortMergeJoin" in formatted(shuffled)
        assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_distinct_trip_reports_without_text_need_no_sort(spark):
    folder = tables_dir("sf0.01")
    for df in (trip_reports.hourly_start_profile_from_tables(spark, folder),
               trip_reports.round_trip_share_by_station_from_tables(spark, folder)):
        text = plan(df)
        assert "HashAggregate" in text and "SortAggregate" not in text and "Sort [" not in text


def test_usage_changes_read_the_trips_once(spark):
    from spokewise.plans import quality
    assert "trips.parquet" not in formatted(quality.usage_history_changes_from_tables(spark, tables_dir("sf0.01")))

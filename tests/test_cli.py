"""The command line lists the jobs and runs one of them to Parquet."""

from spokewise.__main__ import main, table_jobs
from tests.conftest import tables_dir


def test_jobs_are_discovered(capsys):
    main(["jobs"])
    listed = capsys.readouterr().out.split()
    assert {"enrich_usage", "daily_round_trip_usage", "refresh_warehouse", "ingest_weather"} <= set(listed)
    assert set(listed) == set(table_jobs())


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "conflicts")
    main(["run", "station_status_conflicts", "--tables", tables_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() > 0

"""Calendar, request addresses and the parallel fetch that lands each document once."""

import datetime as dt
import os
import time

import pytest

from spokewise.plans.fetches import fetch_rates_to_target, fetch_weather_to_target, renew_rates_in_target
from spokewise.sources.feeds import FetchError, calendar_days, fetch_documents, land_documents, request_urls


def test_calendar_includes_both_ends_and_is_empty_when_reversed(spark):
    days = calendar_days(spark, "2024-02-27", "2024-03-01").collect()
    assert [(r.date, r.day_index) for r in days] == [
        (dt.date(2024, 2, 27), 0), (dt.date(2024, 2, 28), 1), (dt.date(2024, 2, 29), 2), (dt.date(2024, 3, 1), 3)]
    assert calendar_days(spark, "2024-03-02", "2024-03-01").count() == 0


def test_request_urls(spark):
    got = request_urls(calendar_days(spark, "2023-01-05", "2023-01-05"), "https://x.test/d?date={d}&v=1").first()
    assert (got.date_text, got.url) == ("05.01.2023", "https://x.test/d?date=05.01.2023&v=1")


def make_fetch(log_dir: str):
    """A fetch over made-up documents: every third day has none; each call is logged."""
    def fetch(url: str):
        with open(os.path.join(log_dir, f"{os.getpid()}.log"), "a") as fh:
            fh.write(url + "\n")
        day = int(url.rsplit("=", 1)[1][:2])
        return None if day % 3 == 0 else f"doc {url}".encode()
    return fetch


def fetch_calls(log_dir: str) -> list[str]:
    calls = []
    for name in os.listdir(log_dir):
        with open(os.path.join(log_dir, name)) as fh:
            calls += fh.read().split()
    return calls


def test_landing_fetches_each_document_once(spark, tmp_path):
    log_dir = tmp_path / "calls"
    log_dir.mkdir()
    fetch = make_fetch(str(log_dir))
    first = request_urls(calendar_days(spark, "2024-01-01", "2024-01-10"))
    landed = land_documents(spark, first, fetch, str(tmp_path / "landed"), partitions=3)
    assert landed.count() == 7
    assert len(fetch_calls(str(log_dir))) == 10
    # A retried or widened run only requests days without a landed document.
    wider = request_urls(calendar_days(spark, "2024-01-01", "2024-01-12"))
    landed = land_documents(spark, wider, fetch, str(tmp_path / "landed"), partitions=3)
    assert landed.count() == 8
    calls = fetch_calls(str(log_dir))
    assert len(calls) == 10 + 3 + 2
    assert sorted(r.date.day for r in landed.collect()) == [1, 2, 4, 5, 7, 8, 10, 11]


def test_fetch_retries_transient_errors(spark, tmp_path):

    marks = str(tmp_path)

    def flaky(url: str):
        # Made-up feed that fails on the first request for every address.
        name = os.path.join(marks, url.rsplit("=", 1)[1])
        if not os.path.exists(name):
            open(name, "w").close()
            raise ConnectionError("made-up transient failure")
        return b"ok"

    requests = request_urls(calendar_days(spark, "2024-01-01", "2024-01-04"))
    got = fetch_documents(requests, flaky, partitions=2, backoff_seconds=0.01).collect()
    assert sorted(r.body for r in got) == ["ok"] * 4


def test_documents_land_even_when_others_fail(spark, tmp_path):
    """A made-up feed that has no answer for the 2nd until the second run."""
    log_dir = tmp_path / "calls"
    log_dir.mkdir()
    plain = make_fetch(str(log_dir))

    def failing(url: str):
        if "=02" in url:
            raise ConnectionError("made-up failure")
        return plain(url)

    requests = request_urls(calendar_days(spark, "2024-01-01", "2024-01-05"))
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    with pytest.raises(FetchError, match="1 requests failed.*=02.01.2024"):
        land_documents(spark, requests, failing, str(tmp_path / "landed"), retries=0, now=first)
    landed = land_documents(spark, requests.where("day(date) <> 3"), plain, str(tmp_path / "landed"), now=second)
    assert {r.date.day: r.fetched_at for r in landed.collect()} == {1: first, 2: second, 4: first, 5: first}
    assert len(fetch_calls(str(log_dir))) == 4 + 1


def test_tasks_share_one_pace(spark, tmp_path):
    folder, pause = str(tmp_path), 0.05

    def fetch(url: str):
        # A made-up feed that notes when each request came.
        at = time.time()
        with open(os.path.join(folder, url.rsplit("=", 1)[1]), "w") as fh:
            fh.write(repr(at))
        return b"ok"

    requests = request_urls(calendar_days(spark, "2024-01-01", "2024-02-09"))
    assert fetch_documents(requests, fetch, partitions=8, pause_seconds=pause).count() == 40
    times = sorted(float((tmp_path / name).read_text()) for name in os.listdir(folder))
    assert len(times) == 40 and min(b - a for a, b in zip(times, times[1:])) >= 0.95 * pause


def test_renewed_rates_replace_only_what_the_new_sheets_list(spark, tmp_path):
    # Made-up sheets: on the 2nd a currency is corrected, another left out and a third added; the 3rd has no new answer.
    def sheet(*lines):
        return "\n".join(["02.01.2024 #1", "header", *lines, ""]).encode()

    old = sheet("A|a|1|EUR|24,5", "B|b|1|USD|22,1")
    new = {"02": sheet("A|a|1|EUR|24,9", "C|c|100|HUF|6,2"), "03": None}
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    target = fetch_rates_to_target(spark, lambda url: old, str(tmp_path), "2024-01-01", "2024-01-03", now=first, pause_seconds=0)
    renewed = renew_rates_in_target(spark, lambda url: new[url.rsplit("=", 1)[1][:2]], str(tmp_path), "2024-01-02", "2024-01-03",
                                    target, now=second, pause_seconds=0)
    rows = {(r.date.day, r.currency_code): (float(r.rate), r.created_at, r.updated_at) for r in renewed.collect()}
    assert rows == {**{(day, code): (rate, first, first) for day in (1, 2, 3) for code, rate in (("EUR", 24.5), ("USD", 22.1))},
                    (2, "EUR"): (24.9, first, second), (2, "HUF"): (0.062, second, second)}
    assert spark.read.parquet(f"{tmp_path}/landed/documents").count() == 4


def test_newest_weather_download_wins_where_spans_overlap(spark, tmp_path):
    # Made-up downloads: the later one starts earlier, so its address sorts first.
    def download(temp):
        return f"name,datetime,temp,conditions,description\n\"Pier, X\",2024-06-01,{temp},Clear,Fine\n".encode()

    cities = spark.createDataFrame([("Pier, X",)], "city string")
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    target = fetch_weather_to_target(spark, lambda url: download(10), f"{tmp_path}/w", cities, "2024-06-01", "2024-06-02", now=first, pause_seconds=0)
    assert [float(r.temperature) for r in target.collect()] == [10]
    stored = spark.createDataFrame(target.collect(), target.schema)
    target = fetch_weather_to_target(spark, lambda url: download(20), f"{tmp_path}/w", cities, "2024-01-01", "2024-06-02", stored, second, pause_seconds=0)
    assert [float(r.temperature) for r in target.collect()] == [20]

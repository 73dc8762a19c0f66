"""The upsert rules on small targets and sources built by the tests."""

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException

from spokewise.operators.upsert import upsert, upsert_changes

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
NAIVE0, NAIVE1 = T0.replace(tzinfo=None), T1.replace(tzinfo=None)
SCHEMA = "k string, v bigint, created_at timestamp, updated_at timestamp"


def target(spark, rows):
    return spark.createDataFrame([(k, v, T0, T0) for k, v in rows], SCHEMA)


def source(spark, rows):
    return spark.createDataFrame(rows, "k string, v bigint")


@pytest.mark.parametrize("max_keys", [1_000_000, 0])
def test_upsert_rules(spark, max_keys):
    tgt = target(spark, [("a", 1), ("b", 1), ("c", 1), ("d", 1), (None, 1)])
    src = source(spark, [("a", 2), ("b", 1), ("c", None), ("e", 5), (None, 2), ("f", 1), ("f", 2)])
    got = sorted(upsert(tgt, src, ["k"], ["v"], T1, max_broadcast_keys=max_keys).collect(),
                 key=lambda r: (str(r.k), str(r.v)))
    assert [tuple(r) for r in got] == [
        (None, 1, NAIVE0, NAIVE0),
        (None, 2, NAIVE1, NAIVE1),
        ("a", 2, NAIVE0, NAIVE1),
        ("b", 1, NAIVE0, NAIVE1),
        ("c", None, NAIVE0, NAIVE1),
        ("d", 1, NAIVE0, NAIVE0),
        ("e", 5, NAIVE1, NAIVE1),
        ("f", 1, NAIVE1, NAIVE1),
        ("f", 2, NAIVE1, NAIVE1),
    ]


@pytest.mark.parametrize("max_keys", [1_000_000, 0])
def test_multiple_match_fails(spark, max_keys):
    tgt = target(spark, [("g", 1)])
    src = source(spark, [("g", 2), ("g", 3)])
    with pytest.raises(SparkRuntimeException, match="matches several source rows"):
        upsert(tgt, src, ["k"], ["v"], T1, max_broadcast_keys=max_keys).collect()


def test_repeated_upsert_changes_only_updated_at(spark):
    src = source(spark, [(f"k{i}", i) for i in range(50)])
    first = upsert(target(spark, [("x", 9)]), src, ["k"], ["v"], T0)
    second = upsert(first, src, ["k"], ["v"], T1)
    a = {r.k: (r.v, r.created_at) for r in first.collect()}
    b = {r.k: (r.v, r.created_at) for r in second.collect()}
    assert a == b
    assert {r.k for r in second.collect() if r.updated_at == NAIVE1} == {f"k{i}" for i in range(50)}


def test_changes_preview(spark):
    tgt = target(spark, [("a", 1), ("b", 1), ("g", 1), (None, 1)])
    src = source(spark, [("a", 2), ("b", 1), ("g", 2), ("g", 3), ("e", 5)])
    got = {(r.k, r.change) for r in upsert_changes(tgt, src, ["k"], ["v"]).collect()}
    assert got == {("a", "update"), ("b", "unchanged"), ("g", "conflict"), (None, "untouched"), ("e", "insert")}

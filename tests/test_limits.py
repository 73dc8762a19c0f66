"""Inputs at the edge of what the expressions must take, compared with plain Python."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from spokewise.functions.dates import utc_date
from spokewise.functions.text import csv_fields, integer_text_value
from spokewise.plans.rate_reports import cross_rate_price
from spokewise.plans.trip_reports import late_trip_arrivals


def test_csv_takes_long_quoted_and_empty_first_fields(spark):
    long_text, quotes = "word, " * 20_000, '""' * 3000
    lines = [f'a,"{long_text}",b', f'"{quotes}",x', ",2024-01-02,5.0", '"', "", 'a,"b""c",']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(csv_fields(F.col("line"))).collect()]
    assert got == [["a", long_text, "b"], ['"' * 3000, "x"], [None, "2024-01-02", "5.0"], ['"'], [None], ["a", 'b"c', None]]


def test_text_with_a_line_end_is_no_integer(spark):
    texts = ["3798", "+12", "-0123", "3798\n", "3798\r", " 1", "", "9" * 30]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in texts], "t string").select(integer_text_value(F.col("t"))).collect()]
    assert got == [3798, 12, -123] + [None] * 5


def test_cross_prices_round_ties_away_from_zero(spark):
    rng = random.Random(1)
    rows = [(Decimal("100.035"), Decimal("24.5"), Decimal("24.5")), (Decimal("-0.005"), Decimal(1), Decimal(1)),
            (Decimal("99999999999999999.995"), Decimal("25.123456789"), Decimal("25.123456789")), (Decimal(1), Decimal(1), Decimal(0)),
            (None, Decimal(1), Decimal(1))]
    rows += [(Decimal(rng.randrange(10 ** rng.randint(1, 17))) / 10 ** rng.randint(0, 14), Decimal(rng.randint(1, 10**10)) / 10**8,
              Decimal(rng.randint(1, 10**10)) / 10 ** rng.randint(6, 10)) for _ in range(500)]
    df = spark.createDataFrame(rows, "p decimal(31,14), b decimal(18,12), r decimal(18,12)")
    with localcontext() as exact:
        exact.prec = 80
        want = [None if p is None or not r else (p * b / r).quantize(Decimal("0.01"), ROUND_HALF_UP) for p, b, r in rows]
    assert [r[0] for r in df.select(cross_rate_price(F.col("p"), F.col("b"), F.col("r"))).collect()] == want


def test_last_moment_of_a_far_off_day(spark):
    micros = (dt.date(2399, 12, 31) - dt.date(1970, 1, 1)).days * 86_400_000_000 + 86_399_999_999
    got = spark.range(1).select(utc_date(F.timestamp_micros(F.lit(micros))), utc_date(F.timestamp_micros(F.lit(-1)))).first()
    assert tuple(got) == (dt.date(2399, 12, 31), dt.date(1969, 12, 31))


def test_delay_of_very_long_trips(spark):
    """Only the short trip ended a day before it arrived; the last one's end is past every timestamp."""
    start = dt.datetime(2024, 1, 1, 12)
    rows = [(start, 10, start + dt.timedelta(days=2)), (start, 2880, start + dt.timedelta(days=2)), (start, 2**62, start + dt.timedelta(days=2))]
    got = late_trip_arrivals(spark.createDataFrame(rows, "start_time timestamp, duration_minutes long, loaded_at timestamp")).collect()
    assert [(r.late_rows, r.max_delay_hours) for r in got] == [(1, 47)]

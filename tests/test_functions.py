"""Column functions against plain Python on small rows the tests build."""

from decimal import ROUND_HALF_EVEN, Context, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise.functions import (
    convert_currency, csv_fields, integer_text_value, is_integer_text, parse_decimal_comma, round_significant,
    split_fields, unit_rate, utc_date, utc_hour,
)
from spokewise.functions.numbers import PRICE_EUR, RATE
from spokewise.functions.text import PRICE_DELIMITERS, field_at


def test_split_fields_keeps_rest_and_pads(spark):
    rows = [("8,B,800,25",), ("6/B;600.5",), ("2;FirmB|200.25",), (",x,",), ("solo",), ("Dock 5 ,FirmA,500.0",)]
    df = spark.createDataFrame(rows, "line string")
    parts = split_fields(F.col("line"), PRICE_DELIMITERS, 3)
    got = [tuple(r) for r in df.select(field_at(parts, 0), field_at(parts, 1), field_at(parts, 2)).collect()]
    assert got == [("8", "B", "800,25"), ("6/B", "600.5", None), ("2", "FirmB", "200.25"), (None, "x", None),
                   ("solo", None, None), ("Dock 5 ", "FirmA", "500.0")]


def test_integer_text(spark):
    vals = ["3798", "0123", "+5", "-7", "3798.0", "", "x", "N/A", " 12", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = df.select(is_integer_text(F.col("s")), integer_text_value(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        (True, 3798), (True, 123), (True, 5), (True, -7), (False, None), (False, None), (False, None),
        (False, None), (False, None), (None, None), (True, None)]


def test_csv_fields_unquote(spark):
    line = '"Lakemont, TX, United States",2023-01-02,,"Rain, Overcast","A ""wet"", grey day"'
    got = spark.createDataFrame([(line,)], "line string").select(csv_fields(F.col("line"))).first()[0]
    assert got == ["Lakemont, TX, United States", "2023-01-02", None, "Rain, Overcast", 'A "wet", grey day']


def test_decimal_comma_and_exact_price(spark):
    vals = ["800,25", "300.12345678901234", "70050000000000000", "abc", None, "123456789012345678"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma(F.col("s"), PRICE_EUR)).collect()]
    assert got == [Decimal("800.25"), Decimal("300.12345678901234"), Decimal("70050000000000000"), None, None, None]


def test_currency_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("100"), Decimal("24.125")), (Decimal("70050000000000000"), Decimal("24.125")),
                                (None, Decimal("24.125"))], "p decimal(31,14), r decimal(18,12)")
    got = [r[0] for r in df.select(convert_currency(F.col("p"), F.col("r"))).collect()]
    assert got == [Decimal("2413"), Decimal("1689956250000000000"), None]


def _python_sig10(quote: Decimal, units: int):
    if units == 0:
        return None
    return Context(prec=10, rounding=ROUND_HALF_EVEN).divide(quote, Decimal(units))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=999_999_999), st.sampled_from([0, 1, 3, 7, 100, 1000])),
                min_size=1, max_size=40))
def test_round_significant_matches_python_decimal(spark, pairs):
    rows = [(Decimal(q).scaleb(-3), u) for q, u in pairs]
    df = spark.createDataFrame(rows, "q decimal(12,3), u bigint")
    expr = round_significant(unit_rate(F.col("q"), F.col("u")), 10, max_exponent=11).try_cast(RATE)
    got = [r[0] for r in df.select(expr).collect()]
    for (q, u), g in zip(rows, got):
        want = _python_sig10(q, u)
        if want is None:
            assert g is None
        else:
            assert g == want.quantize(Decimal("1e-12")), (q, u, g, want)


def test_utc_calendar_ignores_session_zone(spark):
    import datetime as dt
    ts = dt.datetime(2024, 1, 1, 23, 50, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = df.select(utc_date(F.col("t")), utc_hour(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert tuple(got) == (dt.date(2024, 1, 1), 23)


def test_cross_rate_price_rounds_near_ties_from_the_exact_quotient(spark):
    from spokewise.plans.rate_reports import cross_rate_price
    # 368.98933932981351 x 19.641 / 34.926 = 207.504999535..., so 207.50, not 207.51.
    df = spark.createDataFrame([(Decimal("368.98933932981351"), Decimal("19.641"), Decimal("34.926")),
                                (Decimal("100"), Decimal("1"), Decimal("8")),
                                (None, Decimal("1"), Decimal("2"))],
                               "p decimal(31,14), e decimal(18,12), r decimal(18,12)")
    got = [r[0] for r in df.select(cross_rate_price(F.col("p"), F.col("e"), F.col("r"))).collect()]
    assert got == [Decimal("207.50"), Decimal("12.50"), None]

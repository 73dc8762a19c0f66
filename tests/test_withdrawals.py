"""A withdrawn price file leaves the targets as if it had never arrived. All rows are made up."""

import datetime as dt

from spokewise.plans.withdrawals import withdraw_price_file
from spokewise.schemas import BIKES, ENRICHED, RATES

T0, T1, T2 = (dt.datetime(2025, 3, day) for day in (1, 2, 3))
DAY = dt.date(2024, 5, 1)
LINES = [("a", 2, "kept,Velo,10.5"), ("a", 3, "changed,Velo,10.5"), ("a", 4, "same,Velo,10.5"), ("a", 5, ",Velo,1.5"),
         ("b", 2, "changed,Other,20.5"), ("b", 3, "gone,Other,20.5"), ("b", 4, "same,Velo,10.5"), ("b", 5, ",Velo,2.5")]


def test_withdrawing_a_file_once_twice_and_never_arrived(spark, tmp_path):
    utc = dict(tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(LINES, "source_file string, line_no long, line string")
    loaded = [("kept", "Velo", 10.5), ("changed", "Other", 20.5), ("gone", "Other", 20.5), ("same", "Velo", 10.5), (None, "Velo", 2.5)]
    frame = spark.createDataFrame([(*row, T0, T0) for row in loaded], "bike_id string, manufacturer string, price_eur double, created_at timestamp, updated_at timestamp")
    bikes = frame.select(*(frame[f.name].cast(f.dataType) for f in BIKES.schema))
    enriched = bikes.where("bike_id is not null").selectExpr(
        "date'2024-05-01' date", "1L station_id", "'Pier' station_name", "bike_id", "5L minutes_in_use", "cast(20 as decimal(38,9)) temperature",
        "manufacturer", "cast(round(price_eur * 10) as decimal(38,9)) bike_price_czk", "created_at", "updated_at").select(*ENRICHED.schema.fieldNames())
    rates = spark.createDataFrame([(DAY, "EUR")], "date date, currency_code string").selectExpr("*", "cast(10 as decimal(18,12)) rate")
    assert rates.columns == RATES.data_columns

    def run(file, bikes, enriched, name, now):
        return withdraw_price_file(spark, lines, file, bikes, enriched, rates, str(tmp_path / name), now.replace(**utc))

    unchanged = run("c", bikes, enriched, "never", T1)
    assert unchanged[0].exceptAll(bikes).count() == 0 and unchanged[1].exceptAll(enriched).count() == 0 and unchanged[1].count() == 4

    once = run("b", bikes, enriched, "once", T1)
    assert {(r.bike_id, r.manufacturer, float(r.price_eur), r.created_at, r.updated_at) for r in once[0].collect()} == {
        ("kept", "Velo", 10.5, T0, T0), ("changed", "Velo", 10.5, T0, T1), ("same", "Velo", 10.5, T0, T0), (None, "Velo", 1.5, T0, T1)}
    assert {(r.bike_id, r.manufacturer, int(r.bike_price_czk), r.updated_at) for r in once[1].collect()} == {
        ("kept", "Velo", 105, T0), ("changed", "Velo", 105, T1), ("same", "Velo", 105, T0)}

    twice = run("b", *once, "twice", T2)
    assert all(a.exceptAll(b).count() == 0 and a.count() == b.count() for a, b in zip(twice, once))
    # A run that stopped between the two targets is repeated with the new bikes and the old enriched rows.
    resumed = run("b", once[0], enriched, "resumed", T1)
    assert resumed[1].exceptAll(once[1]).count() == 0

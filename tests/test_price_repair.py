"""Wrongly split price lines are restored from what the sound lines say. All lines are made up."""

from decimal import Decimal

from spokewise.plans.price_repair import repair_price_lines

SOUND = ["1,Velo,10.5", "2;Velo|11.25", "3,A/B Cycles,12.0", "6/B,Velo,600.5", "7,Single,1.5"]


def repaired(spark, lines):
    rows = [("p.csv", 1, "bike_id,manufacturer,price_eur"), *(("p.csv", k, line) for k, line in enumerate([*SOUND, *lines], 2))]
    got = repair_price_lines(spark.createDataFrame(rows, "source_file string, line_no long, line string")).orderBy("line_no").collect()
    assert [r.line_no for r in got] == list(range(2, len(rows) + 1)) and not any(r.repaired for r in got[:len(SOUND)])
    return [(r.bike_id, r.manufacturer, r.price_eur, r.repaired) for r in got[len(SOUND):]]


def test_each_kind_of_damage(spark):
    lines = ["4,Ve;lo,10.5", "4/Velo;10.5", "4,Velo,10,5", "4/A/B Cycles,10.5", "6/B/Velo,10.5", "4|A/;B Cycles,10.5", "4,Velo,,5", "4,Velo,10,"]
    ten = Decimal("10.5")
    assert repaired(spark, lines) == [
        ("4", "Velo", ten, True), ("4", "Velo", ten, True), ("4", "Velo", ten, True), ("4", "A/B Cycles", ten, True),
        ("6/B", "Velo", ten, True), ("4", "A/B Cycles", ten, True), ("4", "Velo", Decimal("0.5"), True), ("4", "Velo", Decimal(10), True)]


def test_lines_without_a_reading_stay_and_repeats_all_count(spark):
    lines = [None, "", "9", "9,Velo", "9,Velo,much", ",Velo,1.5", "8/Velo,2.5", "8/Velo,2.5"]
    assert repaired(spark, lines) == [(None, None, None, False), (None, None, None, False), ("9", None, None, False), ("9", "Velo", None, False),
                                      ("9", "Velo", None, False), (None, "Velo", Decimal("1.5"), False),
                                      ("8", "Velo", Decimal("2.5"), True), ("8", "Velo", Decimal("2.5"), True)]


def test_no_lines(spark):
    assert repair_price_lines(spark.createDataFrame([], "source_file string, line_no long, line string")).count() == 0

"""Records whose quoted fields hold line breaks are the same however their files are read."""

import csv
import io
import random

import pytest

from spokewise.sources.csv_records import csv_records, parse_weather_records, read_weather_exports


def made_up_file(rng, rows):
    """CSV text of random fields, with line breaks, quotes and commas inside, and what a plain parser makes of it."""
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    for _ in range(rows):
        writer.writerow("".join(rng.choice(["a", "b", ",", '"', "\n", "\n\n", " "]) for _ in range(rng.randrange(1, 9))) for _ in range(3))
        if rng.random() < 0.1:
            out.write("\n")
    return out.getvalue()


@pytest.mark.parametrize("lines_per_task", [1, 7, 100_000])
def test_records_equal_a_plain_csv_parser(spark, lines_per_task):
    rng = random.Random(4)
    files = {f"f{k}": made_up_file(rng, 60) for k in range(3)}
    lines = [(name, k, line) for name, text in files.items() for k, line in enumerate(text.split("\n"), 1)]
    rng.shuffle(lines)
    found = csv_records(spark.createDataFrame(lines, "source_file string, line_no long, line string"), lines_per_task).collect()
    for name, text in files.items():
        own = sorted((r.record_no, r.record) for r in found if r.source_file == name)
        want = [row for row in csv.reader(io.StringIO(text)) if row]
        assert [k for k, _ in own] == list(range(1, len(want) + 1))
        assert [next(csv.reader(io.StringIO(record))) for _, record in own] == want


def test_exports_with_other_columns_read_as_one_table_in_any_split(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "a.csv").write_text('name,datetime,temp,description\n' + "".join(
        f'"X, ""Y""",2024-01-{d:02},{d}.5,"line {d}\n\n  two,\nend"\n' for d in range(1, 29)))
    (folder / "b.csv").write_text('description,conditions,temp,datetime,name\r\n,"Rain",,2024-02-01,"Z"\r\n"a\r\nb",,1,2024-02-02,"Z"\r\n')
    results = []
    for split in ("64", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        results.append(sorted((r.source_file.rsplit("/")[-1], *r[1:]) for r in read_weather_exports(spark, str(folder)).collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")
    assert results[0] == results[1] and len(results[0]) == 30
    first, last = results[0][0], results[0][-1]
    assert (first[1], first[2], first[5], first[6]) == (1, 'X, "Y"', None, "line 1\n\n  two,\nend")
    assert (last[1], last[2], float(last[4]), last[6]) == (2, "Z", 1.0, "a\nb")


def test_no_lines_no_records(spark):
    nothing = spark.createDataFrame([], "source_file string, line_no long, line string")
    assert csv_records(nothing).count() == 0 and parse_weather_records(csv_records(nothing)).count() == 0

"""Batches of different columns read as one table, or are refused if values would be lost."""

import itertools
import os

import pytest
from pyspark.sql.types import (
    BooleanType, ByteType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, TimestampType,
)

from spokewise.sources.batches import BatchTypeError, common_schema, common_type, read_batches, unite_batches

INT, LONG, TEXT, DOUBLE = IntegerType(), LongType(), StringType(), DoubleType()


@pytest.mark.parametrize("types, common", [
    ([INT, LONG], LONG), ([LONG, DecimalType(20, 1)], DecimalType(20, 1)), ([INT, DecimalType(5, 3)], DecimalType(13, 3)),
    ([DecimalType(38, 0), DecimalType(5, 3)], None), ([LONG, TEXT], TEXT), ([DateType(), BooleanType(), TEXT], TEXT), ([DateType(), BooleanType()], None),
    ([INT, DOUBLE], DOUBLE), ([LONG, DOUBLE], None), ([ShortType(), FloatType()], FloatType()), ([INT, FloatType()], DOUBLE),
    ([ByteType(), FloatType(), DOUBLE], DOUBLE), ([DOUBLE, TEXT], None), ([TimestampType(), DateType()], None), ([TimestampType()], TimestampType()),
])
def test_common_type_holds_every_value_in_any_order(types, common):
    assert all(common_type(order) == common for order in itertools.permutations(types))


def test_rows_of_all_batches_match_by_name(spark, tmp_path):
    old, new, same = (str(tmp_path / name) for name in ("old", "new", "same"))
    spark.createDataFrame([(7, 1), (None, 2)], "minutes long, id int").write.parquet(old)
    spark.createDataFrame([("x", "1.5", "app")], "ID string, minutes string, source string").selectExpr(
        "ID", "cast(minutes as decimal(20,1)) minutes", "source").write.parquet(new)
    spark.createDataFrame([(7, 1)], "minutes long, id int").write.parquet(same)
    for folders in ([old, new, same], [same, new, old]):
        got = read_batches(spark, folders)
        assert got.dtypes == [("ID", "string"), ("minutes", "decimal(20,1)"), ("source", "string")]
        assert sorted((r.ID, str(r.minutes), r.source) for r in got.collect()) == [
            ("1", "7.0", None), ("1", "7.0", None), ("2", "None", None), ("x", "1.5", "app")]
    _, differences = common_schema({name: spark.read.parquet(name).schema for name in (old, new)})
    assert differences == [f"ID: string in {new}; int in {old}", f"minutes: decimal(20,1) in {new}; bigint in {old}", f"source: missing in {old}"]


def test_nothing_is_written_if_values_would_be_lost(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "a"))
    spark.range(1).selectExpr("cast(id as double) id").write.parquet(str(tmp_path / "b"))
    with pytest.raises(BatchTypeError, match="id: bigint in .*; double in"):
        unite_batches(spark, [str(tmp_path / "a"), str(tmp_path / "b")], str(tmp_path / "all"))
    assert not os.path.exists(tmp_path / "all")
    with pytest.raises(ValueError, match="no batches"):
        read_batches(spark, [])

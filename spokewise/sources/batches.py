"""Landed batches whose columns changed over time, read as one table that loses no value."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType,
    StructField, StructType,
)

from spokewise.sinks import write_table

log = logging.getLogger("spokewise")

# Whole-number types, narrowest first, with their most decimal digits and their bits.
WHOLE = {ByteType(): (3, 7), ShortType(): (5, 15), IntegerType(): (10, 31), LongType(): (19, 63)}
# Whole numbers of up to so many bits are exact in these types.
FLOATING = {FloatType(): 24, DoubleType(): 53}


class BatchTypeError(ValueError):
    """Some columns have no type that holds the values of all batches."""


def common_type(types: Iterable[DataType]) -> DataType | None:
    """The narrowest type that holds all values of ``types`` exactly; None if there is none.

    Numbers widen to larger numbers. Text takes in whole numbers, decimals, dates and booleans, whose text
    can be read back; timestamps and floating numbers stay out of it.
    """
    types = set(types)
    if len(types) == 1:
        return types.pop()
    whole, floating = [t for t in WHOLE if t in types], [t for t in FLOATING if t in types]
    decimals = [t for t in types if isinstance(t, DecimalType)]
    if StringType() in types:
        readable = {StringType(), DateType(), BooleanType(), *whole, *decimals}
        return StringType() if types <= readable else None
    if types <= {*whole, *floating}:
        if not floating:
            return whole[-1]
        bits = max((WHOLE[t][1] for t in whole), default=0)
        return next((t for t, exact in FLOATING.items() if bits <= exact and (t in floating or t == DoubleType())
                     and not (t == FloatType() and DoubleType() in floating)), None)
    if types <= {*whole, *decimals}:
        scale = max(t.scale for t in decimals)
        digits = max([t.precision - t.scale for t in decimals] + [WHOLE[t][0] for t in whole]) + scale
        return DecimalType(digits, scale) if digits <= 38 else None
    return None


def common_schema(schemas: dict[str, StructType]) -> tuple[StructType, list[str]]:
    """One schema for all batches, given by name, and what differs between them, a line for each column.

    Columns are matched by name, whatever their case, and come in the order of the batch that has the most. Raises
    BatchTypeError, naming every such column, if some have no common type without loss.
    """
    types: dict[str, dict[str, DataType]] = {}
    spelled: dict[str, str] = {}
    for batch, schema in sorted(schemas.items(), key=lambda item: (-len(item[1]), item[0])):
        for field in schema:
            types.setdefault(field.name.lower(), {})[batch] = field.dataType
            spelled.setdefault(field.name.lower(), field.name)
    fields, differences, lossy = [], [], []
    for key, found in types.items():
        common, absent = common_type(found.values()), sorted(set(schemas) - set(found))
        kinds: dict[str, list[str]] = {}
        for batch, dtype in sorted(found.items()):
            kinds.setdefault(dtype.simpleString(), []).append(batch)
        notes = [f"missing in {', '.join(absent)}"] if absent else []
        if len(kinds) > 1:
            notes += [f"{kind} in {', '.join(batches)}" for kind, batches in kinds.items()]
        if notes:
            differences.append(f"{spelled[key]}: {'; '.join(notes)}")
        if common is None:
            lossy.append(differences[-1])
        else:
            fields.append(StructField(spelled[key], common))
    if lossy:
        raise BatchTypeError("no common type without loss for " + " | ".join(lossy))
    return StructType(fields), differences


def read_batches(spark: SparkSession, folders: Iterable[str]) -> DataFrame:
    """All rows of the Parquet ``folders`` as one table of their common schema.

    A column that a batch lacks is null in its rows. Every column that is missing or typed differently somewhere is
    logged. Batches of the same schema are read by one scan.
    """
    schemas = {folder: spark.read.parquet(folder).schema for folder in folders}
    if not schemas:
        raise ValueError("there are no batches to read")
    common, differences = common_schema(schemas)
    for difference in differences:
        log.warning("batches differ in %s", difference)
    alike: dict[str, list[str]] = {}
    for folder, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(folder)
    united = None
    for same in alike.values():
        names = {name.lower(): name for name in schemas[same[0]].names}
        rows = spark.read.schema(schemas[same[0]]).parquet(*same).select(*(
            (F.col(f"`{names[f.name.lower()]}`") if f.name.lower() in names else F.lit(None)).cast(f.dataType).alias(f.name) for f in common))
        united = rows if united is None else united.union(rows)
    return united


def unite_batches(spark: SparkSession, folders: Iterable[str], path: str) -> DataFrame:
    """Write all rows of the batches in ``folders`` to one table at ``path``; nothing is written if a column would lose values."""
    return spark.read.parquet(write_table(read_batches(spark, folders), path))

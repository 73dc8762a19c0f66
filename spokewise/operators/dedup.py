"""Order-aware deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, LongType, TimestampType

EARLIEST_MICROS = -(1 << 63)
FIXED_WIDTH = (BooleanType, IntegerType, LongType, DoubleType, DateType, TimestampType)


def dealt_by(df: DataFrame, key: str, within: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """``df`` dealt out by ``key`` to so many tasks that what each sorts or groups doesn't grow with the table.

    ``within`` is an input that ``df`` only filters, projects or reduces; its rows are counted.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-within.count() // rows_per_task))
    return df.repartition(tasks, key)


def all_fixed_width(df: DataFrame) -> bool:
    """Whether ``df`` has only numbers and times, which a hash aggregate can pick without a sort."""
    return all(isinstance(field.dataType, FIXED_WIDTH) for field in df.schema.fields)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], ties_are_copies: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` columns compare greatest.

    Null keys form one group. The aggregation starts on the map side, so a key
    holding a large share of the rows is reduced on every mapper before the shuffle
    instead of landing whole in one task. Where rows equal in ``keys`` and ``order`` are
    copies of each other, columns of numbers and times are picked one by one; that
    runs as a hash aggregate, while rows with text have to be sorted.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if (ties_are_copies and len(order) == 1 and isinstance(df.schema[order[0]].dataType, TimestampType)
            and all_fixed_width(df)):
        # max_by passes over rows whose order is null, even if a key has no others.
        at = F.coalesce(F.col(order[0]), F.timestamp_micros(F.lit(EARLIEST_MICROS)))
        return df.groupBy(*keys).agg(*(F.max_by(c, at).alias(c) for c in rest)).select(*df.columns)
    last = F.max_by(F.struct(*rest), F.struct(*order))
    out = df.groupBy(*keys).agg(last.alias("_last"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in df.columns])

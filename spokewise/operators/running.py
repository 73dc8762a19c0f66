"""Running totals over groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def total_before(rows: DataFrame, group: str, position: str, value: Column, into: str, positions_per_task: int = 100_000) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the same ``group`` at smaller positions.

    ``position`` is a whole number, unique in its group. Ranges of positions are summed first; only
    these sums meet in one window, so a group of any length is spread over many tasks. ``rows``
    is read twice and has to give the same rows each time.
    """
    rows = rows.withColumns({"_value": value, "_range": F.floor(F.col(position) / positions_per_task)})
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_range").agg(F.sum("_value").alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy(group, "_range").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, "_range"])
            .withColumn(into, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_value", "_range", "_start"))

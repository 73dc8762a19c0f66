"""Helpers the operations share: tables of a folder, durable intermediates, running positions."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.session import shared_dir

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def release_memory() -> None:
    """Give memory that this process has freed back to the machine.

    Python workers outlive their tasks, and the allocators would keep what large arrays and texts took.
    Arrow has one of its own, which holds every batch that a worker is given.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` over the batches of a task, then ``release_memory``."""
    def run_and_release(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_memory()

    return run_and_release


def few_rows(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``most``, without copying them."""
    for batch in batches:
        for start in range(0, batch.num_rows, most):
            yield batch.slice(start, most)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def running_start(rows: DataFrame, group: str, size: str, order: list[str], into: str,
                  rows_per_bucket: int = 4000) -> DataFrame:
    """Add ``into``: the sum of ``size`` over the rows of the same ``group`` that come before this one.

    Rows of a group are laid out by a hash of ``order`` and then by ``order``
    itself. Hash buckets of bounded size are summed first, so no task ever sorts
    a whole group. ``rows`` is read twice and should be durable.
    """
    buckets = max(1, rows.count() // rows_per_bucket)
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_bucket").agg(F.sum(size).alias("_bucket_size"))
              .select(F.col(group).alias("_group"), F.col("_bucket").alias("_in_bucket"),
                      F.coalesce(F.sum("_bucket_size").over(before), F.lit(0)).alias("_base")))
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_in_bucket")))
            .withColumn(into, F.col("_base") + F.coalesce(F.sum(size).over(within), F.lit(0)))
            .drop("_bucket", "_in_bucket", "_group", "_base"))

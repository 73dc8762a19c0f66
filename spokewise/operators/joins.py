"""Join helpers that only broadcast a side whose size has been checked."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.session import shared_dir

# Default row bound for broadcasting a dimension side.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         within: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    ``within`` is an input that ``df`` only filters, projects or reduces, so its
    row count bounds ``df``'s; counting it (typically a plain table scan) proves
    the bound without computing ``df``.

    The side is computed once and stored with ``checkpoint()`` in the shared
    checkpoint folder, which also cuts its lineage; its stored rows are counted
    and the stored copy is what gets broadcast, so the check costs no second
    computation. Larger sides are returned unmarked and joined by a shuffle,
    where adaptive execution can still split skewed partitions.
    """
    if within is not None and within.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    rows = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if rows <= max_rows else stored


def broadcast_all_if_bounded(sides: list[tuple[DataFrame, int]]) -> list[DataFrame]:
    """``broadcast_if_bounded`` for several independent sides, prepared concurrently.

    Each side's store-and-count is its own Spark job; running them from threads
    lets the scheduler overlap them instead of paying each one's latency in turn.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(sides))) as pool:
        futures = [pool.submit(broadcast_if_bounded, df, max_rows) for df, max_rows in sides]
        return [f.result() for f in futures]

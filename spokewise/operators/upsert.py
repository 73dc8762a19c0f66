"""Keyed upsert with audit timestamps, and a preview of what an upsert would do.

Semantics, shared by every target table:

1. A target row matched by exactly one source row takes the source's value
   columns (nulls included), keeps ``created_at`` and gets ``updated_at = now``,
   even when no value changed.
2. A target row matched by no source row stays as it is; nothing is deleted.
3. A source row matching no target row is inserted with
   ``created_at = updated_at = now``; unmatched source rows sharing a key are all
   inserted.
4. Keys compare with plain equality, so a null key never matches and such source
   rows are inserted on every run.
5. A target row matched by two or more source rows fails the job.

Strategy: the source is reduced to one row per key with its match count (a
partial aggregate, safe for hot keys). When that reduction is small enough it is
broadcast and the target is merged in place without a shuffle; otherwise both
sides are shuffled on the key and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.dates import utc_timestamp_lit
from spokewise.operators.joins import DEFAULT_BROADCAST_ROWS

CREATED = "created_at"
UPDATED = "updated_at"


def _now(now) -> Column:
    return now if isinstance(now, Column) else utc_timestamp_lit(now)


def _all_keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def _source_key_stats(source: DataFrame, keys, value_cols) -> DataFrame:
    return (source.where(_all_keys_present(keys)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_matches"),
                 F.any_value(F.struct(*value_cols)).alias("_new")))


def _is_small(df: DataFrame, max_rows: int) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
           now, max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS, source_rows: int | None = None) -> DataFrame:
    """The whole new target after merging ``source`` into ``target`` at time ``now``.

    ``target`` has the key, value and audit columns; ``source`` needs the key and
    value columns. The result has the target's columns, in its order and types.
    Read ``source`` from a stored (staged) table. ``source_rows``, when known
    (say, counted while staging), bounds the number of source keys; otherwise
    the keys are counted first.
    """
    keys, value_cols = list(keys), list(value_cols)
    now_col = _now(now)
    types = {f.name: f.dataType for f in target.schema.fields}
    stats = _source_key_stats(source, keys, value_cols)
    if source_rows is not None and source_rows <= max_broadcast_keys:
        small = True
    else:
        small = _is_small(stats, max_broadcast_keys)
    side = F.broadcast(stats) if small else stats

    merged = target.join(side, keys, "left")
    conflict = F.col("_matches") > 1
    message = F.concat(F.lit("upsert: a target row matches several source rows, key "),
                       F.to_json(F.struct(*keys)))
    merged = merged.where(F.when(conflict, F.raise_error(message)).otherwise(F.lit(True)))
    matched = F.col("_matches").isNotNull()

    def target_col(c: str) -> Column:
        if c in value_cols:
            return F.when(matched, F.col(f"_new.{c}").cast(types[c])).otherwise(F.col(c)).alias(c)
        if c == UPDATED:
            return F.when(matched, now_col).otherwise(F.col(c)).alias(c)
        return F.col(c)

    updated = merged.select(*[target_col(c) for c in target.columns])

    src = source.select(*keys, *value_cols)
    if small:
        hit = (target.select(*keys).join(F.broadcast(stats.select(*keys)), keys, "left_semi")
               .distinct())
        inserts = src.join(F.broadcast(hit), keys, "left_anti")
    else:
        # Distinct keys first: adaptive execution cannot split a hot key on the
        # right side of an anti-join, but a partial aggregate collapses it.
        inserts = src.join(target.select(*keys).distinct(), keys, "left_anti")

    def insert_col(c: str) -> Column:
        if c in (CREATED, UPDATED):
            return now_col.alias(c)
        return F.col(c).cast(types[c]).alias(c)

    return updated.unionByName(inserts.select(*[insert_col(c) for c in target.columns]))


def upsert_into(spec, target: DataFrame, source: DataFrame, now, source_rows: int | None = None) -> DataFrame:
    """``upsert`` by the keys and values of a table spec, whose ``null_equal`` keys match null with null."""
    # A struct is never null itself, and two structs that hold null are equal.
    wrapped = {f"_{key}": F.struct(key) for key in spec.null_equal}
    keys = [f"_{key}" if key in spec.null_equal else key for key in spec.keys]
    values = [*spec.values, *(key for key in spec.null_equal if key not in spec.values)]
    return upsert(target.withColumns(wrapped), source.withColumns(wrapped), keys, values, now,
                  source_rows=source_rows).drop(*wrapped)


def upsert_changes(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   value_cols: Sequence[str],
                   max_broadcast_keys: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """What ``upsert`` would do, without doing it.

    One row per target row and per unmatched source row with ``change``:
    'insert' (source only), 'untouched' (target only, null keys included),
    'unchanged' (matched, all values equal with nulls equal), 'update', or
    'conflict' (matched by several source rows). ``old`` and ``new`` are structs of
    the value columns, null where absent (``new`` is null on a conflict).
    """
    keys, value_cols = list(keys), list(value_cols)
    stats = _source_key_stats(source, keys, value_cols)
    small = _is_small(stats, max_broadcast_keys)
    side = F.broadcast(stats) if small else stats
    merged = target.join(side, keys, "left")
    same = reduce(lambda a, b: a & b,
                  [F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in value_cols])
    change = (F.when(F.col("_matches").isNull(), F.lit("untouched"))
              .when(F.col("_matches") > 1, F.lit("conflict"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    old = F.struct(*[F.col(c) for c in value_cols])
    new = F.when(F.col("_matches") == 1, F.col("_new"))
    existing = merged.select(*keys, change.alias("change"), old.alias("old"), new.alias("new"))

    src = source.select(*keys, *value_cols)
    if small:
        hit = (target.select(*keys).join(F.broadcast(stats.select(*keys)), keys, "left_semi")
               .distinct())
        inserts = src.join(F.broadcast(hit), keys, "left_anti")
    else:
        inserts = src.join(target.select(*keys).distinct(), keys, "left_anti")
    inserted = inserts.select(*keys, F.lit("insert").alias("change"),
                              F.lit(None).cast(existing.schema["old"].dataType).alias("old"),
                              F.struct(*[F.col(c) for c in value_cols]).alias("new"))
    return existing.unionByName(inserted)


def upsert_result_sql(target_sql: str, source_sql: str, keys: Sequence[str], value_cols: Sequence[str],
                         columns: Sequence[str], now_sql: str) -> str:
    """Standard SQL stating the result of ``upsert`` (for checking it against another engine).

    Assumes no target row matches several source rows; ``upsert`` fails the job then.
    """
    keys, value_cols, columns = list(keys), list(value_cols), list(columns)
    key_list = ", ".join(keys)
    stats = (f"SELECT {key_list}, count(*) AS _n, "
             + ", ".join(f"any_value({v}) AS _v_{v}" for v in value_cols)
             + f" FROM ({source_sql}) s WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in keys)
             + f" GROUP BY {key_list}")

    def kept(c: str) -> str:
        if c in value_cols:
            return f"CASE WHEN k._n IS NOT NULL THEN k._v_{c} ELSE t.{c} END AS {c}"
        if c == UPDATED:
            return f"CASE WHEN k._n IS NOT NULL THEN {now_sql} ELSE t.{c} END AS {c}"
        return f"t.{c}"

    on = " AND ".join(f"t.{k} = k.{k}" for k in keys)
    updated = f"SELECT {', '.join(kept(c) for c in columns)} FROM ({target_sql}) t LEFT JOIN ({stats}) k ON {on}"
    inserted_cols = ", ".join(f"{now_sql} AS {c}" if c in (CREATED, UPDATED) else f"s.{c}" for c in columns)
    exists = " AND ".join(f"t2.{k} = s.{k}" for k in keys)
    inserted = (f"SELECT {inserted_cols} FROM ({source_sql}) s "
                f"WHERE NOT EXISTS (SELECT 1 FROM ({target_sql}) t2 WHERE {exists})")
    return f"{updated}\nUNION ALL\n{inserted}"

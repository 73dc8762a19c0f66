"""Winnowed fingerprints of documents, and how alike two texts are by them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.common import read_table, text_or_empty

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A selected hash and its place share one number: the place takes the low bits, counted
# from the end, so that the smallest number is the smallest hash at its rightmost place.
# An array of numbers can't hold more than 2^28 places.
PLACE_BITS = 28
LAST_PLACE = (1 << PLACE_BITS) - 1


def _pairwise(df: DataFrame, name: str, apart: int, combine) -> DataFrame:
    """Combine each element of array ``name`` with the one ``apart`` places on; past the end it is null."""
    return df.withColumn(name, F.zip_with(name, F.slice(name, apart + 1, F.size(name)), combine))


def _trim(df: DataFrame, name: str, span: int) -> DataFrame:
    """Drop the elements whose span reaches past the end, but keep the first."""
    return df.withColumn(name, F.slice(name, 1, F.greatest(F.lit(1), F.size(name) - (span - 1))))


def add_fingerprint(df: DataFrame, text: str, into: str, run: int = 8, window_doublings: int = 3) -> DataFrame:
    """Add the winnowed fingerprint of column ``text`` as array ``into``.

    White space is left out, and each ``run`` characters in a row are hashed. Of every
    w = 2^window_doublings consecutive hashes the smallest is selected, the rightmost of
    equals. So two texts that share w + run - 1 characters in a row share a selected hash,
    with or without spaces between words, and each element keeps its place (see
    selected_hashes, selected_places). A text shorter than a run has one hash; a null text
    or one of white space only has none.
    """
    letters = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "")
    # One match for each character, which looks ahead for the run that begins there.
    df = df.withColumn(into, F.regexp_extract_all(letters, F.lit(f"(?s)(?=(.{{1,{run}}}))."), F.lit(1)))
    df = _trim(df, into, run)
    df = df.withColumn(into, F.transform(into, lambda value, place: F.shiftleft(
        F.shiftright(F.xxhash64(value), PLACE_BITS), PLACE_BITS).bitwiseOR((F.lit(LAST_PLACE) - place).cast("long"))))
    for k in range(window_doublings):
        df = _pairwise(df, into, 1 << k, lambda a, b: F.least(a, b))
    return _trim(df, into, 1 << window_doublings).withColumn(into, F.array_distinct(into))


def selected_hashes(fingerprint: Column) -> Column:
    return F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS))


def selected_places(fingerprint: Column) -> Column:
    """The character at which each selected run begins, counted from 0 without white space."""
    return F.transform(fingerprint, lambda x: (F.lit(LAST_PLACE) - x.bitwiseAND(F.lit(LAST_PLACE))).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have; 1 if both are empty."""
    together = F.size(F.array_union(one, other))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / together)


def with_next(df: DataFrame, key: str, columns: dict[str, str], rows_per_range: int = 2000, most_ranges: int = 16384,
              derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add columns of the next row by ascending ``key``; after the last row comes the first.

    ``columns`` maps new names to existing ones. The rows are dealt into ranges of
    ``key``, and the first row of each range also goes to the end of the range before,
    so no task sorts everything. Null keys come first. ``derive`` adds columns, which
    ``columns`` may name too, once the rows are sorted; so they are never shuffled.
    """
    count = df.select(key).count()
    ranges = max(1, min(most_ranges, count // rows_per_range))
    bounds = df.agg(F.percentile_approx(key, [k / ranges for k in range(ranges)], 100 * ranges).alias("at"), F.min(key)).first()
    bounds = sorted({*(bounds[0] or []), bounds[1]} - {None}) or [0]
    at = F.array(*[F.lit(x).cast("long") for x in bounds]) if len(bounds) < 2 else F.lit(bounds).cast("array<long>")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    # Binary search for the last bound that isn't above the key.
    place = F.aggregate(F.lit(steps), F.lit(0), lambda low, step: F.when(
        F.get(at, low + step) <= F.col(key), low + step).otherwise(low))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    guest = F.struct(F.pmod(F.col("_range") - 1, F.lit(len(bounds))).alias("range"), F.lit(True).alias("guest"))
    is_first = F.coalesce(F.get(at, F.col("_range")) == F.col(key), F.lit(False))
    order = Window.partitionBy("_to").orderBy("_guest", key)
    rows = (df.withColumn("_range", place)
            .withColumn("_in", F.explode(F.when(is_first, F.array(own, guest)).otherwise(F.array(own))))
            .withColumns({"_to": F.col("_in.range"), "_guest": F.col("_in.guest")}).drop("_in", "_range"))
    rows = rows.withColumns({new: F.lead(old).over(order) for new, old in columns.items() if old in df.columns})
    if derive:
        rows = derive(rows)
        rows = rows.withColumns({new: F.lead(old).over(order) for new, old in columns.items() if old not in df.columns})
    return rows.where("not _guest").drop("_to", "_guest")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, next to that of an edited text and of the next document.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text").withColumn("text", text_or_empty())
    pairs = with_next(documents, "doc_id", {"next_text": "text", "next_marks": "marks"}, derive=lambda rows: add_fingerprint(
        rows, "text", "marks").withColumn("marks", selected_hashes(F.col("marks"))))
    replaced = F.floor(F.col("n_chars") / 4).cast("int")
    edited = (pairs.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - replaced).cast("int")), F.left("next_text", replaced)))
              .select("doc_id", "n_chars", "marks", "next_marks", "edited",
                      F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")))
    edited = add_fingerprint(edited, "edited", "edited_marks").withColumn("edited_marks", selected_hashes(F.col("edited_marks")))
    written = {name: F.array_join(F.transform(marks, lambda x: F.hex(x)), " ")
               for name, marks in (("fingerprint", "marks"), ("edited_fingerprint", "edited_marks"))}
    return edited.select("doc_id", "n_chars", "edited_sha256", *[c.alias(name) for name, c in written.items()],
                         likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
                         likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))

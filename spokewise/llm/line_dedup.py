"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import read_table, text_or_empty

ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: stripped of ASCII white space, A-Z lower-cased."""
    return F.btrim(F.translate(line, UPPER, LOWER), F.lit(ASCII_SPACE))


def drop_shared_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents, keeping them in the largest doc_id.

    Lines whose key is shorter than ``min_chars`` characters always stay. Returns
    the input rows with ``text`` made of the remaining lines in their order, and
    the columns n_lines (before dropping) and n_dropped; input columns of these
    names are replaced. A null or empty text is one empty line. Rows of a null
    doc_id keep all their lines and count for no line; a repeated row is treated
    like its twin. A document whose every line goes has an empty text.
    """
    documents = documents.drop("n_lines", "n_dropped")
    # Rows are recognised by id and text, so rows that only share an id don't mix.
    row_key = F.xxhash64("doc_id", "text")
    lines = (documents.where("doc_id is not null")
             .select("doc_id", row_key.alias("row_key"), F.posexplode(F.split(text_or_empty(), "\n")).alias("pos", "line"))
             .select("doc_id", "row_key", "pos", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars)
             .select("doc_id", "row_key", "pos", F.xxhash64("key").alias("hash"),
                     F.xxhash64(F.lit(1), F.col("key")).alias("hash2")))
    shared = (lines.groupBy("hash", "hash2", "doc_id").agg(F.lit(1).alias("one"))
              .groupBy("hash", "hash2").agg(F.count("one").alias("holders"), F.max("doc_id").alias("keeper"))
              .where(F.col("holders") >= min_documents).drop("holders"))
    dropped = (lines.join(shared, ["hash", "hash2"]).where("doc_id <> keeper")
               .groupBy("row_key").agg(F.collect_set("pos").alias("dropped")))
    # The lines are split before the join, whose shuffle keeps them as an array to pick from.
    split = documents.withColumns({"_row_key": row_key, "_lines": F.split(text_or_empty(), "\n")}).drop("text")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "dropped")
    text = F.when(F.col("dropped").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda pos: F.get(F.col("_lines"), pos)), "\n"))
    return (split.join(dropped, F.col("_row_key") == F.col("row_key"), "left")
            .withColumns({"text": text, "n_lines": F.size("_lines").cast("long"),
                          "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")})
            .select(*documents.columns, "n_lines", "n_dropped"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's line counts and the digest of the text that remains."""
    kept = drop_shared_lines(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, tables_dir) and works on all that the stage
before it kept. ``run`` writes every stage's result to the shared folder and reads it
again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table
from spokewise.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from spokewise.llm.line_dedup import drop_shared_lines
from spokewise.llm.mixing import mix_sources, take_spans
from spokewise.llm.packing import pack_pieces, tokenize_pieces
from spokewise.llm.shingle_join import join_shingles
from spokewise.operators.joins import broadcast_if_bounded
from spokewise.session import new_run_dir

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a determinable language; ``lang`` becomes the identified one.

    If no document has a ``lang`` to learn from, all that have letters are kept as they are.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}")).select(*DOCUMENT_COLUMNS)
    found = identify_languages(docs, model)
    return found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents share, and documents of which no word is left."""
    kept = drop_shared_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest doc_id of documents linked by 5-word shingles that share 80% of their union."""
    repeated = join_shingles(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(broadcast_if_bounded(repeated), "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take blocks of 1,024 words from the sources by weight; each row is a span of a document."""
    _, spans = mix_sources(docs, block_words=1024)
    return take_spans(docs.select(*DOCUMENT_COLUMNS), spans)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every span in sequences of 2,048 tokens."""
    return pack_pieces(durable(tokenize_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return where each piece lies in the sequences."""
    docs, folder = read_table(spark, tables_dir, "documents", *DOCUMENT_COLUMNS), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

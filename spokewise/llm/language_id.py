"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import read_table, release_memory, releasing
from spokewise.llm.hashes import gram_hashes, part_sums, text_pieces

UNDETERMINED = "und"
GRAM_SIZES = (2, 3)
BUCKETS = 1 << 15


@dataclass
class LanguageModel:
    """Log-probability of every n-gram bucket in each language, and of the languages themselves."""

    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        """Log of the joint probability of each text (rows) and language (columns)."""
        scores = np.tile(self.log_prior, (len(texts), 1))
        for size, rows, bounds, buckets in _buckets(texts):
            for k in range(len(self.languages)):
                np.add.at(scores[:, k], rows, part_sums(self.log_probability[k][buckets], bounds, size))
        return scores


def _buckets(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """N-gram buckets of lower-cased texts between spaces: (n-gram size, rows, bounds, buckets)."""
    for size in GRAM_SIZES:
        for codes, rows, bounds in text_pieces((f" {text.lower()} " for text in texts), size - 1):
            yield size, rows, bounds, (gram_hashes(codes, size) & np.uint64(BUCKETS - 1)).astype(np.int64)


def train_language_model(documents: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every document that has a text and a ``lang``.

    The driver gets one count for each language and bucket. Without such documents
    the model knows no language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.zeros(BUCKETS, dtype=np.int64)
                for size, _, bounds, buckets in _buckets(list(texts)):
                    inside = np.ones(len(buckets), dtype=bool)
                    for back in range(1, size):  # n-grams that reach into the next text
                        across = bounds[1:-1] - back
                        inside[across[(across >= 0) & (across < len(buckets))]] = False
                    counts += np.bincount(buckets[inside], minlength=BUCKETS)
                seen = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "bucket": np.append(seen, -1), "n": np.append(counts[seen], len(texts))})

    counted = (documents.where("text is not null and lang is not null").select("lang", "text")
               .mapInPandas(releasing(count), "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts, texts = np.full((len(languages), BUCKETS), smoothing), np.zeros(len(languages))
    for k, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        inner = own[own["bucket"] >= 0]
        counts[k, inner["bucket"]] += inner["n"]
        texts[k] = own.loc[own["bucket"] < 0, "n"].sum()
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())),
                         np.log(counts / counts.sum(axis=1, keepdims=True)))


def language_of(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """Struct (lang, score): the likeliest language and its probability.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    if the model knows no language. Texts are read whole.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        if not model.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        known = texts.notna().to_numpy()
        scores = model.score(list(texts.where(known, "")))
        best = scores.argmax(axis=1)
        probability = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        release_memory()
        return pd.DataFrame({"lang": np.where(known, np.array(model.languages, dtype=object)[best], UNDETERMINED),
                             "score": np.where(known, probability, 0.0)})

    # Spark would repeat a deterministic function for a filter on its result, with a second Python worker in every task.
    return predict.asNondeterministic()(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``documents`` with ``lang_pred`` and ``lang_score`` added (replaced if present)."""
    found = documents.withColumn("_found", language_of(model, F.col("text"), documents.sparkSession))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "lang_score": F.col("_found.score")}).drop("_found")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, chosen by id, whose labels no model may learn."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train_language_model(documents.where(~is_held_out()))
    return identify_languages(documents.drop("lang"), model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))

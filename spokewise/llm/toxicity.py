"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import read_table
from spokewise.llm.hashes import gram_hashes, text_pieces, word_hashes
from spokewise.llm.language_id import is_held_out

GRAM_SIZE = 5
TERMS = 1 << 20


def term_pairs(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, term) pairs: the hashed words and character 5-grams of each lower-cased text.

    ``wanted`` maps each term to its feature, or -1 to leave it out.
    """
    found = [np.zeros(0, dtype=np.int64)]
    for codes, rows, bounds in text_pieces((f" {text.lower()} " for text in texts), GRAM_SIZE - 1):
        grams, (words, starts) = gram_hashes(codes, GRAM_SIZE), word_hashes(codes)
        for hashes, places in ((grams, np.arange(len(grams))), (words * np.uint64(3), starts)):
            terms = (hashes & np.uint64(TERMS - 1)).astype(np.int64)
            if wanted is not None:
                terms = wanted[terms]
                places, terms = places[terms >= 0], terms[terms >= 0]
            part = np.searchsorted(bounds, places, side="right") - 1
            found.append(np.unique(rows[part] * TERMS + terms))
    pairs = np.unique(np.concatenate(found))
    return pairs // TERMS, pairs % TERMS


@dataclass
class FactorizationMachine:
    """Logistic model with a weight per feature and a factor vector whose products weigh pairs of features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and the sum of its factor vectors."""
        sums = np.stack([np.bincount(rows, self.factors[features, k], minlength=n_rows)
                         for k in range(self.factors.shape[1])], axis=1)
        own = np.bincount(rows, (self.factors[features] ** 2).sum(axis=1), minlength=n_rows)
        linear = np.bincount(rows, self.weights[features], minlength=n_rows)
        return self.bias + linear + 0.5 * ((sums ** 2).sum(axis=1) - own), sums

    def probability(self, rows: np.ndarray, features: np.ndarray, n_rows: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(rows, features, n_rows)[0], -30, 30)))


def train_machine(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, n_features: int, factors: int = 4,
                  epochs: int = 30, batch: int = 256, rate: float = 0.1, decay: float = 1e-4,
                  seed: int = 5) -> FactorizationMachine:
    """Fit by mini-batch gradient steps with a step size per parameter. ``rows`` are sorted."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(n_features),
                                 rng.normal(0, 0.05, (n_features, factors)))
    weight_sum, factor_sum, bias_sum = np.full(n_features, 1e-2), np.full((n_features, factors), 1e-2), 1e-2
    bounds = np.searchsorted(rows, np.arange(len(labels) + 1))
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            counts = bounds[chosen + 1] - bounds[chosen]
            own = np.repeat(np.arange(len(chosen)), counts)
            at = np.repeat(bounds[chosen] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            used = features[at]
            margin, sums = model.margin(own, used, len(chosen))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            seen, place = np.unique(used, return_inverse=True)
            slope = np.bincount(place, error[own], minlength=len(seen)) + decay * model.weights[seen]
            pull = error[own, None] * (sums[own] - model.factors[used])
            pairs = np.stack([np.bincount(place, pull[:, k], minlength=len(seen)) for k in range(factors)], axis=1)
            pairs = pairs + decay * model.factors[seen]
            weight_sum[seen] += slope ** 2
            factor_sum[seen] += pairs ** 2
            bias_sum += error.sum() ** 2
            model.weights[seen] -= rate * slope / np.sqrt(weight_sum[seen])
            model.factors[seen] -= rate * pairs / np.sqrt(factor_sum[seen])
            model.bias -= rate * error.sum() / np.sqrt(bias_sum)
    return model


@dataclass
class ToxicityModel:
    feature_of: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: list[str]) -> np.ndarray:
        return self.machine.probability(*term_pairs(texts, self.feature_of), len(texts))


def train_toxicity_model(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000,
                         most_features: int = 4096, least_z: float = 4.0) -> ToxicityModel:
    """Learn ``labels.toxic`` (0 or 1) from the texts of at most ``most_rows`` labelled documents.

    The sample is chosen by a hash of doc_id. Terms whose frequency differs between
    the classes by at least ``least_z`` standard errors become features, at most
    ``most_features``. Null labels and texts are left out; without any labelled text
    every score is 0.5.
    """
    spark = documents.sparkSession
    sample = (labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows))
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, terms = term_pairs(list(batch["text"]))
            toxic = batch["toxic"].to_numpy()[rows] == 1
            counts = np.stack([np.bincount(terms[toxic], minlength=TERMS), np.bincount(terms[~toxic], minlength=TERMS)])
            seen = np.flatnonzero(counts.sum(axis=0))
            yield pd.DataFrame({"term": seen, "toxic": counts[0, seen], "clean": counts[1, seen]})

    counts = (texts.select("text", "toxic").mapInPandas(count, "term long, toxic long, clean long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    all_toxic, all_rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    odds = F.log((F.col("toxic") + 0.5) / (all_toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (all_rows - all_toxic + 1.0))
    z = F.abs(odds) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = [r["term"] for r in counts.withColumn("z", z).where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(most_features).select("term").collect()]
    feature_of = np.full(TERMS, -1, dtype=np.int32)
    feature_of[chosen] = np.arange(len(chosen))
    shared = spark.sparkContext.broadcast(feature_of)

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        rows, terms = term_pairs(list(texts), shared.value)
        return pd.Series(np.split(terms.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts)))))

    examples = texts.select("doc_id", "toxic", features("text").alias("features")).toPandas().sort_values(["doc_id", "toxic"])
    found = list(examples["features"])
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    flat = np.concatenate([np.zeros(0, dtype=np.int64), *found]).astype(np.int64)
    if not found:
        return ToxicityModel(feature_of, FactorizationMachine(0.0, np.zeros(1), np.zeros((1, 1))))
    return ToxicityModel(feature_of, train_machine(rows, flat, examples["toxic"].to_numpy(dtype=float), max(1, len(chosen))))


def toxicity_of(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """Probability that a whole text is toxic; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts.fillna(""))))

    return score(text)


def toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~is_held_out())
    model = train_toxicity_model(documents, labels)
    scored = documents.withColumn("score", toxicity_of(model, F.col("text"), spark))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

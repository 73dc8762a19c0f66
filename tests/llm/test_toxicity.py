import random

import numpy as np
from pyspark.sql import functions as F

from spokewise.llm.toxicity import toxicity_of, train_machine, train_toxicity_model
from tests.llm.samples import documents, odd_texts, sentence


def test_machine_learns_a_pair_that_neither_part_shows():
    """Label 1 only where features 0 and 1 meet, with each of them as common in label 0."""
    rng = np.random.default_rng(6)
    first, second = rng.random(4000) < 0.5, rng.random(4000) < 0.5
    sets = [[f for f, there in ((0, a), (1, b), (2, True)) if there] for a, b in zip(first, second)]
    rows, features = np.repeat(np.arange(4000), [len(s) for s in sets]), np.concatenate(sets)
    labels = (first == second).astype(float)
    model = train_machine(rows, features, labels, 3)
    right = (model.probability(rows, features, 4000) > 0.5) == (labels == 1)
    assert right.mean() > 0.99


def test_held_out_texts_with_a_marked_word_score_high(spark):
    """The marked words are made up and stand for insults."""
    rng = random.Random(7)
    texts = [sentence(rng, rng.randint(20, 300)) + (f" {rng.choice(['zworx', 'Quvvle'])} " if i % 5 == 0 else " ") + sentence(rng, 5)
             for i in range(800)]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    model = train_toxicity_model(docs, labels.where("doc_id < 600"))
    got = docs.where("doc_id >= 600").withColumn("score", toxicity_of(model, F.col("text"), spark))
    assert got.where("(score >= 0.3) = (doc_id % 5 = 0)").count() >= 196


def test_odd_texts_get_a_probability(spark):
    docs = documents(spark, odd_texts())
    for labels in (docs.selectExpr("doc_id", "cast(doc_id % 2 as int) toxic"), docs.selectExpr("doc_id", "cast(null as int) toxic")):
        model = train_toxicity_model(docs, labels)
        scored = docs.withColumn("score", toxicity_of(model, F.col("text"), spark))
        assert scored.where("score between 0 and 1").count() == len(odd_texts())

"""Language-model scores: exact for single words, close to exact counts for word pairs."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from spokewise.llm import lm_scoring
from spokewise.llm.lm_scoring import CountFilter, filter_segment, level_values, lm_scoring as scores_query, quantised, score_documents

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER)) + [None]


def expected(documents, training, prior=lm_scoring.PRIOR):
    """(doc_id, n_tokens, n_known, train_tokens, base, score) with exact counts in both models."""
    learned = [tokens(text) for text in training]
    words = Counter(w for own in learned for w in own)
    pairs = Counter(pair for own in learned for pair in zip([None, *own], own))
    everything = words.total() + len(words) + 1
    rows = []
    for doc_id, text in documents:
        own = tokens(text)
        score = sum(math.log10((pairs[u, w] + prior * (words[w] + 1) / everything) / (words[u] + prior)) for u, w in zip([None, *own], own))
        rows.append((doc_id, len(own), sum(words[w] > 0 for w in own), words.total(),
                     sum(math.log10((words[w] + 1) / everything) for w in own), score))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(2)
    words = [f"w{int(rng.expovariate(0.1))}" for _ in range(3000)] + ["Ähre", "ÄHRE", "a b", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(300)]
    return list(enumerate(texts + texts[:30] + [None, "", "\n\t ", "W1 w2\nw3", "long " * 150_000, "new words"])) + [(None, "w1 w2"), (4, "same id")]


@pytest.mark.parametrize("limits", [{}, {"most_shared_words": 20}, {"most_shared_words": 0, "most_filter_bytes": 0}])
def test_scores_follow_the_counts(spark, documents, limits, monkeypatch):
    monkeypatch.setattr(lm_scoring, "CHARS_PER_SEGMENT", 100_000)
    training = [text for _, text in documents[::2]]
    found = score_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(4),
                            spark.createDataFrame([(t,) for t in training], "text string"), **limits)
    got, want = sorted((tuple(r) for r in found.collect()), key=str), expected(documents, training)
    assert len(got) == len(want)
    off = []
    for own, exact in zip(got, want):
        assert own[:4] == exact[:4] and math.isclose(own[4], exact[4], rel_tol=1e-9)
        off.append(abs(own[5] - exact[5]) / own[1])
    assert max(off) < 0.2 and sum(off) / len(off) < 0.05


def test_filter_holds_quantised_counts():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 63, 40_000).astype(np.uint64) * np.uint64(2)
    counts = np.ceil(rng.pareto(1, len(grams)) + 0.001).astype(np.int64)
    for steps, most in ((1, 0.5), (4, 0.1)):
        words = filter_segment(grams, quantised(counts, steps))
        counted = CountFilter(words, np.array([0, len(words)])).counts(grams, steps)
        values = level_values(steps)[quantised(counts, steps)]
        assert (counted >= values).all() and (counted == values).mean() > 0.98
        assert (np.abs(values - counts) / counts).max() <= most
        absent = rng.integers(0, 1 << 63, 40_000).astype(np.uint64) * np.uint64(2) + np.uint64(1)
        assert (CountFilter(words, np.array([0, len(words)])).counts(absent, steps) > 0).mean() < 0.02


def test_query_learns_only_from_documents_not_held_out(spark, tmp_path):
    rows = [(k, f"common words {k % 5}") for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held = {k for k, _ in rows if zlib.crc32(str(k).encode()) % 7 == 2}
    found = scores_query(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    got = sorted(found.collect(), key=lambda r: str(r.doc_id))
    assert {r.doc_id for r in got if r.held_out} == held and held
    for own, exact in zip(got, expected(rows, [text for k, text in rows if k not in held])):
        assert own.train_tokens == exact[3] and math.isclose(own.base_score, exact[4], rel_tol=1e-9)
        assert own.score > own.base_score


def test_empty_tables(spark):
    nothing, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_documents(nothing, one).count() == 0
    assert tuple(score_documents(one, nothing).first()) == (1, 3, 0, 0, 0.0, 0.0)

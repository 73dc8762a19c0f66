"""Ranked search equals scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from spokewise.llm import ranked_search
from spokewise.llm.ranked_search import build_trie, rank_documents, search_trie

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def expected(documents, items, most):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    n_all, held = sum(c.total() for _, c in counts), sum(bool(c) for _, c in counts)
    queries = {}
    for item_id, text in items:
        queries.setdefault(item_id, set()).update(terms(text))
    rows = []
    for item_id, own in queries.items():
        weights = {t: math.floor(1000 * math.log((2 * held + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in own}
        scored = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * held // max(1, n_all)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items())
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(3)
    words = [f"w{int(rng.expovariate(0.15))}" for _ in range(4000)] + ["Ähre", "ÄHRE", "naïve", "x_y", "don't"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += texts[:40] * 2 + [texts[0]] * 30 + [None, "", " ;; \t", "W1" + "\n W1" * 40_000]
    return [(k * 7 % 1000, text) for k, text in enumerate(texts)] + [(None, "w1 w2"), (5, "w1 w30"), (5, "w1 w30")]


@pytest.mark.parametrize("most", [5, 50])
def test_equals_scoring_all_documents(spark, documents, most, monkeypatch):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_TRIE", 37)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", 4)
    items = [(1, "w1 w2 W3, w9!"), (2, "w20 w25 w30"), (3, None), (4, "none of these"), (2, "ÄHRE x"), (None, "naïve don t"), (7, "w0")]
    found = rank_documents(spark.createDataFrame(documents, "doc_id long, text string").repartition(5),
                           spark.createDataFrame(items, "item_id long, text string"), most)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected(documents, items, most)


def test_query_ranks_the_tables(spark, tmp_path):
    documents = [(k, f"alpha {'beta ' * (k % 3)}gamma{k}") for k in range(30)]
    items = [(0, "beta gamma7"), (1, "")]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(r) for r in ranked_search.ranked_search(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == expected(documents, items, 50)
    assert found[0][2] == 7


def test_empty_tables_give_no_rows(spark):
    documents, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert rank_documents(documents, items).count() == 0
    assert rank_documents(documents, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
    assert rank_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), items).count() == 0


def test_subtrees_bound_their_documents():
    rng = random.Random(1)
    vectors = [(k, rng.randrange(50, 90), {t: rng.randrange(1, 5) for t in range(rng.randrange(1, 12))}) for k in range(200)]
    root = build_trie(vectors)
    pending, seen = [root], 0
    while pending:
        node = pending.pop()
        for child in node.children or []:
            assert child.m >= node.m and all(node.tfs[t] >= tf for t, tf in child.tfs.items())
            pending.append(child)
        seen += len(node.doc_ids or [])
    assert seen == len(vectors)
    best = []
    search_trie(root, [(11, 100)], best, 3)
    assert len(best) == min(3, sum(11 in tfs for _, _, tfs in vectors))

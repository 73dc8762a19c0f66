import random

import numpy as np
import pytest

from spokewise.llm.mixing import draw_counts, mix_sources, permute, share_targets, take_spans
from tests.llm.samples import documents, odd_texts, sentence


def test_targets_follow_weights_until_capped():
    assert share_targets([100, 100, 100], [5, 2, 1], 450) == pytest.approx([200, 500 / 3, 250 / 3])
    assert share_targets([10, 0, 1000], [1, 1, 1], 1010) == pytest.approx([20, 0, 990])
    assert share_targets([], [], 0) == []


def test_draws_use_up_every_slot():
    counts = list(draw_counts([1000, 10, 0, 333], 100, seed=1))
    assert np.sum(counts, axis=0).tolist() == [1000, 10, 0, 333]
    assert all(c.sum() == 100 for c in counts[:-1])
    assert len({tuple(c) for c in counts}) > 5


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_hits_every_index_once(size):
    got = permute(np.arange(size), np.full(size, size), np.full(size, 99))
    assert sorted(got.tolist()) == list(range(size))
    assert size < 17 or got.tolist() != list(range(size))


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    docs = documents(spark, [sentence(rng, rng.randint(1, 300)) for _ in range(200)] + odd_texts(), size=3, target=1)
    sizes, spans = mix_sources(docs, block_words=16, slots_per_shard=64)
    taken = {r.row_id: r.n for r in spans.groupBy("row_id").agg({"n_words": "sum"}).withColumnRenamed("sum(n_words)", "n").collect()}
    by_source = {}
    for row in sizes.collect():
        assert taken.get(row.row_id, 0) <= 2 * row.size
        by_source.setdefault(row.source, [row.target, 0])[1] += taken.get(row.row_id, 0)
    assert len(by_source) == 4
    assert all(abs(got - target) <= 32 for target, got in by_source.values())
    again = mix_sources(docs, block_words=16, slots_per_shard=64)[1].drop("row_id")
    assert spans.drop("row_id").exceptAll(again).count() == 0


def test_spans_become_texts(spark):
    docs = documents(spark, ["a b  c\nd e", "f g", None, ""])
    _, spans = mix_sources(docs, block_words=4)
    got = take_spans(docs, spans)
    assert got.columns == docs.columns
    rows = got.collect()
    assert all(r.text in {0: "a b  c\nd e", 1: "f g"}[r.doc_id] and r.n_chars == len(r.text) for r in rows)
    assert sum(len(r.text.split()) for r in rows) == spans.agg({"n_words": "sum"}).first()[0]


def test_texts_are_cut_a_few_at_a_time(spark):
    docs = documents(spark, ["a b  c\nd e", "f g", "h", "i j k"])
    _, spans = mix_sources(docs, block_words=4)
    assert sorted(take_spans(docs, spans, texts_at_once=1).collect(), key=str) == sorted(take_spans(docs, spans).collect(), key=str)


def test_no_documents_no_mix(spark):
    sizes, spans = mix_sources(documents(spark, []))
    assert sizes.count() == spans.count() == 0

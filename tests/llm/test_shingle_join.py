import random
import re

import pytest

from spokewise.llm.hashes import shingle_sets
from spokewise.llm.shingle_join import SizeBands, join_shingles
from spokewise.operators.joins import broadcast_if_bounded
from tests.llm.samples import documents, odd_texts, sentence


def expected(texts, words, percent):
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [tuple(own[k:k + words]) for k in range(len(own) - words + 1)] or ([tuple(own)] if own else [])
        sets.append(set(runs))
    links, root = [0] * len(sets), list(range(len(sets)))

    def find(x):
        return x if root[x] == x else find(root[x])

    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), links[i], find(i)) for i in range(len(sets))}


def edited(rng, text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = sentence(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("words, percent, block", [(3, 90, 1 << 20), (5, 80, 500), (1, 50, 1 << 20)])
def test_every_link_is_found(spark, words, percent, block):
    rng = random.Random(11)
    bases = [sentence(rng, n) for n in (4, 12, 30, 80, 200, 400)]
    texts = [edited(rng, base, rng.randint(0, 1 + len(base) // 60)) for base in bases for _ in range(25)] + odd_texts()
    rng.shuffle(texts)
    got = join_shingles(documents(spark, texts, component_id=1, n_links=2), words, percent, block).collect()
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in got} == expected(texts, words, percent)


def test_texts_of_any_length_have_the_same_shingles():
    """Long texts are hashed in parts, but no word is cut, not even one longer than a part."""
    rng = random.Random(12)
    long_text = sentence(rng, 200_000)
    one_word = "".join(rng.choices("abc", k=700_000))
    texts = ["a b c", long_text, f"{one_word} d e f", f"x {one_word} d e f", long_text.replace(" ", "\n")]
    assert len(long_text) > 600_000
    sets = [set(x.tolist()) for x in shingle_sets(texts, 3)]
    assert [len(x) for x in sets] == [size for size, _, _ in expected(texts, 3, 90).values()]
    assert sets[1] == sets[4] and len(sets[2] & sets[3]) == 2


def test_linked_sizes_share_a_band():
    bands = SizeBands(80)
    for small in range(1, 400):
        for large in range(small, small * 100 // 80 + 1):
            assert bands.of(small)[0] in bands.of(large)


def test_no_documents_and_missing_ids(spark):
    assert join_shingles(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b c d", "a b c d"]).selectExpr("if(doc_id = 0, null, doc_id) doc_id", "text")
    assert {(r.doc_id, r.component_id, r.n_links) for r in join_shingles(docs).collect()} == {(None, None, 0), (1, 1, 0)}


def test_unlike_texts_chained_by_phrases_are_not_searched_together(spark, monkeypatch):
    """Each text shares a phrase with the next one, which is too little for a link."""
    searched = []

    def spy(side, *args, **kwargs):
        if "blocks" in side.columns:
            searched.append({r.doc_id: r.component for r in side.collect()})
        return broadcast_if_bounded(side, *args, **kwargs)

    monkeypatch.setattr("spokewise.llm.shingle_join.broadcast_if_bounded", spy)
    rng = random.Random(13)
    phrases = [sentence(rng, 20) for _ in range(61)]
    texts = [f"{one} {sentence(rng, 20)} {other}" for one, other in zip(phrases, phrases[1:])]
    texts.append(edited(rng, texts[7], 1))
    got = join_shingles(documents(spark, texts), words=3, percent=80, block_shingles=100).collect()
    assert {r.doc_id: (r.n_shingles, r.n_links, r.component_id) for r in got} == expected(texts, 3, 80)
    assert searched == [{7: 7, 60: 7}]

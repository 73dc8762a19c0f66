import os
import random

import numpy as np
from tokenizers import Tokenizer

from spokewise.llm.packing import WordTokenizer, best_fit, pack_pieces, tokenize_pieces
from tests.llm.samples import documents, odd_texts, sentence

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_best_fit_takes_the_tightest_bin():
    bins, offsets = best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert bins[1] == bins[2] and bins[0] == bins[3] and len(set(bins)) == 3
    assert offsets.tolist() == [0, 0, 7, 6, 0]


def test_best_fit_matches_a_plain_search():
    rng = random.Random(9)
    lengths = np.array([rng.randint(1, 100) for _ in range(2000)])
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [room for room in left if room >= length]
        if fitting:
            left.remove(min(fitting))
        left.append((min(fitting) if fitting else 100) - length)
    assert best_fit(lengths, 100)[0].max() + 1 == len(left)


def test_ids_equal_the_tokenizers_own():
    texts = [text or "" for text in odd_texts()] + ["It's  A<|endoftext|>b\tc\x01d.", "Ends, so. Then... x.y\n.", "ΣΑΣ İ ﬁ Å"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    words = WordTokenizer(TOKENIZER, most_words=10)
    assert [ids.tolist() for ids in words.encode(texts)] == want
    assert [ids.tolist() for ids in words.encode(texts)] == want


def test_sequences_are_gapless_and_whole(spark):
    rng = random.Random(10)
    docs = documents(spark, [sentence(rng, rng.randint(1, 200)) for _ in range(200)] + odd_texts(), length=1, offset=2)
    pieces = tokenize_pieces(docs, TOKENIZER, length=256, with_ids=True)
    packed = pack_pieces(pieces, length=256, pieces_per_task=100).toPandas()
    assert len(packed) == pieces.count()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        ends = (own["offset"] + own["length"]).tolist()
        assert own["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 256
    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(list(own["ids"])).tolist() == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [0]


def test_texts_are_tokenized_a_few_at_a_time(spark):
    docs = documents(spark, ["a b  c\nd e", None, "h", ""] + odd_texts())
    few, many = (tokenize_pieces(docs, TOKENIZER, length=4, with_ids=True, texts_at_once=n) for n in (1, 1000))
    assert sorted(few.collect(), key=str) == sorted(many.collect(), key=str)


def test_no_documents_no_sequences(spark):
    assert pack_pieces(tokenize_pieces(documents(spark, []), TOKENIZER)).count() == 0

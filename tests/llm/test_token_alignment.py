"""Aligned tokenizers equal a plain encoding and comparison of every whole text."""

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokewise.llm.token_alignment import align_documents, token_alignment

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def groups_of():
    """The groups of a text, as lists of (first ids, second ids), by encoding it whole."""
    first, second = Tokenizer.from_file(BYTE_BPE), SentencePieceProcessor(model_file=PIECE_BPE)
    first.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        whole = (" " + text).encode()
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        a_sizes = [len(first.id_to_token(k)) for k in a]  # one character stands for each byte
        b_bytes = [bytes([int(p[1:-1], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode()
                   for k, p in ((k, second.id_to_piece(k)) for k in b)]
        assert sum(a_sizes) == len(whole)
        if b"".join(b_bytes) != whole:
            return []
        found, own, i, j, at, other = [], ([], []), 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if at <= other and i < len(a):
                own[0].append(a[i])
                at, i = at + a_sizes[i], i + 1
            else:
                own[1].append(b[j])
                other, j = other + len(b_bytes[j]), j + 1
            if at == other:
                found.append(own)
                own = ([], [])
        return found

    return groups


def expected(documents, groups_of):
    groups = [groups_of(text) for _, text in documents]
    links = [Counter((a, b) for own in found for a in own[0] for b in own[1]) for found in groups]
    spread = Counter(pair for own in links for pair in own)
    highest = Counter()
    for (a, _), n in spread.items():
        highest[a] = max(highest[a], n)
    rows = []
    for (doc_id, _), found, own in zip(documents, groups, links):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        rows.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), own.total(),
                     sum(n for (a, b), n in own.items() if spread[a, b] == highest[a]), sum(n * spread[p] for p, n in own.items()),
                     hashlib.sha256(text.encode()).hexdigest() if found else ""))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    pieces = ["tokenization", "Straße", "don't", "1234567", "…", "日本語のテキスト", "🙂🙂", "foo_bar(x)", "  ", "\n", "\n\n", " \n ", "\t", "a", "naïve", "I'll",
              " ", " x", "<|endoftext|>", "<s>", "</s>", "<0x41>", "\x00", "\x1c", "ﬁ", "é", "--", "."]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " ", " ", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(250)]
    texts += [None, "", " ", "  ", "\n", " a", "a ", "a\n \nb", "x ▁y z", "▁", "word " * 70_000, "x" * 30_000, texts[0], texts[0]]
    return list(enumerate(texts)) + [(None, "no id"), (3, "same id")]


@pytest.mark.parametrize("most_shared_pairs", [10, 1_000_000])
def test_equals_encoding_whole_texts(spark, documents, groups_of, most_shared_pairs):
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(4)
    found = align_documents(frame, BYTE_BPE, PIECE_BPE, most_shared_pairs)
    assert found.columns == COLUMNS
    got = sorted((tuple(r) for r in found.collect()), key=str)
    want = expected(documents, groups_of)
    assert len(got) == len(want) and not [pair for pair in zip(got, want) if pair[0] != pair[1]][:3]


def test_query_and_empty_table(spark, tmp_path, groups_of):
    rows = [(1, "two words"), (2, "two more words"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, token_alignment(spark, str(tmp_path)).collect()), key=str) == expected(rows, groups_of)
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), BYTE_BPE, PIECE_BPE).count() == 0

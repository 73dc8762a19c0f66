"""Packing of tokenized documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import durable, few_rows, read_table, releasing

END_OF_DOCUMENT = 0
IDLE_WORDS = 50_000
# Separates words in one call of the tokenizer; it becomes a single token of its own.
MARK = "\x01"
# A comma or full stop that closes a lower-case word; it is a token of its own.
CLOSING = re.compile("(?<=[a-zß-öø-ÿ])([.,])(?=[ \n]|$)")


class Vocabulary(dict):
    """Number of every word seen, in order of first sight; new ones gather in ``unseen``."""

    def __init__(self):
        super().__init__({"": 0})
        self.unseen: list[str] = []

    def __missing__(self, word: str) -> int:
        self.unseen.append(word)
        self[word] = number = len(self)
        return number


class WordTokenizer:
    """Token ids of texts for a tokenizer that lower-cases and never joins tokens across a space or line end.

    Every distinct word is tokenized once and remembered. Beyond ``most_words``, only the
    half seen first is kept, which has the frequent ones.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        from tokenizers import Tokenizer
        self.tokenizer, self.plain = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Lower-case Latin-1 text is what the normalizer would make of it.
        self.plain.normalizer = None
        self.most_words = most_words
        self.mark = self._encode(MARK)
        if len(self.mark) != 1:
            raise ValueError("the tokenizer does not keep the word mark as one token")
        self.words = Vocabulary()
        self.ids, self.lengths = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def forget(self, kept: int) -> None:
        """Keep only the ``kept`` words seen first."""
        words, self.words = self.words, Vocabulary()
        self.words.update(islice(words.items(), kept))
        self.lengths = self.lengths[:kept].copy()
        self.ids = self.ids[:self.lengths.sum()].copy()

    def _encode(self, text: str) -> np.ndarray:
        tokenizer = self.plain if is_latin(text) and text == text.lower() else self.tokenizer
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _learn(self) -> None:
        words, self.words.unseen = self.words.unseen, []
        found, lengths = [self.ids], [self.lengths]
        for start in range(0, len(words), 200):
            ids = self._encode(f" {MARK} ".join(words[start:start + 200]))
            ends = np.append(np.flatnonzero(ids == self.mark[0]), len(ids))
            found.append(ids[ids != self.mark[0]])
            lengths.append(np.diff(ends, prepend=-1) - 1)
        self.ids, self.lengths = np.concatenate(found), np.concatenate(lengths)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, the same as the tokenizer gives for it."""
        if len(self.words) > self.most_words:
            self.forget(max(1, self.most_words // 2))
        words, ends = [], []
        for text in texts:
            if MARK not in text:
                if is_latin(text):
                    text = CLOSING.sub(r" \1", text.lower())
                words += text.replace("\n", " ").split(" ")
            ends.append(len(words))
        used = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))
        self._learn()
        starts = np.cumsum(self.lengths) - self.lengths
        counts = self.lengths[used]
        before = np.cumsum(counts) - counts
        flat = self.ids[np.repeat(starts[used] - before, counts) + np.arange(counts.sum())]
        found = np.split(flat, np.append(before, counts.sum())[ends[:-1]])
        return [self._encode(text) if MARK in text else ids for text, ids in zip(texts, found)]


def is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _groups(texts: list[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, list[str]]]:
    first, held = 0, 0
    for k, text in enumerate(texts):
        if k > first and held + len(text) > most_chars:
            yield first, texts[first:k]
            first, held = k, 0
        held += len(text)
    if first < len(texts):
        yield first, texts[first:]


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, length: int = 2048, with_ids: bool = False,
                    texts_at_once: int = 256) -> DataFrame:
    """Token ids of every document, closed by id 0, cut into pieces of ``length``; only the last may be shorter.

    Returns doc_id, piece, start (ids before it in its document), length, ids_crc32 (of
    the little-endian 32-bit ids) and, if asked for, ids. A null text is empty and has
    the closing id alone. Rows that share a doc_id are tokenized separately.
    """
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    if with_ids:
        kinds["ids"] = pa.list_(pa.int32())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        # Few texts at a time: a whole batch of them as Python strings would fill the worker's memory.
        for batch in few_rows(batches, texts_at_once):
            doc_ids = batch["doc_id"].to_pylist()
            for first, texts in _groups(batch["text"].to_pylist()):
                rows = []
                for row, ids in enumerate(tokenizer.encode(texts), first):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), length)):
                        own = ids[start:start + length]
                        rows.append((doc_ids[row], piece, start, len(own), zlib.crc32(own.tobytes()))
                                    + ((own.astype(np.int32),) if with_ids else ()))
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), kinds.values())],
                                                 names=list(kinds))
        # The process outlives its task and may sit idle; the frequent words are worth keeping.
        tokenizer.forget(IDLE_WORDS)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(releasing(tokenize), schema))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length by best-fit decreasing.

    A segment tree over the remaining capacities knows which of them an open bin has,
    so the tightest bin for a piece is found in logarithmic time.
    """
    leaves = 1 << capacity.bit_length()
    tree, open_bins = [0] * (2 * leaves), [[] for _ in range(capacity + 1)]
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)

    def count(room: int, change: int) -> None:
        node = room + leaves
        while node:
            tree[node] += change
            node >>= 1

    def tightest(need: int) -> int:
        node = need + leaves
        if tree[node]:
            return need
        while node > 1:
            if not node & 1 and tree[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if tree[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return -1

    n_bins = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = int(lengths[item])
        room = tightest(need)
        if room < 0:
            chosen, room = n_bins, capacity
            n_bins += 1
        else:
            chosen = open_bins[room].pop()
            count(room, -1)
        bins[item], offsets[item] = chosen, capacity - room
        if room > need:
            open_bins[room - need].append(chosen)
            count(room - need, 1)
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = 2048, pieces_per_task: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the token place in it, to ``pieces``.

    The pieces are dealt at random into groups of about ``pieces_per_task``, each packed
    by best-fit decreasing. Only a group's last few sequences stay partly empty, a
    vanishing share. ``pieces`` is read twice and should be durable; an empty one gives
    an empty result.
    """
    groups = max(1, round(pieces.count() / pieces_per_task))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "start", "ids_crc32"])
        bins, offsets = best_fit(group["length"].to_numpy(), length)
        return group.assign(sequence_id=group["group"] * (1 << 32) + bins, offset=offsets).drop(columns="group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return (pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
            .groupBy("group").applyInPandas(pack, f"{fields}, sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences of 2,048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(durable(tokenize_pieces(read_table(spark, tables_dir, "documents", "doc_id", "text"), tokenizer_file)))

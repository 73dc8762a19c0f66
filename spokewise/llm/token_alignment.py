"""Alignment of two tokenizers: which tokens of one cover the same text as which tokens of the other."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table
from spokewise.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from spokewise.session import new_run_dir
from spokewise.sinks import write_table

# No token of either tokenizer reaches across a single space between two visible
# characters, so the parts between them are tokenized once each, however often they occur.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
WORDS_PER_CALL = 5_000
CHARS_PER_GROUP = 1 << 22
SECOND_IDS = 1 << 32  # a pair of ids is one number: first id * SECOND_IDS + second id
# How the byte-level tokenizer cuts a text before merging bytes.
BYTE_BPE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenizerPair:
    """A byte-level BPE tokenizer and a sentencepiece tokenizer, with the bytes of each of their tokens."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        with open(byte_bpe, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        # Printable bytes stand for themselves in a byte-level vocabulary, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
        # Ids follow the order of the merges, so they serve as ranks; no special token is known.
        ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if "<|" not in token}
        self.first = tiktoken.Encoding("byte_bpe", pat_str=BYTE_BPE_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = pieces = SentencePieceProcessor(model_file=piece_bpe)
        self.second_bytes = [bytes([int(pieces.id_to_piece(k)[3:5], 16)]) if pieces.is_byte(k)
                             else pieces.id_to_piece(k).replace("▁", " ").encode() for k in range(pieces.get_piece_size())]
        self.first_lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.first_lengths[list(ranks.values())] = list(map(len, ranks))
        self.second_lengths = np.array(list(map(len, self.second_bytes)))

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of a space and ``text`` in both tokenizers; None if the bytes of either's tokens differ from that."""
        first, second = self.first.encode_ordinary(f" {text}"), self.second.encode(text, num_threads=1)
        whole = f" {text}".encode()
        same = self.first.decode_bytes(first) == whole and b"".join(map(self.second_bytes.__getitem__, second)) == whole
        return (first, second) if same else None


@lru_cache(maxsize=1)
def tokenizer_pair(byte_bpe: str, piece_bpe: str) -> TokenizerPair:
    return TokenizerPair(byte_bpe, piece_bpe)


def common_ends(first_ends: list[int], second_ends: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ends that both lists hold, in order, and behind which token of each list they lie."""
    first, second = dict(zip(first_ends, range(1, len(first_ends) + 1))), dict(zip(second_ends, range(1, len(second_ends) + 1)))
    ends = sorted(first.keys() & second.keys())
    return tuple(np.array(own, dtype=np.int64) for own in (ends, list(map(first.get, ends)), list(map(second.get, ends))))


class AlignedWords:
    """Words tokenized both ways: numbers of tokens, groups and links, and the linked id pairs, of each word.

    ``bad`` marks words whose tokens don't give back their text.
    """

    def __init__(self, words: list[str], pair: TokenizerPair):
        self.sizes = np.zeros((len(words), 4), dtype=np.int64)  # first ids, second ids, groups, links
        self.bad = np.zeros(len(words), dtype=bool)
        self.texts = [""] * len(words)
        codes, owners = [], []
        # White space at the rim of a word would meet that of its neighbour.
        plain = [k for k, word in enumerate(words) if word and not word[0].isspace() and not word[-1].isspace()]
        odd = sorted(set(range(len(words))).difference(plain))
        pending = [plain[k:k + WORDS_PER_CALL] for k in range(0, len(plain), WORDS_PER_CALL)] + [[k] for k in odd]
        while pending:
            own = pending.pop()
            ids = pair.encode(" ".join(words[k] for k in own))
            if ids is None:
                if len(own) == 1:
                    self.bad[own] = True
                else:
                    pending += [own[:len(own) // 2], own[len(own) // 2:]]
                continue
            code, owner = self._align(np.array(own), [words[k] for k in own], *ids, pair)
            codes.append(code)
            owners.append(owner)
        codes, owners = (np.concatenate(found) if found else np.zeros(0, dtype=np.int64) for found in (codes, owners))
        self.pairs = codes[np.argsort(owners, kind="stable")]  # in the order of the words

    def _align(self, own, words, first, second, pair) -> tuple[np.ndarray, np.ndarray]:
        first_ids, second_ids = np.array(first, dtype=np.int64), np.array(second, dtype=np.int64)
        ends, *cuts = common_ends(np.cumsum(pair.first_lengths[first_ids]).tolist(), np.cumsum(pair.second_lengths[second_ids]).tolist())
        n_first, n_second = (np.diff(cut, prepend=0) for cut in cuts)
        # Every word ends a group.
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        groups = np.searchsorted(ends, word_ends) + 1
        word_of = np.repeat(np.arange(len(words)), np.diff(groups, prepend=0))
        links = n_first * n_second
        for column, values in enumerate((n_first, n_second, np.ones_like(links), links)):
            self.sizes[own, column] = np.bincount(word_of, values, len(words))
        a, b = list(map(str, first)), list(map(str, second))
        a_ends, b_ends = (cut.tolist() for cut in cuts)
        texts = [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for i, j, k, m in zip([0, *a_ends], a_ends, [0, *b_ends], b_ends)]
        for k, i, j in zip(own.tolist(), [0, *groups.tolist()], groups.tolist()):
            self.texts[k] = ";".join(texts[i:j])
        group = np.repeat(np.arange(len(links)), links)
        within = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        width = n_second[group]
        return (first_ids[(cuts[0] - n_first)[group] + within // width] * SECOND_IDS
                + second_ids[(cuts[1] - n_second)[group] + within % width]), own[word_of[group]]


class AlignedTexts:
    """A group of texts as numbers of their distinct words, ``counts`` words each; a text without tokens has none."""

    def __init__(self, texts: list[str | None], pair: TokenizerPair):
        numbers: dict[str, int] = {}
        self.parts = []
        for text in texts:
            self.parts.append([numbers.setdefault(word, len(numbers)) for word in BETWEEN_WORDS.split(text)] if text else [])
        self.words = AlignedWords(list(numbers), pair)
        if self.words.bad.any():
            bad = set(np.flatnonzero(self.words.bad).tolist())
            self.parts = [own if bad.isdisjoint(own) else [] for own in self.parts]
        self.counts = np.array(list(map(len, self.parts)), dtype=np.int64)
        self.flat = np.fromiter((k for own in self.parts for k in own), dtype=np.int64, count=self.counts.sum())
        self.row = np.repeat(np.arange(len(texts)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each text's words of a value of each distinct word."""
        running = np.concatenate([[0], np.cumsum(values[self.flat])])
        ends = np.cumsum(self.counts)
        return running[ends] - running[ends - self.counts]

    def linked_pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, pair, links) for every text and every distinct pair linked in it."""
        codes, pair_no = np.unique(self.words.pairs, return_inverse=True)
        used, times = np.unique(self.row * len(self.words.bad) + self.flat, return_counts=True)
        row, word = np.divmod(used, max(1, len(self.words.bad)))
        links = self.words.sizes[:, 3]
        n = links[word]
        place = np.repeat((np.cumsum(links) - links)[word] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        found, inverse = np.unique(np.repeat(row, n) * len(codes) + pair_no[place], return_inverse=True)
        row, code = np.divmod(found, max(1, len(codes)))
        return row, codes[code], np.bincount(inverse, np.repeat(times, n), len(found)).astype(np.int64)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """The rows of ``batches`` in groups of bounded size, unless a single text is longer."""
    for batch in batches:
        texts, first, held = batch.column("text").to_pylist(), 0, 0
        for k, text in enumerate(texts):
            if k > first and held + len(text or "") > CHARS_PER_GROUP:
                yield batch.slice(first, k - first), texts[first:k]
                first, held = k, 0
            held += len(text or "")
        yield batch.slice(first), texts[first:]


def linked_documents(documents: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """For every row: doc_id, n_a, n_b, n_groups, n_links, groups_sha256 and ``links``, its distinct id pairs with their links."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _groups(batches):
            aligned = AlignedTexts(texts, tokenizer_pair(byte_bpe, piece_bpe))
            row, pairs, n = aligned.linked_pairs()
            links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
            digests = [hashlib.sha256(";".join(map(aligned.words.texts.__getitem__, own)).encode()).hexdigest() if own else ""
                       for own in aligned.parts]
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(aligned.sums(aligned.words.sizes[:, k])) for k in range(4)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), links)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair: long, n: long>>")


def align_documents(documents: DataFrame, byte_bpe: str, piece_bpe: str, most_shared_pairs: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """How the tokens of two tokenizers cover each text of ``documents`` (doc_id, text), in the whole corpus's light.

    A space and the text are cut into groups wherever a token of both tokenizers ends; the
    tokens of a group are linked with each other. Returns, for every row, doc_id, the numbers
    of tokens (n_a, n_b), groups and links, the links whose id pair is the most widespread of its first id
    (n_best), the summed spread of the links' pairs (count_sum), and a digest of all
    groups. A pair's spread is the number of rows that link it. Texts that are null or
    empty, or that a tokenizer changes, have no tokens: zeros and an empty digest.

    Texts are tokenized once; their pairs are kept in a table of the shared folder. At most
    ``most_shared_pairs`` spreads are broadcast, more are joined by a shuffle.
    """
    spark = documents.sparkSession
    aligned = linked_documents(documents, byte_bpe, piece_bpe).withColumn("row", F.monotonically_increasing_id())
    aligned = spark.read.parquet(write_table(aligned, new_run_dir(spark, "token_alignment")))
    links = aligned.select("row", F.inline("links"))
    counts = durable(links.groupBy("pair").agg(F.count("*").alias("spread"))).withColumn("first", F.floor(F.col("pair") / SECOND_IDS))
    highest = counts.groupBy("first").agg(F.max("spread").alias("highest"))
    spreads = counts.join(highest, "first").select("pair", "spread", (F.col("spread") == F.col("highest")).alias("best"))
    sums = (links.join(broadcast_if_bounded(spreads, most_shared_pairs), "pair").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("spread")).alias("count_sum")))
    return (aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece vocabulary cover every document, to carry token data from one to the other."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                           os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

"""Scores of texts under a word-pair language model whose counts lie in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokewise.llm.common import durable, read_table
from spokewise.llm.hashes import MULTIPLIER, PIECE_CHARS, joined_pieces, mix, whole_word_parts, word_hashes

END = np.uint64(0x5BD1E995)   # stands for the end of a text among the hashes of words
BITS_PER_ENTRY = 10
# Sets of three bits of a 64-bit word; an entry of the filter has one in each of two words.
MASKS = np.bitwise_or.reduce(np.uint64(1) << np.random.default_rng(0).permuted(np.tile(np.arange(64, dtype=np.uint64), (4096, 1)), axis=1)[:, :3], axis=1)
WORD_STEPS, PAIR_STEPS = 4, 1  # steps of the count's logarithm for each doubling
CHARS_PER_SEGMENT = 1 << 23
TOKENS_PER_COUNT = 1 << 22     # tokens a task holds before it passes their counts on
MOST_SHARED_WORDS = 1 << 21
MOST_FILTER_BYTES = 1 << 30
PRIOR = 100.0                  # how many tokens the single words' probabilities weigh after every word

COUNTS = pa.schema({"segment": pa.int64(), "words": pa.list_(pa.int64()), "word_n": pa.list_(pa.int64()), "bits": pa.binary(),
                    "grams": pa.list_(pa.int64()), "counts": pa.list_(pa.float64())})
LINKS = pa.list_(pa.struct({"before": pa.int64(), "word": pa.int64(), "pair": pa.int64()}))


def hashed_tokens(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every token of ``texts``, a bounded group of whole texts at a time; A-Z lower-cased, each text closed by END."""
    first = 0
    while first < len(texts):
        last, held = first, 0
        while last < len(texts) and (last == first or held + len(texts[last] or "") <= PIECE_CHARS):
            held += len(texts[last] or "")
            last += 1
        hashes, rows = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for codes, own, bounds in joined_pieces((row, part + "\n") for row in range(first, last) for part in whole_word_parts(texts[row] or "")):
            found, starts = word_hashes(codes + (((codes >= 65) & (codes <= 90)) << 5).astype(np.uint32))
            hashes.append(found)
            rows.append(own[np.searchsorted(bounds, starts, side="right") - 1])
        rows = np.concatenate(rows)
        ends = np.searchsorted(rows, np.arange(first, last), side="right")
        yield np.insert(rows, ends, np.arange(first, last)), np.insert(np.concatenate(hashes), ends, END)
        first = last


def words_before(rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The token before each token; before the first of a text, END."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    before[np.flatnonzero(np.diff(rows, prepend=-1))] = END
    return before


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * MULTIPLIER + tokens)


def quantised(counts: np.ndarray, steps: int) -> np.ndarray:
    """Level of each count from 1 up, ``steps`` levels for each doubling."""
    return 1 + np.floor(steps * np.log2(counts) + 1e-9).astype(np.int64)


def level_values(steps: int) -> np.ndarray:
    """The count that each level stands for: the middle of those it holds; 0 for level 0."""
    lowest = np.ceil(2.0 ** (np.arange(64 * steps) / steps) - 1e-6)
    return np.concatenate([[0.0], (lowest[:-1] + np.maximum(lowest[:-1], lowest[1:] - 1)) / 2])


def segment_of(grams: np.ndarray, segments: int) -> np.ndarray:
    return ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _probes(grams: np.ndarray, level: int, n_words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where a gram's ``level`` is entered: twice, a word of its segment and the bits in there."""
    spread = mix(grams + np.array([level], dtype=np.uint64) * MULTIPLIER)
    for half in (spread & np.uint64(0xFFFFFFFF), spread >> np.uint64(32)):
        yield (half * n_words >> np.uint64(32)).astype(np.int64), MASKS[half & np.uint64(len(MASKS) - 1)]


def filter_segment(grams: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The words of a segment in which each gram is entered once for every level from 1 to its own."""
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_ENTRY // 64, dtype=np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for place, mask in _probes(grams[levels >= level], level, np.uint64(len(words))):
            np.bitwise_or.at(words, place, mask)
    return words


@dataclass
class CountFilter:
    """Quantised counts of n-grams: a log-frequency Bloom filter, whose segments start at the words ``starts``."""

    words: np.ndarray
    starts: np.ndarray

    def counts(self, grams: np.ndarray, steps: int) -> np.ndarray:
        """The count of each gram: its levels are probed one after the other until one is missing."""
        segments = segment_of(grams, len(self.starts) - 1)
        first, n_words = self.starts[segments], np.diff(self.starts)[segments].astype(np.uint64)
        levels, left, level = np.zeros(len(grams), dtype=np.int64), np.arange(len(grams)), 0
        while len(left):
            levels[left] = level
            level += 1
            held = np.ones(len(left), dtype=bool)
            for place, mask in _probes(grams, level, n_words):
                held &= self.words[first + place] & mask == mask
            left, grams, first, n_words = left[held], grams[held], first[held], n_words[held]
        return level_values(steps)[np.minimum(levels, 64 * steps - 1)]


def gram_counts(documents: DataFrame, segments: int, as_filter: bool) -> DataFrame:
    """segment, the exact counts of its words (words, word_n), and quantised counts of its words and word pairs.

    The latter are the segment's ``bits`` of the filter, or else (grams, counts). Tasks count up to
    ``TOKENS_PER_COUNT`` tokens before they send the counts to the grams' segments, so a frequent
    gram is sent once for all of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = [], []

        def counted():
            rows = []
            for is_pair, grams in enumerate((words, pairs)):
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                cuts = np.searchsorted(segment_of(found, segments), np.arange(segments + 1))
                rows += [(k, bool(is_pair), found[i:j].tobytes(), n[i:j].astype(np.uint32).tobytes())
                         for k, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                grams.clear()
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["segment", "is_pair", "grams", "n"])

        for batch in batches:
            for rows, tokens in hashed_tokens(batch.column("text").to_pylist()):
                words.append(tokens)
                pairs.append(pair_hashes(words_before(rows, tokens), tokens))
                if sum(map(len, words)) > TOKENS_PER_COUNT:
                    yield counted()
        if words:
            yield counted()

    def total(group: pa.Table) -> pa.Table:
        rows, found, levels, counts = group.to_pylist(), [], [], []
        for is_pair, steps in enumerate((WORD_STEPS, PAIR_STEPS)):
            own = [row for row in rows if row["is_pair"] == is_pair]
            grams, inverse = np.unique(np.frombuffer(b"".join(row["grams"] for row in own), dtype=np.uint64), return_inverse=True)
            n = np.bincount(inverse, np.frombuffer(b"".join(row["n"] for row in own), dtype=np.uint32), len(grams)).astype(np.int64)
            found.append(grams)
            levels.append(quantised(n, steps))
            counts.append(n if not is_pair else None)
        columns = {"segment": rows[0]["segment"], "words": found[0].view(np.int64), "word_n": counts[0], "bits": None, "grams": None, "counts": None}
        if as_filter:
            columns["bits"] = filter_segment(np.concatenate(found), np.concatenate(levels)).tobytes()
        else:
            columns["grams"] = np.concatenate(found).view(np.int64)
            columns["counts"] = np.concatenate([level_values(steps)[own] for steps, own in zip((WORD_STEPS, PAIR_STEPS), levels)])
        return pa.table([pa.array([value], field.type) for value, field in zip(columns.values(), COUNTS)], schema=COUNTS)

    return (documents.select("text").mapInArrow(count, "segment long, is_pair boolean, grams binary, n binary").groupBy("segment")
            .applyInArrow(total, from_arrow_schema(COUNTS)))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A seventh of the documents, chosen by id, from which the model learns nothing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _collected_filter(segments: DataFrame, n: int) -> CountFilter:
    sizes = np.ones(n, dtype=np.int64)  # a segment without grams has an empty word
    for row in segments.select("segment", (F.length("bits") / 8).cast("long").alias("size")).collect():
        sizes[row["segment"]] = row["size"]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    words = np.zeros(starts[-1], dtype=np.uint64)
    for row in segments.select("segment", "bits").toLocalIterator():
        words[starts[row["segment"]]:starts[row["segment"] + 1]] = np.frombuffer(row["bits"], dtype=np.uint64)
    return CountFilter(words, starts)


def score_documents(documents: DataFrame, training: DataFrame, most_filter_bytes: int = MOST_FILTER_BYTES,
                    most_shared_words: int = MOST_SHARED_WORDS, prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of the texts of ``documents`` (doc_id, text), learned from those of ``training``.

    Tokens are the words, A-Z lower-cased, and an end for every text; a null text has only that.
    Returns, for every row, doc_id, n_tokens, n_known (tokens seen in training), train_tokens (all of them),
    base_score (of single tokens, with one added to each count) and score. The latter is of a word
    pair model: after a word u, w has the probability (c(u, w) + prior * p(w)) / (c(u) + prior), where p(w) is that of
    the single token and c are quantised counts. Without training texts every text has log probability 0.

    The counts are probed in a log-frequency Bloom filter, which grows with the training texts and is
    broadcast up to ``most_filter_bytes``; the counts of a larger one are joined by a shuffle. So are the exact
    counts of all but the ``most_shared_words`` most frequent words.
    """
    spark = documents.sparkSession
    n_chars = training.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n_segments = 1 + n_chars // CHARS_PER_SEGMENT
    segments = durable(gram_counts(training, n_segments, True))
    words = segments.select(F.explode(F.arrays_zip("words", "word_n")).alias("w")).select(F.col("w.words").alias("word"), F.col("w.word_n").alias("n"))
    n_train, n_distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.orderBy(F.desc("n"), "word").limit(most_shared_words).toArrow()
    frequent_words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(frequent_words)
    fits = segments.agg(F.coalesce(F.sum(F.length("bits")), F.lit(0))).first()[0] <= most_filter_bytes
    shared = spark.sparkContext.broadcast((frequent_words[order], frequent.column("n").to_numpy()[order],
                                           _collected_filter(segments, n_segments) if fits else None))
    everything = n_train + n_distinct + 1

    def pair_scores(pair_n, before_n, word_n):
        """Probability of a word after another from the model's counts, which never exceed those of their parts."""
        return (np.minimum(pair_n, np.minimum(before_n, word_n)) + prior * (word_n + 1) / everything) / (before_n + prior)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts, model = shared.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            sums, others, links = np.zeros((4, len(texts))), [[] for _ in texts], [[] for _ in texts]
            for rows, tokens in hashed_tokens(texts):
                first, last = rows[0], rows[-1] + 1
                found, inverse = np.unique(tokens, return_inverse=True)
                place = np.minimum(np.searchsorted(frequent, found), max(0, len(frequent) - 1))
                exact = frequent[place] == found if len(frequent) else np.zeros(len(found), dtype=bool)
                n = np.where(exact, counts[place] if len(counts) else 0, 0)[inverse]
                values = [np.ones(len(tokens)), n > 0, np.log10((n + 1) / everything)]
                before = words_before(rows, tokens)
                if model:
                    # The filter would give the level of the exact count, where that is known.
                    word_n = np.zeros(len(found))
                    word_n[exact] = level_values(WORD_STEPS)[quantised(counts[place[exact]], WORD_STEPS)]
                    word_n[~exact] = model.counts(found[~exact], WORD_STEPS)
                    end_n = word_n[np.searchsorted(found, END)]
                    word_n = word_n[inverse]
                    before_n = np.where(before == END, end_n, np.concatenate([[0], word_n[:-1]]))
                    pair_n, both = np.zeros(len(tokens)), (word_n > 0) & (before_n > 0)
                    pair_n[both] = model.counts(pair_hashes(before[both], tokens[both]), PAIR_STEPS)
                    values.append(np.log10(pair_scores(pair_n, before_n, word_n)))
                for k, value in enumerate(values):
                    sums[k, first:last] = np.bincount(rows - first, value, last - first)
                for k in np.flatnonzero(~exact[inverse]):
                    others[rows[k]].append(int(tokens[k].view(np.int64)))
                if not model:
                    for row, *pair in zip(rows, before.view(np.int64), tokens.view(np.int64), pair_hashes(before, tokens).view(np.int64)):
                        links[row].append(dict(zip(("before", "word", "pair"), map(int, pair))))
            yield pa.table([batch.column("doc_id"), *map(pa.array, sums), pa.array(others, pa.list_(pa.int64())), pa.array(links, LINKS)],
                           names=["doc_id", "n_tokens", "n_known", "base", "score", "others", "links"]).to_batches()[0]

    scored = durable(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens double, n_known double, base double, score double, others array<long>, "
               "links array<struct<before: long, word: long, pair: long>>").withColumn("row", F.monotonically_increasing_id()))
    others = (scored.select("row", F.explode("others").alias("word")).join(words, "word").groupBy("row")
              .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_base")))
    result = scored.join(others, "row", "left").fillna(0, ["more_known", "more_base"])
    if not fits:
        grams = durable(gram_counts(training, n_segments, False).select(F.explode(F.arrays_zip("grams", "counts")).alias("g")))
        links = scored.select("row", F.inline("links"))
        for name in ("before", "word", "pair"):
            links = links.join(grams.select(F.col("g.grams").alias(name), F.col("g.counts").alias(f"{name}_n")), name, "left").fillna(0, [f"{name}_n"])
        pair_n = F.least("pair_n", "before_n", "word_n")
        probability = (pair_n + prior * (F.col("word_n") + 1) / everything) / (F.col("before_n") + prior)
        result = result.drop("score").join(links.groupBy("row").agg(F.sum(F.log10(probability)).alias("score")), "row")
    return result.select("doc_id", F.col("n_tokens").cast("long"), (F.col("n_known") + F.col("more_known")).cast("long").alias("n_known"),
                         F.lit(n_train).cast("long").alias("train_tokens"),
                         (F.col("base") + F.col("more_base")).alias("base_score"), "score")


def lm_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to a model of the documents that are not held out, to tell fluent text from junk."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return score_documents(documents, documents.where(~is_held_out())).select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

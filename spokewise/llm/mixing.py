"""A training mix that draws fixed-length blocks of words from each source by weight."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import WORD_PATTERN, durable, few_rows, read_table, releasing, running_start, text_or_empty

WEIGHTS = (5.0, 2.0, 1.0)


def share_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Split ``total`` by weight; no source gets over ``most`` times its size, and the excess is split again."""
    targets = [0.0] * len(sizes)
    open_ = {k for k, size in enumerate(sizes) if size > 0}
    left = min(total, most * sum(sizes))
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = {k for k in open_ if unit * weights[k] > most * sizes[k]}
        if not full:
            for k in open_:
                targets[k] = unit * weights[k]
            break
        for k in full:
            targets[k] = most * sizes[k]
            left -= targets[k]
        open_ -= full
    return targets


def draw_counts(slots: list[int], slots_per_shard: int, seed: int) -> Iterator[np.ndarray]:
    """Slots of each source in every output shard: multinomial draws by what each source still has to give.

    What a draw takes beyond a source's rest is drawn again from the others, so
    the shards together hold exactly ``slots``.
    """
    rng, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    while left.sum():
        counts, missing = np.zeros_like(left), min(slots_per_shard, int(left.sum()))
        while missing:
            rest = left - counts
            counts = np.minimum(left, counts + rng.multinomial(missing, rest / rest.sum()))
            missing = min(slots_per_shard, int(left.sum())) - int(counts.sum())
        yield counts
        left -= counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, applied to ``index``.

    A four-round Feistel network permutes the next power of four; values outside
    the range are sent through it again until they fall inside.
    """
    index, size, key = (np.asarray(x).astype(np.uint64) for x in (index, size, key))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(np.float64)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.copy(), np.ones(len(index), dtype=bool)
    while todo.any():
        value, h, m, k = out[todo], half[todo], mask[todo], key[todo]
        left, right = value >> h, value & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo &= out >= size
    return out.astype(np.int64)


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                block_words: int = 128, slots_per_shard: int = 1 << 14, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Mix the sources of ``documents`` to target weights; return (documents' sizes, spans of the mix).

    Sources in code point order, null last, take ``weights`` in turn and share
    ``share`` times all words, none over ``most`` times its own. The words of a
    source, laid end to end, are cut into blocks of ``block_words``. Every output
    shard draws how many blocks it takes from each source, and the slots of a source
    run through pseudorandom permutations of its blocks: none is taken again before
    all were taken once.

    Sizes: row_id, doc_id, row_key, source, size, source_size, target, one row per input
    row. Spans: shard, place (sort by it within the shard), row_id, doc_id, row_key,
    first_word, n_words. row_id links the two; row_key is the hash of doc_id and text,
    to find the text again. The same input gives the same mix. One row per source is
    held by the driver. Null or wordless texts have size 0 and no span; repeated rows
    are taken like different ones. Other input columns are ignored.
    """
    spark = documents.sparkSession
    rows = durable(documents.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                                    F.xxhash64("doc_id", "text").alias("row_key"), "source",
                                    F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")))
    by_source = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in by_source if s is not None)) + ([None] if None in by_source else [])
    sizes = [by_source[s] for s in names]
    targets = share_targets(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(sizes), most)
    blocks = [-(-size // block_words) for size in sizes]
    slots = [min(int(most * n), round(t / size * n)) if size else 0 for t, size, n in zip(targets, sizes, blocks)]
    sources = spark.createDataFrame([(k, *x) for k, x in enumerate(zip(names, sizes, targets))],
                                    "source_no int, name string, source_size long, target double")
    rows = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name")

    draws, taken = [], np.zeros(len(names), dtype=np.int64)
    for shard, counts in enumerate(draw_counts(slots, slots_per_shard, seed)):
        draws += [(shard, k, int(taken[k]), int(n), blocks[k]) for k, n in enumerate(counts) if n]
        taken += counts

    @F.pandas_udf("long")
    def permuted(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size.to_numpy(), key.to_numpy()))

    drawn = (spark.createDataFrame(draws, "shard int, source_no int, first long, n long, blocks long")
             .repartition("shard", "source_no")
             .select("shard", "source_no", "blocks", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
             .withColumn("turn", F.expr("slot div blocks"))
             .select("shard", "source_no", F.xxhash64(F.lit(seed), "source_no", "slot").alias("place"),
                     permuted(F.col("slot") % F.col("blocks"), "blocks",
                              F.abs(F.hash(F.lit(seed), "source_no", "turn").cast("long"))).alias("block")))
    laid = running_start(rows.where("size > 0"), "source_no", "size", ["doc_id", "row_key"], "start")
    last = F.col("start") + F.col("size") - 1
    pieces = (laid.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"),
                                                            F.floor(last / block_words).cast("long"))))
              .withColumn("from", F.greatest("start", F.col("block") * block_words))
              .select("source_no", "block", "row_id", "doc_id", "row_key", (F.col("from") - F.col("start")).alias("first_word"),
                      (F.least(last + 1, (F.col("block") + 1) * block_words) - F.col("from")).alias("n_words")))
    # The slots come from a small table of counts, so Spark would take them for small enough to broadcast.
    spans = drawn.hint("merge").join(pieces, ["source_no", "block"]).select(
        "shard", "place", "row_id", "doc_id", "row_key", "first_word", "n_words")
    return rows.drop("source_no"), spans


def take_spans(documents: DataFrame, spans: DataFrame, texts_at_once: int = 256) -> DataFrame:
    """The texts of ``spans`` as rows with the columns of ``documents``, cut at words.

    ``text`` keeps the white space between its words, ``n_chars`` (if there) becomes its
    length, and all else is the document's own. A document appears once for each span.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Few texts at a time: a whole batch of them, their words and their spans would fill the worker's memory.
        for batch in few_rows(batches, texts_at_once):
            rows, texts = [], []
            for row, (text, taken) in enumerate(zip(batch["text"].to_pylist(), batch["taken"].to_pylist())):
                words = [word.span() for word in re.finditer(WORD_PATTERN, text)]
                for span in taken:
                    rows.append(row)
                    texts.append(text[words[span["first_word"]][0]:words[span["first_word"] + span["n_words"] - 1][1]])
            new = {"text": texts, "n_chars": [len(text) for text in texts]}
            yield pa.RecordBatch.from_arrays([pa.array(new[name], batch[name].type) if name in new else batch[name].take(pa.array(rows, pa.int64()))
                                              for name in names], names=names)

    names = documents.columns
    taken = spans.groupBy("row_key").agg(F.collect_list(F.struct("first_word", "n_words")).alias("taken"))
    once = documents.withColumn("row_key", F.xxhash64("doc_id", "text"))
    if documents.select("doc_id").distinct().count() < documents.count():
        once = once.dropDuplicates(["row_key"])
    return (once.join(taken, "row_key").select(*documents.columns, "taken")
            .mapInArrow(releasing(cut), documents.schema))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, next to its source's size and target."""
    sizes, spans = mix_sources(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
    taken = spans.groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    return (sizes.join(taken, "row_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))

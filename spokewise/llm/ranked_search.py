"""Ranked lexical search: the best documents for each query text, found in tries of the documents' query terms."""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table

# A term is a run of ASCII letters and digits and of characters beyond ASCII, A-Z lower-cased.
# In UTF-8 all bytes of the latter are above 127, so texts can be cut as bytes.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
ITEMS_PER_PASS = 1_000
DOCUMENTS_PER_TRIE = 8_000


def text_terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def restricted_vectors(documents: DataFrame, terms: list[bytes]) -> DataFrame:
    """doc_id, n_terms (all terms of the text) and the text's counts of ``terms`` as (number, tf) arrays."""
    numbers = documents.sparkSession.sparkContext.broadcast({term: k for k, term in enumerate(terms)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times = [], [], []
            for text in batch.column("text"):
                own = text_terms(text.as_py())
                counts = Counter(map(numbers.value.get, own))
                counts.pop(None, None)
                sizes.append(len(own))
                found.append(list(counts))
                times.append(list(counts.values()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int32()))], names=["doc_id", "n_terms", "terms", "tfs"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, tfs array<int>")


class Node:
    """A subtree of the trie: for each term its greatest tf in there, the least m, and children or the documents of a leaf."""

    __slots__ = ("tfs", "m", "children", "doc_ids")

    def __init__(self, tfs: dict[int, int], m: int, children: list[Node] | None = None, doc_ids: list[int] | None = None):
        self.tfs, self.m, self.children, self.doc_ids = tfs, m, children, doc_ids


def _subtree(children: list[Node]) -> Node:
    if len(children) == 1:
        return children[0]
    tfs: dict[int, int] = {}
    for child in children:
        for term, tf in child.tfs.items():
            if tf > tfs.get(term, 0):
                tfs[term] = tf
    return Node(tfs, min(child.m for child in children), children)


def _shared(a: tuple, b: tuple) -> int:
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def build_trie(vectors: list[tuple[int, int, dict[int, int]]]) -> Node:
    """Trie over (doc_id, m, tf by term) vectors whose terms are numbered from the most frequent on.

    Vectors lie along their terms in that order, so those that share frequent terms share a
    path; a path without branches is one node. Equal vectors share a leaf.
    """
    leaves: dict[tuple, list[int]] = {}
    for doc_id, m, tfs in vectors:
        path = tuple(sorted(tfs))
        leaves.setdefault((path, tuple(map(tfs.get, path)), m), []).append(doc_id)
    rows = sorted(leaves)
    branches: list[tuple[int, list[Node]]] = [(0, [])]  # open nodes from the root down: (terms on the path, children)
    for k, (path, tfs, m) in enumerate(rows):
        node = Node(dict(zip(path, tfs)), m, doc_ids=sorted(leaves[path, tfs, m]))
        below = _shared(path, rows[k + 1][0]) if k + 1 < len(rows) else 0
        while branches[-1][0] > below:
            depth, children = branches.pop()
            children.append(node)
            node = _subtree(children)
        if branches[-1][0] < below:
            branches.append((below, []))
        branches[-1][1].append(node)
    return _subtree(branches[0][1]) if rows else Node({}, 0, [])


def search_trie(root: Node, weights: list[tuple[int, int]], best: list[tuple[int, int]], most: int) -> None:
    """Add the documents of a trie to ``best``, a heap of the ``most`` best (score, -doc_id), for (term, weight) pairs.

    The score grows with tf and falls with m, so scoring a subtree's greatest tfs with its least m
    bounds all its documents. The search goes depth first, best bound first, and leaves out subtrees that
    can't reach the heap. A leaf's bound is its score.
    """
    def bound(node: Node, weights: list[tuple[int, int]]) -> int:
        total, tfs, m = 0, node.tfs, 20 * node.m
        for term, weight in weights:
            tf = tfs.get(term)
            if tf:
                total += weight * (1_000_000_000 * tf // (1000 * tf + m))
        return total

    pending = [(bound(root, weights), root, weights)]
    while pending:
        score, node, weights = pending.pop()
        least = best[0][0] if len(best) == most else 1
        if score < least:
            continue
        if node.children is None:
            for doc_id in node.doc_ids[:most]:
                if len(best) < most:
                    heapq.heappush(best, (score, -doc_id))
                else:
                    heapq.heappushpop(best, (score, -doc_id))
            continue
        weights = [pair for pair in weights if pair[0] in node.tfs]
        scored = [(bound(child, weights), child) for child in node.children]
        scored.sort(key=lambda pair: pair[0])
        pending.extend((score, child, weights) for score, child in scored if score >= least)


def _top(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best rows of every item; first among shares of its rows, so that no task sorts all of them."""
    for keys in (["item", "share"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found


def _search(documents: DataFrame, items: list[tuple[int | None, set[bytes]]], most: int) -> DataFrame:
    spark = documents.sparkSession
    terms = sorted(set().union(*(own for _, own in items)))
    vectors = durable(restricted_vectors(documents, terms))
    n_documents, n_all = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    frequency = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    # Numbered from the most frequent term on.
    order = {term: k for k, term in enumerate(sorted(frequency, key=lambda t: (-frequency[t], t)))}
    numbers = {terms[t]: k for t, k in order.items()}
    weights = {order[t]: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for t, df in frequency.items()}
    queries = [[(numbers[term], weights[numbers[term]]) for term in sorted(own) if term in numbers] for _, own in items]
    shared = spark.sparkContext.broadcast((order, queries))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, queries = shared.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_PER_TRIE):
                rows = batch.slice(start, DOCUMENTS_PER_TRIE).to_pylist()
                root = build_trie([(r["doc_id"], 50 + 50 * r["n_terms"] * n_documents // n_all,
                                    {order[term]: tf for term, tf in zip(r["terms"], r["tfs"])}) for r in rows])
                for own, heap in zip(queries, best):
                    search_trie(root, own, heap, most)
        rows = [(item, -doc_id, score) for item, heap in enumerate(best) for score, doc_id in heap]
        yield pa.record_batch([pa.array(column, pa.int64()) for column in (zip(*rows) if rows else ([], [], []))],
                              names=["item", "doc_id", "score"])

    held = vectors.where("doc_id is not null and size(terms) > 0").select("doc_id", "n_terms", "terms", "tfs")
    found = held.mapInArrow(search, "item long, doc_id long, score long").withColumn("share", F.spark_partition_id() % 64)
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(items)], "item long, item_id long")
    return _top(found, most).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """item_id, rank, doc_id, score: the ``most`` best documents (doc_id, text) for each query of ``items`` (item_id, text).

    Scores weigh rare terms, more occurrences with less and less gain, and discount long
    documents. Ranks start from 1, equal scores go by doc_id, and documents without a term of
    the item have no row. A null text has no terms. Items that share an item_id (or lack
    one) are one query. Documents without doc_id count in the statistics but aren't ranked;
    rows that share a doc_id are ranked each on its own.

    The driver holds at most ``ITEMS_PER_PASS`` queries at a time; more are searched in several passes.
    """
    spark = documents.sparkSession
    passes = math.ceil(items.select("item_id").distinct().count() / ITEMS_PER_PASS)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(passes):
        own: dict[int | None, set[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).select("item_id", "text").toLocalIterator():
            own.setdefault(row["item_id"], set()).update(text_terms(row["text"]))
        found = _search(documents, list(own.items()), most)
        ranked = found if passes == 1 else ranked.union(found)
    return ranked


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for every benchmark item, to see where its passages or their wording turn up."""
    return rank_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                          read_table(spark, tables_dir, "benchmark", "item_id", "text"))

"""Documents whose word shingles overlap: an exact Jaccard self-join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table, releasing, text_or_empty
from spokewise.llm.components import connected_components
from spokewise.llm.hashes import mix, shingle_sets
from spokewise.operators.joins import broadcast_if_bounded

# Weight of the longest list in the choice of how many lists are probed instead of merged.
PROBE_WEIGHT = 0.0085
# Accepted probability that two linked sets share no segment (see SizeBands).
MISS = 1e-15


class SizeBands:
    """Ranges of set sizes, and into how many segments the sets of a range are dealt.

    Two linked sets differ in a bounded number of shingles. Dealt into more segments
    than that, they agree in a whole segment, so a hash per segment brings every
    linked pair together. Large sets need fewer segments: dealt out by hash, the
    differences leave many untouched, and with the number chosen here all are hit with
    a probability below ``MISS``, less than that of two hashes being equal by chance.
    """

    def __init__(self, percent: int, growth: float = 1.7):
        self.percent = percent
        firsts = [1]
        while firsts[-1] < 1 << 31:
            firsts.append(max(firsts[-1] + 1, int(firsts[-1] * growth)))
        self.firsts = np.array(firsts)

    def of(self, size: int) -> list[int]:
        """Bands in which a set of ``size`` can meet a linked set of at most its size."""
        band = int(np.searchsorted(self.firsts, size, side="right")) - 1
        bands = [band]
        while band > 0 and 100 * (int(self.firsts[band]) - 1) >= self.percent * size:
            band -= 1
            bands.append(band)
        return bands

    @lru_cache(maxsize=None)
    def segments(self, band: int) -> tuple[int, int]:
        """(segments, empty ones that a set may have without naming them); 0 where only equal sets link."""
        most = (int(self.firsts[band + 1]) - 1) * (100 - self.percent) // self.percent
        if not most:
            return 0, 0
        least = int(self.firsts[band])
        spare = int((most + 1) * min(0.2, 2 * np.exp(-least / (most + 1))))
        enough = np.arange(1, most + 2 + spare)
        untouched = np.exp(-most / enough) * (1 - np.exp(-least * self.percent / 100 / enough))
        enough = enough[enough * np.log1p(-untouched) <= np.log(MISS)]
        # Without the guarantee of a common segment, empty ones need no name.
        return (int(enough[0]), int(enough[0])) if len(enough) else (most + 1 + spare, spare)

    def signatures(self, shingles: np.ndarray) -> np.ndarray:
        """A hash of each segment of a set, for each of its bands."""
        found = [np.zeros(0, dtype=np.uint64)]
        for band in self.of(len(shingles)) if len(shingles) else []:
            segments, spare = self.segments(band)
            if segments:
                own = (mix(shingles + np.uint64(band)) % np.uint64(segments)).astype(np.int64)
                order = np.argsort(own, kind="stable")
                seen, first = np.unique(own[order], return_index=True)
                sums = np.zeros(segments, dtype=np.uint64)
                sums[seen] = np.add.reduceat(shingles[order], first)
                named = np.arange(segments) if segments - len(seen) > spare else seen
                found.append(mix(sums[named] + mix((named + (band << 32)).astype(np.uint64))))
        return np.concatenate(found)


def links_by_overlap(queries: list[np.ndarray], indexed: list[np.ndarray], percent: int,
                     same: bool) -> Iterator[tuple[int, np.ndarray]]:
    """For each query set, the indexed sets that share ``percent`` of the union with it.

    T-occurrence search over inverted lists: the short lists of a query's shingles are
    merged by counting, the long ones only probed by binary search for the sets that
    can still reach the required overlap. With ``same`` the two lists are one, and each
    set is compared with those before it.
    """
    sizes = np.array([len(x) for x in indexed])
    tokens, token_of = np.unique(np.concatenate(indexed), return_inverse=True)
    owner = np.repeat(np.arange(len(indexed)), sizes)
    order = np.argsort(token_of, kind="stable")
    owners, postings = owner[order], token_of[order] * len(indexed) + owner[order]
    first = np.searchsorted(token_of[order], np.arange(len(tokens) + 1))
    lengths = np.diff(first)
    for row, query in enumerate(queries):
        if len(query) and len(tokens):
            place = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
            lists = place[tokens[place] == query]
            lists = lists[np.argsort(lengths[lists], kind="stable")]
            needed = -(-percent * len(query) // 100)
            if len(lists) >= needed:
                long = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log2(lengths[lists[-1]] + 1) + 1)))
                short, probed = lists[:len(lists) - long], lists[len(lists) - long:]
                merged = np.concatenate([owners[first[k]:first[k + 1]] for k in short])
                counts = np.bincount(merged, minlength=len(indexed))
                fits = (100 * np.minimum(sizes, len(query)) >= percent * np.maximum(sizes, len(query)))
                found = np.flatnonzero((counts >= needed - long) & fits)
                found = found[found < row] if same else found
                if len(found):
                    wanted = probed[:, None] * len(indexed) + found[None, :]
                    at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                    overlap = counts[found] + (postings[at] == wanted).sum(axis=0)
                    found = found[100 * overlap >= percent * (sizes[found] + len(query) - overlap)]
                    if len(found):
                        yield row, found


def parity_sketch(shingles: np.ndarray, bits: int) -> bytes:
    """Whether an odd number of shingles falls on each of ``bits`` places, a multiple of 64.

    The places in which two sketches differ are at most as many as the shingles that only one of the sets has.
    """
    counts = np.bincount((mix(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def may_link(sketches: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Places of the sets that the sketches don't prove to share less than ``percent`` of the union with one set."""
    apart = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return np.flatnonzero((100 + percent) * apart <= (100 - percent) * (sizes + size))


def join_shingles(documents: DataFrame, words: int = 3, percent: int = 90, block_shingles: int = 1 << 20,
                  block_bytes: int = 1 << 20) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` of their union.

    1. Documents with equal sets form a class, stood for by its smallest doc_id.
    2. Sets that agree in a segment (see SizeBands) fall into one neighbourhood. Common phrases
       chain unlike sets, the more the larger the corpus. So a neighbourhood of more than
       ``block_shingles`` is parted again, by small sketches that rule out most pairs; these
       are compared in blocks of about ``block_bytes``.
    3. Within a neighbourhood, cut into blocks of about ``block_shingles``, an overlap
       search finds every link; each block reports a count per document and a spanning
       forest, never all pairs.

    Returns one row per input row: doc_id, n_shingles, n_links (other rows linked
    directly) and component_id, the smallest doc_id that links reach. A null text or one
    without words has no shingle and links with nothing. Rows of a null doc_id have a
    null component and are not compared. Rows that share an id count as one document.
    """
    bands = SizeBands(percent)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(len(x), int(mix(x ^ np.uint64(words)).sum(dtype=np.uint64).astype(np.int64)))
                    for x in shingle_sets(batch["text"], words)]
            yield pd.DataFrame(sets, columns=["n_shingles", "set_hash"]).assign(doc_id=list(batch["doc_id"]))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [bands.signatures(x) for x in shingle_sets(batch["text"], words)]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found]).astype(np.int64)
            signatures, first, place = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
            # A signature leaves the batch once; documents that share it here are tied by a key of their own.
            heads = ids[first]
            tied = np.unique(np.stack([heads[place], ids], axis=1)[heads[place] != ids], axis=0)
            keys = mix(mix(tied[:, 0].astype(np.uint64)) + tied[:, 1].astype(np.uint64))
            yield pd.DataFrame({"signature": np.concatenate([signatures, keys, keys]).astype(np.int64),
                                "doc_id": np.concatenate([heads, tied[:, 0], tied[:, 1]])})

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc_id, component, band, len(x), parity_sketch(x, 64 * (1 + int(bands.firsts[band + 1]) // 64)))
                     for doc_id, component, x in zip(batch["doc_id"], batch["component"], shingle_sets(batch["text"], words))
                     if len(x) for band in bands.of(len(x))]
            yield pd.DataFrame(found, columns=["doc_id", "component", "band", "size", "sketch"])

    def part(group: pd.DataFrame) -> pd.DataFrame:
        same = group["low"].iat[0] == group["high"].iat[0]
        one, other = (group[group["block"] == group[side].iat[0]] for side in ("low", "high"))
        if one.empty or other.empty:
            return pd.DataFrame({"a": [], "b": []})
        ids, sizes = other["doc_id"].to_numpy(), other["size"].to_numpy()
        own, sketches = (np.frombuffer(b"".join(x["sketch"]), dtype=np.uint64).reshape(len(x), -1) for x in (one, other))
        # The smallest id met so far stands for each set, which leaves one link for each set and step.
        heads, links = ids.copy(), []
        for row, (doc_id, size) in enumerate(zip(one["doc_id"], one["size"])):
            end = row if same else len(ids)
            found = may_link(sketches[:end], sizes[:end], own[row], size, percent)
            if len(found):
                met = np.unique(heads[found])
                links.append(np.stack([np.full(len(met), doc_id), met], axis=1))
                least = min(doc_id, met[0])
                heads[found] = least
                if same:
                    heads[row] = least
        links = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), dtype=np.int64)
        return pd.DataFrame(links, columns=["a", "b"])

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shingles=[x.tobytes() for x in shingle_sets(batch["text"], words)]).drop(columns="text")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        same = group["low"].iat[0] == group["high"].iat[0]
        one, other = (group[group["block"] == group[side].iat[0]] for side in ("low", "high"))
        ids = [x["doc_id"].to_numpy() for x in (one, other)]
        copies = [x["copies"].to_numpy() for x in (one, other)]
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in own["shingles"]] for own in (one, other)]
        counts = [np.zeros(len(x), dtype=np.int64) for x in ids]
        root = list(range(len(ids[0]) + len(ids[1])))

        def find(node: int) -> int:
            while root[node] != node:
                root[node] = root[root[node]]
                node = root[node]
            return node

        for row, found in links_by_overlap(sets[0], sets[1], percent, same) if len(ids[0]) and len(ids[1]) else ():
            counts[0][row] += copies[1][found].sum()
            counts[1][found] += copies[0][row]
            for k in found:
                a, b = find(row), find(int(k) + (0 if same else len(ids[0])))
                root[max(a, b)] = min(a, b)
        if same:
            ids, counts = ids[:1], [counts[0] + counts[1]]
        nodes, linked = np.concatenate(ids), np.concatenate(counts)
        kept = np.flatnonzero(linked)
        return pd.DataFrame({"doc_id": nodes[kept], "head": nodes[[find(k) for k in kept]], "n_links": linked[kept]})

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    rows = durable(texts.mapInPandas(releasing(profile), "n_shingles long, set_hash long, doc_id long"))
    classes = durable(rows.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "set_hash")
                      .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    texts = texts.where("doc_id is not null")
    previous = F.lag("doc_id").over(Window.partitionBy("signature").orderBy("doc_id"))
    near = connected_components(texts.mapInPandas(releasing(sign), "signature long, doc_id long")
                                .select(F.col("doc_id").alias("a"), previous.alias("b")).where("b is not null"))
    members = classes.join(near, F.col("first_id") == F.col("id")).select(
        F.col("first_id").alias("doc_id"), "component", "n_shingles", "copies")

    def sized(members: DataFrame) -> DataFrame:
        totals = members.groupBy("component").agg(F.sum("n_shingles").alias("total"), F.count("*").alias("sets")).where("sets > 1")
        return members.join(totals, "component")

    members = durable(sized(members))
    chained = members.where(F.col("total") > block_shingles).drop("total", "sets")
    if not chained.isEmpty():
        sketches = durable(texts.join(broadcast_if_bounded(chained.select("doc_id", "component").distinct()), "doc_id")
                           .mapInPandas(releasing(sketch), "doc_id long, component long, band int, size long, sketch binary"))
        dealt = sketches.groupBy("component", "band").agg(F.ceil(F.sum(F.length("sketch")) / block_bytes).cast("int").alias("blocks"))
        pairs = (sketches.join(F.broadcast(dealt), ["component", "band"]).withColumn("block", F.pmod(F.hash("doc_id"), "blocks"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                 .select("component", "band", "doc_id", "size", "sketch", "block", F.least("block", "other").alias("low"),
                         F.greatest("block", "other").alias("high")))
        parted = connected_components(pairs.groupBy("component", "band", "low", "high").applyInPandas(part, "a long, b long"))
        chained = chained.drop("component").join(parted, F.col("doc_id") == F.col("id")).select("doc_id", "component", "n_shingles", "copies")
        members = members.where(F.col("total") <= block_shingles).unionByName(sized(chained))
    members = (members
               .withColumn("blocks", F.ceil(F.col("total") / block_shingles).cast("int"))
               .select("doc_id", "component", "copies", "blocks", F.pmod(F.hash("doc_id"), "blocks").alias("block")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = durable(
        texts.join(broadcast_if_bounded(members), "doc_id")
        .mapInPandas(releasing(shingles), "doc_id long, component long, copies long, blocks int, block int, shingles binary")
        .withColumn("other", other)
        .select("doc_id", "component", "copies", "block", "shingles", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
        .groupBy("component", "low", "high").applyInPandas(search, "doc_id long, head long, n_links long"))
    linked = connected_components(found.select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    direct = found.groupBy("doc_id").agg(F.sum("n_links").alias("near_links"))
    classes = (classes.join(linked, F.col("first_id") == F.col("id"), "left")
               .join(direct, F.col("first_id") == F.col("doc_id"), "left")
               .select("n_shingles", "set_hash", F.coalesce("component", "first_id").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("near_links", F.lit(0))).alias("near_links")))
    return (rows.join(classes, ["n_shingles", "set_hash"], "left")
            .select("doc_id", "n_shingles", F.coalesce("near_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's links by 3-word shingles that share 90% of their union."""
    joined = join_shingles(read_table(spark, tables_dir, "documents", "doc_id", "text"), words=3, percent=90)
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")

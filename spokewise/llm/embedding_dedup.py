"""Near-duplicate embeddings: cells by spherical k-means, exact cosine comparison within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table
from spokewise.llm.components import connected_components


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Unit centroids of ``cells`` groups of the unit ``vectors`` (fewer if there are fewer vectors)."""
    rng = np.random.default_rng(seed)
    centroids = vectors[rng.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(part @ centroids.T).argmax(axis=1) for part in np.array_split(vectors, 1 + len(vectors) // 4096)])
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def cells_near(vectors: np.ndarray, centroids: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell of each unit vector, matrix of the cells in which a vector this similar may be at home).

    Vectors of such a cosine lie within a known distance. If one is nearest to another
    centroid, the first is at most that distance from the border between the two cells.
    """
    products = vectors @ centroids.T
    home = products.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centroids @ centroids.T))
    reach = np.sqrt(2 - 2 * least_cosine) + 1e-6
    return home, products[np.arange(len(home)), home][:, None] - products <= reach * apart[home] + 1e-9


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(list(vectors), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_vectors(embeddings: DataFrame, least_cosine: float = 0.98, sample_rows: int = 20_000,
                 cell_rows: int = 1 << 14, most_cells: int = 1024, block_numbers: int = 1 << 20) -> DataFrame:
    """Link vectors of equal label and a cosine of at least ``least_cosine``.

    Centroids are fitted on at most ``sample_rows`` distinct vectors, chosen by hash;
    every vector is then compared. It is at home in its nearest cell and a guest in those
    where a vector as similar could be at home, so no link is lost at a border. Vectors
    that don't gather in groups would be guests almost everywhere; they stay in one cell. A cell is
    compared in blocks of at most ``cell_rows`` vectors and about ``block_numbers`` numbers; each
    pair of blocks returns counts and a spanning forest.

    Returns one row per input row: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach) and kept (whether it is that one).
    Vectors that are null, empty, zero or hold null or non-finite numbers, and those
    without label or id, link with nothing. Vectors of different lengths never link.
    Equal vectors are compared once and counted as often as they occur.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = durable(embeddings.select("vec_id", "label", F.when(
        sound & F.col("vec_id").isNotNull() & F.col("label").isNotNull(), vector).alias("embedding"))
        .withColumn("equal", F.when(F.col("embedding").isNotNull(), F.sha2(F.array_join("embedding", ","), 256))))
    distinct = durable(rows.where("embedding is not null").groupBy("label", "equal").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding")))
    cells = min(most_cells, 1 + distinct.count() // cell_rows)
    largest = {r["size"]: r["n"] for r in distinct.groupBy("label", "size").count().groupBy("size").agg(F.max("count").alias("n")).collect()}
    centroids, block_rows = {}, {size: max(1, min(cell_rows, block_numbers // size)) for size in largest}
    for size, rows_of_label in largest.items():
        sample = unit_rows(distinct.where(F.col("size") == size).orderBy(F.xxhash64("equal"), "first_id")
                           .limit(sample_rows).select("embedding").toPandas()["embedding"])
        centroids[size] = spherical_kmeans(sample, cells)
        # A vector is sent to each cell it is near, or else to each block of its label.
        if cells_near(sample[:2048], centroids[size], least_cosine)[1].sum(axis=1).mean() > -(-rows_of_label // block_rows[size]):
            centroids[size] = centroids[size][:1]
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby("size"):
                for start in range(0, len(own), 512):
                    some = own.iloc[start:start + 512]
                    vectors = unit_rows(some["embedding"])
                    home, near = cells_near(vectors, shared.value[size], least_cosine)
                    row, cell = np.nonzero(near)
                    packed = np.array([x.tobytes() for x in vectors], dtype=object)
                    # However many cells a vector is near, little is held at once.
                    step = max(1, block_numbers // size)
                    for first in range(0, len(row), step):
                        at, into = row[first:first + step], cell[first:first + step]
                        yield some.iloc[at].drop(columns="embedding").assign(vector=packed[at], cell=into, at_home=home[at] == into)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        same = group["low"].iat[0] == group["high"].iat[0]
        # Those at home come first: guests are compared with them alone.
        group = group.sort_values("at_home", ascending=False)
        one, other = (group[group["block"] == group[side].iat[0]] for side in ("low", "high"))
        if one.empty or other.empty:
            return pd.DataFrame({"vec_id": [], "head": [], "n_links": []})
        (own, vectors) = (np.frombuffer(b"".join(x["vector"]), dtype=np.float64).reshape(len(x), -1) for x in (one, other))
        (own_ids, own_copies, own_home), (ids, copies, home) = (
            [x[name].to_numpy() for name in ("first_id", "copies", "at_home")] for x in (one, other))
        found = []
        for start in range(0, len(own), 256):
            part = slice(start, start + 256)
            end = len(ids) if own_home[start] else int(home.sum())
            linked = own[part] @ vectors[:end].T >= least_cosine
            if same:
                inside = np.arange(start, min(start + 256, end))
                linked[inside - start, inside] = False
            rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
            if not len(rows):
                continue
            linked = linked[np.ix_(rows, columns)]
            row_ids, column_ids, row_home, column_home = own_ids[part][rows], ids[columns], own_home[part][rows], home[columns]
            # Each vector counts its links where it is at home; within one block, every pair comes up from both sides.
            row_links = np.where(row_home, linked @ copies[columns], 0)
            column_links = np.where(column_home & (not same), own_copies[part][rows] @ linked, 0)
            # The smallest id spreads along the links until each connected part agrees on it.
            heads, column_heads = row_ids, column_ids
            last = np.iinfo(np.int64).max
            while True:
                spread = np.minimum(heads, np.where(linked, column_heads, last).min(axis=1))
                column_spread = np.minimum(column_heads, np.where(linked, spread[:, None], last).min(axis=0))
                if (spread == heads).all() and (column_spread == column_heads).all():
                    break
                heads, column_heads = spread, column_spread
            found.append(pd.DataFrame({"vec_id": np.concatenate([row_ids, column_ids]), "head": np.concatenate([heads, column_heads]),
                                       "n_links": np.concatenate([row_links, column_links])}))
        return pd.concat(found) if found else pd.DataFrame({"vec_id": [], "head": [], "n_links": []})

    placed = durable(distinct.select("label", "size", "first_id", "copies", "embedding").mapInPandas(
        assign, "label long, size int, first_id long, copies long, vector binary, cell long, at_home boolean"))
    rows_in_block = F.least(F.lit(cell_rows), F.greatest(F.lit(1), F.floor(F.lit(block_numbers) / F.col("size"))))
    blocks = placed.groupBy("label", "size", "cell").agg(F.count("*").alias("n")).withColumn("blocks", F.ceil(F.col("n") / rows_in_block).cast("int"))
    # Each vector goes to the tasks that compare its block with itself or another.
    found = durable(placed.join(blocks.drop("n"), ["label", "size", "cell"]).withColumn("block", F.pmod(F.hash("first_id"), "blocks"))
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                    .select("label", "size", "cell", "first_id", "copies", "vector", "at_home", "block",
                            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
                    .groupBy("label", "size", "cell", "low", "high").applyInPandas(compare, "vec_id long, head long, n_links long"))
    linked = connected_components(found.select(F.col("vec_id").alias("a"), F.col("head").alias("b")))
    direct = found.groupBy("vec_id").agg(F.sum("n_links").alias("near_links"))
    classes = (distinct.select("label", "equal", "first_id", "copies")
               .join(linked, F.col("first_id") == F.col("id"), "left")
               .join(direct, F.col("first_id") == F.col("vec_id"), "left")
               .select("label", "equal", F.coalesce("component", "first_id").alias("component"),
                       (F.col("copies") - 1 + F.coalesce("near_links", F.lit(0))).alias("links")))
    return (rows.drop("embedding").join(classes, ["label", "equal"], "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links, group and whether it represents the group."""
    return link_vectors(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))

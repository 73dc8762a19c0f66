"""Shards of near-equal bytes that never separate equal texts."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm.common import durable, read_table, running_start, text_or_empty


def difference_partition(sizes: list[int], parts: int) -> list[int]:
    """Part of each item, by Karmarkar-Karp differencing into ``parts`` parts.

    Every item starts as its own partial partition. The two with the largest
    spread between their parts are combined largest against smallest until one
    is left.
    """
    heap = []
    for item, size in enumerate(sizes):
        sums = [0] * (parts - 1) + [size]
        heap.append((-size if parts > 1 else 0, item, sums, [[] for _ in range(parts - 1)] + [[item]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        merged = sorted(((a + b, left + right) for a, b, left, right
                         in zip(sums, reversed(other_sums), members, reversed(other_members))), key=lambda x: x[0])
        least = merged[0][0]
        heapq.heappush(heap, (least - merged[-1][0], order, [total - least for total, _ in merged],
                              [items for _, items in merged]))
    part_of = [0] * len(sizes)
    for part, items in enumerate(heap[0][3] if heap else []):
        for item in items:
            part_of[item] = part
    return part_of


def shard_documents(documents: DataFrame, shards: int = 8, parcels: int = 4096) -> DataFrame:
    """Assign every document to a shard so that the shards hold near-equal bytes.

    Documents of equal text form a group that stays together. A group of at least
    1/``parcels`` of all bytes is a parcel of its own; the other groups are hashed
    into ``parcels`` parcels. So at most 2 * ``parcels`` sizes reach the
    differencing, however large the corpus is.

    A document counts its UTF-8 bytes plus 1; a null text counts as empty. Returns
    one row per input row: doc_id, size, text_crc32, shard and slot, the row's
    gapless position in its shard. Repeated and null ids are kept as rows. An empty
    input gives an empty result.
    """
    spark = documents.sparkSession
    text = text_or_empty()
    rows = durable(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies")))
    groups = rows.groupBy("copies").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("bytes") >= F.lit(total / parcels)
    sizes = (groups.groupBy(large.alias("alone"),
                            F.when(large, F.col("copies")).otherwise(F.pmod("copies", F.lit(parcels))).alias("parcel"))
             .agg(F.sum("bytes").alias("bytes")).orderBy("alone", "parcel").collect())
    part_of = difference_partition([r["bytes"] for r in sizes], shards)
    placed = [(r["alone"], r["parcel"], part) for r, part in zip(sizes, part_of)]
    alone = spark.createDataFrame([x[1:] for x in placed if x[0]], "copies long, shard_alone int")
    shared = spark.createDataFrame([x[1:] for x in placed if not x[0]], "parcel long, shard_shared int")
    sharded = (rows.withColumn("parcel", F.pmod("copies", F.lit(parcels)))
               .join(F.broadcast(alone), "copies", "left").join(F.broadcast(shared), "parcel", "left")
               .select("doc_id", "size", "text_crc32", F.coalesce("shard_alone", "shard_shared").alias("shard"),
                       F.lit(1).alias("one")))
    return running_start(sharded, "shard", "one", ["doc_id", "text_crc32", "size"], "slot").drop("one")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 8 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))

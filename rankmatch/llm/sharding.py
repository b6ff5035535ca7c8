"""Splitting documents into shards of near-equal bytes, equal texts together.

Groups of equal texts are items for best-fit-decreasing bin packing: largest
first, each enters the shard with the least room that still holds it, found in a
balanced tree. Only large groups are items of their own; there can't be many of
them. The others are dealt by hash into bundles, most of a few thousandths of a
shard and some far smaller to fill the last gaps, so the packing itself stays small
at any size of the corpus.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read, written

SHARDS = 8
# Items per shard: a group of over 1/512 of a shard is packed on its own.
GRAIN = 512

Node = list  # [key, priority, left, right]


def split(node: Node | None, key: tuple) -> tuple[Node | None, Node | None]:
    """Parts of the tree below ``key`` and from it on."""
    if node is None:
        return None, None
    if node[0] < key:
        node[3], right = split(node[3], key)
        return node, right
    left, node[2] = split(node[2], key)
    return left, node


def merge(left: Node | None, right: Node | None) -> Node | None:
    """One tree of two, all of ``left`` before all of ``right``; higher priorities stay on top."""
    if left is None or right is None:
        return left or right
    if left[1] > right[1]:
        left[3] = merge(left[3], right)
        return left
    right[2] = merge(left, right[2])
    return right


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item, items given in decreasing size.

    The tree holds (room, bin). An item larger than ``capacity`` gets a bin alone.
    """
    tree, bins, out = None, 0, []
    chance = random.Random(0)
    for size in sizes:
        low, high = split(tree, (size, -1))
        if high is None:
            (room, own), bins = (capacity, bins), bins + 1
        else:
            first = high
            while first[2] is not None:
                first = first[2]
            room, own = first[0]
            _, high = split(high, (room, own + 1))
        tree = merge(low, high)
        if room > size:
            before, after = split(tree, (room - size, own))
            tree = merge(merge(before, [(room - size, own), chance.random(), None, None]), after)
        out.append(own)
    return out


def equal_fit(sizes: list[int], bins: int) -> list[int]:
    """Best fit at the smallest capacity for which at most ``bins`` bins are needed."""
    low, high = max([-(-sum(sizes) // bins), *sizes[:1]]), 2 * max([-(-sum(sizes) // bins), *sizes[:1]])
    found = best_fit(sizes, high)
    while low < high:
        middle = (low + high) // 2
        trial = best_fit(sizes, middle)
        if max(trial, default=0) < bins:
            found, high = trial, middle
        else:
            low = middle + 1
    return found


def shard(docs: DataFrame, shards: int = SHARDS, capacity: int | None = None) -> DataFrame:
    """A shard and a place in it for every row of ``docs`` (``doc_id, text``; other columns are ignored).

    A row's size is its text's UTF-8 bytes plus one for a separator; a null text
    counts as empty. With ``capacity`` (bytes a shard may hold) the number of shards
    is kept small; otherwise there are ``shards`` of near-equal bytes. Rows of equal
    text share a shard, so a text whose copies exceed a shard's part makes that shard
    larger. Returns ``doc_id, size, text_crc32, shard, slot``; slots count from 0
    without gaps. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = written(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("hash"), F.spark_partition_id().alias("part")))
    same = ["hash", "text_crc32", "size"]
    groups = rows.groupBy(*same).agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    grains = GRAIN * (shards if capacity is None else max(1, -(-total // capacity)))
    large = F.col("bytes") * grains > total
    # One bundle's part of the hashes is dealt out once more, over as many fine bundles.
    deal = F.pmod(F.xxhash64("hash", "text_crc32"), F.lit(grains))
    bundle = F.when(deal > 0, deal).otherwise(-F.pmod(F.xxhash64("text_crc32", "hash"), F.lit(grains)))
    own = [(r["bytes"], *(r[c] for c in same), None) for r in groups.where(large).collect()]
    dealt = groups.where(~large).groupBy(bundle.alias("bundle")).agg(F.sum("bytes").alias("bytes")).collect()
    items = sorted(own + [(r["bytes"], None, None, None, r["bundle"]) for r in dealt], key=lambda i: (-i[0], str(i)))
    sizes = [i[0] for i in items]
    bins = equal_fit(sizes, shards) if capacity is None else best_fit(sizes, capacity)
    placed = [(*item[1:], own) for item, own in zip(items, bins)]
    whole = spark.createDataFrame([(*p[:3], p[4]) for p in placed if p[3] is None], "hash long, text_crc32 long, size long, whole int")
    mixed = spark.createDataFrame([(p[3], p[4]) for p in placed if p[3] is not None], "bundle long, mixed int")
    put = (rows.withColumn("bundle", bundle).join(F.broadcast(whole), same, "left").join(F.broadcast(mixed), "bundle", "left")
           .withColumn("shard", F.coalesce("whole", "mixed")))
    # Slots: rows of earlier parts of the table come first; a window holds one part's rows of a shard.
    counts = put.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "hash"))
    return (put.withColumn("place", place).join(counts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    return shard(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

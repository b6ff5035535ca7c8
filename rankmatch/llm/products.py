"""The highest inner products of chosen vectors with all others, exactly.

Queries and vectors are dealt into blocks and shards of bounded size. One task
multiplies a block by a shard as matrices, a tile at a time, and keeps each query's
best of the shard; the lists of a query's shards are then merged in a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .common import read, written

MOST = 10
SCALE = 1024
# Queries of a block and vectors of a shard at most, and the least that is worth a task.
SIDE = 1 << 15
LEAST = 1 << 10
# Numbers in one tile's product, and lists merged at once.
TILE = 1 << 21
FAN_IN = 32
LONG = 2**63 - 1
BEST = pa.list_(pa.struct([("order", pa.int64()), ("vec_id", pa.int64())]))


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down; null if a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    length = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    out = np.zeros((len(lists), max(1, length.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < length[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def best_of_tile(queries: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the ``most`` highest products for each query, highest first, ties to the earlier row, and the products.

    Doubles hold the product and the row in one number as long as it stays under 2^53;
    beyond that Python's integers take over, slower but as exact.
    """
    n, size = len(vectors), lambda m: max(int(m.max()), -int(m.min()), 1)
    exact = n * (queries.shape[1] * size(queries) * size(vectors) + 1) < 2**53
    kind = float if exact else object
    key = (queries.astype(kind) @ vectors.T.astype(kind)) * n + np.arange(n - 1, -1, -1)
    rows = np.arange(len(queries))[:, None]
    near = np.argpartition(key, n - most, axis=1)[:, n - most:] if exact and most < n else np.broadcast_to(np.arange(n), key.shape)
    near = near[rows, np.argsort(-key[rows, near], axis=1)][:, :most]
    return near, key[rows, near] // n


def search_shard(asked: pa.Table, stored: pa.Table, most: int) -> pa.Table:
    """The best vectors of one shard for each query of one block, without the query itself."""
    names = ["query_id", "shard", "best"]
    if not (len(asked) and len(stored)):
        return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], BEST)], names=names)
    stored = stored.sort_by("other_id")
    ids, vectors, own, queries = stored["other_id"].to_numpy(), matrix(stored["other"]), asked["vec_id"].to_numpy(), matrix(asked["numbers"])
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors, lists, step = queries[:, :width], vectors[:, :width], [], max(1, TILE // len(ids))
    for a in range(0, len(own), step):
        near, score = best_of_tile(queries[a:a + step], vectors, min(most + 1, len(ids)))
        other = ids[near] != own[a:a + step, None]
        other &= other.cumsum(1) <= most
        order = np.clip(-score[other], -LONG, LONG).astype(np.int64)
        ends = np.concatenate([[0], other.sum(1).cumsum()])
        lists.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(order), pa.array(ids[near][other])], names=["order", "vec_id"])))
    shard = pa.array(np.full(len(own), stored["shard"][0].as_py()))
    return pa.table([pa.array(own), shard, pa.concat_arrays(lists).cast(BEST)], names=names)


def merged(lists: DataFrame, shards: int, most: int) -> DataFrame:
    """One list for each query: every level merges up to ``FAN_IN`` lists, so no task holds more."""
    while shards > 1:
        shards = -(-shards // FAN_IN)
        lists = (lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, most).alias("best")))
    return lists


def top_products(vectors: DataFrame, asks: Column, most: int = MOST, scale: int = SCALE, side: int = SIDE) -> DataFrame:
    """The ``most`` other vectors with the highest inner product for each row for which ``asks`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored except in ``asks``.
    Components are multiplied by ``scale`` and rounded down first. Returns ``query_id, rank``
    (from 1)``, vec_id, score``, ties by the smaller vec_id; all others if there are fewer.
    Null vectors, those with null or non-finite components and rows without an id take
    no part. Of rows with one id the smallest vector counts. A shorter vector counts as
    ending in zeros. Scores beyond a 64-bit number are set to its limits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("numbers"),
                          F.coalesce(asks, F.lit(False)).alias("asks")).where("vec_id is not null and numbers is not null")
    rows = written(rows.groupBy("vec_id").agg(F.min("numbers").alias("numbers"), F.max("asks").alias("asks")))
    n, queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards = max(-(-n // side), min(spark.sparkContext.defaultParallelism, -(-n // LEAST)), 1)
    blocks = max(-(-queries // side), 1)
    part = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    asked = rows.where("asks").select("vec_id", "numbers", part(blocks).alias("block"), every(shards).alias("shard"))
    stored = rows.select(F.col("vec_id").alias("other_id"), F.col("numbers").alias("other"), part(shards).alias("shard"), every(blocks).alias("block"))
    lists = (asked.groupBy("block", "shard").cogroup(stored.groupBy("block", "shard"))
             .applyInArrow(lambda a, b: search_shard(a, b, most), "query_id long, shard long, best array<struct<order: long, vec_id: long>>"))
    return (merged(lists, shards, most).select("query_id", F.posexplode("best").alias("place", "b"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.order")).alias("score")))


def embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

"""Nearest neighbours of vectors by a tree of k-means clusters, searched best bin first.

The tree is fitted on a bounded sample; every vector is then filed in its leaf. A
query opens the tree's nodes in order of distance, by a priority queue, and is
compared with the vectors of the first leaves that come up. How many leaves are
needed is calibrated: for some queries the true neighbours are found among all
vectors, and the count is widened until the leaves visited hold enough of them.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import batch, map_arrow, read, written

NEIGHBOURS = 10
# Vectors the tree is fitted on at most, and children of a node.
SAMPLE = 50_000
BRANCHES = 8
# Nodes that hold less than this part of the sample are leaves. So the number of leaves, and with
# it the rows that one query's search returns, does not grow with the table.
LEAF_PART = 1 / 128
# Queries whose true neighbours set the number of leaves, and the part of those to be found.
CALIBRATION = 200
RECALL = 0.97
# Queries, and vectors they are compared with, that meet in one group; more are dealt over several.
CHUNK = 20_000


class Tree:
    """Nodes with their children's centres; a child is another node or, below 0, a leaf."""

    def __init__(self, vectors: np.ndarray, part: float = LEAF_PART, seed: int = 5):
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.random = np.random.default_rng(seed)
        self.root = self.grow(vectors, max(1, int(part * len(vectors))))

    def grow(self, vectors: np.ndarray, leaf: int) -> int:
        centres = vectors[:0]
        if len(vectors) > leaf:
            centres = vectors[self.random.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)]
            for _ in range(10):
                own = nearest(vectors, centres)
                filled = np.unique(own)
                centres = np.stack([vectors[own == k].mean(0) for k in filled])
            own = nearest(vectors, centres)
        if len(centres) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.centres)
        self.centres.append(centres)
        self.children.append([])
        for k in range(len(centres)):
            self.children[node].append(self.grow(vectors[own == k], leaf))
        return node

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf, by the nearest centre at every node."""
        at = np.full(len(vectors), self.root)
        while len(inner := np.unique(at[at >= 0])):
            for node in inner:
                rows = np.flatnonzero(at == node)
                at[rows] = np.array(self.children[node])[nearest(vectors[rows], self.centres[node])]
        return at

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first leaves to search: the nearest open node or leaf comes next."""
        queue, found = [(0.0, self.root)], []
        while queue and len(found) < most:
            _, at = heapq.heappop(queue)
            if at < 0:
                found.append(at)
            else:
                far = ((self.centres[at] - query) ** 2).sum(1)
                for item in zip(far.tolist(), self.children[at]):
                    heapq.heappush(queue, item)
        return found


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Place of the nearest centre for each vector."""
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def closest(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the ``most`` nearest vectors: rows of query and id, and the exact distances."""
    rough = (vectors**2).sum(1) - 2 * queries @ vectors.T
    spare = min(2 * most, len(ids))  # rounding and ties are settled by the exact distances
    near = np.argpartition(rough, spare - 1, axis=1)[:, :spare]
    exact = np.sqrt(((vectors[near] - queries[:, None]) ** 2).sum(2))
    order = np.lexsort((ids[near], exact))[:, :most]
    rows = np.arange(len(queries))[:, None]
    near = near[rows, order]
    return np.broadcast_to(rows, near.shape).ravel(), near.ravel(), exact[rows, order].ravel()


def usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column) -> np.ndarray:
    """A column of vectors as rows of double precision."""
    return np.array(column.tolist() if isinstance(column, pd.Series) else column.to_pylist(), float)


def true_neighbours(vectors: DataFrame, queries: np.ndarray, most: int) -> pd.DataFrame:
    """``query`` (row of ``queries``), ``leaf`` and ``score`` of the nearest among all vectors; each task returns its best."""
    schema = [("query", pa.int64()), ("vec_id", pa.int64()), ("leaf", pa.int64()), ("score", pa.float64())]

    def run(batches):
        for part in batches:
            if part.num_rows:
                ids, leaves = (part.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "leaf"))
                row, near, score = closest(queries, ids, matrix(part.column("vector")), most)
                yield batch(schema, query=row, vec_id=ids[near], leaf=leaves[near], score=score)

    found = map_arrow(vectors.select("vec_id", "leaf", "vector"), run, "query long, vec_id long, leaf long, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= most).toPandas()


def dealt(visits: DataFrame, filed: DataFrame, queries: int, most: int = CHUNK) -> tuple[DataFrame, DataFrame]:
    """The visits of ``queries`` queries and the filed vectors, both with ``leaf, chunk, block``.

    A group of these holds about ``most`` queries and ``most`` vectors at most, however
    large the table. Each visit meets every vector of its leaf once.
    """
    sizes = F.broadcast(filed.groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias("chunks")))
    blocks = -(-queries // most) or 1
    visits = (visits.join(sizes, "leaf").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
              .withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int")))
    stored = (filed.join(sizes, "leaf").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")).drop("chunks")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    return visits, stored


def neighbours(vectors: DataFrame, asks: Column, most: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``most`` nearest other vectors of each row for which ``asks`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored except in ``asks``.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``: the Euclidean distance, ties by
    the smaller vec_id. Null, zero and non-finite vectors, and those of another length
    than most, take no part; repeated rows count once. All rows are indexed. Equal
    vectors are searched for once and only the first ``most + 1`` of them can be
    neighbours of anything, so a vector with a third of all rows is no burden.
    """
    ship_package(vectors.sparkSession)
    rows = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                                  F.coalesce(asks, F.lit(False)).alias("asks"))
                   .where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).withColumn("dims", F.size("vector")))
    usual = rows.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    rows = rows.where(F.col("dims") == (usual["dims"] if usual else 0)).drop("dims")
    sample = rows.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()
    tree = Tree(matrix(sample["vector"]) if len(sample) else np.empty((0, 1)))

    def file(batches):
        for part in batches:
            if part.num_rows:
                leaves = pa.array(tree.file(matrix(part.column("vector"))), pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, leaves], names=[*part.schema.names, "leaf"])

    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = rows.groupBy("vec_id", "vector").agg(F.max("asks").alias("asks"))
    kept = distinct.select("vec_id", "vector").withColumn("copy", first).where(F.col("copy") <= most + 1).drop("copy")
    filed = written(map_arrow(kept, file, "vec_id long, vector array<double>, leaf long"))
    asked = written(distinct.where("asks").select("vec_id", "vector"))
    searched = asked.groupBy("vector").agg(F.min("vec_id").alias("query"))

    trial = searched.orderBy(F.xxhash64("query")).limit(CALIBRATION).toPandas()
    leaves = 1
    if len(trial):
        queries = matrix(trial["vector"])
        order = [{leaf: k for k, leaf in enumerate(tree.visits(q, tree.leaves), 1)} for q in queries]
        truth = true_neighbours(filed, queries, most + 1)
        needed = np.sort([order[q][leaf] for q, leaf in zip(truth["query"], truth["leaf"])])
        leaves = int(needed[int(np.ceil(recall * len(needed))) - 1])

    def plan(batches):
        for part in batches:
            found = [tree.visits(q, leaves) for q in matrix(part.column("vector"))] if part.num_rows else []
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int64()))], names=["query", "vector", "leaves"])

    visits = (map_arrow(searched.select("query", "vector"), plan, "query long, vector array<double>, leaves array<long>")
              .select("query", "vector", F.explode("leaves").alias("leaf")))
    visits, stored = dealt(visits, filed, searched.count())

    def compare(ask: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
        if len(ask) and len(own):
            ids, there = own["vec_id"].to_numpy(), matrix(own["vector"])
            for k in range(0, len(ask), 256):
                block = ask.iloc[k:k + 256]
                row, near, score = closest(matrix(block["vector"]), ids, there, most + 1)
                parts.append(pd.DataFrame({"query": block["query"].to_numpy()[row], "vec_id": ids[near], "score": score}))
        return pd.concat(parts[1:] or parts)

    found = (visits.groupBy("leaf", "chunk", "block").cogroup(stored.groupBy("leaf", "chunk", "block"))
             .applyInPandas(compare, "query long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "vec_id"))
    found = found.withColumn("place", best).where(F.col("place") <= most + 1)
    # Every row that asks gets the answer for its vector, without itself.
    answers = (asked.join(searched, "vector").select(F.col("vec_id").alias("query_id"), "query").join(found, "query")
               .where("query_id != vec_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    return neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

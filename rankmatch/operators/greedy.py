"""Greedy weighted matching: inside bounded pools, and over one graph of any size.

Edges of a pool are taken from best to worst and kept when both ends are still
free. A pool's edges are collected into one array (a pool of n members has
n(n-1)/2 edges), and a task matches the pools of a record batch side by side: each
step takes the best edge left in every pool and drops the edges that meet it.

``graph_matching`` needs no such array. Whatever edge is the best of all edges at both of
its ends is in the greedy matching too, so all of these are kept at once, their
neighbours dropped, and the rest goes through the same step again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, ship_package

MAX, MIN = "max", "min"


# Edges that are sorted and matched at once; a single larger pool is matched on its own.
EDGES_AT_ONCE = 1 << 20


def rounded(value: Column, decimals: int) -> Column:
    """``F.round`` of a double, at a fraction of its cost.

    ``F.round`` goes by a number's decimal digits, which only matter close to a half.
    """
    scaled = value * F.lit(10.0 ** decimals)
    clear = (F.abs(scaled) < 2.0 ** 36) & (F.abs(scaled - F.rint(scaled)) < 0.4999)
    return F.when(clear, F.rint(scaled) / F.lit(10.0 ** decimals)).otherwise(F.round(value, decimals))


def _kept_edges(pool: np.ndarray, rank: np.ndarray, seq1: np.ndarray, seq2: np.ndarray) -> np.ndarray:
    """Places of the edges that greedy matching keeps, lowest ``rank`` first, then ``seq1``, then ``seq2``."""
    left, kept = np.lexsort((seq2, seq1, rank, pool)), []
    while len(left):
        own = pool[left]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        best = left[first]
        kept.append(best)
        met = np.repeat(best, np.diff(first, append=len(left)))
        a, b, c, d = seq1[left], seq2[left], seq1[met], seq2[met]
        left = left[(a != c) & (a != d) & (b != c) & (b != d)]
    return np.concatenate(kept) if kept else np.empty(0, np.int64)


def _match_fn(group_cols: list[str], fields: list[str], objectives: list[tuple[str, float | None]]):
    """Matches the pools of record batches with columns ``group_cols`` and ``_items``, the edges."""
    def match(pools: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        edges = pools.column("_items").flatten()
        sizes = pools.column("_items").value_lengths().to_numpy(zero_copy_only=False)
        pool = np.repeat(np.arange(len(sizes)), sizes)
        numbers = {f: edges.field(f).to_numpy(zero_copy_only=False) for f in ("seq1", "seq2", "weight", "_rank")}
        unknown = edges.field("weight").is_null().to_numpy(zero_copy_only=False)
        for objective, min_weight in objectives:
            rank = np.where(unknown, -np.inf, -numbers["_rank"] if objective == MAX else numbers["_rank"])
            allowed = np.arange(len(pool))
            if objective == MAX and min_weight is not None:  # Spark orders NaN above all numbers
                allowed = np.flatnonzero(~unknown & ~(numbers["weight"] <= min_weight))
            kept = allowed[_kept_edges(*(c[allowed] for c in (pool, rank, numbers["seq1"], numbers["seq2"])))]
            groups = pa.array(pool[kept])
            yield pa.RecordBatch.from_arrays(
                [*(pools.column(c).take(groups) for c in group_cols), pa.array([objective] * len(kept), pa.string()),
                 *(edges.field(f).take(pa.array(kept)) for f in fields)], names=[*group_cols, "objective", *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("_items").value_lengths().to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes, dtype=np.int64) // EDGES_AT_ONCE
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(starts, [*starts[1:], len(sizes)]):
                yield from match(batch.slice(a, b - a))

    return run


def greedy_matchings(edges: DataFrame, group_cols: list[str],
                     objectives: list[tuple[str, float | None]], carry: list[str] | None = None,
                     decimals: int = 9) -> DataFrame:
    """Kept edges of each pool under several objectives at once, tagged ``objective``.

    Each pool's edges are collected once; every objective sorts and matches the
    same array, so the edges are computed and shuffled a single time.
    Order: weight rounded to ``decimals`` places, descending for ``"max"`` and
    ascending for ``"min"``, then ``seq1``, then ``seq2``. Under ``"max"`` edges
    at or below the given minimum weight are never kept (``None`` keeps all).
    """
    for objective, _ in objectives:
        if objective not in (MAX, MIN):
            raise ValueError(f"objective must be {MAX!r} or {MIN!r}")
    fields = ["seq1", "seq2", "weight", *(carry or [])]
    ship_package(edges.sparkSession)
    edge = F.struct(*fields, rounded(F.col("weight"), decimals).alias("_rank"))
    pools = edges.groupBy(*group_cols).agg(F.collect_list(edge).alias("_items"))
    types = dict(edges.dtypes)
    schema = ", ".join([*(f"`{c}` {types[c]}" for c in group_cols), "objective string", *(f"`{f}` {types[f]}" for f in fields)])
    return pools.mapInArrow(_match_fn(group_cols, fields, objectives), schema)


def greedy_matching(edges: DataFrame, group_cols: list[str], objective: str = MAX,
                    min_weight: float | None = 1e-9, carry: list[str] | None = None,
                    decimals: int = 9) -> DataFrame:
    """Kept edges of each pool under one objective (see ``greedy_matchings``)."""
    mw = min_weight if objective == MAX else None
    return greedy_matchings(edges, group_cols, [(objective, mw)], carry, decimals).drop("objective")


def graph_matching(edges: DataFrame, objective: str = MIN, min_weight: float | None = None, decimals: int = 9) -> DataFrame:
    """The greedy matching of one edge table ``seq1, seq2, weight``; returns ``seq1, seq2``.

    The order is that of ``greedy_matchings``, and so is the result. An edge is settled after
    as many steps as there are ever better edges in a row before it, a handful on
    weights without a trend along the graph. Each step is a few joins and aggregations of
    narrow rows, and ends with a checkpoint.
    """
    if objective not in (MAX, MIN):
        raise ValueError(f"objective must be {MAX!r} or {MIN!r}")
    allowed = edges if objective == MIN or min_weight is None else edges.where(F.col("weight") > min_weight)
    sign = -1.0 if objective == MAX else 1.0
    left = materialize(allowed.select((sign * rounded(F.col("weight"), decimals)).alias("rank"), "seq1", "seq2"))
    kept = left.select("seq1", "seq2").limit(0)
    while True:
        ends = left.select(F.explode(F.array("seq1", "seq2")).alias("end"), F.struct("rank", "seq1", "seq2").alias("edge"))
        best = ends.groupBy("end").agg(F.min("edge").alias("edge"))
        chosen = materialize(best.groupBy("edge.seq1", "edge.seq2").count().where("count = 2").drop("count"))
        if chosen.isEmpty():
            return kept
        kept = kept.union(chosen)
        taken = chosen.select(F.explode(F.array("seq1", "seq2")).alias("end"))
        left = materialize(left.join(taken, F.col("seq1") == F.col("end"), "left_anti").join(taken, F.col("seq2") == F.col("end"), "left_anti"))

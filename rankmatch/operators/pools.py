"""Pools of consecutive arrivals, flat pair tables and candidate edges within pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .positions import SEQ_CHUNK, arrival_positions


def arrival_pools(requests: DataFrame, keys: list[str], pool_size: int,
                  seq: str = "seq", chunk: int = SEQ_CHUNK) -> DataFrame:
    """Cut each group's arrivals, in ``seq`` order, into consecutive pools.

    Adds ``pos``, ``pool_id = (pos - 1) div pool_size``, ``pool_rank`` (1-based) and
    ``partial``, true for members of a group's last pool when it is not full.
    """
    ranked = arrival_positions(requests, keys, seq, chunk, with_totals=True)
    p = F.lit(pool_size)
    last_pool = F.floor((F.col("group_rows") - 1) / p)
    return (ranked
            .withColumn("pool_id", F.floor((F.col("pos") - 1) / p).cast("bigint"))
            .withColumn("pool_rank", (F.pmod(F.col("pos") - 1, p) + 1).cast("int"))
            .withColumn("partial", (F.col("pool_id") == last_pool) & (F.pmod(F.col("group_rows"), p) != 0))
            .drop("group_rows"))


def pair_groups(df: DataFrame, group_cols: list[str], order_col: str, fields: list[str]) -> DataFrame:
    """Turn groups of exactly two rows into one flat row: ``fields`` of the first
    row by ``order_col`` with suffix 1, of the second with suffix 2.

    Groups are bounded (two rows), so the aggregate is cheap; groups of one row
    (a left-over) are dropped.
    """
    s = F.struct(*fields)
    g = (df.groupBy(*group_cols)
         .agg(F.min_by(s, F.col(order_col)).alias("_a"), F.max_by(s, F.col(order_col)).alias("_b"),
              F.count(F.lit(1)).alias("_n"))
         .filter(F.col("_n") == 2))
    return g.select(*group_cols,
                    *[F.col(f"_a.{f}").alias(f"{f}1") for f in fields],
                    *[F.col(f"_b.{f}").alias(f"{f}2") for f in fields])


def consecutive_pairs(df: DataFrame, keys: list[str], fields: list[str], offsets: DataFrame,
                      seq: str = "seq", chunk: int = SEQ_CHUNK) -> tuple[DataFrame, DataFrame]:
    """Pair positions 1-2, 3-4, ... by ``seq`` within ``keys`` without regrouping rows.

    In the (keys, chunk) window that ranks the rows, a row at an odd position
    takes the next row of its chunk (``lead``) as partner. Only a pair split
    across two chunks is regrouped, so at most two rows per chunk move in an
    extra shuffle. ``offsets`` comes from ``chunk_offsets`` with totals.

    Returns (pairs with ``fields`` suffixed 1 and 2, singles: the rows left
    without a partner, i.e. a group's odd last row).
    """
    nxt = {"_next": lambda w: F.lead(F.struct(*fields)).over(w)}
    ranked = arrival_positions(df, keys, seq, chunk, offsets=offsets, extra=nxt)
    odd = F.pmod(F.col("pos"), F.lit(2)) == 1
    inner = (ranked.filter(odd & F.col("_next").isNotNull())
             .select(*keys, *[F.col(f).alias(f"{f}1") for f in fields],
                     *[F.col(f"_next.{f}").alias(f"{f}2") for f in fields]))
    edge = (odd & F.col("_next").isNull()) | (~odd & (F.col("_local") == 1))
    cut = ranked.filter(edge).withColumn("_pair", F.floor((F.col("pos") - 1) / 2))
    across = pair_groups(cut, [*keys, "_pair"], "pos", fields).drop("_pair")
    singles = (ranked.filter(odd & F.col("_next").isNull() & (F.col("pos") == F.col("group_rows")))
               .select(*keys, *fields))
    return inner.unionByName(across), singles


def order_by_rating(pairs: DataFrame, fields: list[str]) -> DataFrame:
    """Swap sides so that player 1 has the lower rating, the earlier arrival on a tie."""
    swap = (F.col("mmr1") > F.col("mmr2")) | ((F.col("mmr1") == F.col("mmr2")) & (F.col("seq1") > F.col("seq2")))
    cols = {}
    for f in fields:
        cols[f"{f}1"] = F.when(swap, F.col(f"{f}2")).otherwise(F.col(f"{f}1"))
        cols[f"{f}2"] = F.when(swap, F.col(f"{f}1")).otherwise(F.col(f"{f}2"))
    return pairs.withColumns(cols)


def pool_edges(members: DataFrame, keys: list[str], fields: list[str], pool: str = "pool_id") -> DataFrame:
    """Every unordered pair of distinct members of each pool, earlier arrival first.

    A pool's members (at most the pool size) meet in one window, and each is listed
    with those after it: n members yield n(n-1)/2 edges. One shuffle by keys and
    pool, which a later grouping by the same columns reuses.
    """
    in_turn = Window.partitionBy(*keys, pool).orderBy("seq")
    placed = members.select(*keys, pool, "seq", F.struct(*fields).alias("_a")).select(
        *keys, pool, "_a", F.row_number().over(in_turn).alias("_place"),
        F.collect_list("_a").over(in_turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_members"))
    later = F.slice("_members", F.col("_place") + 1, F.size("_members"))
    return (placed.select(*keys, pool, "_a", F.explode(later).alias("_b"))
            .select(*keys, pool, *[F.col(f"_a.{f}").alias(f"{f}1") for f in fields],
                    *[F.col(f"_b.{f}").alias(f"{f}2") for f in fields]))


# Places in an order that one window holds.
BLOCK = 1 << 12


def neighbour_edges(placed: DataFrame, fields: list[str], reach: int, block: int = BLOCK) -> DataFrame:
    """Every pair of rows at most ``reach`` places (``pos``) apart, the one with the smaller seq first.

    A window holds one block of places and the first few of the next, so its size and
    the shuffle don't depend on how many rows there are in all.
    """
    own = F.floor((F.col("pos") - 1) / block)
    first = F.pmod(F.col("pos") - 1, F.lit(block)) < reach  # also followers of the block before
    rows = placed.select("pos", F.struct(*fields).alias("_a"), own.alias("_own"),
                         F.explode(F.when(first, F.array(own, own - 1)).otherwise(F.array(own))).alias("_block"))
    after = Window.partitionBy("_block").orderBy("pos").rowsBetween(1, reach)
    pairs = (rows.withColumn("_next", F.collect_list("_a").over(after)).where("_own = _block")
             .select("_a", F.explode("_next").alias("_b")))
    ahead = F.col("_a.seq") < F.col("_b.seq")
    return pairs.select(*[F.when(ahead, F.col(f"_{x}.{f}")).otherwise(F.col(f"_{y}.{f}")).alias(f"{f}{i}")
                          for i, x, y in ((1, "a", "b"), (2, "b", "a")) for f in fields])

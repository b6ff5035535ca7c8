"""User strategies over waiting players: whoever a strategy leaves over waits for the next pool.

A strategy is a function that gets the waiting players and returns pairs of them. It
is called for one full pool after the other, with the players it left over before, so
the pools of a band are one sequence of calls. One task runs it, reads
the band as it goes, and holds no more than the pool and those left over.

If a strategy says that it is ``region_by_region``, each region of a band is a sequence of
its own. Regions then run side by side, and a player left over in one isn't looked at
again for each pool that brings players of other regions only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import match_id
from ..session import ship_package


class Player(NamedTuple):
    """One waiting request."""

    seq: int
    id: int
    mmr: int
    region: str | None


Strategy = Callable[[list[Player]], Iterable[tuple[Player, Player]]]

LEFT_OVER = "bucket int, seq bigint, id int, mmr int, region string"
OUTCOME = "bucket int, pool_id bigint, " + ", ".join(f"seq{s} bigint, id{s} int, mmr{s} int, region{s} string" for s in (1, 2))
_ARROW = pa.schema([("bucket", pa.int32()), ("pool_id", pa.int64())] + [
    (f"{name}{s}", kind) for s in (1, 2)
    for name, kind in (("seq", pa.int64()), ("id", pa.int32()), ("mmr", pa.int32()), ("region", pa.string()))])
# Pairs and left-over players that are handed back together.
ROWS_AT_ONCE = 10_000


def region_by_region(strategy: Strategy) -> Strategy:
    """Marks a strategy whose pairs in a region depend on the players of that region alone.

    It is then called with the players of one region at a time, and only when a pool adds some there.
    """
    strategy.region_by_region = True
    return strategy


@region_by_region
def neighbours_within_regions(players: list[Player]) -> Iterator[tuple[Player, Player]]:
    """Example strategy: in each region, players in order of rating are paired with the next."""
    region = lambda p: (p.region is not None, p.region or "")
    for _, own in groupby(sorted(players, key=lambda p: (region(p), p.mmr, p.seq)), key=region):
        in_order = list(own)
        yield from zip(in_order[::2], in_order[1::2])


def pairs_of(strategy: Strategy, waiting: dict[int, Player]) -> list[tuple[Player, Player]]:
    """The strategy's pairs, taken out of ``waiting``. Raises if it pairs someone who isn't waiting."""
    pairs = list(strategy(list(waiting.values())))
    for player in (p for pair in pairs for p in pair):
        if waiting.pop(player.seq, None) is None:
            raise ValueError(f"the strategy paired request {player.seq}, which is not waiting or already paired")
    return pairs


def run_strategy(pools: DataFrame, strategy: Strategy, left_over: DataFrame | None = None) -> DataFrame:
    """Pairs per pool, with both players' fields suffixed 1 and 2, and who is left at the end.

    ``pools`` are full pools (``bucket, pool_id`` and the fields of a player), ``left_over`` the
    players left in each band before them. Players left at the end have nulls for the pool and the second player.
    """
    apart = ["bucket", "region"] if getattr(strategy, "region_by_region", False) else ["bucket"]
    at = Player._fields.index("region")
    ship_package(pools.sparkSession)
    rows = pools.select("bucket", "pool_id", *Player._fields)
    if left_over is not None:  # those left earlier come first, in no pool
        rows = rows.unionByName(left_over.select("bucket", F.lit(None).cast("bigint").alias("pool_id"), *Player._fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        nobody = (None,) * len(Player._fields)
        bucket = group = pool = None
        waiting: dict[int, Player] = {}

        def close_pool() -> None:
            if pool is not None:
                done.extend((bucket, pool, *a, *b) for a, b in pairs_of(strategy, waiting))

        def handed_back() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(_ARROW)
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

        for batch in batches:
            for own_bucket, own_pool, *fields in zip(*[c.to_pylist() for c in batch.columns]):
                own_group = (own_bucket, fields[at]) if len(apart) > 1 else own_bucket
                if own_pool != pool or own_group != group:
                    close_pool()
                    if own_group != group:
                        done.extend((bucket, None, *p, *nobody) for p in waiting.values())
                        waiting.clear()
                    bucket, group, pool = own_bucket, own_group, own_pool
                    if len(done) >= ROWS_AT_ONCE:
                        yield handed_back()
                player = Player(*fields)
                waiting[player.seq] = player
        close_pool()
        done.extend((bucket, None, *p, *nobody) for p in waiting.values())
        yield handed_back()

    in_turn = rows.repartition(*apart).sortWithinPartitions(*apart, F.asc_nulls_first("pool_id"), "seq")
    return in_turn.mapInArrow(run, OUTCOME)


def strategy_pairs(outcome: DataFrame) -> DataFrame:
    """The pairs of ``run_strategy`` with a stable ``match_id``."""
    return (outcome.where("seq2 is not null")
            .withColumn("match_id", match_id("strategy", F.col("bucket"), F.col("seq1"), F.col("seq2"))))


def left_players(outcome: DataFrame) -> DataFrame:
    """The players that ``run_strategy`` found left over at the end."""
    return outcome.where("seq2 is null").select("bucket", *[F.col(f"{f}1").alias(f) for f in Player._fields])

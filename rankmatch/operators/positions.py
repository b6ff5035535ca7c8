"""Positions of rows within a group in a given order, without a window over a whole group.

A window partitioned by rating band alone runs in at most ten tasks and puts a hot
band in one of them. Here a row's position is computed in two phases: count rows
per small sub-range of the order (a chunk of ``seq``, or a rating level plus a
chunk of ``seq``), prefix-sum that small table per group, and add the row's local
rank inside its sub-range. Every window then holds at most one chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a chunk of seq values. A chunk never holds more rows than this, which
# bounds the rows of one local window; the count table has one row per
# (group, chunk) that occurs.
SEQ_CHUNK = 1 << 20


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` treating nulls as equal, keeping the left key columns."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def chunk_offsets(df: DataFrame, keys: list[str], seq: str = "seq", chunk: int = SEQ_CHUNK,
                  with_totals: bool = False) -> DataFrame:
    """Small table per (keys, ``_chunk``): rows in earlier chunks of the group
    (``_before``) and, if asked, the group's row count (``group_rows``)."""
    counts = (df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
              .groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if with_totals:
        offsets = offsets.withColumn("group_rows", F.sum("_n").over(Window.partitionBy(*keys)))
    return offsets.drop("_n")


def arrival_positions(df: DataFrame, keys: list[str], seq: str = "seq",
                      chunk: int = SEQ_CHUNK, with_totals: bool = False,
                      offsets: DataFrame | None = None, extra: dict | None = None) -> DataFrame:
    """Add ``pos``: 1-based rank by ``seq`` within ``keys`` (and ``group_rows`` if asked).

    ``offsets`` may come from ``chunk_offsets`` over another table with the same
    keys and seq values (for instance the same requests before a join), so the
    counting pass does not re-run the join. ``extra`` adds more window columns
    over the same (keys, chunk) partitions ordered by seq, e.g. a ``lead``.
    """
    d = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    if offsets is None:
        offsets = chunk_offsets(df, keys, seq, chunk, with_totals)
    local = Window.partitionBy(*keys, "_chunk").orderBy(seq)
    windowed = d.withColumn("_local", F.row_number().over(local))
    for name, fn in (extra or {}).items():
        windowed = windowed.withColumn(name, fn(local))
    out = join_null_safe(windowed, offsets, [*keys, "_chunk"])
    out = out.withColumn("pos", F.col("_before") + F.col("_local")).drop("_chunk", "_before")
    return out if extra else out.drop("_local")


def level_positions(df: DataFrame, keys: list[str], level: str, seq: str = "seq",
                    chunk: int = SEQ_CHUNK) -> DataFrame:
    """Add ``pos`` ordered by (``level``, ``seq``) within ``keys`` and the level table
    columns ``level_before`` (rows of lower levels) and ``level_rows``.

    ``level`` must take few distinct values per group (a whole-number rating);
    the window over levels then runs on a small table.
    """
    levels = df.groupBy(*keys, level).agg(F.count(F.lit(1)).alias("level_rows"))
    lw = Window.partitionBy(*keys).orderBy(level).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("level_before", F.coalesce(F.sum("level_rows").over(lw), F.lit(0)))
    ranked = arrival_positions(df, [*keys, level], seq, chunk)
    return (join_null_safe(ranked, levels, [*keys, level])
            .withColumn("pos", F.col("pos") + F.col("level_before")))


def busy_periods(steps: DataFrame, keys: list[str], seq: str = "seq", chunk: int = SEQ_CHUNK) -> DataFrame:
    """Per group its rows and the longest stretch between two moments when nobody waits.

    ``steps`` has one row per arrival, with ``step`` +1 for one who waits and -1 for one who takes
    another away. Each chunk of ``seq`` is summed up by its first and last idle moment and its
    longest stretch between idle moments; these summaries join to those of the whole group.
    Returns ``keys, requests, longest_run``; a group's last stretch may end busy.
    """
    chunked = steps.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    before = (chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum("step").alias("_change"))
              .withColumns({"_rows": zero(F.sum("_n").over(earlier)), "_waiting": zero(F.sum("_change").over(earlier))}))
    local = Window.partitionBy(*keys, "_chunk").orderBy(seq)
    placed = chunked.withColumns({"_place": F.row_number().over(local), "_level": F.sum("step").over(local)})
    idle = (join_null_safe(placed, before, [*keys, "_chunk"]).where(F.col("_waiting") + F.col("_level") == 0)
            .withColumn("_pos", F.col("_rows") + F.col("_place"))
            .withColumn("_run", F.col("_pos") - F.lag("_pos").over(local)))
    inside = idle.groupBy(*keys, "_chunk").agg(F.min("_pos").alias("_first"), F.max("_pos").alias("_last"), F.max("_run").alias("_longest"))
    parts = (join_null_safe(before, inside, [*keys, "_chunk"], "left")
             .withColumn("_across", F.col("_first") - zero(F.max("_last").over(earlier))))
    whole = parts.groupBy(*keys).agg(F.sum("_n").alias("requests"), F.max("_longest").alias("_a"), F.max("_across").alias("_b"), zero(F.max("_last")).alias("_end"))
    return whole.select(*keys, "requests", F.greatest("_a", "_b", F.col("requests") - F.col("_end")).alias("longest_run"))

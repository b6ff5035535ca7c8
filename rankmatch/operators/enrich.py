"""Attaching play history to requests and to logged matches.

One player may send a large share of all requests (a third, in the worst case
planned for). A plain equi-join on the player id would send all of that
player's rows to one task. ``hot_ids`` finds the ids holding more than a small
fraction of the rows — at most ``1 / fraction`` of them, so the list has a
proven size bound and is broadcast — and ``attach_history`` spreads each hot
id's rows over ``salts`` tasks, replicating only that id's history row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# History columns of the table and the player-record fields they overwrite.
FIELD_MAP = [("games_won", "win_count"), ("games_lost", "loss_count"), ("games_tied", "tie_count"),
             ("last_game_result", "last_game_result"), ("streak_count", "streak")]
PLAYER_HISTORY_FIELDS = [f for _, f in FIELD_MAP]

HOT_FRACTION = 1e-3
SALTS = 32


def hot_ids(rows: DataFrame, id_cols: list[str] | str = "id", fraction: float = HOT_FRACTION) -> DataFrame:
    """Ids (column ``_hot_id``) that occur in more than ``fraction`` of the rows.

    Counts are pre-aggregated map-side; the row total enters as a scalar
    subquery. At most ``1 / fraction`` ids qualify.
    """
    cols = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    ids = rows.select(F.explode(F.array(*[F.col(c).cast("bigint") for c in cols])).alias("_hot_id"))
    total = ids.select(F.count(F.lit(1))).scalar()
    return (ids.groupBy("_hot_id").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_hot_id").isNotNull() & (F.col("_n") > total * F.lit(fraction)))
            .select("_hot_id"))


def attach_history(requests: DataFrame, history: DataFrame, id_col: str = "id",
                   keep: dict[str, str] | None = None, suffix: str = "",
                   hot: DataFrame | None = None, salt_cols: list[str] | None = None,
                   salts: int = SALTS) -> DataFrame:
    """Left-join history on the player id. A found row overwrites all five fields
    (a null becoming 0); without a row the fields keep ``keep``'s columns, or 0.

    Adds ``has_history``. With ``hot`` (from ``hot_ids``) the rows of hot ids are
    spread over ``salts`` join keys by a hash of ``salt_cols`` and those ids'
    history rows are replicated once per salt; other ids join unchanged.
    Without it the optimizer decides (broadcast when history is measured small,
    adaptive skew splitting otherwise).
    """
    h = history.select(F.col("player_id").alias("_hid"),
                       *[F.col(src).alias(f"_h_{src}") for src, _ in FIELD_MAP])
    left_id = F.col(id_col).cast("bigint")
    if hot is None:
        joined = requests.join(h, left_id == F.col("_hid"), "left")
    else:
        marks = F.broadcast(hot.select(F.col("_hot_id"), F.lit(True).alias("_is_hot")))
        salt_src = [F.col(c) for c in (salt_cols or ["seq"])]
        left = (requests.join(marks, left_id == F.col("_hot_id"), "left")
                .withColumn("_lsalt", F.when(F.col("_is_hot"), F.pmod(F.xxhash64(*salt_src), F.lit(salts)))
                            .otherwise(F.lit(0).cast("bigint")))
                .drop("_hot_id", "_is_hot"))
        right = (h.join(marks, F.col("_hid") == F.col("_hot_id"), "left")
                 .withColumn("_rsalt", F.explode(F.when(F.col("_is_hot"), F.sequence(F.lit(0).cast("bigint"),
                                                                                      F.lit(salts - 1).cast("bigint")))
                                                  .otherwise(F.array(F.lit(0).cast("bigint")))))
                 .drop("_hot_id", "_is_hot"))
        joined = (left.join(right, (F.col(id_col).cast("bigint") == F.col("_hid"))
                            & (F.col("_lsalt") == F.col("_rsalt")), "left")
                  .drop("_lsalt", "_rsalt"))
    found = F.col("_hid").isNotNull()
    cols = {f"has_history{suffix}": found}
    for src, dst in FIELD_MAP:
        fallback = F.col(keep[dst]) if keep and dst in keep else F.lit(0)
        cols[f"{dst}{suffix}"] = F.when(found, F.coalesce(F.col(f"_h_{src}"), F.lit(0))).otherwise(fallback)
    return joined.withColumns(cols).drop("_hid", *[f"_h_{src}" for src, _ in FIELD_MAP])

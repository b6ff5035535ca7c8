"""The player history table: bulk load, conflicts, and lookup for enrichment."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

HISTORY_VALUES = ["games_won", "games_lost", "games_tied", "last_game_result", "streak_count"]


def first_offered(offered: DataFrame) -> DataFrame:
    """One row per player: the row offered first (smallest ``load_seq``), later rows
    ignored, values copied as offered. This is an insert that skips conflicting keys.

    An aggregate (``min_by``) rather than a window, so repeated players are
    combined map-side before the shuffle.
    """
    return (offered.groupBy("player_id")
            .agg(F.min_by(F.struct(*HISTORY_VALUES), F.col("load_seq")).alias("h"))
            .select("player_id", *[F.col(f"h.{c}").alias(c) for c in HISTORY_VALUES]))


# Parts that a loaded history table is divided into, so that a lookup reads only some of them.
BUCKETS = 64
HISTORY_TABLE = "player_id bigint, " + ", ".join(f"{c} int" for c in HISTORY_VALUES)
LOADS = "number bigint, version string, buckets int"


def _bucket(player: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(player.cast("bigint")), F.lit(buckets)).cast("int")


def _last_load(spark: SparkSession, root: str) -> Row | None:
    try:
        return spark.read.schema(LOADS).parquet(f"{root}/loads").orderBy(F.desc("number")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_loaded(spark: SparkSession, root: str) -> bool:
    return _last_load(spark, root) is not None


def load_history(history: DataFrame, root: str, buckets: int = BUCKETS) -> None:
    """Replace the history table under ``root`` by ``history``, one row per player.

    The rows go to a folder of their own; a small record then makes them the current
    version. Jobs that read the version before keep its files. One load runs at a time.
    """
    spark = history.sparkSession
    version, last = uuid.uuid4().hex, _last_load(spark, root)
    (history.withColumn("bucket", _bucket(F.col("player_id"), buckets)).repartition(buckets, "bucket")
     .write.partitionBy("bucket").parquet(f"{root}/versions/{version}"))
    record = spark.range(1).select(F.lit(last["number"] + 1 if last else 0).cast("bigint").alias("number"),
                                   F.lit(version).alias("version"), F.lit(buckets).alias("buckets"))
    record.coalesce(1).write.mode("append").parquet(f"{root}/loads")


def loaded_history(spark: SparkSession, root: str, players: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """The current version of the history table that ``load_history`` keeps under ``root``.

    With ``players``, only the parts that may hold one of their ids are read.
    """
    last = _last_load(spark, root)
    if last is None:
        raise ValueError(f"no history table has been loaded under {root}")
    table = spark.read.schema(f"{HISTORY_TABLE}, bucket int").parquet(f"{root}/versions/{last['version']}")
    if players is not None:
        needed = players.select(_bucket(F.col(id_col), last["buckets"]).alias("b")).distinct().collect()  # no more than there are parts
        table = table.where(F.col("bucket").isin([r["b"] for r in needed]))
    return table.drop("bucket")


def conflicts(offered: DataFrame) -> DataFrame:
    """Players offered more than once: rows, distinct value tuples (nulls equal) and
    the ``load_seq`` the load keeps."""
    return (offered.groupBy("player_id")
            .agg(F.count("*").alias("offered_rows"),
                 F.count_distinct(F.struct(*HISTORY_VALUES)).alias("versions"),
                 F.min("load_seq").alias("kept_load_seq"))
            .filter(F.col("offered_rows") >= 2))


def insert_new_players(existing: DataFrame, offered: DataFrame) -> DataFrame:
    """Rows to append so that the table gains only players it lacks: the first
    offered row per new player (an insert that skips conflicting keys)."""
    return first_offered(offered).join(existing.select("player_id"), "player_id", "left_anti")

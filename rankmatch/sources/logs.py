"""Load-test logs: collected match logs and client send journals.

A run is identified by (trial, strategy, num_players), taken from the log file
name ``TRIAL/STRATEGY_N_player_matches.json`` (or ``..._player_timestamps.json``);
the strategy is compared in lower case, since runs were written in either case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = ["trial", "strategy", "num_players"]
RUN_FILE = r"^(.*)/([^/_]+)_([0-9]+)_player_(matches|timestamps)\.json$"

# Player-record fields as logged and their flat column names.
PLAYER_FIELDS = [("id", "id"), ("mmr", "mmr"), ("region", "region"), ("churnLikelihood", "churn_likelihood"),
                 ("winCount", "win_count"), ("lossCount", "loss_count"), ("tieCount", "tie_count"),
                 ("lastGameResult", "last_game_result"), ("streak", "streak")]


def run_columns(file_col: Column) -> list[Column]:
    """trial, strategy (lower case) and num_players parsed from a log file name."""
    return [F.regexp_extract(file_col, RUN_FILE, 1).alias("trial"),
            F.lower(F.regexp_extract(file_col, RUN_FILE, 2)).alias("strategy"),
            F.regexp_extract(file_col, RUN_FILE, 3).try_cast("int").alias("num_players")]


def scan_matches(match_log: DataFrame) -> DataFrame:
    """One flat row per logged match (repeats kept): run columns, match id, both
    players' nine fields suffixed 1 and 2, and the receipt time as logged."""
    flat = []
    for side in (1, 2):
        flat += [F.col(f"player{side}.{src}").alias(f"{dst}{side}") for src, dst in PLAYER_FIELDS]
    return match_log.select(*run_columns(F.col("run_file")), "match_id", *flat, "received_timestamp")


def scan_sends(send_log: DataFrame) -> DataFrame:
    """One row per journal row (repeated sends kept) with run columns."""
    return send_log.select("send_seq", *run_columns(F.col("run_file")), "player_id", "sent_ts")


def latest_sends(sends: DataFrame) -> DataFrame:
    """Last journal entry per run and player id (exact text): the value on the row
    with the largest ``send_seq``, as a map keyed by player overwrote earlier ones."""
    return (sends.groupBy(*RUN, "player_id")
            .agg(F.max_by("sent_ts", "send_seq").alias("sent_ts"), F.count(F.lit(1)).alias("sends")))


def has_receipt(col: str = "received_timestamp") -> Column:
    """A receipt time counts when it is neither null nor 0."""
    return F.col(col).isNotNull() & (F.col(col) != 0)


def write_run_logs(matches: DataFrame, sends: DataFrame, root: str) -> None:
    """Write matches and sends partitioned by run, replacing only the runs present.

    Dynamic partition overwrite: rewriting a run replaces that run's folder and
    leaves every other run untouched.
    """
    for df, sub in ((matches, "matches"), (sends, "sends")):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*RUN).parquet(f"{root}/{sub}"))


def read_run_logs(spark, root: str, which: str, schema=None) -> DataFrame:
    """Read back one side (``matches`` or ``sends``) of the run-partitioned logs.

    With ``schema`` the run columns keep their declared types instead of types
    guessed from folder names.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root}/{which}")

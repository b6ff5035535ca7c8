"""Readers of the load-test files as they are written by the client tools.

A roster is one JSON array of requests (``<n>_players.json``); a match log is one
JSON array of matches per run (``<trial>/<STRATEGY>_<n>_player_matches.json``);
a send-time log is one JSON object mapping player id to epoch seconds per run
(``..._player_timestamps.json``). Whole-file JSON cannot be split, so each file
is one task; many runs still read in parallel. For large volumes, write JSON
lines or parquet instead (see ``logs.write_run_logs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import PLAYER_STRUCT

ROSTER_SCHEMA = "id string, mmr double, region string"
MATCH_FILE_SCHEMA = (f"matchId string, player1 {PLAYER_STRUCT}, player2 {PLAYER_STRUCT}, "
                     "received_timestamp double")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Requests of a roster file (a JSON array) with the declared request schema."""
    return spark.read.schema(ROSTER_SCHEMA).option("multiLine", "true").json(path)


def _run_file(col: str = "_metadata.file_path") -> F.Column:
    """``<trial>/<file name>`` of a log file: the last two parts of its path."""
    return F.regexp_extract(F.col(col), r"([^/]+/[^/]+)$", 1)


def read_match_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Matches of every match-log file matching ``pattern`` (a glob), in the table
    layout: ``match_id``, ``run_file`` from the file's path, both players and
    the receipt time. Runs without a file simply have no rows."""
    raw = spark.read.schema(MATCH_FILE_SCHEMA).option("multiLine", "true").json(pattern)
    return raw.select(F.col("matchId").alias("match_id"), _run_file().alias("run_file"),
                      "player1", "player2", "received_timestamp")


def read_send_time_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Send times of every send-time file matching ``pattern``: one row per
    (run_file, player_id) with ``sent_ts``; a missing file means no rows."""
    raw = spark.read.option("wholetext", "true").text(pattern)
    entries = raw.select(_run_file().alias("run_file"),
                         F.explode(F.from_json("value", "map<string,double>")).alias("player_id", "sent_ts"))
    return entries

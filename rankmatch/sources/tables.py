"""Reading the service's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

QUEUE_SCHEMA = "msg_partition int, msg_offset bigint, payload string, enqueued_at timestamp"
POSTS_SCHEMA = "post_id bigint, body string, worker int, posted_at timestamp"
HISTORY_SCHEMA = ("load_seq bigint, player_id bigint, games_won int, games_lost int, games_tied int, "
                  "last_game_result int, streak_count int")
PLAYER_STRUCT = ("struct<id:int,mmr:int,region:string,churnLikelihood:double,winCount:int,"
                 "lossCount:int,tieCount:int,lastGameResult:int,streak:int>")
MATCH_LOG_SCHEMA = (f"match_id string, run_file string, player1 {PLAYER_STRUCT}, "
                    f"player2 {PLAYER_STRUCT}, received_timestamp double")
SEND_LOG_SCHEMA = "send_seq bigint, run_file string, player_id string, sent_ts double"

SCHEMAS = {
    "queue_messages": QUEUE_SCHEMA,
    "gateway_posts": POSTS_SCHEMA,
    "player_history": HISTORY_SCHEMA,
    "match_log": MATCH_LOG_SCHEMA,
    "send_log": SEND_LOG_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """A table's path for a file stream. Streams refuse the plain path of a single
    file; as a pattern it stands for a file and for a folder of part files alike."""
    return f"{table_path(base, name)[:-1]}[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))

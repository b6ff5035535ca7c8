"""Tables that jobs write beside their result."""

import json

from pyspark.sql import functions as F

from rankmatch.plans import comparison, inputs, intake
from rankmatch.sources.tables import HISTORY_SCHEMA


def rows(df, *cols):
    return sorted(map(repr, df.select(*cols).collect()))


def test_rejects_are_kept(spark, odd_dir, tmp_path):
    intake.player_decode(spark, odd_dir, f"{tmp_path}/queue")
    cols = ["seq", "msg_offset", "reason", "payload"]
    assert rows(spark.read.parquet(f"{tmp_path}/queue/rejects"), *cols) == rows(inputs.rejects(spark, odd_dir), *cols)
    result = intake.request_validation(spark, odd_dir, f"{tmp_path}/posts")
    kept = spark.read.parquet(f"{tmp_path}/posts/rejects")
    assert rows(kept, "post_id", "reason") == rows(result.where("not accepted"), "post_id", "reason") != []
    assert "body" in kept.columns


def test_acknowledged_partition_is_the_written_one(spark, data, tmp_path):
    acknowledged = intake.gateway_intake(spark, data, str(tmp_path), partitions=5)
    cols = ["post_id", "msg_partition"]
    assert rows(acknowledged.withColumn("msg_partition", F.col("msg_partition").cast("int")), *cols) == rows(
        spark.read.parquet(f"{tmp_path}/queue"), *cols)
    assert {r[0] for r in acknowledged.select("msg_partition").distinct().collect()} == set(range(5))


def test_messages_reach_the_sink(spark, data, tmp_path):
    out = comparison.match_json_encoding(spark, data, f"{tmp_path}/sink")
    comparison.match_json_encoding(spark, data)
    assert rows(spark.read.text(f"{tmp_path}/sink"), "value") == rows(out, "value") != []


def test_messages_and_result_come_from_one_matching(spark, data, tmp_path):
    out = comparison.match_json_encoding(spark, data, f"{tmp_path}/sink")
    files = out.inputFiles()
    assert files and all("/records/" in file for file in files)  # nothing is matched again


def test_smallest_player_id(spark, tmp_path):
    """Made-up requests of the smallest id an int can hold."""
    payload = json.dumps({"id": str(-2**31), "mmr": 1500, "region": "EU"})
    spark.createDataFrame([], HISTORY_SCHEMA).write.parquet(f"{tmp_path}/player_history.parquet")
    (spark.range(4).select(F.lit(5).alias("msg_partition"), F.col("id").alias("msg_offset"), F.lit(payload).alias("payload"),
                           F.current_timestamp().alias("enqueued_at")).write.parquet(f"{tmp_path}/queue_messages.parquet"))
    assert [r.top_player for r in intake.bucket_demand(spark, str(tmp_path)).collect()] == [-2**31]
    assert {r.top_player for r in comparison.self_matches(spark, str(tmp_path)).collect()} == {-2**31}

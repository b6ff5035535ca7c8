"""Intake jobs: decoding the request queue, validating gateway posts, loading
history, and the audits that size their dirt and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.buckets import DEFAULT_BANDS, lower_cut_table, utc_floor
from ..functions.scoring import WIN, churn_likelihood
from ..operators.decode import DECODED_COLUMNS, decode_messages
from ..operators.validate import is_open_case, route_accepted, scan_posts, validate_posts
from ..sources.history import conflicts, first_offered, load_history, loaded_history
from ..sources.tables import read_table
from ..session import job_dir, materialize, run_dir
from . import inputs

# ---- queue -----------------------------------------------------------------------------


def player_decode(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Typed join requests, one per queue position that decodes.

    Messages that don't are written to ``out_root``/rejects with reason, payload
    and position (by default in a new folder under the shared folder).
    """
    root = out_root or run_dir(spark, "player_decode", base)
    read = materialize(decode_messages(inputs.queue(spark, base))
                       .select(*DECODED_COLUMNS, "msg_offset", "reason", F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"))
                       .dropDuplicates(["seq"]))
    (read.where("reason is not null").select("seq", "msg_partition", "msg_offset", "reason", "payload", "enqueued_at")
     .write.parquet(f"{root}/rejects"))
    return read.where("reason is null").select(*DECODED_COLUMNS)


def rating_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Requests and distinct players per rating band, every band listed."""
    counts = (inputs.decoded(spark, base).groupBy("bucket")
              .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("id").alias("players")))
    bands = lower_cut_table(spark, DEFAULT_BANDS)
    out = bands.join(counts, "bucket", "left")
    zero = F.lit(0).cast("bigint")
    return out.select("bucket", "lower_cut", F.coalesce("requests", zero).alias("requests"),
                      F.coalesce("players", zero).alias("players"))


def routing_drift(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose queue partition is not the band of their truncated rating."""
    d = inputs.decoded(spark, base)
    return d.filter(F.col("msg_partition") != F.col("bucket")).select("seq", "id", "mmr", "msg_partition", "bucket")


def queue_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: rows, distinct positions, redelivered copies and null payloads."""
    q = inputs.queue(spark, base)
    positions = F.count_distinct("msg_offset")
    return (q.groupBy("msg_partition")
            .agg(F.count(F.lit(1)).alias("rows"), positions.alias("positions"),
                 F.count_distinct(F.when(F.col("payload").isNull(), F.col("msg_offset"))).alias("null_payloads"),
                 F.min("msg_offset").alias("min_offset"), F.max("msg_offset").alias("max_offset"),
                 F.min("enqueued_at").alias("first_enqueued"), F.max("enqueued_at").alias("last_enqueued"))
            .withColumn("redelivered", F.col("rows") - F.col("positions"))
            .select("msg_partition", "rows", "positions", "redelivered", "null_payloads",
                    "min_offset", "max_offset", "first_enqueued", "last_enqueued"))


LATE_SECONDS = 60.0
OFFSET_CHUNK = 1 << 16


def late_message_audit(spark: SparkSession, base: str, late_seconds: float = LATE_SECONDS,
                       chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per partition and hour: messages, late messages and the largest lateness.

    A message is late when it was created more than ``late_seconds`` before the
    latest creation time among earlier offsets of its partition. The running
    maximum is computed in two phases (per offset chunk, then within a chunk),
    so no window holds a whole partition.
    """
    q = (inputs.queue(spark, base).select("msg_partition", "msg_offset", "enqueued_at")
         .dropDuplicates(["msg_partition", "msg_offset"])
         .withColumn("_ts", F.col("enqueued_at").cast("double"))
         .withColumn("_chunk", F.floor(F.col("msg_offset") / F.lit(chunk))))
    per_chunk = q.groupBy("msg_partition", "_chunk").agg(F.max("_ts").alias("_cmax"))
    earlier = Window.partitionBy("msg_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.withColumn("_prior", F.max("_cmax").over(earlier)).drop("_cmax")
    local = Window.partitionBy("msg_partition", "_chunk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    lat = (q.withColumn("_local", F.max("_ts").over(local))
           .join(prior, ["msg_partition", "_chunk"])
           .withColumn("_ahead", F.greatest("_local", "_prior"))
           .withColumn("_lateness", F.col("_ahead") - F.col("_ts")))
    late = F.col("_lateness") > F.lit(late_seconds)
    return (lat.groupBy("msg_partition", utc_floor(F.col("enqueued_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late_messages"),
                 F.max(F.when(late, F.col("_lateness"))).alias("max_lateness_seconds")))


def duplicate_request_audit(spark: SparkSession, base: str) -> DataFrame:
    """Players with several decoded requests: count, bands, first and last creation time."""
    return (inputs.decoded(spark, base).groupBy("id")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("bucket").alias("buckets"),
                 F.min("enqueued_at").alias("first_enqueued"), F.max("enqueued_at").alias("last_enqueued"))
            .filter(F.col("requests") >= 2))


def bucket_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per (band, region): requests, distinct players and the heaviest requester.

    Counts per player are pre-aggregated map-side, so a hot player never lands
    whole in one task; the heaviest is a ``max`` over (count, -id).
    """
    per_player = inputs.decoded(spark, base).groupBy("bucket", "region", "id").agg(F.count(F.lit(1)).alias("n"))
    top = F.max(F.struct(F.col("n"), (-F.col("id").cast("bigint")).alias("neg_id")))
    return (per_player.groupBy("bucket", "region")
            .agg(F.sum("n").alias("requests"), F.count(F.lit(1)).alias("players"), top.alias("_t"))
            .select("bucket", "region", F.col("requests").cast("bigint").alias("requests"), "players",
                    (-F.col("_t.neg_id")).cast("int").alias("top_player"), F.col("_t.n").alias("top_requests")))


# ---- gateway ---------------------------------------------------------------------------

def gateway_post_scan(spark: SparkSession, base: str) -> DataFrame:
    """Posted bodies read with the request schema and no validation."""
    return scan_posts(read_table(spark, base, "gateway_posts"))


def request_validation(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Posted bodies split into accepted and rejected (with the first failing reason).

    Rejected posts are written to ``out_root``/rejects with reason and original
    body (by default in a new folder under the shared folder).
    """
    posts = read_table(spark, base, "gateway_posts")
    gateway_rejects(posts).write.parquet(f"{out_root or run_dir(spark, 'request_validation', base)}/rejects")
    v = validate_posts(posts)
    return v.select("post_id", "accepted", "reason", "id", "mmr", "region")


def gateway_rejects(posts: DataFrame) -> DataFrame:
    """Quarantine table: rejected posts with reason and original body."""
    return validate_posts(posts).filter(~F.col("accepted")).select("post_id", "reason", "body", "posted_at")


def gateway_intake(spark: SparkSession, base: str, out_root: str | None = None,
                   partitions: int = 10) -> DataFrame:
    """Validate, quarantine rejects, route accepted posts to their band's partition
    and acknowledge each with its partition and status.

    Writes the queue messages partitioned by ``msg_partition`` and the rejects
    under ``out_root`` (a folder under the shared folder by default); returns the
    acknowledgements.
    """
    posts = read_table(spark, base, "gateway_posts")
    validated = validate_posts(posts)
    routed = route_accepted(validated).withColumn("msg_partition", F.pmod("msg_partition", F.lit(partitions)))
    root = out_root or run_dir(spark, "gateway_intake", base)
    (routed.select("post_id", "msg_partition", "value")
     .write.mode("append").partitionBy("msg_partition").parquet(f"{root}/queue"))
    gateway_rejects(posts).write.mode("append").parquet(f"{root}/rejects")
    return routed


def rejection_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected requests by reason at both entry points."""
    posts = read_table(spark, base, "gateway_posts")
    g = (validate_posts(posts.filter(~is_open_case())).filter(~F.col("accepted"))
         .groupBy(F.lit("gateway").alias("source"), "reason").agg(F.count(F.lit(1)).alias("rejected")))
    q = (inputs.rejects(spark, base)
         .groupBy(F.lit("queue").alias("source"), "reason").agg(F.count(F.lit(1)).alias("rejected")))
    return g.unionByName(q)


# ---- history ---------------------------------------------------------------------------

def history_bulk_load(spark: SparkSession, base: str, table_path: str | None = None) -> DataFrame:
    """Recreate the history table (first offered row per player) and read it back."""
    path = table_path or f"{job_dir(spark, 'history_table', base)}/player"
    load_history(first_offered(read_table(spark, base, "player_history")), path)
    return loaded_history(spark, path)


def history_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Players offered more than once to the load."""
    return conflicts(read_table(spark, base, "player_history"))


def history_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per band: requests and players with and without a history row."""
    from .engagement import enriched_requests
    e = enriched_requests(inputs.decoded(spark, base), inputs.history(spark, base))
    return (e.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("has_history").alias("requests_with_history"),
                 F.count_distinct("id").alias("players"),
                 F.count_distinct(F.when(F.col("has_history"), F.col("id"))).alias("players_with_history")))


def player_churn_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """History-only churn score of every requesting player; unknown players get nulls."""
    ids = inputs.decoded(spark, base).select(F.col("id").alias("player_id")).distinct()
    h = inputs.history(spark, base).select(F.col("player_id").cast("int").alias("player_id"),
                                            F.lit(True).alias("known"), "games_won", "games_lost",
                                            "last_game_result")
    j = ids.join(h, "player_id", "left")
    known = F.coalesce("known", F.lit(False))
    won = F.coalesce("games_won", F.lit(0))
    lost = F.coalesce("games_lost", F.lit(0))
    last_win = F.coalesce(F.col("last_game_result") == WIN, F.lit(False))
    return j.select("player_id", known.alias("known"),
                    F.when(known, won).alias("games_won"), F.when(known, lost).alias("games_lost"),
                    F.when(known, last_win).alias("last_game_win"),
                    F.when(known, churn_likelihood(won, lost, last_win)).alias("churn_likelihood"))

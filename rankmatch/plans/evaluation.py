"""Offline evaluation of load-test runs from collected match logs and send journals.

Per run (trial, strategy, population size): rating gap, expected churn after
refreshing both players from history, waiting time per matched player, and
throughput between the first and last receipt. One plan covers all runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import band_of
from ..functions.scoring import EVALUATOR, add_pair_churn, side
from ..operators.enrich import FIELD_MAP, PLAYER_HISTORY_FIELDS, attach_history, hot_ids
from ..sources.logs import RUN, has_receipt, latest_sends, read_run_logs, write_run_logs
from . import inputs
from .intake import history_bulk_load

P1, P2 = side("1"), side("2")


def refresh_players(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Both sides' five history fields from the history table when the id has a row
    (null as 0), otherwise as logged. Players in many matches are spread over
    several join tasks."""
    hot = hot_ids(matches, ["id1", "id2"])
    out = matches
    for s in ("1", "2"):
        keep = {f: f"{f}{s}" for f in PLAYER_HISTORY_FIELDS}
        out = attach_history(out, history, id_col=f"id{s}", keep=keep, suffix=s, hot=hot,
                             salt_cols=["match_id", f"id{s}"]).drop(f"has_history{s}")
    return out


def score_logged(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Refreshed matches with gap, evaluator odds and each side's churn."""
    r = refresh_players(matches, history)
    return add_pair_churn(r, P1, P2, EVALUATOR).withColumn("gap", F.abs(F.col("mmr1") - F.col("mmr2")))


def wait_times(matches: DataFrame, sends: DataFrame) -> DataFrame:
    """One row per matched side with a usable wait: receipt time minus the run's
    latest send time for that id (as decimal text); missing or zero send times and
    negative waits are dropped. Keeps the side's logged rating."""
    received = matches.filter(has_receipt())
    sides = received.select(*RUN, "match_id", "received_timestamp",
                            F.explode(F.array(
                                F.struct(F.lit(1).alias("side"), F.col("id1").alias("player_id"), F.col("mmr1").alias("mmr")),
                                F.struct(F.lit(2).alias("side"), F.col("id2").alias("player_id"), F.col("mmr2").alias("mmr")))
                            ).alias("s")).select(*RUN, "match_id", "received_timestamp", "s.*")
    sent = latest_sends(sends).select(*RUN, F.col("player_id").alias("_pid"), "sent_ts")
    # an equi-join on run and id text: each side meets only its own send entry
    keyed = sides.withColumn("_pid", F.col("player_id").cast("string"))
    joined = keyed.join(sent, [*RUN, "_pid"], "inner")
    return (joined.filter(F.col("sent_ts").isNotNull() & (F.col("sent_ts") != 0))
            .withColumn("wait_seconds", F.col("received_timestamp") - F.col("sent_ts"))
            .filter(F.col("wait_seconds") >= 0)
            .drop("_pid"))


# ---- scans -------------------------------------------------------------------------

def match_log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Collected match logs, flattened, with run columns from the file name."""
    return inputs.matches_logged(spark, base)


def send_log_scan(spark: SparkSession, base: str) -> DataFrame:
    """Client send journals with run columns from the file name."""
    return inputs.sends_logged(spark, base)


def latest_send_times(spark: SparkSession, base: str) -> DataFrame:
    """The latest send time per run and player, as the journal's map kept it."""
    return latest_sends(inputs.sends_logged(spark, base))


# ---- enrichment and scores ------------------------------------------------------------

def match_log_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Logged matches with both players refreshed from history."""
    r = refresh_players(inputs.matches_logged(spark, base), inputs.history(spark, base))
    cols = [f"{f}{s}" for s in ("1", "2") for f in ["id", "mmr", *PLAYER_HISTORY_FIELDS]]
    return r.select(*RUN, "match_id", *cols)


def logged_match_scores(spark: SparkSession, base: str) -> DataFrame:
    """Logged matches scored the way the evaluator scores them."""
    s = score_logged(inputs.matches_logged(spark, base), inputs.history(spark, base))
    return s.select(*RUN, "match_id", "received_timestamp", "gap", "win", "draw", "loss", "churn1", "churn2")


def player_wait_times(spark: SparkSession, base: str) -> DataFrame:
    """Waiting time of every matched player with a usable send and receipt time."""
    w = wait_times(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base))
    return w.select(*RUN, "match_id", "side", "player_id", "wait_seconds")


# ---- per-run metrics ---------------------------------------------------------------

def rating_gap_stats(spark: SparkSession, base: str) -> DataFrame:
    m = inputs.matches_logged(spark, base).withColumn("gap", F.abs(F.col("mmr1") - F.col("mmr2")))
    return (m.groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("matches"), F.avg("gap").alias("avg_mmr_discrepancy"),
                 F.stddev_pop("gap").alias("std_mmr_discrepancy")))


def _churn_values(scored: DataFrame) -> DataFrame:
    return scored.select(*RUN, F.explode(F.array("churn1", "churn2")).alias("churn"))


def churn_stats(spark: SparkSession, base: str) -> DataFrame:
    s = score_logged(inputs.matches_logged(spark, base), inputs.history(spark, base))
    return (_churn_values(s).groupBy(*RUN)
            .agg(F.count(F.lit(1)).alias("churn_values"), F.avg("churn").alias("avg_churn_likelihood"),
                 F.stddev_pop("churn").alias("std_churn_likelihood")))


def _wait_stats(waits: DataFrame) -> DataFrame:
    return waits.groupBy(*RUN).agg(F.count(F.lit(1)).alias("waits"), F.avg("wait_seconds").alias("_avg_wait"))


def latency_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean wait per run; runs with matches but no usable wait get 0 waits and 0.0."""
    matches = inputs.matches_logged(spark, base)
    runs = matches.select(*RUN).distinct()
    w = _wait_stats(wait_times(matches, inputs.sends_logged(spark, base)))
    out = runs.join(w, RUN, "left")
    return out.select(*RUN, F.coalesce("waits", F.lit(0).cast("bigint")).alias("waits"),
                      F.coalesce("_avg_wait", F.lit(0.0)).alias("avg_latency_per_player"))


def _throughput_aggs() -> list:
    ok = has_receipt()
    t = F.when(ok, F.col("received_timestamp"))
    return [F.count(F.lit(1)).alias("total_matches"), F.count_if(ok).alias("receipts"),
            F.min(t).alias("first_receipt"), F.max(t).alias("last_receipt")]


def _throughput() -> "F.Column":
    span = F.col("last_receipt") - F.col("first_receipt")
    return (F.when(F.col("receipts") < 2, F.lit(0.0))
             .when(span == 0, F.lit(None).cast("double"))
             .otherwise(F.col("total_matches") / span))


def match_throughput(spark: SparkSession, base: str) -> DataFrame:
    m = inputs.matches_logged(spark, base)
    return (m.groupBy(*RUN).agg(*_throughput_aggs())
            .withColumn("match_throughput_per_sec", _throughput()))


def run_metrics(matches: DataFrame, sends: DataFrame, history: DataFrame) -> DataFrame:
    """All run metrics, the mean wait null in runs without any. The scored logs are exploded once into the two churn values
    of each match, so gap, churn and throughput come from a single aggregation;
    the wait means are joined per run."""
    scored = score_logged(matches, history)
    values = scored.select(*RUN, "gap", "received_timestamp",
                           F.posexplode(F.array("churn1", "churn2")).alias("_pos", "churn"))
    first = F.col("_pos") == 0
    ok = first & has_receipt()
    t = F.when(ok, F.col("received_timestamp"))
    gap = F.when(first, F.col("gap"))
    per_run = (values.groupBy(*RUN)
               .agg(F.count_if(first).alias("total_matches"), F.count_if(ok).alias("receipts"),
                    F.min(t).alias("first_receipt"), F.max(t).alias("last_receipt"),
                    F.avg(gap).alias("avg_mmr_discrepancy"), F.stddev_pop(gap).alias("std_mmr_discrepancy"),
                    F.avg("churn").alias("avg_churn_likelihood"),
                    F.stddev_pop("churn").alias("std_churn_likelihood")))
    waits = _wait_stats(wait_times(matches, sends))
    out = per_run.join(waits, RUN, "left")
    return out.select(*RUN, "total_matches", "avg_mmr_discrepancy", "std_mmr_discrepancy",
                      "avg_churn_likelihood", "std_churn_likelihood",
                      F.col("_avg_wait").alias("avg_latency_per_player"),
                      _throughput().alias("match_throughput_per_sec"))


def run_report(matches: DataFrame, sends: DataFrame, history: DataFrame) -> DataFrame:
    """All run metrics, the mean wait 0 in runs without any."""
    metrics = run_metrics(matches, sends, history)
    return metrics.withColumn("avg_latency_per_player", F.coalesce("avg_latency_per_player", F.lit(0.0)))


def run_evaluation_report(spark: SparkSession, base: str) -> DataFrame:
    """Per run: matches, gap and churn statistics, mean wait and throughput."""
    return run_report(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base),
                      inputs.history(spark, base))


SERIES = ["avg_latency_per_player", "match_throughput_per_sec", "avg_mmr_discrepancy",
          "std_mmr_discrepancy", "avg_churn_likelihood", "std_churn_likelihood"]


def run_metric_series(spark: SparkSession, base: str) -> DataFrame:
    """The report unpivoted into one series per strategy, metric and trial over population size."""
    r = run_evaluation_report(spark, base)
    long = r.unpivot([*RUN], SERIES, "metric", "value")
    return long.select("trial", "strategy", "metric", "num_players", "value")


def strategy_effect_report(spark: SparkSession, base: str) -> DataFrame:
    """How far engagement matching moves each run metric against skill matching.

    Compares runs of equal trial and population size in which both strategies have a
    value; all six metrics are listed, also without any such pair.
    """
    runs = run_metrics(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base), inputs.history(spark, base))
    value = lambda strategy: F.max(F.when(F.col("strategy") == strategy, F.col("value")))
    pairs = (runs.unpivot([*RUN], SERIES, "metric", "value").groupBy("trial", "num_players", "metric")
             .agg(value("eomm").alias("eomm"), value("sbmm").alias("sbmm")).where("eomm is not null and sbmm is not null"))
    difference = F.col("eomm") - F.col("sbmm")
    effects = pairs.groupBy("metric").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("eomm").alias("eomm_mean"), F.avg("sbmm").alias("sbmm_mean"),
        F.avg(difference).alias("mean_difference"), F.stddev_samp(difference).alias("stddev_difference"))
    metrics = spark.createDataFrame([(m,) for m in SERIES], "metric string")
    return (metrics.join(effects, "metric", "left")
            .withColumn("pairs", F.coalesce("pairs", F.lit(0).cast("bigint"))))


def churn_exposure(matches: DataFrame, sends: DataFrame, history: DataFrame) -> DataFrame:
    """Per player: matches, opponents, mean gap, mean and highest expected churn, and mean wait.

    Repeated log rows count in the means, but a match and an opponent count once. One player
    may be in a large share of all matches: rows are first brought together by player
    and match, or player and opponent, so many tasks share that player's, and what
    is added up per player afterwards are sums of whole tasks.
    """
    def sides(logged: DataFrame, *columns: str) -> DataFrame:
        player = lambda own, other: F.struct(F.col(f"id{own}").alias("player_id"), F.col(f"id{other}").alias("opponent"),
                                             *[F.col(f"{c}{own}").alias(c) for c in columns])
        both = logged.withColumn("_side", F.explode(F.array(player(1, 2), player(2, 1))))
        return both.select("*", "_side.*").drop("_side").where("player_id is not null")

    seen = sides(score_logged(matches, history), "churn")
    per_match = seen.groupBy("player_id", *RUN, "match_id").agg(
        *[f(c).alias(f"{c}_{name}") for c in ("gap", "churn") for name, f in (("sum", F.sum), ("n", F.count))],
        F.max("churn").alias("max_churn"))
    mean = lambda c: (F.sum(f"{c}_sum") / F.sum(f"{c}_n")).alias(f"avg_{c}")
    scores = per_match.groupBy("player_id").agg(F.count(F.lit(1)).alias("matches"), mean("gap"), mean("churn"),
                                                F.max("max_churn").alias("max_churn"))
    opponents = (sides(matches).where("opponent != player_id").groupBy("player_id", "opponent").agg(F.lit(1).alias("_one"))
                 .groupBy("player_id").agg(F.count("_one").alias("opponents")))
    waits = wait_times(matches, sends).groupBy("player_id").agg(F.avg("wait_seconds").alias("avg_wait_seconds"))
    return (scores.join(opponents, "player_id", "left").join(waits, "player_id", "left")
            .select("player_id", "matches", F.coalesce("opponents", F.lit(0).cast("bigint")).alias("opponents"),
                    "avg_gap", "avg_churn", "max_churn", "avg_wait_seconds"))


def player_churn_exposure(spark: SparkSession, base: str) -> DataFrame:
    """What the logged matches did to each player, to find those likely to quit."""
    return churn_exposure(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base), inputs.history(spark, base))


def wait_by_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Per run and rating band of the waiting player: count, mean and longest wait."""
    w = wait_times(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base))
    return (w.withColumn("bucket", band_of(F.col("mmr")))
            .groupBy(*RUN, "bucket")
            .agg(F.count(F.lit(1)).alias("waits"), F.avg("wait_seconds").alias("avg_wait_seconds"),
                 F.max("wait_seconds").alias("max_wait_seconds")))


def approx_wait_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile wait per run (rank error 1/accuracy)."""
    w = wait_times(inputs.matches_logged(spark, base), inputs.sends_logged(spark, base))
    q = F.percentile_approx("wait_seconds", [0.5, 0.9, 0.99], accuracy)
    return (w.groupBy(*RUN).agg(F.count(F.lit(1)).alias("waits"), q.alias("_q"))
            .select(*RUN, "waits", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def receipt_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Matches received per second since each run's first receipt."""
    m = inputs.matches_logged(spark, base).filter(has_receipt())
    first = m.groupBy(*RUN).agg(F.min("received_timestamp").alias("_first"))
    return (m.join(first, RUN)
            .withColumn("second", F.floor(F.col("received_timestamp") - F.col("_first")).cast("bigint"))
            .groupBy(*RUN, "second").agg(F.count(F.lit(1)).alias("matches")))


def run_completeness(spark: SparkSession, base: str) -> DataFrame:
    """Per run: players sent, players matched, and each set's members missing from the other."""
    sent = (inputs.sends_logged(spark, base).select(*RUN, F.col("player_id").alias("pid"))
            .distinct().withColumn("_sent", F.lit(True)))
    m = inputs.matches_logged(spark, base)
    matched = (m.select(*RUN, F.explode(F.array(F.col("id1").cast("string"), F.col("id2").cast("string"))).alias("pid"))
               .distinct().withColumn("_matched", F.lit(True)))
    both = sent.join(matched, [*RUN, "pid"], "full_outer")
    s, mt = F.coalesce("_sent", F.lit(False)), F.coalesce("_matched", F.lit(False))
    return (both.groupBy(*RUN)
            .agg(F.count_if(s).alias("sent_players"), F.count_if(mt).alias("matched_players"),
                 F.count_if(s & ~mt).alias("sent_unmatched"), F.count_if(mt & ~s).alias("matched_unsent")))


def run_log_rewrite(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write logs partitioned by run, rewrite the first run alone, and count rows per run read back."""
    from ..session import run_dir
    root = root or run_dir(spark, "run_logs", base)
    matches = inputs.matches_logged(spark, base)
    sends = inputs.sends_logged(spark, base)
    write_run_logs(matches, sends, root)
    first = (matches.select(*RUN).unionByName(sends.select(*RUN)).distinct()
             .orderBy(*RUN).limit(1))
    write_run_logs(matches.join(first, RUN, "left_semi"), sends.join(first, RUN, "left_semi"), root)
    m = read_run_logs(spark, root, "matches", matches.schema)
    s = read_run_logs(spark, root, "sends", sends.schema)
    mc = m.groupBy(*RUN).agg(F.count(F.lit(1)).alias("match_rows"))
    sc = s.groupBy(*RUN).agg(F.count(F.lit(1)).alias("send_rows"))
    out = mc.join(sc, RUN, "full_outer")
    return out.select(F.col("trial").cast("string"), F.col("strategy").cast("string"), "num_players",
                      F.coalesce("match_rows", F.lit(0).cast("bigint")).alias("match_rows"),
                      F.coalesce("send_rows", F.lit(0).cast("bigint")).alias("send_rows"))


def history_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per run and history field, how many logged players disagree with the loaded history table.

    Equal players of a run are counted before the lookup, so one player in many
    matches is few rows there.
    """
    sides = inputs.matches_logged(spark, base).select(*RUN, F.inline(F.array(*[
        F.struct(F.col(f"id{s}").alias("id"), *[F.coalesce(f"{f}{s}", F.lit(0)).alias(f) for f in PLAYER_HISTORY_FIELDS]) for s in "12"])))
    players = sides.groupBy(*RUN, "id", *PLAYER_HISTORY_FIELDS).agg(F.count("*").alias("n"))
    held = history_bulk_load(spark, base).select(F.col("player_id").alias("held_id"), *[F.coalesce(c, F.lit(0)).alias(c + "_held") for c, _ in FIELD_MAP])
    fields = F.array(*[F.struct(F.lit(f).alias("field"), (F.col(f) != F.col(c + "_held")).alias("differs")) for c, f in FIELD_MAP])
    compared = players.join(held, F.col("id") == F.col("held_id"), "left").select(*RUN, "n", F.inline(fields))
    total = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    return compared.groupBy(*RUN, "field").agg(total(F.col("differs").isNotNull()).alias("compared"), total(F.col("differs")).alias("differing"))

"""Engagement-optimised matchmaking: pool arrivals, enrich from history, score
expected churn, and keep the pairs the solver accepts.

At the default pool size of two each pool is one arrival pair; a pair whose churn
weight is at or below ``min_weight`` is dropped and both players leave
unmatched. Larger pools list every pair of members as a weighted edge and pick
disjoint edges greedily, maximising weight (the deployed behaviour) or
minimising expected churn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import match_id
from ..functions.scoring import EVALUATOR, MATCHER, add_outcome_odds, add_pair_churn, side
from ..operators.enrich import PLAYER_HISTORY_FIELDS, attach_history, hot_ids
from ..operators.greedy import MAX, MIN, graph_matching, greedy_matching, greedy_matchings
from ..operators.pools import arrival_pools, consecutive_pairs, neighbour_edges, pool_edges
from ..operators.positions import arrival_positions, chunk_offsets, level_positions
from ..operators.records import as_records
from ..session import materialize, run_dir
from . import inputs

KEYS = ["bucket"]
MIN_WEIGHT = 1e-9
POOL_FIELDS = ["seq", "id", "mmr", "region", "enqueued_at", "has_history", *PLAYER_HISTORY_FIELDS]
# What scoring and matching inside a pool need of each member.
EDGE_FIELDS = ["seq", "id", "mmr", *PLAYER_HISTORY_FIELDS]
P1, P2 = side("1"), side("2")


def enriched_requests(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Requests with history: a found row overwrites the five fields (null as 0),
    otherwise they are 0; ``has_history`` tells which."""
    return attach_history(decoded, history)


def enrich_ranked(ranked: DataFrame, requests: DataFrame, history: DataFrame) -> DataFrame:
    """History for ranked requests, hot players spread over several tasks.

    ``requests`` is the materialised table the ranking came from; hot ids are
    counted on it, which costs a scan of narrow columns and no re-decoding.
    """
    return attach_history(ranked, history, hot=hot_ids(requests, "id"))


def arrival_pairs(decoded: DataFrame, history: DataFrame, keys: list[str] = KEYS,
                  materialized: bool = False) -> DataFrame:
    """Per group, requests in ``seq`` order paired first with second, third with
    fourth...; player 1 is the earlier. A group's odd last request is not paired.

    Requests are materialised once (pass ``materialized=True`` when they already
    are); chunk counts come from them, history is attached (hot players salted),
    and pairs form inside the ranking window, so only pairs split across chunks
    are regrouped.
    """
    d = decoded if materialized else materialize(decoded)
    offsets = chunk_offsets(d, keys, with_totals=True)
    enriched = attach_history(d, history, hot=hot_ids(d, "id"))
    fields = [f for f in POOL_FIELDS if f in enriched.columns]
    pairs, _ = consecutive_pairs(enriched, keys, fields, offsets)
    return pairs


def scored_arrival_pairs(decoded: DataFrame, history: DataFrame, keys: list[str] = KEYS,
                         variant: str = MATCHER, materialized: bool = False) -> DataFrame:
    """Arrival pairs with outcome odds, each side's expected churn and the weight."""
    return add_pair_churn(arrival_pairs(decoded, history, keys, materialized), P1, P2, variant)


def engagement_pairs(decoded: DataFrame, history: DataFrame, keys: list[str] = KEYS,
                     min_weight: float | None = MIN_WEIGHT, namespace: str = "eomm",
                     materialized: bool = False) -> DataFrame:
    """All arrival pairs, scored, with ``matched`` (weight above ``min_weight``) and a
    stable ``match_id``."""
    pairs = scored_arrival_pairs(decoded, history, keys, materialized=materialized)
    ok = F.lit(True) if min_weight is None else F.col("weight") > F.lit(min_weight)
    return (pairs.withColumn("matched", ok)
            .withColumn("match_id", match_id(namespace, *[F.col(k) for k in keys], F.col("seq1"), F.col("seq2"))))


MATCH_COLUMNS = ["bucket", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "weight", "match_id"]


def engagement_matches(decoded: DataFrame, history: DataFrame, keys: list[str] = KEYS,
                       min_weight: float | None = MIN_WEIGHT) -> DataFrame:
    """Accepted engagement pairs (flat, both players' fields suffixed 1 and 2)."""
    return engagement_pairs(decoded, history, keys, min_weight).filter("matched")


def candidate_edges(decoded: DataFrame, history: DataFrame, pool_size: int = 8,
                    keys: list[str] = KEYS) -> DataFrame:
    """Every pair of members of each full pool as a churn-weighted edge (matcher
    scoring, player 1 the earlier arrival)."""
    d = materialize(decoded)
    pooled = arrival_pools(d, keys, pool_size)
    full = enrich_ranked(pooled.filter(~F.col("partial")), d, history)
    return add_pair_churn(pool_edges(full, keys, EDGE_FIELDS), P1, P2, MATCHER)


def pool_matching(decoded: DataFrame, history: DataFrame, pool_size: int = 8,
                  objective: str = MAX, keys: list[str] = KEYS,
                  min_weight: float | None = MIN_WEIGHT) -> DataFrame:
    """Greedy matching in every full pool; kept edges with ids and ratings."""
    edges = candidate_edges(decoded, history, pool_size, keys)
    carry = ["id1", "id2", "mmr1", "mmr2"]
    return greedy_matching(edges, [*keys, "pool_id"], objective,
                           min_weight if objective == MAX else None, carry=carry)


# ---- jobs -------------------------------------------------------------------------

def player_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Decoded requests with play history attached."""
    e = enriched_requests(inputs.decoded(spark, base), inputs.history(spark, base))
    return e.select("seq", "id", "mmr", "region", "bucket", "has_history", *PLAYER_HISTORY_FIELDS)


def arrival_pair_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every arrival pair of each bucket scored the way the matcher scores it."""
    p = scored_arrival_pairs(inputs.decoded(spark, base), inputs.history(spark, base))
    return p.select("bucket", "seq1", "seq2", "id1", "id2", "win", "draw", "loss", "churn1", "churn2", "weight")


def unmatched_engagement(decoded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Requests in no accepted pair: 'dropped' when the solver rejected their pair,
    'waiting' for a band's odd last request."""
    dropped = (pairs.filter(~F.col("matched")).select(F.explode(F.array("seq1", "seq2")).alias("seq"))
               .withColumn("_dropped", F.lit(True)))
    matched = pairs.filter("matched").select(F.explode(F.array("seq1", "seq2")).alias("seq"))
    req = decoded.select("seq", "bucket", "id", "mmr")
    return (req.join(matched, "seq", "left_anti").join(dropped, "seq", "left")
            .select("seq", "bucket", "id", "mmr",
                    F.when(F.col("_dropped"), F.lit("dropped")).otherwise(F.lit("waiting")).alias("status")))


def engagement_match_batch(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Engagement matches over the request table, pools of two per rating band.

    Writes the matches as nested match records and the unmatched requests
    (waiting or dropped) under ``out_root`` (a new folder under the shared folder
    by default) and returns the flat matches.
    """
    decoded = materialize(inputs.decoded(spark, base))
    pairs = materialize(engagement_pairs(decoded, inputs.history(spark, base), materialized=True))
    root = out_root or run_dir(spark, "engagement_match_batch", base)
    matches = pairs.filter("matched")
    as_records(matches).write.mode("append").parquet(f"{root}/match_records")
    unmatched_engagement(decoded, pairs).write.mode("append").parquet(f"{root}/unmatched")
    return matches.select(*MATCH_COLUMNS)


def region_keyed_engagement_matches(spark: SparkSession, base: str) -> DataFrame:
    """Engagement matches with pools formed per (band, region): no cross-region match."""
    m = engagement_matches(inputs.decoded(spark, base), inputs.history(spark, base), ["bucket", "region"])
    return m.select("bucket", "region", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "weight", "match_id")


def dropped_pair_report(spark: SparkSession, base: str) -> DataFrame:
    """Per band, arrival pairs the solver drops because their weight is not positive."""
    p = scored_arrival_pairs(inputs.decoded(spark, base), inputs.history(spark, base))
    return (p.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.count_if(F.col("weight") <= F.lit(MIN_WEIGHT)).alias("dropped_pairs"),
                 F.min("weight").alias("lowest_weight")))


def scoring_variant_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Arrival pairs whose odds differ between the matcher's and the evaluator's rule
    for the opponent's losing streak."""
    pairs = arrival_pairs(inputs.decoded(spark, base), inputs.history(spark, base))
    both = add_outcome_odds(pairs, P1, P2, MATCHER, prefix="m_")
    both = add_outcome_odds(both, P1, P2, EVALUATOR, prefix="e_")
    tol = F.lit(1e-12)
    differs = (F.abs(F.col("m_win") - F.col("e_win")) > tol) | (F.abs(F.col("m_loss") - F.col("e_loss")) > tol)
    return both.filter(differs).select(
        "bucket", "seq1", "seq2", F.col("m_win").alias("matcher_win"), F.col("m_loss").alias("matcher_loss"),
        F.col("e_win").alias("evaluator_win"), F.col("e_loss").alias("evaluator_loss"))


def arrival_pools_job(spark: SparkSession, base: str, pool_size: int = 8) -> DataFrame:
    """Each band's arrivals cut into consecutive pools, the last marked partial."""
    return (arrival_pools(inputs.decoded(spark, base), KEYS, pool_size)
            .select("seq", "bucket", "pool_id", "pool_rank", "partial"))


def candidate_pairs(spark: SparkSession, base: str, pool_size: int = 8) -> DataFrame:
    """All churn-weighted edges within each full pool."""
    e = candidate_edges(inputs.decoded(spark, base), inputs.history(spark, base), pool_size)
    return e.select("bucket", "pool_id", "seq1", "seq2", "weight")


def greedy_max_matching(spark: SparkSession, base: str, pool_size: int = 8) -> DataFrame:
    """Greedy matching in pools of eight, highest weight first, positive weights only."""
    m = pool_matching(inputs.decoded(spark, base), inputs.history(spark, base), pool_size, MAX)
    return m.select("bucket", "pool_id", "seq1", "seq2", "weight")


def greedy_min_matching(spark: SparkSession, base: str, pool_size: int = 8) -> DataFrame:
    """Greedy matching in pools of eight, lowest expected churn first, any sign."""
    m = pool_matching(inputs.decoded(spark, base), inputs.history(spark, base), pool_size, MIN)
    return m.select("bucket", "pool_id", "seq1", "seq2", "weight")


def pool_size_sweep(spark: SparkSession, base: str, sizes=(2, 4, 8, 16)) -> DataFrame:
    """Engagement matching across pool sizes and both objectives.

    Requests are decoded, enriched and ranked once and that table is
    checkpointed to the shared folder; every pool size is a projection of it,
    the edges of all sizes are scored in one pass, and each pool's edges are
    matched under both objectives from a single collected array.
    """
    d = materialize(inputs.decoded(spark, base))
    ranked = materialize(enrich_ranked(arrival_positions(d, KEYS, with_totals=True), d,
                                       inputs.history(spark, base)))
    p = F.col("pool_size")
    pooled = (ranked.withColumn("pool_size", F.explode(F.array(*[F.lit(n).cast("int") for n in sizes])))
              .withColumn("pool_id", F.floor((F.col("pos") - 1) / p).cast("bigint"))
              .withColumn("partial", (F.col("pool_id") == F.floor((F.col("group_rows") - 1) / p))
                          & (F.pmod(F.col("group_rows"), p) != 0)))
    edges = add_pair_churn(pool_edges(pooled.filter(~F.col("partial")), ["pool_size", *KEYS], EDGE_FIELDS),
                           P1, P2, MATCHER)
    kept = greedy_matchings(edges, ["pool_size", *KEYS, "pool_id"], [(MAX, MIN_WEIGHT), (MIN, None)],
                            carry=["mmr1", "mmr2"])
    members = pooled.groupBy("pool_size").agg(
        F.count_if("partial").alias("waiting_players"),
        F.count_if(~F.col("partial")).alias("members"))
    grid = members.withColumn("objective", F.explode(F.array(F.lit(MAX), F.lit(MIN))))
    stats = kept.groupBy("pool_size", "objective").agg(
        F.count(F.lit(1)).alias("matches"), F.avg("weight").alias("mean_weight"),
        F.avg(F.abs(F.col("mmr1") - F.col("mmr2"))).alias("mean_gap"))
    out = grid.join(stats, ["pool_size", "objective"], "left")
    matches = F.coalesce(F.col("matches"), F.lit(0).cast("bigint"))
    return out.select("pool_size", "objective", matches.alias("matches"), "waiting_players",
                      (F.col("members") - F.lit(2) * matches).alias("dropped_players"),
                      "mean_weight", "mean_gap")


def population_edges(decoded: DataFrame, history: DataFrame, reach: int = 10) -> DataFrame:
    """The latest request of every player in order of rating; each meets those up to ``reach`` places away."""
    latest = F.max_by(F.struct("seq", "mmr"), "seq").alias("r")
    entrants = materialize(decoded.groupBy("id").agg(latest).select("id", "r.*"))
    placed = level_positions(attach_history(entrants, history), [], "mmr")
    return add_pair_churn(neighbour_edges(placed, EDGE_FIELDS, reach), P1, P2, MATCHER)


def population_matching(spark: SparkSession, base: str, reach: int = 10) -> DataFrame:
    """One round for the whole player base: rating neighbours as one graph, lowest expected churn
    first, each player once."""
    columns = ["seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "weight"]
    edges = materialize(population_edges(inputs.decoded(spark, base), inputs.history(spark, base), reach).select(*columns))
    return edges.join(graph_matching(edges), ["seq1", "seq2"]).select(*columns)

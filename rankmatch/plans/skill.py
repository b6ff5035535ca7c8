"""Skill-based matchmaking jobs: the continuous arrival rule over a request table,
the one-sweep snapshot variant, sorted buffers, and threshold comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import match_id
from ..operators.pools import arrival_pools
from ..operators.positions import SEQ_CHUNK, busy_periods
from ..operators.skill import SKILL_LIMIT, skill_sweep, sorted_buffer_pairs, threshold_pairs
from ..operators.records import as_records, with_zero_history
from ..session import materialize, run_dir
from . import inputs

KEYS = ["bucket"]


def skill_outcome(decoded: DataFrame, keys: list[str] = KEYS, limit: int = SKILL_LIMIT,
                  materialized: bool = False) -> DataFrame:
    """Skill rule per group: 'pair' rows with a stable match id and 'wait' rows for
    requests still waiting at the end."""
    swept = skill_sweep(decoded if materialized else materialize(decoded), keys, limit)
    return swept.withColumns({
        "gap": F.col("mmr2") - F.col("mmr1"),
        "match_id": F.when(F.col("kind") == "pair",
                           match_id("sbmm", *[F.col(k) for k in keys], F.col("seq1"), F.col("seq2"))),
    })


def skill_matches(decoded: DataFrame, keys: list[str] = KEYS, limit: int = SKILL_LIMIT) -> DataFrame:
    return skill_outcome(decoded, keys, limit).filter(F.col("kind") == "pair")


MATCH_COLUMNS = ["bucket", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "gap", "match_id"]


def skill_match_batch(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Per band, each arrival takes the lowest-rated waiting request within 100, else waits.

    Writes the matches as nested match records with zero history fields and the
    requests still waiting under ``out_root`` (a new folder under the shared
    folder by default) and returns the flat matches.
    """
    outcome = materialize(skill_outcome(inputs.decoded(spark, base)))
    root = out_root or run_dir(spark, "skill_match_batch", base)
    pairs = outcome.filter(F.col("kind") == "pair")
    as_records(with_zero_history(pairs)).write.mode("append").parquet(f"{root}/match_records")
    (outcome.filter(F.col("kind") == "wait")
     .select(F.col("seq1").alias("seq"), "bucket", F.col("id1").alias("id"), F.col("mmr1").alias("mmr"),
             F.lit("waiting").alias("status"))
     .write.mode("append").parquet(f"{root}/waiting"))
    return pairs.select(*MATCH_COLUMNS)


def region_keyed_skill_matches(spark: SparkSession, base: str) -> DataFrame:
    """The skill rule per (band, region): players meet only their own region."""
    m = skill_matches(inputs.decoded(spark, base), ["bucket", "region"])
    return m.select("bucket", "region", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "gap")


def skill_threshold_sweep(spark: SparkSession, base: str, limits=(50, 100, 200)) -> DataFrame:
    """The skill rule at several rating limits: matches, players left waiting, gaps.

    Only what the rule goes by is kept of a request: it passes through several shuffles for each limit.
    """
    decoded = materialize(inputs.decoded(spark, base).select("bucket", "seq", "mmr"))
    parts = []
    for limit in limits:
        o = skill_outcome(decoded, KEYS, limit, materialized=True)
        parts.append(o.select(F.lit(limit).cast("int").alias("limit_points"), "kind", "gap"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    is_pair = F.col("kind") == "pair"
    return (out.groupBy("limit_points")
            .agg(F.count_if(is_pair).alias("matches"),
                 F.count_if(~is_pair).alias("waiting_players"),
                 F.avg(F.when(is_pair, F.col("gap"))).alias("mean_gap"),
                 F.max(F.when(is_pair, F.col("gap"))).alias("max_gap")))


def threshold_neighbor_pairs(spark: SparkSession, base: str, limit: int = SKILL_LIMIT) -> DataFrame:
    """One sweep over each band's full snapshot sorted by rating."""
    p = threshold_pairs(inputs.decoded(spark, base), KEYS, limit)
    return p.select("bucket", "seq1", "seq2", "mmr1", "mmr2")


def sorted_neighbor_pairs(spark: SparkSession, base: str, pool_size: int = 8) -> DataFrame:
    """Buffers of consecutive arrivals (partial ones included) paired by sorted rating."""
    pooled = arrival_pools(inputs.decoded(spark, base), KEYS, pool_size)
    return sorted_buffer_pairs(pooled, KEYS).select("bucket", "pool_id", "seq1", "seq2", "mmr1", "mmr2")


def region_load(decoded: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Per band and region, the requests and the longest run of them that depend on each other under the skill rule."""
    keys = ["bucket", "region"]
    outcome = skill_sweep(materialize(decoded), keys)
    arrival = lambda seq, step: F.struct(seq.alias("seq"), F.lit(step).alias("step"))
    both = F.array(arrival(F.least("seq1", "seq2"), 1), arrival(F.greatest("seq1", "seq2"), -1))
    steps = outcome.select(*keys, F.inline(F.when(F.col("kind") == "pair", both).otherwise(F.array(arrival(F.col("seq1"), 1)))))
    return busy_periods(materialize(steps), keys, chunk=chunk)


def skill_sweep_by_region_load(spark: SparkSession, base: str) -> DataFrame:
    """How much of the skill rule's work is sequential, per band and region: the longest run that
    begins and ends with nobody waiting."""
    return region_load(inputs.decoded(spark, base))

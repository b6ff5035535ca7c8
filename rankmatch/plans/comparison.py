"""Comparing the two matchmaking strategies on the same requests, and the records
and messages the matcher emits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ids import match_id
from ..functions.regions import clean_region
from ..functions.scoring import EVALUATOR, add_pair_churn, side
from ..operators.enrich import attach_history
from ..operators.pools import arrival_pools
from ..operators.records import as_records, encode_records
from ..operators.strategies import Strategy, neighbours_within_regions, run_strategy, strategy_pairs
from ..session import run_dir, ship_package
from . import inputs
from .engagement import engagement_pairs, unmatched_engagement
from .skill import skill_outcome

P1, P2 = side("1"), side("2")
STRATEGY_FIELDS = ["bucket", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2", "enqueued_at1", "enqueued_at2"]


def both_strategies(decoded: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(engagement pairs with ``matched``, skill outcome with ``kind``) over the same requests.

    ``decoded`` is read several times, so pass a materialised table.
    """
    return engagement_pairs(decoded, history, materialized=True), skill_outcome(decoded, materialized=True)


def strategy_matches(decoded: DataFrame, history: DataFrame, fields: list[str] = STRATEGY_FIELDS) -> DataFrame:
    """Matches of both strategies in one table with a ``strategy`` column."""
    eomm, sbmm = both_strategies(decoded, history)
    e = eomm.filter("matched").select(F.lit("eomm").alias("strategy"), *fields)
    s = sbmm.filter(F.col("kind") == "pair").select(F.lit("sbmm").alias("strategy"), *fields)
    return e.unionByName(s)


def with_evaluator_churn(matches: DataFrame, history: DataFrame) -> DataFrame:
    """Each side's history from the table (null as 0) or zeros, then evaluator churn and gap."""
    out = matches
    for s in ("1", "2"):
        out = attach_history(out, history, id_col=f"id{s}", suffix=s).drop(f"has_history{s}")
    return (add_pair_churn(out, P1, P2, EVALUATOR)
            .withColumn("gap", F.abs(F.col("mmr1") - F.col("mmr2"))))


def unmatched(decoded: DataFrame, history: DataFrame) -> DataFrame:
    """Requests each strategy leaves without a match: 'dropped' when the engagement
    solver rejected their pair, 'waiting' otherwise."""
    eomm, sbmm = both_strategies(decoded, history)
    e = unmatched_engagement(decoded, eomm).select(F.lit("eomm").alias("strategy"), "seq", "bucket", "id",
                                                   "mmr", "status")
    s = (sbmm.filter(F.col("kind") == "wait")
         .select(F.lit("sbmm").alias("strategy"), F.col("seq1").alias("seq"), "bucket",
                 F.col("id1").alias("id"), F.col("mmr1").alias("mmr"), F.lit("waiting").alias("status")))
    return e.unionByName(s)


def unmatched_requests(spark: SparkSession, base: str) -> DataFrame:
    return unmatched(inputs.decoded_once(spark, base), inputs.history(spark, base))


def strategy_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Both strategies on the same requests: matched, dropped, waiting, gap and churn.

    Each strategy runs once; its pairs (matched or dropped) and waiting rows go
    through one history join and one aggregation with conditional measures.
    """
    decoded, history = inputs.decoded_once(spark, base), inputs.history(spark, base)
    eomm, sbmm = both_strategies(decoded, history)
    rows = eomm.select(F.lit("eomm").alias("strategy"),
                       F.when(F.col("matched"), F.lit("pair")).otherwise(F.lit("dropped")).alias("kind"),
                       *STRATEGY_FIELDS).unionByName(
        sbmm.select(F.lit("sbmm").alias("strategy"), "kind", *STRATEGY_FIELDS))
    scored = with_evaluator_churn(rows, history)
    pair = F.col("kind") == "pair"
    per = scored.groupBy("strategy").agg(
        F.count_if(pair).alias("matches"),
        (F.lit(2) * F.count_if(F.col("kind") == "dropped")).alias("dropped"),
        F.count_if(F.col("kind") == "wait").alias("_waits"),
        F.count(F.lit(1)).alias("_rows"),
        F.avg(F.when(pair, F.col("gap"))).alias("avg_gap"),
        (F.sum(F.when(pair, F.col("churn1") + F.col("churn2"))) / (F.lit(2) * F.count_if(pair))).alias("avg_churn"))
    requests = decoded.agg(F.count(F.lit(1)).alias("requests"))
    names = requests.withColumn("strategy", F.explode(F.array(F.lit("eomm"), F.lit("sbmm"))))
    out = names.join(per, "strategy", "left")
    zero = F.lit(0).cast("bigint")
    # engagement leaves a band's odd last request waiting: requests not in any pair
    eomm_wait = F.col("requests") - F.lit(2) * F.coalesce(F.col("_rows"), zero)
    waiting = F.when(F.col("strategy") == "eomm", eomm_wait).otherwise(F.coalesce(F.col("_waits"), zero))
    return out.select("strategy", "requests", F.coalesce("matches", zero).alias("matches"),
                      F.coalesce("dropped", zero).alias("dropped"), waiting.alias("waiting"),
                      "avg_gap", "avg_churn")


def self_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matches where a player meets itself, per strategy and band, with the most frequent one."""
    m = strategy_matches(inputs.decoded_once(spark, base), inputs.history(spark, base))
    per_id = (m.withColumn("_self", F.col("id1") == F.col("id2"))
              .groupBy("strategy", "bucket", F.when(F.col("_self"), F.col("id1")).alias("_sid"))
              .agg(F.count(F.lit(1)).alias("n")))
    top = F.max(F.when(F.col("_sid").isNotNull(), F.struct(F.col("n"), (-F.col("_sid").cast("bigint")).alias("neg"))))
    return (per_id.groupBy("strategy", "bucket")
            .agg(F.sum(F.when(F.col("_sid").isNotNull(), F.col("n"))).cast("bigint").alias("self_matches"),
                 F.sum("n").cast("bigint").alias("matches"), top.alias("_t"))
            .filter(F.col("self_matches") > 0)
            .select("strategy", "bucket", "self_matches", "matches", (-F.col("_t.neg")).cast("int").alias("top_player")))


def bucket_engagement_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per band: gap and (evaluator) churn statistics of the engagement matches."""
    history = inputs.history(spark, base)
    m = engagement_pairs(inputs.decoded(spark, base), history).filter("matched")
    scored = add_pair_churn(m.drop("win", "draw", "loss", "churn1", "churn2", "weight"), P1, P2, EVALUATOR)
    vals = scored.select("bucket", F.abs(F.col("mmr1") - F.col("mmr2")).alias("gap"),
                         F.posexplode(F.array("churn1", "churn2")).alias("_pos", "churn"))
    gap = F.when(F.col("_pos") == 0, F.col("gap"))
    return (vals.groupBy("bucket")
            .agg(F.count_if(F.col("_pos") == 0).alias("matches"), F.avg(gap).alias("avg_gap"),
                 F.stddev_pop(gap).alias("std_gap"), F.avg("churn").alias("avg_churn"),
                 F.stddev_pop("churn").alias("std_churn")))


def approx_gap_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rating gap per strategy and band."""
    m = strategy_matches(inputs.decoded_once(spark, base), inputs.history(spark, base))
    q = F.percentile_approx(F.abs(F.col("mmr1") - F.col("mmr2")).cast("double"), [0.5, 0.9], accuracy)
    return (m.groupBy("strategy", "bucket").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q"))
            .select("strategy", "bucket", "matches", F.col("_q")[0].alias("p50_gap"), F.col("_q")[1].alias("p90_gap")))


def pool_wait_by_bucket(spark: SparkSession, base: str) -> DataFrame:
    """How long matched players waited: from their request to the request completing the match."""
    m = strategy_matches(inputs.decoded_once(spark, base), inputs.history(spark, base))
    done = F.when(F.col("seq1") > F.col("seq2"), F.col("enqueued_at1")).otherwise(F.col("enqueued_at2"))
    waits = m.select("strategy", "bucket", done.cast("double").alias("_done"),
                     F.explode(F.array(F.col("enqueued_at1").cast("double"),
                                       F.col("enqueued_at2").cast("double"))).alias("_own"))
    w = F.col("_done") - F.col("_own")
    return (waits.groupBy("strategy", "bucket")
            .agg(F.count(F.lit(1)).alias("matched_players"), F.avg(w).alias("avg_wait_seconds"),
                 F.max(w).alias("max_wait_seconds")))


def cross_region_report(spark: SparkSession, base: str) -> DataFrame:
    """Which regions meet when matching ignores region: matches and mean rating gap per strategy and pair of regions."""
    m = strategy_matches(inputs.decoded_once(spark, base), inputs.history(spark, base), ["region1", "region2", "mmr1", "mmr2"])
    own, met = clean_region(F.col("region1")), clean_region(F.col("region2"))
    return (m.select("strategy", F.least(own, met).alias("region_a"), F.greatest(own, met).alias("region_b"),
                     F.abs(F.col("mmr1") - F.col("mmr2")).alias("gap"))
            .groupBy("strategy", "region_a", "region_b")
            .agg(F.count(F.lit(1)).alias("matches"), F.avg("gap").alias("avg_gap")))


# ---- records and messages ---------------------------------------------------------------

def match_records(spark: SparkSession, base: str) -> DataFrame:
    """Engagement matches as nested match records with enriched history."""
    m = engagement_pairs(inputs.decoded(spark, base), inputs.history(spark, base)).filter("matched")
    return as_records(m)


def match_json_encoding(spark: SparkSession, base: str, sink: str | None = None) -> DataFrame:
    """Match records encoded as messages for the match topic, and appended to the match
    sink: the folder ``sink``, by default a new one under the shared folder.

    The records are written once, so that both the sink and the result come from the same matching."""
    root, records = run_dir(spark, "match_sink", base), match_records(spark, base)
    records.write.parquet(f"{root}/records")
    out = encode_records(spark.read.schema(records.schema).parquet(f"{root}/records"))
    out.select("value").write.mode("append").text(sink or f"{root}/messages")
    return out


# ---- user strategies -----------------------------------------------------------------------

PAIR_SCHEMA = "bucket int, pool_id bigint, seq1 bigint, seq2 bigint, id1 int, id2 int, mmr1 int, mmr2 int"


def many_pools(fn: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Marks a pairing function that takes many whole pools in one table, and pairs players within each.

    One call then serves thousands of pools; other functions are called for every pool.
    """
    fn.many_pools = True
    return fn


@many_pools
def closest_rating_pairs(pools: pd.DataFrame) -> pd.DataFrame:
    """Example pairing function: sort each pool by rating and pair neighbours."""
    own = ["bucket", "pool_id"]
    p = pools.sort_values([*own, "mmr", "seq"], ignore_index=True)
    second = np.flatnonzero(p.groupby(own, sort=False, dropna=False).cumcount() % 2)
    a, b = (p.iloc[at].reset_index(drop=True) for at in (second - 1, second))
    return pd.DataFrame({"bucket": a["bucket"], "pool_id": a["pool_id"], "seq1": a["seq"], "seq2": b["seq"],
                         "id1": a["id"], "id2": b["id"], "mmr1": a["mmr"], "mmr2": b["mmr"]})


def apply_strategy(pooled: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame],
                   keys: list[str], pool: str = "pool_id", schema: str = PAIR_SCHEMA) -> DataFrame:
    """Run a user pairing function on every pool (bounded groups) and collect its pairs.

    Pools are sorted together within partitions, so one Arrow batch serves many of
    them; a pool that a batch's end may cut waits for the next batch.
    """
    ship_package(pooled.sparkSession)
    own = [*keys, pool]
    cols = [c for c in ["bucket", pool, "seq", "id", "mmr", "region"] if c in pooled.columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            if batch.empty:
                continue
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            number = rows.groupby(own, sort=False, dropna=False).ngroup()
            whole = number != number.iloc[-1]
            held = rows[~whole]
            if getattr(fn, "many_pools", False):
                pairs = [fn(rows[whole])] if whole.any() else []
            else:
                pairs = [p for _, one in rows[whole].groupby(number[whole], sort=False) if len(p := fn(one))]
            if pairs:
                yield pd.concat(pairs, ignore_index=True)
        if held is not None:
            yield fn(held)

    return (pooled.select(*dict.fromkeys([*keys, *cols])).repartition(*own).sortWithinPartitions(*own)
            .mapInPandas(run, schema))


def strategy_over_table(decoded: DataFrame, strategy: Strategy = neighbours_within_regions, pool_size: int = 8) -> DataFrame:
    """The matches a strategy makes of a table of requests when whoever it leaves over waits for
    the band's next full pool, as in the running matcher."""
    pools = arrival_pools(decoded, ["bucket"], pool_size).where("not partial")
    return strategy_pairs(run_strategy(pools, strategy))


def custom_strategy_apply(spark: SparkSession, base: str, pool_size: int = 8,
                          fn: Callable[[pd.DataFrame], pd.DataFrame] = closest_rating_pairs) -> DataFrame:
    """A user-supplied pairing function applied to every pool of waiting requests."""
    pooled = arrival_pools(inputs.decoded(spark, base), ["bucket"], pool_size)
    pairs = apply_strategy(pooled, fn, ["bucket"])
    return pairs.withColumn("match_id", match_id("custom", F.col("bucket"), F.col("seq1"), F.col("seq2")))


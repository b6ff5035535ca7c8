"""Approximate jobs stay within their stated error against exact answers."""

from collections import Counter, defaultdict
from statistics import NormalDist

from pyspark.sql import functions as F

from rankmatch.plans import approx, comparison, evaluation, inputs


def rank_ok(sorted_vals, value, q, tol):
    """``value`` is one of the values whose rank is within tol * n of q * n."""
    n = len(sorted_vals)
    lo, hi = q * n - tol * n, q * n + tol * n
    return any(v == value and lo - 1 <= i + 1 <= hi + 1 for i, v in enumerate(sorted_vals))


def test_decile_and_fitted_cuts(spark, sf_dir):
    mmrs = sorted(r[0] for r in inputs.decoded(spark, sf_dir).select("mmr").collect())
    for r in approx.rating_decile_cuts(spark, sf_dir).collect():
        assert rank_ok(mmrs, r["empirical_cut"], r["i"] / 10, 0.005)
        assert abs(r["normal_cut"] - (1500 + 300 * NormalDist().inv_cdf(r["i"] / 10))) < 1e-9
    n = len(mmrs)
    mean = sum(mmrs) / n
    std = (sum((x - mean) ** 2 for x in mmrs) / n) ** 0.5
    for r in approx.fitted_bucket_cuts(spark, sf_dir).collect():
        cut = mean + std * NormalDist().inv_cdf(r["i"] / 10)
        assert abs(r["cut"] - cut) < 1e-6 and abs(r["mean"] - mean) < 1e-9
        assert abs(r["share_below"] - sum(1 for x in mmrs if x < cut) / n) < 1e-12


def test_distinct_players_estimate(spark, sf_dir):
    d = inputs.decoded(spark, sf_dir).select("bucket", F.to_date("enqueued_at").alias("day"), "id").collect()
    exact = defaultdict(set)
    for r in d:
        exact[(r["bucket"], r["day"])].add(r["id"])
    got = approx.approx_distinct_players(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        truth = len(exact[(r["bucket"], r["day"])])
        assert abs(r["players_estimate"] - truth) <= 0.05 * truth


def test_top_requesters(spark, odd_dir):
    d = inputs.decoded(spark, odd_dir).select("bucket", "id").collect()
    counts = defaultdict(Counter)
    for r in d:
        counts[r["bucket"]][r["id"]] += 1
    got = defaultdict(list)
    for r in approx.approx_top_requesters(spark, odd_dir).collect():
        got[r["bucket"]].append(r)
    for b, c in counts.items():
        n = sum(c.values())
        rows = sorted(got[b], key=lambda r: r["rank"])
        assert len(rows) == min(5, len(c))
        for r in rows:
            assert abs(r["requests_estimate"] - c[r["id"]]) <= 0.001 * n
        fifth = sorted(c.values(), reverse=True)[min(5, len(c)) - 1]
        listed = {r["id"] for r in rows}
        assert all(i in listed for i, k in c.items() if k > fifth + 0.002 * n)


def test_wait_and_gap_percentiles(spark, sf_dir):
    waits = defaultdict(list)
    for r in evaluation.player_wait_times(spark, sf_dir).collect():
        waits[(r["trial"], r["strategy"], r["num_players"])].append(r["wait_seconds"])
    for r in evaluation.approx_wait_percentiles(spark, sf_dir).collect():
        w = sorted(waits[(r["trial"], r["strategy"], r["num_players"])])
        assert r["waits"] == len(w)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(w, r[col], q, 0.01)
    gaps = defaultdict(list)
    m = comparison.strategy_matches(inputs.decoded(spark, sf_dir), inputs.history(spark, sf_dir))
    for r in m.select("strategy", "bucket", F.abs(F.col("mmr1") - F.col("mmr2")).alias("g")).collect():
        gaps[(r["strategy"], r["bucket"])].append(float(r["g"]))
    for r in comparison.approx_gap_quantiles(spark, sf_dir).collect():
        g = sorted(gaps[(r["strategy"], r["bucket"])])
        assert r["matches"] == len(g)
        assert rank_ok(g, r["p50_gap"], 0.5, 0.01) and rank_ok(g, r["p90_gap"], 0.9, 0.01)

"""Matching jobs against straightforward sequential versions of their rules, and
the laws every matching must keep."""

from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F
from rankmatch.plans import comparison, engagement, inputs, skill


def brute_skill(rows, limit):
    """Arrival order per group: take the lowest-rated waiting request within the limit."""
    waiting = defaultdict(list)
    pairs = []
    for key, seq, mmr in sorted(rows, key=lambda r: r[1]):
        cands = [w for w in waiting[key] if abs(w[1] - mmr) <= limit]
        if cands:
            w = min(cands, key=lambda w: (w[1], w[0]))
            waiting[key].remove(w)
            lo, hi = (w, (seq, mmr)) if w[1] <= mmr else ((seq, mmr), w)
            pairs.append((key, lo[0], hi[0]))
        else:
            waiting[key].append((seq, mmr))
    left = {(k, s) for k, ws in waiting.items() for s, _ in ws}
    return set(pairs), left


def test_region_keyed_skill_matching(spark, odd_dir):
    decoded = inputs.decoded(spark, odd_dir)
    rows = [((r["bucket"], r["region"]), r["seq"], r["mmr"])
            for r in decoded.select("bucket", "region", "seq", "mmr").collect()]
    want, _ = brute_skill(rows, 100)
    got = {((r["bucket"], r["region"]), r["seq1"], r["seq2"])
           for r in skill.region_keyed_skill_matches(spark, odd_dir).collect()}
    assert got == want


def brute_greedy(edges, objective, min_weight):
    pools = defaultdict(list)
    for e in edges:
        pools[(e["bucket"], e["pool_id"])].append(e)
    kept = set()
    for es in pools.values():
        sign = -1 if objective == "max" else 1
        used = set()
        for e in sorted(es, key=lambda e: (sign * round(e["weight"], 9), e["seq1"], e["seq2"])):
            if objective == "max" and e["weight"] <= min_weight:
                continue
            if e["seq1"] in used or e["seq2"] in used:
                continue
            used |= {e["seq1"], e["seq2"]}
            kept.add((e["seq1"], e["seq2"]))
    return kept


def test_greedy_pool_matching(spark, sf_dir):
    edges = engagement.candidate_pairs(spark, sf_dir).collect()
    assert all(e["seq1"] < e["seq2"] for e in edges)
    per_pool = defaultdict(int)
    for e in edges:
        per_pool[(e["bucket"], e["pool_id"])] += 1
    assert set(per_pool.values()) == {28}
    for objective, job in (("max", engagement.greedy_max_matching), ("min", engagement.greedy_min_matching)):
        got = {(r["seq1"], r["seq2"]) for r in job(spark, sf_dir).collect()}
        assert got == brute_greedy(edges, objective, 1e-9)
    mins = engagement.greedy_min_matching(spark, sf_dir).groupBy("bucket", "pool_id").count()
    assert {r["count"] for r in mins.collect()} == {4}


def test_small_greedy_example(spark):
    from rankmatch.operators.greedy import greedy_matching
    # a-b 2, b-c 3, c-d 2, a-c -1, a-d -1, b-d -1 with a..d = 1..4
    rows = [(1, 2, 2.0), (2, 3, 3.0), (3, 4, 2.0), (1, 3, -1.0), (1, 4, -1.0), (2, 4, -1.0)]
    e = spark.createDataFrame([(0, 0, *r) for r in rows], "bucket int, pool_id bigint, seq1 bigint, seq2 bigint, weight double")
    mx = {(r["seq1"], r["seq2"]) for r in greedy_matching(e, ["bucket", "pool_id"], "max").collect()}
    mn = {(r["seq1"], r["seq2"]) for r in greedy_matching(e, ["bucket", "pool_id"], "min", None).collect()}
    assert mx == {(2, 3)} and mn == {(1, 3), (2, 4)}


def test_matched_waiting_dropped_add_up(spark, odd_dir):
    n = inputs.decoded(spark, odd_dir).count()
    eomm = engagement.engagement_match_batch(spark, odd_dir)
    sbmm = skill.skill_match_batch(spark, odd_dir)
    un = comparison.unmatched_requests(spark, odd_dir)
    for name, m in (("eomm", eomm), ("sbmm", sbmm)):
        assert 2 * m.count() + un.filter(F.col("strategy") == name).count() == n
        seqs = m.select(F.explode(F.array("seq1", "seq2")).alias("s"))
        assert seqs.count() == seqs.distinct().count()
    assert eomm.select("match_id").distinct().count() == eomm.count()
    again = engagement.engagement_match_batch(spark, odd_dir)
    assert sorted(r["match_id"] for r in again.collect()) == sorted(r["match_id"] for r in eomm.collect())
    sweep = {r["pool_size"]: r for r in engagement.pool_size_sweep(spark, odd_dir).filter("objective = 'max'").collect()}
    assert sweep[2]["matches"] == eomm.count()


def test_region_keyed_engagement_never_mixes_regions(spark, odd_dir):
    m = engagement.engagement_pairs(inputs.decoded(spark, odd_dir), inputs.history(spark, odd_dir),
                                    ["bucket", "region"]).filter("matched")
    assert m.filter(~F.col("region1").eqNullSafe(F.col("region2"))).count() == 0
    assert m.count() == engagement.region_keyed_engagement_matches(spark, odd_dir).count()


def test_strategy_comparison_accounts_for_every_request(spark, odd_dir):
    for r in comparison.strategy_comparison(spark, odd_dir).collect():
        assert 2 * r["matches"] + r["dropped"] + r["waiting"] == r["requests"]
    un = {(r["strategy"], r["status"]): r["count"]
          for r in comparison.unmatched_requests(spark, odd_dir).groupBy("strategy", "status").count().collect()}
    got = {r["strategy"]: r for r in comparison.strategy_comparison(spark, odd_dir).collect()}
    assert got["eomm"]["dropped"] == un.get(("eomm", "dropped"), 0)
    assert got["eomm"]["waiting"] == un.get(("eomm", "waiting"), 0)
    assert got["sbmm"]["waiting"] == un.get(("sbmm", "waiting"), 0)


def test_salted_history_join_equals_plain_join(spark):
    from rankmatch.operators.enrich import attach_history, hot_ids
    # Made-up requests: player 7 sends most of them, player 9 has no history row.
    reqs = [(i, 7 if i % 4 else (9 if i % 8 == 0 else i)) for i in range(400)]
    requests = spark.createDataFrame(reqs, "seq bigint, id int")
    history = spark.createDataFrame([(7, 3, 1, 0, 2, 5), (4, None, 2, 1, 0, 0)],
                                    "player_id bigint, games_won int, games_lost int, games_tied int, "
                                    "last_game_result int, streak_count int")
    hot = hot_ids(requests, "id", fraction=0.1)
    assert {r["_hot_id"] for r in hot.collect()} == {7, 9}
    plain = sorted(tuple(r) for r in attach_history(requests, history).collect())
    salted = sorted(tuple(r) for r in attach_history(requests, history, hot=hot, salts=8).collect())
    assert plain == salted and len(salted) == 400


def test_consecutive_pairs_across_chunks(spark):
    from rankmatch.operators.pools import consecutive_pairs
    from rankmatch.operators.positions import chunk_offsets
    # Made-up arrivals spread over many tiny chunks, with empty chunks between.
    seqs = [1, 2, 3, 7, 8, 20, 21, 22, 40, 41, 55]
    rows = [(0, s, s * 10) for s in seqs] + [(1, s, s) for s in (4, 9, 30)]
    df = spark.createDataFrame(rows, "bucket int, seq bigint, mmr int")
    pairs, singles = consecutive_pairs(df, ["bucket"], ["seq", "mmr"],
                                       chunk_offsets(df, ["bucket"], chunk=4, with_totals=True), chunk=4)
    got = sorted((r["bucket"], r["seq1"], r["seq2"]) for r in pairs.collect())
    want = sorted([(0, 1, 2), (0, 3, 7), (0, 8, 20), (0, 21, 22), (0, 40, 41), (1, 4, 9)])
    assert got == want
    assert sorted((r["bucket"], r["seq"]) for r in singles.collect()) == [(0, 55), (1, 30)]


def test_self_matches_and_pool_waits(spark, odd_dir):
    decoded, history = inputs.decoded(spark, odd_dir), inputs.history(spark, odd_dir)
    m = comparison.strategy_matches(decoded, history).collect()
    groups = defaultdict(list)
    for r in m:
        groups[(r["strategy"], r["bucket"])].append(r)
    want = {}
    for k, rows in groups.items():
        selfs = [r["id1"] for r in rows if r["id1"] == r["id2"]]
        if selfs:
            c = defaultdict(int)
            for i in selfs:
                c[i] += 1
            top = min(c, key=lambda i: (-c[i], i))
            want[k] = (len(selfs), len(rows), top)
    got = {(r["strategy"], r["bucket"]): (r["self_matches"], r["matches"], r["top_player"])
           for r in comparison.self_matches(spark, odd_dir).collect()}
    assert got == want
    waits = {}
    for k, rows in groups.items():
        ws = []
        for r in rows:
            done = r["enqueued_at2"] if r["seq2"] > r["seq1"] else r["enqueued_at1"]
            ws += [(done - r["enqueued_at1"]).total_seconds(), (done - r["enqueued_at2"]).total_seconds()]
        waits[k] = (len(ws), sum(ws) / len(ws), max(ws))
    for r in comparison.pool_wait_by_bucket(spark, odd_dir).collect():
        n, avg, mx = waits[(r["strategy"], r["bucket"])]
        assert r["matched_players"] == n
        assert abs(r["avg_wait_seconds"] - avg) < 1e-6 and abs(r["max_wait_seconds"] - mx) < 1e-6


def test_skill_threshold_sweep_figures(spark, sf_dir):
    rows = [(r["bucket"], r["seq"], r["mmr"]) for r in inputs.decoded(spark, sf_dir).select("bucket", "seq", "mmr").collect()]
    mmr = {s: m for _, s, m in rows}
    got = {r["limit_points"]: r for r in skill.skill_threshold_sweep(spark, sf_dir).collect()}
    for limit in (50, 100, 200):
        pairs, left = brute_skill(rows, limit)
        gaps = [abs(mmr[a] - mmr[b]) for _, a, b in pairs]
        r = got[limit]
        assert (r["matches"], r["waiting_players"], r["max_gap"]) == (len(pairs), len(left), max(gaps))
        assert abs(r["mean_gap"] - sum(gaps) / len(gaps)) < 1e-9
        assert r["max_gap"] <= limit


def test_pool_size_sweep_figures(spark, sf_dir):
    decoded, history = inputs.decoded(spark, sf_dir), inputs.history(spark, sf_dir)
    n = decoded.count()
    got = {(r["pool_size"], r["objective"]): r for r in engagement.pool_size_sweep(spark, sf_dir, sizes=(4, 8)).collect()}
    band_sizes = [r["count"] for r in decoded.groupBy("bucket").count().collect()]
    for p in (4, 8):
        edges = engagement.candidate_edges(decoded, history, p).select(
            "bucket", "pool_id", "seq1", "seq2", "weight", "mmr1", "mmr2").collect()
        gap = {(e["seq1"], e["seq2"]): abs(e["mmr1"] - e["mmr2"]) for e in edges}
        weight = {(e["seq1"], e["seq2"]): e["weight"] for e in edges}
        waiting = sum(c % p for c in band_sizes)
        for objective in ("max", "min"):
            kept = brute_greedy(edges, objective, 1e-9)
            r = got[(p, objective)]
            assert r["matches"] == len(kept)
            assert r["waiting_players"] == waiting
            assert r["dropped_players"] == n - waiting - 2 * len(kept)
            assert abs(r["mean_gap"] - sum(gap[k] for k in kept) / len(kept)) < 1e-9
            assert abs(r["mean_weight"] - sum(weight[k] for k in kept) / len(kept)) < 1e-9


def test_custom_strategy_equals_sorted_buffers(spark, odd_dir):
    custom = {(r["seq1"], r["seq2"]) for r in comparison.custom_strategy_apply(spark, odd_dir).collect()}
    native = {(r["seq1"], r["seq2"]) for r in skill.sorted_neighbor_pairs(spark, odd_dir).collect()}
    assert custom == native


def test_custom_strategy_with_pools_cut_by_batches(spark, odd_dir):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    whole = {tuple(r) for r in comparison.custom_strategy_apply(spark, odd_dir).collect()}
    try:
        spark.conf.set(setting, "5")
        cut = [tuple(r) for r in comparison.custom_strategy_apply(spark, odd_dir).collect()]
    finally:
        spark.conf.set(setting, before)
    assert len(cut) == len(whole) and set(cut) == whole


def test_example_pairing_keeps_to_each_pool(spark):
    pools = pd.DataFrame({"bucket": 5, "pool_id": [1, 0, 0, 1, 0], "seq": range(5), "id": 7, "mmr": [1500, 1501, 1500, 1502, 1499]})
    assert comparison.closest_rating_pairs(pools)[["pool_id", "seq1", "seq2"]].values.tolist() == [[0, 4, 2], [1, 0, 3]]
    many = spark.range(999).selectExpr("5 as bucket", "id div 8 as pool_id", "id as seq", "7 as id", "int(id * 37 % 101) as mmr")
    at_once, one_by_one = (comparison.apply_strategy(many, fn, ["bucket"]).collect()
                           for fn in (comparison.closest_rating_pairs, lambda pool: comparison.closest_rating_pairs(pool)))
    assert sorted(at_once) == sorted(one_by_one) and len(at_once) == 499


def test_pools_are_matched_in_batches_with_sparks_rounding(spark):
    """Weights that differ past nine places are ties, which the arrivals decide; halves round up."""
    from rankmatch.operators.greedy import greedy_matching, rounded
    weights = [0.1234567885, -0.1234567885, 0.1234567895, 2.5e-9, -0.5e-9, 1.0000000005, 123.4567890125, 0.3, -7.0, 1e7 / 3]
    both = spark.createDataFrame([(w,) for w in weights], "w double").select(F.round("w", 9).alias("a"), rounded(F.col("w"), 9).alias("b"))
    assert all(r["a"] == r["b"] for r in both.collect())

    edges = [(p, *e) for p in range(3) for e in [(1, 2, 0.5), (1, 3, 0.5 + 1e-12), (2, 3, 0.4), (3, 4, 0.5 + 2e-12), (2, 4, 0.7), (1, 4, -0.1)]]
    kept = greedy_matching(spark.createDataFrame(edges, "pool_id int, seq1 long, seq2 long, weight double"), ["pool_id"], "max")
    assert "MapInArrow" in kept._jdf.queryExecution().toString()
    assert sorted((r["pool_id"], r["seq1"], r["seq2"]) for r in kept.collect()) == [(p, *e) for p in range(3) for e in [(1, 3), (2, 4)]]

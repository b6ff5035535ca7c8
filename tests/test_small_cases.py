"""Boundary cases on small rows built here: bands, odds and churn, decoding and validation."""

import pytest
from pyspark.sql import functions as F

from rankmatch.functions.buckets import DEFAULT_BANDS, band_of
from rankmatch.functions.scoring import EVALUATOR, MATCHER, add_pair_churn, churn_likelihood, side
from rankmatch.operators.decode import decode_messages


def test_band_cuts_and_edges(spark):
    assert [round(c, 4) for c in DEFAULT_BANDS.cuts()] == [
        1115.5345, 1247.5136, 1342.6798, 1423.9959, 1500.0, 1576.0041, 1657.3202, 1752.4864, 1884.4655]
    ratings = [-5, 1115, 1116, 1499, 1500, 1884, 1885, 9000]
    df = spark.createDataFrame([(r,) for r in ratings], "mmr int")
    got = [r[0] for r in df.select(band_of(F.col("mmr"))).collect()]
    assert got == [0, 0, 1, 4, 5, 8, 9, 9]
    real = spark.createDataFrame([(1115.9,), (1115.5,)], "mmr double")
    assert [r[0] for r in real.select(band_of(F.col("mmr"))).collect()] == [1, 0]


# (mmr, wins, losses, ties, last result, streak) for both players, then
# (win, loss, churn1, churn2) under the matcher and under the evaluator.
CASES = [
    ((1500, 0, 0, 0, 0, 0), (1500, 0, 0, 0, 0, 0), (0.5, 0.45, 0.175, 0.175), (0.5, 0.45, 0.175, 0.195)),
    ((1550, 30, 15, 5, 2, 3), (1510, 10, 28, 2, 0, 4), (0.622312, 0.342688, 0.107108, 0.308566),
     (0.662312, 0.322688, 0.057108, 0.060467)),
    ((1500, 10, 10, 0, 0, 5), (1500, 10, 10, 0, 1, 2), (0.495, 0.49, 0.521, 0.219), (0.475, 0.5, 0.555, 0.265)),
    ((1500, 40, 40, 0, 2, 40), (1500, 10, 10, 0, 1, 0), (0.9, 0.25, 0.745, 0.205), (0.9, 0.25, 0.745, -0.465)),
    ((2400, 10, 10, 0, 2, 0), (1900, 10, 10, 0, 2, 0), (0.94, 0.01, -0.519, 0.009), (0.94, 0.01, -0.519, -0.499)),
    ((0, 5, 60, 0, 0, 50), (1100, 60, 5, 0, 2, 20), (0.01, 1.63284, 11.78345, 4.339521),
     (0.01, 1.63284, 11.78345, 3.384704)),
]


@pytest.mark.parametrize("variant,pos", [(MATCHER, 2), (EVALUATOR, 3)])
def test_outcome_odds_and_churn(spark, variant, pos):
    cols = ["mmr", "win_count", "loss_count", "tie_count", "last_game_result", "streak"]
    schema = ", ".join(f"{c}{s} int" for s in ("1", "2") for c in cols)
    rows = [(*a, *b) for a, b, _, _ in CASES]
    df = add_pair_churn(spark.createDataFrame(rows, schema), side("1"), side("2"), variant)
    got = df.select("win", "loss", "churn1", "churn2", "draw").collect()
    for r, case in zip(got, CASES):
        assert r["draw"] == 0.05
        assert [round(v, 5) for v in r[:4]] == [round(v, 5) for v in case[pos]]


def test_churn_likelihood(spark):
    df = spark.createDataFrame([(0, 0, False), (30, 10, True), (30, 10, False)], "w int, l int, lw boolean")
    got = [r[0] for r in df.select(churn_likelihood(F.col("w"), F.col("l"), F.col("lw"))).collect()]
    assert [round(v, 6) for v in got] == [0.5, 0.775, 0.25]


def test_decode_odd_payloads(spark):
    # Payloads made up for the test, one per decoding rule.
    payloads = [
        ('{"id": "7", "mmr": 1500.9, "region": "EU"}', (7, 1500, "EU", 5)),
        ('{"id": 8, "mmr": "1115.9", "region": null}', (8, 1115, None, 0)),
        ('{"id": "-3", "region": " eu"}', (-3, 0, " eu", 0)),
        ('{"id": "9", "mmr": null, "streak": 4}', (9, 0, None, 0)),
        ('{"id": "abc", "mmr": 1500}', "bad_id"),
        ('{"id": "99999999999", "mmr": 1500}', "bad_id"),
        ('{"id": 7.5, "mmr": 1500}', "bad_id"),
        ('{"id": "7", "mmr": "high"}', "bad_mmr"),
        ('{"id": "7", "mmr": ""}', "bad_mmr"),
        ('{"id": "7", "mmr": 1500, "region": 3}', "bad_region"),
        ('{"id": "7", "mmr": 1500, "mode": "ranked"}', "unknown_field"),
        ('{"id": "7", "mmr": 15', "not_object"),
        ('[{"id": "7"}]', "not_object"),
        ('', "not_object"),
        ('{"id": "7", "mmr": 1500.0, "region": "\tNA"}', "not_object"),
        (None, "null_payload"),
    ]
    rows = [(i % 10, i, p, None) for i, (p, _) in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, payload string, enqueued_at timestamp")
    got = decode_messages(df).orderBy("msg_offset").select("id", "mmr", "region", "bucket", "reason").collect()
    for r, (_, want) in zip(got, payloads):
        if isinstance(want, str):
            assert r["reason"] == want
        else:
            assert r["reason"] is None and (r["id"], r["mmr"], r["region"], r["bucket"]) == want


def test_gateway_intake_matches_validation(spark, sf_dir):
    import json
    import tempfile

    from rankmatch.plans import intake

    cuts = DEFAULT_BANDS.cuts()
    acks = {r["post_id"]: r for r in intake.gateway_intake(spark, sf_dir, tempfile.mkdtemp(prefix="run-")).collect()}
    valid = {r["post_id"]: r for r in intake.request_validation(spark, sf_dir).collect() if r["accepted"]}
    assert set(acks) == set(valid)
    for pid, v in valid.items():
        a = acks[pid]
        assert a["status"] == "queued"
        assert json.loads(a["value"]) == {"id": v["id"], "mmr": v["mmr"], "region": v["region"]}
        assert a["msg_partition"] == sum(1 for c in cuts if v["mmr"] >= c)


def test_match_messages_round_trip(spark, odd_dir):
    import json

    from rankmatch.plans import comparison

    records = {r["match_id"]: r for r in comparison.match_records(spark, odd_dir).collect()}
    msgs = comparison.match_json_encoding(spark, odd_dir).collect()
    assert len(msgs) == len(records)
    for m in msgs:
        body = json.loads(m["value"])
        rec = records[m["match_id"]]
        assert body["matchId"] == m["match_id"]
        for side in ("player1", "player2"):
            assert set(body[side]) == {"id", "mmr", "region", "churnLikelihood", "winCount", "lossCount",
                                       "tieCount", "lastGameResult", "streak"}
            assert body[side] == rec[side].asDict()

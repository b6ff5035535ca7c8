"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the raw tables registered as views under
their own names (queue_messages, gateway_posts, player_history, match_log,
send_log). They are written independently of the Spark plans, with plain window
functions and self-joins, and serve as test oracles at small scale. Literals
that must be doubles are written with an exponent (``0.05e0``), since a bare
decimal literal is a DECIMAL in SQL.
"""

from __future__ import annotations

# Whole-rating lower bounds of bands 1 .. 9 (the normal-model cuts rounded up).
BAND_FLOORS = [1116, 1248, 1343, 1424, 1500, 1577, 1658, 1753, 1885]
PLAYER_FIELD_LIST = ("'id','mmr','region','churnLikelihood','winCount','lossCount','tieCount',"
                     "'lastGameResult','streak'")


def _band(col: str) -> str:
    return "(" + " + ".join(f"CAST({col} >= {f} AS INTEGER)" for f in BAND_FLOORS) + ")"


DECODE_CTES = f"""
raw AS (
  SELECT msg_offset * 10 + msg_partition AS seq, msg_partition, msg_offset, payload, enqueued_at,
         CASE WHEN json_valid(payload) THEN payload END AS j
  FROM queue_messages),
typed AS (
  SELECT *, json_type(j) AS jt, json_keys(j) AS ks, json_type(j, '$.id') AS idt,
         json_type(j, '$.mmr') AS mt, json_type(j, '$.region') AS rt,
         json_extract_string(j, '$.id') AS ids, json_extract_string(j, '$.mmr') AS ms
  FROM raw),
vals AS (
  SELECT *,
    CASE WHEN idt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ids AS INTEGER)
         WHEN idt = 'VARCHAR' AND regexp_full_match(ids, '-?[0-9]+') THEN TRY_CAST(ids AS INTEGER) END AS id_v,
    CASE WHEN mt IS NULL OR mt = 'NULL' THEN 0
         WHEN mt IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(TRY_CAST(ms AS DOUBLE)) < 2147483648
              THEN CAST(trunc(TRY_CAST(ms AS DOUBLE)) AS INTEGER)
         WHEN mt = 'VARCHAR' AND regexp_full_match(ms, '-?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(regexp_extract(ms, '^(-?[0-9]+)', 1) AS INTEGER) END AS mmr_v,
    CASE WHEN rt = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region_v
  FROM typed),
judged AS (
  SELECT *,
    CASE WHEN payload IS NULL THEN 'null_payload'
         WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'not_object'
         WHEN len(list_filter(ks, lambda k: k NOT IN ({PLAYER_FIELD_LIST}))) > 0 THEN 'unknown_field'
         WHEN id_v IS NULL THEN 'bad_id'
         WHEN mmr_v IS NULL THEN 'bad_mmr'
         WHEN NOT (rt IS NULL OR rt = 'NULL' OR rt = 'VARCHAR') THEN 'bad_region' END AS reason
  FROM vals),
positions AS (SELECT DISTINCT ON (seq) * FROM judged ORDER BY seq),
decoded AS (
  SELECT seq, msg_partition, id_v AS id, mmr_v AS mmr, region_v AS region,
         {_band('mmr_v')} AS bucket, enqueued_at
  FROM positions WHERE reason IS NULL),
hist AS (
  SELECT player_id, games_won, games_lost, games_tied, last_game_result, streak_count
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY load_seq) AS rn FROM player_history)
  WHERE rn = 1),
enriched AS (
  SELECT d.*, h.player_id IS NOT NULL AS has_history,
         CASE WHEN h.player_id IS NULL THEN 0 ELSE coalesce(h.games_won, 0) END AS win_count,
         CASE WHEN h.player_id IS NULL THEN 0 ELSE coalesce(h.games_lost, 0) END AS loss_count,
         CASE WHEN h.player_id IS NULL THEN 0 ELSE coalesce(h.games_tied, 0) END AS tie_count,
         CASE WHEN h.player_id IS NULL THEN 0 ELSE coalesce(h.last_game_result, 0) END AS last_game_result,
         CASE WHEN h.player_id IS NULL THEN 0 ELSE coalesce(h.streak_count, 0) END AS streak
  FROM decoded d LEFT JOIN hist h ON h.player_id = d.id)"""


def _odds(evaluator: bool) -> str:
    """win and loss of player 1 over columns mmr1.. streak2 (suffix 1 and 2)."""
    t1 = "(win_count1 + loss_count1 + tie_count1)"
    t2 = "(win_count2 + loss_count2 + tie_count2)"
    elo = "(1.0e0 / (1.0e0 + pow(10.0e0, (mmr2 - mmr1) / 400.0e0)))"
    boost = (f"(CASE WHEN {t1} > 0 AND {t2} > 0 THEN "
             f"(CAST(win_count1 AS DOUBLE) / {t1} - CAST(win_count2 AS DOUBLE) / {t2}) * 0.1e0 ELSE 0.0e0 END)")
    own_w = "(CASE WHEN last_game_result1 = 2 THEN 0.01e0 * streak1 WHEN last_game_result1 = 0 THEN -0.005e0 * streak1 ELSE 0.0e0 END)"
    own_l = "(CASE WHEN last_game_result1 = 2 THEN -0.005e0 * streak1 WHEN last_game_result1 = 0 THEN 0.01e0 * streak1 ELSE 0.0e0 END)"
    second = "last_game_result2 = 0" if evaluator else "last_game_result1 = 0"
    opp_w = f"(CASE WHEN last_game_result2 = 2 THEN -0.01e0 * streak2 WHEN {second} THEN 0.01e0 * streak2 ELSE 0.0e0 END)"
    opp_l = f"(CASE WHEN last_game_result2 = 2 THEN 0.005e0 * streak2 WHEN {second} THEN -0.005e0 * streak2 ELSE 0.0e0 END)"
    win = f"greatest(0.01e0, least(0.94e0, {elo} + {boost} + {own_w} + {opp_w}))"
    loss = f"greatest(0.01e0, 1.0e0 - {elo} - 0.05e0 - {boost} + {own_l} + {opp_l})"
    return f"{win} AS win, 0.05e0 AS draw, {loss} AS loss"


def _churn(w: str, d: str, l: str, s: str) -> str:
    return (f"({l} * (CASE WHEN last_game_result{s} = 0 THEN 1.2e0 ELSE 1.0e0 END) * (1.0e0 + 0.1e0 * streak{s})"
            f" + 0.7e0 * {d} - {w} * (CASE WHEN last_game_result{s} = 2 THEN 0.6e0 ELSE 0.8e0 END))")


def _pair_cols(a: str, b: str) -> str:
    cols = ["seq", "id", "mmr", "region", "enqueued_at", "win_count", "loss_count", "tie_count",
            "last_game_result", "streak"]
    return ", ".join([f"{a}.{c} AS {c}1" for c in cols] + [f"{b}.{c} AS {c}2" for c in cols])


def _uuid(namespace: str, parts: str) -> str:
    h = f"md5(concat_ws('|', '{namespace}', '', {parts}))"
    return (f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
            f"substr({h}, 17, 4), substr({h}, 21, 12))")


ARRIVAL_PAIR_CTES = f"""{DECODE_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY seq) AS pos FROM enriched),
pairs AS (
  SELECT a.bucket, {_pair_cols('a', 'b')}
  FROM ranked a JOIN ranked b ON a.bucket = b.bucket AND b.pos = a.pos + 1 AND a.pos % 2 = 1),
odds AS (SELECT *, {_odds(False)} FROM pairs),
scored AS (
  SELECT *, {_churn('win', 'draw', 'loss', '1')} AS churn1,
            {_churn('(1.0e0 - win)', 'draw', 'loss', '2')} AS churn2
  FROM odds)"""

REGION_KEYED_ENGAGEMENT_MATCHES = f"""WITH {DECODE_CTES},
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket, region ORDER BY seq) AS pos FROM enriched),
pairs AS (
  SELECT a.bucket, a.region, {_pair_cols('a', 'b')}
  FROM ranked a JOIN ranked b ON a.bucket = b.bucket AND a.region IS NOT DISTINCT FROM b.region
                             AND b.pos = a.pos + 1 AND a.pos % 2 = 1),
odds AS (SELECT *, {_odds(False)} FROM pairs),
scored AS (
  SELECT *, {_churn('win', 'draw', 'loss', '1')} AS churn1,
            {_churn('(1.0e0 - win)', 'draw', 'loss', '2')} AS churn2
  FROM odds)
SELECT bucket, region, seq1, seq2, id1, id2, mmr1, mmr2, churn1 + churn2 AS weight,
       {_uuid('eomm', 'bucket, region, seq1, seq2')} AS match_id
FROM scored WHERE churn1 + churn2 > 1e-9"""

SCORING_VARIANT_DISAGREEMENT = f"""WITH {ARRIVAL_PAIR_CTES},
both_odds AS (SELECT bucket, seq1, seq2,
                     m.win AS matcher_win, m.loss AS matcher_loss, e.win AS evaluator_win, e.loss AS evaluator_loss
              FROM (SELECT *, {_odds(False)} FROM pairs) m
              JOIN (SELECT seq1 AS s1, {_odds(True)} FROM pairs) e ON e.s1 = m.seq1)
SELECT * FROM both_odds
WHERE abs(matcher_win - evaluator_win) > 1e-12 OR abs(matcher_loss - evaluator_loss) > 1e-12"""

BUCKET_ENGAGEMENT_QUALITY = f"""WITH {ARRIVAL_PAIR_CTES},
accepted AS (SELECT * EXCLUDE (win, draw, loss, churn1, churn2) FROM scored WHERE churn1 + churn2 > 1e-9),
ev AS (SELECT *, {_odds(True)} FROM accepted),
ec AS (SELECT bucket, abs(mmr1 - mmr2) AS gap, {_churn('win', 'draw', 'loss', '1')} AS c1,
              {_churn('(1.0e0 - loss)', 'draw', '(1.0e0 - win)', '2')} AS c2 FROM ev),
v AS (SELECT bucket, c1 AS c FROM ec UNION ALL SELECT bucket, c2 FROM ec),
g AS (SELECT bucket, count(*) AS matches, avg(gap) AS avg_gap, stddev_pop(gap) AS std_gap FROM ec GROUP BY bucket),
c AS (SELECT bucket, avg(c) AS avg_churn, stddev_pop(c) AS std_churn FROM v GROUP BY bucket)
SELECT g.bucket, matches, avg_gap, std_gap, avg_churn, std_churn FROM g JOIN c USING (bucket)"""

PLAYER_DECODE = f"""WITH {DECODE_CTES}
SELECT seq, msg_partition, id, mmr, region, bucket, enqueued_at FROM decoded"""

PLAYER_ENRICHMENT = f"""WITH {DECODE_CTES}
SELECT seq, id, mmr, region, bucket, has_history, win_count, loss_count, tie_count, last_game_result, streak
FROM enriched"""

RATING_BUCKETS = f"""WITH {DECODE_CTES},
bands AS (SELECT * FROM (VALUES (0, NULL), (1, 1115.5345), (2, 1247.5136), (3, 1342.6798), (4, 1423.9959),
          (5, 1500.0), (6, 1576.0041), (7, 1657.3202), (8, 1752.4864), (9, 1884.4655)) t(bucket, lower_cut))
SELECT b.bucket, CAST(b.lower_cut AS DOUBLE) AS lower_cut, count(d.seq) AS requests, count(DISTINCT d.id) AS players
FROM bands b LEFT JOIN decoded d ON d.bucket = b.bucket GROUP BY b.bucket, b.lower_cut"""

ROUTING_DRIFT = f"""WITH {DECODE_CTES}
SELECT seq, id, mmr, msg_partition, bucket FROM decoded WHERE msg_partition <> bucket"""

QUEUE_REJECTS_BY_REASON = f"""WITH {DECODE_CTES}
SELECT reason, count(*) AS rejected FROM positions WHERE reason IS NOT NULL GROUP BY reason"""

DUPLICATE_REQUEST_AUDIT = f"""WITH {DECODE_CTES}
SELECT id, count(*) AS requests, count(DISTINCT bucket) AS buckets, min(enqueued_at) AS first_enqueued,
       max(enqueued_at) AS last_enqueued
FROM decoded GROUP BY id HAVING count(*) >= 2"""

BUCKET_DEMAND = f"""WITH {DECODE_CTES},
per AS (SELECT bucket, region, id, count(*) AS n FROM decoded GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY bucket, region ORDER BY n DESC, id) AS r FROM per)
SELECT bucket, region, sum(n) AS requests, count(*) AS players,
       max(CASE WHEN r = 1 THEN id END) AS top_player, max(CASE WHEN r = 1 THEN n END) AS top_requests
FROM ranked GROUP BY bucket, region"""

QUEUE_DELIVERY_AUDIT = """SELECT msg_partition, count(*) AS rows, count(DISTINCT msg_offset) AS positions,
       count(*) - count(DISTINCT msg_offset) AS redelivered,
       count(DISTINCT CASE WHEN payload IS NULL THEN msg_offset END) AS null_payloads,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       min(enqueued_at) AS first_enqueued, max(enqueued_at) AS last_enqueued
FROM queue_messages GROUP BY msg_partition"""

LATE_MESSAGE_AUDIT = """WITH p AS (SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, enqueued_at
           FROM queue_messages ORDER BY msg_partition, msg_offset),
l AS (SELECT *, epoch_us(max(enqueued_at) OVER (PARTITION BY msg_partition ORDER BY msg_offset
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) / 1e6 - epoch_us(enqueued_at) / 1e6 AS lateness FROM p)
SELECT msg_partition, date_trunc('hour', enqueued_at) AS hour, count(*) AS messages,
       count(*) FILTER (WHERE lateness > 60) AS late_messages,
       max(CASE WHEN lateness > 60 THEN lateness END) AS max_lateness_seconds
FROM l GROUP BY ALL"""

HISTORY_BULK_LOAD = f"""WITH {DECODE_CTES} SELECT * FROM hist"""

HISTORY_CONFLICTS = """SELECT player_id, count(*) AS offered_rows,
       count(DISTINCT (games_won, games_lost, games_tied, last_game_result, streak_count)) AS versions,
       min(load_seq) AS kept_load_seq
FROM player_history GROUP BY player_id HAVING count(*) >= 2"""

HISTORY_COVERAGE = f"""WITH {DECODE_CTES}
SELECT bucket, count(*) AS requests, count(*) FILTER (WHERE has_history) AS requests_with_history,
       count(DISTINCT id) AS players, count(DISTINCT CASE WHEN has_history THEN id END) AS players_with_history
FROM enriched GROUP BY bucket"""

PLAYER_CHURN_LIKELIHOOD = f"""WITH {DECODE_CTES},
ids AS (SELECT DISTINCT id AS player_id FROM decoded),
j AS (SELECT i.player_id, h.player_id IS NOT NULL AS known, coalesce(h.games_won, 0) AS w,
             coalesce(h.games_lost, 0) AS l, coalesce(h.last_game_result = 2, false) AS lw
      FROM ids i LEFT JOIN hist h ON h.player_id = i.player_id)
SELECT player_id, known, CASE WHEN known THEN w END AS games_won, CASE WHEN known THEN l END AS games_lost,
       CASE WHEN known THEN lw END AS last_game_win,
       CASE WHEN NOT known THEN NULL WHEN w + l = 0 THEN 0.5e0
            WHEN lw THEN 1.0e0 - 0.3e0 * (CAST(w AS DOUBLE) / (w + l)) ELSE 1.0e0 - CAST(w AS DOUBLE) / (w + l) END
         AS churn_likelihood
FROM j"""

ARRIVAL_POOLS = f"""WITH {DECODE_CTES},
r AS (SELECT seq, bucket, row_number() OVER (PARTITION BY bucket ORDER BY seq) AS rk,
             count(*) OVER (PARTITION BY bucket) AS n FROM decoded)
SELECT seq, bucket, CAST((rk - 1) // 8 AS BIGINT) AS pool_id, CAST((rk - 1) % 8 + 1 AS INTEGER) AS pool_rank,
       ((rk - 1) // 8 = (n - 1) // 8 AND n % 8 <> 0) AS partial
FROM r"""

ARRIVAL_PAIR_SCORES = f"""WITH {ARRIVAL_PAIR_CTES}
SELECT bucket, seq1, seq2, id1, id2, win, draw, loss, churn1, churn2, churn1 + churn2 AS weight FROM scored"""

ENGAGEMENT_MATCH_BATCH = f"""WITH {ARRIVAL_PAIR_CTES}
SELECT bucket, seq1, seq2, id1, id2, mmr1, mmr2, churn1 + churn2 AS weight,
       {_uuid('eomm', 'bucket, seq1, seq2')} AS match_id
FROM scored WHERE churn1 + churn2 > 1e-9"""

DROPPED_PAIR_REPORT = f"""WITH {ARRIVAL_PAIR_CTES}
SELECT bucket, count(*) AS pairs, count(*) FILTER (WHERE churn1 + churn2 <= 1e-9) AS dropped_pairs,
       min(churn1 + churn2) AS lowest_weight
FROM scored GROUP BY bucket"""

CANDIDATE_PAIRS = f"""WITH {DECODE_CTES},
r AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY seq) AS rk,
             count(*) OVER (PARTITION BY bucket) AS n FROM enriched),
full_pools AS (SELECT *, (rk - 1) // 8 AS pool_id FROM r WHERE (rk - 1) // 8 < n // 8),
pairs AS (SELECT a.bucket, a.pool_id, {_pair_cols('a', 'b')}
          FROM full_pools a JOIN full_pools b ON a.bucket = b.bucket AND a.pool_id = b.pool_id AND a.seq < b.seq),
odds AS (SELECT *, {_odds(False)} FROM pairs)
SELECT bucket, CAST(pool_id AS BIGINT) AS pool_id, seq1, seq2,
       {_churn('win', 'draw', 'loss', '1')} + {_churn('(1.0e0 - win)', 'draw', 'loss', '2')} AS weight
FROM odds"""

SORTED_NEIGHBOR_PAIRS = f"""WITH {DECODE_CTES},
r AS (SELECT *, (row_number() OVER (PARTITION BY bucket ORDER BY seq) - 1) // 8 AS pool_id FROM decoded),
s AS (SELECT *, row_number() OVER (PARTITION BY bucket, pool_id ORDER BY mmr, seq) AS k FROM r)
SELECT a.bucket, CAST(a.pool_id AS BIGINT) AS pool_id, a.seq AS seq1, b.seq AS seq2, a.mmr AS mmr1, b.mmr AS mmr2
FROM s a JOIN s b ON a.bucket = b.bucket AND a.pool_id = b.pool_id AND b.k = a.k + 1 AND a.k % 2 = 1"""

THRESHOLD_NEIGHBOR_PAIRS = f"""WITH {DECODE_CTES},
o AS (SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY mmr, seq) AS k,
             mmr - lag(mmr) OVER (PARTITION BY bucket ORDER BY mmr, seq) AS gap FROM decoded),
i AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 100 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY bucket ORDER BY k) AS island FROM o),
p AS (SELECT *, row_number() OVER (PARTITION BY bucket, island ORDER BY k) AS ik FROM i)
SELECT a.bucket, a.seq AS seq1, b.seq AS seq2, a.mmr AS mmr1, b.mmr AS mmr2
FROM p a JOIN p b ON a.bucket = b.bucket AND a.island = b.island AND b.ik = a.ik + 1 AND a.ik % 2 = 1"""

GATEWAY_POST_SCAN = """WITH t AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM gateway_posts)
SELECT post_id,
       CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
       CASE WHEN json_type(j, '$.mmr') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.mmr') AS DOUBLE) END AS mmr,
       CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
       json_type(j) IS DISTINCT FROM 'OBJECT' AS malformed, posted_at
FROM t"""

GATEWAY_CTES = """t AS (SELECT post_id, CASE WHEN json_valid(body) THEN body END AS j FROM gateway_posts),
k AS (SELECT post_id, j, json_type(j) AS jt, json_type(j, '$.id') AS it, json_type(j, '$.mmr') AS mt,
             json_type(j, '$.region') AS rt, json_extract_string(j, '$.mmr') AS ms FROM t),
v AS (SELECT *, CASE WHEN mt IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(ms AS DOUBLE)
                     WHEN mt = 'VARCHAR' AND regexp_full_match(trim(ms), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                          THEN TRY_CAST(trim(ms) AS DOUBLE)
                     WHEN mt = 'BOOLEAN' THEN CASE WHEN ms = 'true' THEN 1.0e0 ELSE 0.0e0 END END AS m FROM k),
r AS (SELECT *, CASE WHEN jt IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                     WHEN it IS NULL OR mt IS NULL OR rt IS NULL THEN 'missing'
                     WHEN it <> 'VARCHAR' THEN 'bad_id'
                     WHEN m IS NULL THEN 'bad_mmr'
                     WHEN rt <> 'VARCHAR' THEN 'bad_region' END AS reason FROM v)"""

REQUEST_VALIDATION = f"""WITH {GATEWAY_CTES}
SELECT post_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.id') END AS id,
       CASE WHEN reason IS NULL THEN m END AS mmr,
       CASE WHEN reason IS NULL THEN json_extract_string(j, '$.region') END AS region
FROM r"""

_RUN = r"""regexp_extract(run_file, '^(.*)/([^/_]+)_([0-9]+)_player_(matches|timestamps)[.]json$', 1) AS trial,
       lower(regexp_extract(run_file, '^(.*)/([^/_]+)_([0-9]+)_player_(matches|timestamps)[.]json$', 2)) AS strategy,
       TRY_CAST(regexp_extract(run_file, '^(.*)/([^/_]+)_([0-9]+)_player_(matches|timestamps)[.]json$', 3) AS INTEGER) AS num_players"""

MATCHES_CTE = f"""m AS (
  SELECT {_RUN}, match_id,
         player1.id AS id1, player1.mmr AS mmr1, player1.winCount AS win_count1, player1.lossCount AS loss_count1,
         player1.tieCount AS tie_count1, player1.lastGameResult AS last_game_result1, player1.streak AS streak1,
         player2.id AS id2, player2.mmr AS mmr2, player2.winCount AS win_count2, player2.lossCount AS loss_count2,
         player2.tieCount AS tie_count2, player2.lastGameResult AS last_game_result2, player2.streak AS streak2,
         received_timestamp
  FROM match_log),
sends AS (SELECT send_seq, {_RUN}, player_id, sent_ts FROM send_log),
latest AS (SELECT trial, strategy, num_players, player_id, arg_max(sent_ts, send_seq) AS sent_ts, count(*) AS sends
           FROM sends GROUP BY ALL),
waits AS (
  SELECT m.trial, m.strategy, m.num_players, m.match_id, s.side, s.pid AS player_id, s.mmr,
         m.received_timestamp - l.sent_ts AS wait_seconds
  FROM m, LATERAL (SELECT 1 AS side, m.id1 AS pid, m.mmr1 AS mmr UNION ALL SELECT 2, m.id2, m.mmr2) s
  JOIN latest l ON l.trial = m.trial AND l.strategy = m.strategy AND l.num_players = m.num_players
                AND l.player_id = CAST(s.pid AS VARCHAR)
  WHERE m.received_timestamp IS NOT NULL AND m.received_timestamp <> 0
    AND l.sent_ts IS NOT NULL AND l.sent_ts <> 0 AND m.received_timestamp - l.sent_ts >= 0)"""

LATEST_SEND_TIMES = f"""WITH {MATCHES_CTE} SELECT * FROM latest"""

PLAYER_WAIT_TIMES = f"""WITH {MATCHES_CTE}
SELECT trial, strategy, num_players, match_id, side, player_id, wait_seconds FROM waits"""

RATING_GAP_STATS = f"""WITH {MATCHES_CTE}
SELECT trial, strategy, num_players, count(*) AS matches, avg(abs(mmr1 - mmr2)) AS avg_mmr_discrepancy,
       stddev_pop(abs(mmr1 - mmr2)) AS std_mmr_discrepancy
FROM m GROUP BY ALL"""

MATCH_THROUGHPUT = f"""WITH {MATCHES_CTE},
a AS (SELECT trial, strategy, num_players, count(*) AS total_matches,
             count(*) FILTER (WHERE received_timestamp IS NOT NULL AND received_timestamp <> 0) AS receipts,
             min(received_timestamp) FILTER (WHERE received_timestamp <> 0) AS first_receipt,
             max(received_timestamp) FILTER (WHERE received_timestamp <> 0) AS last_receipt
      FROM m GROUP BY ALL)
SELECT *, CASE WHEN receipts < 2 THEN 0.0e0 WHEN last_receipt = first_receipt THEN NULL
               ELSE total_matches / (last_receipt - first_receipt) END AS match_throughput_per_sec
FROM a"""

LATENCY_STATS = f"""WITH {MATCHES_CTE},
runs AS (SELECT DISTINCT trial, strategy, num_players FROM m),
w AS (SELECT trial, strategy, num_players, count(*) AS waits, avg(wait_seconds) AS a FROM waits GROUP BY ALL)
SELECT r.trial, r.strategy, r.num_players, coalesce(w.waits, 0) AS waits, coalesce(w.a, 0.0e0) AS avg_latency_per_player
FROM runs r LEFT JOIN w USING (trial, strategy, num_players)"""

_REFRESHED = """refreshed AS (
  SELECT m.trial, m.strategy, m.num_players, m.match_id, m.received_timestamp, m.id1, m.mmr1, m.id2, m.mmr2,
         CASE WHEN h1.player_id IS NULL THEN m.win_count1 ELSE coalesce(h1.games_won, 0) END AS win_count1,
         CASE WHEN h1.player_id IS NULL THEN m.loss_count1 ELSE coalesce(h1.games_lost, 0) END AS loss_count1,
         CASE WHEN h1.player_id IS NULL THEN m.tie_count1 ELSE coalesce(h1.games_tied, 0) END AS tie_count1,
         CASE WHEN h1.player_id IS NULL THEN m.last_game_result1 ELSE coalesce(h1.last_game_result, 0) END AS last_game_result1,
         CASE WHEN h1.player_id IS NULL THEN m.streak1 ELSE coalesce(h1.streak_count, 0) END AS streak1,
         CASE WHEN h2.player_id IS NULL THEN m.win_count2 ELSE coalesce(h2.games_won, 0) END AS win_count2,
         CASE WHEN h2.player_id IS NULL THEN m.loss_count2 ELSE coalesce(h2.games_lost, 0) END AS loss_count2,
         CASE WHEN h2.player_id IS NULL THEN m.tie_count2 ELSE coalesce(h2.games_tied, 0) END AS tie_count2,
         CASE WHEN h2.player_id IS NULL THEN m.last_game_result2 ELSE coalesce(h2.last_game_result, 0) END AS last_game_result2,
         CASE WHEN h2.player_id IS NULL THEN m.streak2 ELSE coalesce(h2.streak_count, 0) END AS streak2
  FROM m LEFT JOIN hist h1 ON h1.player_id = m.id1 LEFT JOIN hist h2 ON h2.player_id = m.id2)"""

_HIST = """hist AS (
  SELECT player_id, games_won, games_lost, games_tied, last_game_result, streak_count
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY load_seq) AS rn FROM player_history)
  WHERE rn = 1)"""

LOGGED_SCORES_CTES = f"""{MATCHES_CTE}, {_HIST}, {_REFRESHED},
o AS (SELECT *, {_odds(True)} FROM refreshed),
scored AS (SELECT *, abs(mmr1 - mmr2) AS gap, {_churn('win', 'draw', 'loss', '1')} AS churn1,
                  {_churn('(1.0e0 - loss)', 'draw', '(1.0e0 - win)', '2')} AS churn2 FROM o)"""

LOGGED_MATCH_SCORES = f"""WITH {LOGGED_SCORES_CTES}
SELECT trial, strategy, num_players, match_id, received_timestamp, gap, win, draw, loss, churn1, churn2 FROM scored"""

CHURN_STATS = f"""WITH {LOGGED_SCORES_CTES},
v AS (SELECT trial, strategy, num_players, churn1 AS c FROM scored UNION ALL
      SELECT trial, strategy, num_players, churn2 FROM scored)
SELECT trial, strategy, num_players, count(*) AS churn_values, avg(c) AS avg_churn_likelihood,
       stddev_pop(c) AS std_churn_likelihood
FROM v GROUP BY ALL"""

RUN_EVALUATION_REPORT = f"""WITH {LOGGED_SCORES_CTES},
v AS (SELECT trial, strategy, num_players, churn1 AS c FROM scored UNION ALL
      SELECT trial, strategy, num_players, churn2 FROM scored),
c AS (SELECT trial, strategy, num_players, avg(c) AS ac, stddev_pop(c) AS sc FROM v GROUP BY ALL),
g AS (SELECT trial, strategy, num_players, count(*) AS total_matches, avg(gap) AS ag, stddev_pop(gap) AS sg,
             count(*) FILTER (WHERE received_timestamp IS NOT NULL AND received_timestamp <> 0) AS receipts,
             min(received_timestamp) FILTER (WHERE received_timestamp <> 0) AS f,
             max(received_timestamp) FILTER (WHERE received_timestamp <> 0) AS l
      FROM scored GROUP BY ALL),
w AS (SELECT trial, strategy, num_players, avg(wait_seconds) AS aw FROM waits GROUP BY ALL)
SELECT g.trial, g.strategy, g.num_players, total_matches, ag AS avg_mmr_discrepancy, sg AS std_mmr_discrepancy,
       ac AS avg_churn_likelihood, sc AS std_churn_likelihood, coalesce(aw, 0.0e0) AS avg_latency_per_player,
       CASE WHEN receipts < 2 THEN 0.0e0 WHEN l = f THEN NULL ELSE total_matches / (l - f) END AS match_throughput_per_sec
FROM g JOIN c USING (trial, strategy, num_players) LEFT JOIN w USING (trial, strategy, num_players)"""

RUN_METRIC_SERIES = f"""WITH r AS ({RUN_EVALUATION_REPORT.replace("WITH ", "WITH ", 1)})
SELECT trial, strategy, metric, num_players, value FROM r
UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_latency_per_player, match_throughput_per_sec, avg_mmr_discrepancy,
                                            std_mmr_discrepancy, avg_churn_likelihood, std_churn_likelihood))"""

REJECTION_SUMMARY = f"""WITH {DECODE_CTES}, {GATEWAY_CTES},
g AS (SELECT 'gateway' AS source, reason, count(*) AS rejected FROM r
      WHERE reason IS NOT NULL
        AND NOT (coalesce(mt = 'BOOLEAN', false)
                 OR coalesce(mt = 'VARCHAR' AND ms <> trim(ms) AND regexp_full_match(trim(ms), '[+-]?[0-9.eE+-]+'), false))
      GROUP BY reason),
q AS (SELECT 'queue' AS source, reason, count(*) AS rejected FROM positions WHERE reason IS NOT NULL GROUP BY reason)
SELECT * FROM g UNION ALL SELECT * FROM q"""

MATCH_LOG_ENRICHMENT = f"""WITH {MATCHES_CTE}, {_HIST}, {_REFRESHED}
SELECT trial, strategy, num_players, match_id, id1, mmr1, win_count1, loss_count1, tie_count1, last_game_result1,
       streak1, id2, mmr2, win_count2, loss_count2, tie_count2, last_game_result2, streak2
FROM refreshed"""

WAIT_BY_BUCKET = f"""WITH {MATCHES_CTE}
SELECT trial, strategy, num_players, {_band('mmr')} AS bucket, count(*) AS waits,
       avg(wait_seconds) AS avg_wait_seconds, max(wait_seconds) AS max_wait_seconds
FROM waits GROUP BY ALL"""

RECEIPT_TIMELINE = f"""WITH {MATCHES_CTE},
r AS (SELECT *, min(received_timestamp) OVER (PARTITION BY trial, strategy, num_players) AS f
      FROM m WHERE received_timestamp IS NOT NULL AND received_timestamp <> 0)
SELECT trial, strategy, num_players, CAST(floor(received_timestamp - f) AS BIGINT) AS second, count(*) AS matches
FROM r GROUP BY ALL"""

RUN_COMPLETENESS = f"""WITH {MATCHES_CTE},
s AS (SELECT DISTINCT trial, strategy, num_players, player_id AS pid FROM sends),
x AS (SELECT DISTINCT trial, strategy, num_players, CAST(id1 AS VARCHAR) AS pid FROM m UNION
      SELECT DISTINCT trial, strategy, num_players, CAST(id2 AS VARCHAR) FROM m),
j AS (SELECT coalesce(s.trial, x.trial) AS trial, coalesce(s.strategy, x.strategy) AS strategy,
             coalesce(s.num_players, x.num_players) AS num_players, s.pid IS NOT NULL AS sent, x.pid IS NOT NULL AS matched
      FROM s FULL OUTER JOIN x ON s.trial = x.trial AND s.strategy = x.strategy AND s.num_players = x.num_players
                                AND s.pid = x.pid)
SELECT trial, strategy, num_players, count(*) FILTER (WHERE sent) AS sent_players,
       count(*) FILTER (WHERE matched) AS matched_players,
       count(*) FILTER (WHERE sent AND NOT matched) AS sent_unmatched,
       count(*) FILTER (WHERE matched AND NOT sent) AS matched_unsent
FROM j GROUP BY ALL"""

RUN_LOG_REWRITE = f"""WITH {MATCHES_CTE},
mc AS (SELECT trial, strategy, num_players, count(*) AS match_rows FROM m GROUP BY ALL),
sc AS (SELECT trial, strategy, num_players, count(*) AS send_rows FROM sends GROUP BY ALL)
SELECT coalesce(mc.trial, sc.trial) AS trial, coalesce(mc.strategy, sc.strategy) AS strategy,
       coalesce(mc.num_players, sc.num_players) AS num_players, coalesce(match_rows, 0) AS match_rows,
       coalesce(send_rows, 0) AS send_rows
FROM mc FULL OUTER JOIN sc ON mc.trial = sc.trial AND mc.strategy = sc.strategy AND mc.num_players = sc.num_players"""

# Query name -> reference SQL, for the jobs whose result plain SQL states exactly.
HISTORY_DRIFT = f"""WITH held AS (SELECT DISTINCT ON (player_id) * FROM player_history ORDER BY player_id, load_seq),
sides AS (SELECT run_file, unnest([player1, player2]) AS p FROM match_log),
pairs AS (SELECT run_file, player_id IS NOT NULL AS known, unnest([
    {{field: 'win_count', logged: p.winCount, now: games_won}}, {{field: 'loss_count', logged: p.lossCount, now: games_lost}},
    {{field: 'tie_count', logged: p.tieCount, now: games_tied}}, {{field: 'last_game_result', logged: p.lastGameResult, now: last_game_result}},
    {{field: 'streak', logged: p.streak, now: streak_count}}]) AS f FROM sides LEFT JOIN held ON p.id = player_id)
SELECT {_RUN}, f.field AS field, count(*) FILTER (known) AS compared,
       count(*) FILTER (known AND coalesce(f.logged, 0) <> coalesce(f.now, 0)) AS differing
FROM pairs GROUP BY ALL"""

PLAYER_CHURN_EXPOSURE = f"""WITH {LOGGED_SCORES_CTES},
s AS (SELECT id1 AS player_id, id2 AS other, churn1 AS churn, * FROM scored UNION ALL BY NAME
      SELECT id2 AS player_id, id1 AS other, churn2 AS churn, * FROM scored),
w AS (SELECT player_id, avg(wait_seconds) AS avg_wait_seconds FROM waits GROUP BY ALL)
SELECT s.player_id, count(DISTINCT (trial, strategy, num_players, match_id)) AS matches,
       count(DISTINCT other) FILTER (WHERE other <> s.player_id) AS opponents, avg(gap) AS avg_gap, avg(churn) AS avg_churn,
       max(churn) AS max_churn, any_value(avg_wait_seconds) AS avg_wait_seconds
FROM s LEFT JOIN w ON w.player_id = s.player_id WHERE s.player_id IS NOT NULL GROUP BY s.player_id"""

STRATEGY_EFFECT_REPORT = f"""WITH r AS ({RUN_EVALUATION_REPORT}),
waited AS (SELECT DISTINCT trial, strategy, num_players FROM ({PLAYER_WAIT_TIMES})),
v AS (SELECT r.* REPLACE (CASE WHEN waited.trial IS NOT NULL THEN avg_latency_per_player END AS avg_latency_per_player)
      FROM r LEFT JOIN waited USING (trial, strategy, num_players)),
l AS (SELECT trial, strategy, num_players, metric, value FROM v
      UNPIVOT INCLUDE NULLS (value FOR metric IN (avg_latency_per_player, match_throughput_per_sec, avg_mmr_discrepancy,
                                                  std_mmr_discrepancy, avg_churn_likelihood, std_churn_likelihood))),
p AS (SELECT e.metric, e.value AS e, s.value AS s FROM l e JOIN l s USING (trial, num_players, metric)
      WHERE e.strategy = 'eomm' AND s.strategy = 'sbmm' AND e.value IS NOT NULL AND s.value IS NOT NULL),
names AS (SELECT unnest(['avg_latency_per_player', 'match_throughput_per_sec', 'avg_mmr_discrepancy',
                         'std_mmr_discrepancy', 'avg_churn_likelihood', 'std_churn_likelihood']) AS metric)
SELECT metric, count(e) AS pairs, avg(e) AS eomm_mean, avg(s) AS sbmm_mean, avg(e - s) AS mean_difference,
       stddev_samp(e - s) AS stddev_difference
FROM names LEFT JOIN p USING (metric) GROUP BY metric"""

# A pair is made when its second request is created.
MATCHER_METRICS = f"""WITH {ARRIVAL_PAIR_CTES},
r AS (SELECT bucket, date_trunc('minute', enqueued_at) AS minute, count(*) AS requests FROM decoded GROUP BY ALL),
p AS (SELECT *, date_trunc('minute', enqueued_at2) AS minute, churn1 + churn2 AS weight, churn1 + churn2 > 1e-9 AS matched,
             (epoch_us(enqueued_at2) - epoch_us(enqueued_at1)) / 2e6 AS wait FROM scored),
m AS (SELECT bucket, minute, count(*) FILTER (WHERE matched) AS matches, count(*) FILTER (WHERE NOT matched) AS dropped_pairs,
             avg(abs(mmr1 - mmr2)) FILTER (WHERE matched) AS avg_gap, avg(weight) FILTER (WHERE matched) AS avg_weight,
             avg(wait) FILTER (WHERE matched) AS avg_wait_seconds FROM p GROUP BY ALL)
SELECT bucket, minute, requests, coalesce(matches, 0) AS matches, coalesce(dropped_pairs, 0) AS dropped_pairs,
       avg_gap, avg_weight, avg_wait_seconds
FROM r LEFT JOIN m USING (bucket, minute)"""

BY_QUERY = {
    "player_churn_exposure": PLAYER_CHURN_EXPOSURE,
    "strategy_effect_report": STRATEGY_EFFECT_REPORT,
    "history_drift": HISTORY_DRIFT,
    "player_decode": PLAYER_DECODE,
    "player_enrichment": PLAYER_ENRICHMENT,
    "rating_buckets": RATING_BUCKETS,
    "routing_drift": ROUTING_DRIFT,
    "duplicate_request_audit": DUPLICATE_REQUEST_AUDIT,
    "bucket_demand": BUCKET_DEMAND,
    "queue_delivery_audit": QUEUE_DELIVERY_AUDIT,
    "late_message_audit": LATE_MESSAGE_AUDIT,
    "history_bulk_load": HISTORY_BULK_LOAD,
    "history_conflicts": HISTORY_CONFLICTS,
    "history_coverage": HISTORY_COVERAGE,
    "player_churn_likelihood": PLAYER_CHURN_LIKELIHOOD,
    "arrival_pools": ARRIVAL_POOLS,
    "arrival_pair_scores": ARRIVAL_PAIR_SCORES,
    "engagement_match_batch": ENGAGEMENT_MATCH_BATCH,
    "dropped_pair_report": DROPPED_PAIR_REPORT,
    "candidate_pairs": CANDIDATE_PAIRS,
    "sorted_neighbor_pairs": SORTED_NEIGHBOR_PAIRS,
    "threshold_neighbor_pairs": THRESHOLD_NEIGHBOR_PAIRS,
    "gateway_post_scan": GATEWAY_POST_SCAN,
    "request_validation": REQUEST_VALIDATION,
    "latest_send_times": LATEST_SEND_TIMES,
    "player_wait_times": PLAYER_WAIT_TIMES,
    "rating_gap_stats": RATING_GAP_STATS,
    "match_throughput": MATCH_THROUGHPUT,
    "latency_stats": LATENCY_STATS,
    "logged_match_scores": LOGGED_MATCH_SCORES,
    "churn_stats": CHURN_STATS,
    "run_evaluation_report": RUN_EVALUATION_REPORT,
    "match_log_enrichment": MATCH_LOG_ENRICHMENT,
    "wait_by_bucket": WAIT_BY_BUCKET,
    "receipt_timeline": RECEIPT_TIMELINE,
    "run_completeness": RUN_COMPLETENESS,
    "run_log_rewrite": RUN_LOG_REWRITE,
    "region_keyed_engagement_matches": REGION_KEYED_ENGAGEMENT_MATCHES,
    "scoring_variant_disagreement": SCORING_VARIANT_DISAGREEMENT,
    "bucket_engagement_quality": BUCKET_ENGAGEMENT_QUALITY,
    "run_metric_series": RUN_METRIC_SERIES,
    "rejection_summary": REJECTION_SUMMARY,
}

"""Round trips through the load-test file formats."""

import json
import os
import tempfile

from rankmatch.sources.files import read_match_files, read_roster, read_send_time_files
from rankmatch.sources.history import first_offered, insert_new_players
from rankmatch.sources.logs import latest_sends, scan_matches, scan_sends


def test_roster_and_logs_round_trip(spark):
    root = tempfile.mkdtemp(prefix="rankmatch-files-")
    # Made-up roster and run logs in the client tools' layout.
    roster = [{"id": "0", "mmr": 1512.0, "region": "EU"}, {"id": "1", "mmr": 980.5, "region": "NA"}]
    with open(f"{root}/2_players.json", "w") as f:
        json.dump(roster, f, indent=2)
    r = read_roster(spark, f"{root}/2_players.json").collect()
    assert [(x["id"], x["mmr"], x["region"]) for x in r] == [("0", 1512.0, "EU"), ("1", 980.5, "NA")]

    os.makedirs(f"{root}/logs/trial_1")
    p = {"id": 0, "mmr": 1512, "region": "EU", "churnLikelihood": 0.0, "winCount": 1, "lossCount": 2,
         "tieCount": 0, "lastGameResult": 2, "streak": 1}
    q = dict(p, id=1, mmr=980, region="NA")
    with open(f"{root}/logs/trial_1/EOMM_2_player_matches.json", "w") as f:
        json.dump([{"matchId": "m1", "player1": p, "player2": q, "received_timestamp": 10.5}], f, indent=2)
    with open(f"{root}/logs/trial_1/EOMM_2_player_timestamps.json", "w") as f:
        json.dump({"0": 9.0, "1": 9.5}, f)
    m = scan_matches(read_match_files(spark, f"{root}/logs/*/*_player_matches.json")).collect()
    assert len(m) == 1 and (m[0]["trial"], m[0]["strategy"], m[0]["num_players"]) == ("trial_1", "eomm", 2)
    assert (m[0]["id1"], m[0]["id2"], m[0]["received_timestamp"]) == (0, 1, 10.5)
    sends = read_send_time_files(spark, f"{root}/logs/*/*_player_timestamps.json")
    s = sends.withColumn("send_seq", sends["sent_ts"].cast("bigint"))
    got = sorted((x["player_id"], x["sent_ts"]) for x in latest_sends(scan_sends(s)).collect())
    assert got == [("0", 9.0), ("1", 9.5)]


def test_insert_new_players_skips_existing(spark):
    existing = spark.createDataFrame([(1, 5, 5, 0, 2, 1)], "player_id bigint, games_won int, games_lost int, "
                                     "games_tied int, last_game_result int, streak_count int")
    offered = spark.createDataFrame([(0, 1, 9, 9, 9, 0, 0), (1, 2, 1, 1, 1, 1, 1), (2, 2, 3, 3, 3, 0, 0)],
                                    "load_seq bigint, player_id bigint, games_won int, games_lost int, "
                                    "games_tied int, last_game_result int, streak_count int")
    rows = insert_new_players(existing, offered).collect()
    assert [(r["player_id"], r["games_won"]) for r in rows] == [(2, 1)]
    assert first_offered(offered).count() == 2

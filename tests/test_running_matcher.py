"""The matcher's minute-wise metrics and user strategies, as streams that are stopped and started again."""

import glob
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankmatch.operators.strategies import LEFT_OVER, Player, neighbours_within_regions, pairs_of, region_by_region, run_strategy


def one_after_another(requests):
    """Pool after pool: pair players of a region in order of rating, keep the odd ones."""
    bands = defaultdict(list)
    for r in sorted(requests, key=lambda r: r.seq):
        bands[r.bucket].append(r)
    out = []
    for bucket, arrivals in bands.items():
        left = []
        for pool in range(len(arrivals) // 8):
            regions = defaultdict(list)
            for r in left + arrivals[8 * pool:8 * pool + 8]:
                regions[r.region].append(r)
            left = []
            for region, own in regions.items():
                own.sort(key=lambda r: (r.mmr, r.seq))
                out += [(bucket, pool, region or "", a.seq, b.seq, a.id, b.id, a.mmr, b.mmr) for a, b in zip(own[::2], own[1::2])]
                left += own[len(own) // 2 * 2:]
    return sorted(out)


COLUMNS = ["bucket", "pool_id", "region", "seq1", "seq2", "id1", "id2", "mmr1", "mmr2"]


def test_strategy_must_pair_waiting_players():
    a, b = Player(1, 7, 1500, "EU"), Player(2, 7, 1400, None)
    waiting = {1: a, 2: b}
    assert pairs_of(neighbours_within_regions, dict(waiting)) == []
    assert pairs_of(lambda players: [tuple(players)], waiting) == [(a, b)] and not waiting
    with pytest.raises(ValueError, match="request 1"):
        pairs_of(lambda players: [(a, a)], {1: a, 2: b})


def test_region_by_region_strategy_gets_one_region_at_a_time(spark):
    @region_by_region
    def single_region(players):
        assert len({p.region for p in players}) == 1
        return neighbours_within_regions(players)

    regions = ["EU", None, "NA", "EU", "odd", None, "EU", "NA"]
    pools = spark.createDataFrame([(b, i // 4, 8 * b + i, i, 1500 + i, r) for b in (4, 5) for i, r in enumerate(regions)],
                                  "bucket int, pool_id bigint, seq bigint, id int, mmr int, region string")
    whole = run_strategy(pools, lambda players: neighbours_within_regions(players))
    assert sorted(map(str, run_strategy(pools, single_region).collect())) == sorted(map(str, whole.collect()))
    before = spark.createDataFrame([(5, 1, 9, 1400, "odd")], LEFT_OVER)
    pairs = run_strategy(pools, single_region, before).where("region1 = 'odd' and seq2 is not null").collect()
    assert [(r.bucket, r.pool_id, r.seq1, r.seq2) for r in pairs] == [(5, 1, 1, 44)]


@pytest.fixture
def plain_joins(spark):
    """No broadcasts and no splitting of large groups by Spark's own choice."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)

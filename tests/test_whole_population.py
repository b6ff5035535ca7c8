"""Matching and load figures over whole groups, compared with one pass in plain Python."""

import random
from collections import defaultdict

from pyspark.sql import functions as F
from rankmatch.plans import inputs
from rankmatch.plans.skill import region_load, skill_match_batch


def one_by_one(edges):
    """Edges from best to worst, kept if both ends are free."""
    used, kept = set(), []
    for _, a, b in sorted(edges):
        if not {a, b} & used:
            used |= {a, b}
            kept.append((a, b))
    return sorted(kept)


def test_longest_busy_run(spark, data):
    decoded = inputs.decoded(spark, data)
    groups = defaultdict(list)
    for r in decoded.orderBy("seq").collect():
        groups[r.bucket, r.region].append(r.mmr)
    want = {}
    for key, ratings in groups.items():
        waiting, longest, start = [], 0, 0
        for i, rating in enumerate(ratings, 1):
            met = min((w for w in waiting if abs(w - rating) <= 100), default=None)
            waiting.append(rating) if met is None else waiting.remove(met)
            if not waiting or i == len(ratings):
                longest, start = max(longest, i - start), i
        want[key] = (len(ratings), longest)
    for chunk in (1 << 20, 300):  # whole groups, then short stretches
        got = region_load(decoded, chunk)
        assert {(r.bucket, r.region): (r.requests, r.longest_run) for r in got.collect()} == want

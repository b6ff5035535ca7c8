import math

import numpy as np
from pyspark.sql import functions as F

from rankmatch.llm.products import top_products


def by_hand(rows, asked, most=10, scale=1024):
    """Every product in Python's integers, sorted."""
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    return {q: sorted(((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q))[:most] for q in asked}


def found(df):
    got = {}
    for r in df.collect():
        got.setdefault(r.query_id, {})[r.rank] = (-r.score, r.vec_id)
    assert all(sorted(own) == list(range(1, len(own) + 1)) for own in got.values())
    return {q: [own[k] for k in sorted(own)] for q, own in got.items()}


def test_equals_all_products(spark):
    vectors = np.random.default_rng(3).normal(size=(700, 8)).astype(np.float32)
    vectors[50:300] = vectors[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "'x' as numbers", "1 as shard", "2 as block")
    want = by_hand(rows, range(0, 700, 10))
    for side in (1 << 15, 20):  # one shard, then many shards and blocks and two levels of merging
        assert found(top_products(df, F.col("vec_id") % 10 == 0, side=side)) == want


def test_large_numbers_stay_exact(spark):
    rows = [(i, [1e6 + i / 7, -3e5 + i, 2e6]) for i in range(40)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(top_products(df, F.lit(True))) == by_hand(rows, range(40))


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [-1.0, 0.0]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0]), (None, [1.0, 2.0]), (9, [1e300, 0.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(top_products(df, F.col("vec_id").isin(0, 2, 4)))
    assert got == {0: [(-(2**63 - 1), 9), (-1024 * 1024, 8), (0, 3), (0, 7), (1024 * 1024, 1)]}
    assert top_products(df.limit(0), F.lit(True)).count() == 0
    assert top_products(df, F.lit(False)).count() == 0

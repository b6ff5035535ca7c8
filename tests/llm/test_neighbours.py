import numpy as np
from pyspark.sql import functions as F

from rankmatch.llm import neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(30, 16)) * 2
    vectors = (centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("vector", F.lit("x")).withColumn("leaf", F.lit(1))
    got = {}
    for r in neighbours.neighbours(df, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert set(got) == set(range(0, 3000, 50))
    exact, found = vectors.astype(float), 0
    for q, own in got.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        assert sorted(own) == list(range(1, 11)) and [own[k] for k in sorted(own)] == sorted(own.values())
        assert all(abs(score - far[i]) < 1e-12 for score, i in own.values())
        found += len({i for _, i in own.values()} & set(order))
    assert found >= 0.93 * 10 * len(got)
    assert [i for _, i in sorted(got[150].values())] == list(range(100, 110))


def test_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 2.5]), (2, None), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]),
            (6, [float("inf"), 1.0]), (7, []), (8, [1.0]), (None, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in neighbours.neighbours(df, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 0.5), (1, 1, 0, 0.5)]
    assert neighbours.neighbours(df.limit(0), F.lit(True)).count() == 0
    assert neighbours.neighbours(df, F.lit(False)).count() == 0


def test_both_sides_of_a_group_are_bounded(spark):
    visits = spark.range(1000).selectExpr("id as query", "explode(array(-1L, -2L)) as leaf")
    filed = spark.range(900).selectExpr("id as vec_id", "if(id < 800, -1L, -2L) as leaf")
    visits, stored = neighbours.dealt(visits, filed, 1000, most=100)
    group = ["leaf", "chunk", "block"]
    for side in (visits, stored):
        assert max(r["count"] for r in side.groupBy(group).count().collect()) < 150
    met = visits.join(stored, group)
    assert met.count() == met.select("query", "vec_id").distinct().count() == 1000 * 900

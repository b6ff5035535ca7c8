"""Approximate profiles of the request stream, cheap enough for the whole queue."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.buckets import DEFAULT_BANDS, utc_day
from . import inputs


def approx_distinct_players(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Distinct requesting players per band and UTC day by HyperLogLog++ (relative
    standard deviation ``rsd``), with exact request counts."""
    d = inputs.decoded(spark, base)
    return (d.groupBy("bucket", utc_day(F.col("enqueued_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("id", rsd).cast("double").alias("players_estimate")))


def rating_decile_cuts(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Empirical rating deciles beside the normal-model band cuts."""
    qs = [i / 10 for i in range(1, 10)]
    est = inputs.decoded(spark, base).agg(F.percentile_approx("mmr", qs, accuracy).alias("_q"))
    cuts = DEFAULT_BANDS.cuts()
    rows = est.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(i) for i in range(1, 10)]).alias("i"),
        F.array(*[F.lit(float(c)) for c in cuts]).alias("normal_cut"),
        F.col("_q").alias("empirical_cut"))).alias("r"))
    return rows.select(F.col("r.i").cast("int").alias("i"), F.col("r.normal_cut").alias("normal_cut"),
                       F.col("r.empirical_cut").cast("double").alias("empirical_cut"))


def fitted_bucket_cuts(spark: SparkSession, base: str, bands: int = 10) -> DataFrame:
    """Fit mean and deviation from the requests and derive equally likely band cuts,
    with the share of ratings strictly below each cut.

    The fitted moments enter the second pass as scalar subqueries, so the cuts are
    evaluated against every rating without collecting anything to the driver.
    """
    mmr = inputs.decoded(spark, base).select(F.col("mmr").cast("double").alias("mmr"))
    mean = mmr.select(F.avg("mmr")).scalar()
    std = mmr.select(F.stddev_pop("mmr")).scalar()
    z = [NormalDist().inv_cdf(i / bands) for i in range(1, bands)]
    shares = mmr.agg(*[F.avg((F.col("mmr") < mean + std * F.lit(zi)).cast("double")).alias(f"s{i}")
                       for i, zi in enumerate(z, start=1)])
    rows = shares.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(i) for i in range(1, bands)]).alias("i"),
        F.array(*[F.lit(zi) for zi in z]).alias("z"),
        F.array(*[F.col(f"s{i}") for i in range(1, bands)]).alias("share_below"))).alias("r"))
    return rows.select(F.col("r.i").cast("int").alias("i"), mean.alias("mean"), std.alias("stddev"),
                       (mean + std * F.col("r.z")).alias("cut"), F.col("r.share_below").alias("share_below"))


def approx_top_requesters(spark: SparkSession, base: str, k: int = 5, spread: int = 64) -> DataFrame:
    """The ``k`` heaviest requesting players per band.

    Counts per (band, player) are exact and pre-aggregated map-side; the top ``k``
    is found in two stages (within ``spread`` hash slices of each band, then
    among the slices' winners), so no task ranks a whole band.
    """
    counts = inputs.decoded(spark, base).groupBy("bucket", "id").agg(F.count(F.lit(1)).alias("n"))
    sliced = counts.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(spread)))
    w1 = Window.partitionBy("bucket", "_slice").orderBy(F.desc("n"), F.asc("id"))
    stage1 = sliced.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy("bucket").orderBy(F.desc("n"), F.asc("id"))
    top = stage1.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
    return top.select("bucket", F.col("rank").cast("int").alias("rank"), "id",
                      F.col("n").cast("double").alias("requests_estimate"))

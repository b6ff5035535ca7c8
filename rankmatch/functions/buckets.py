"""Rating bands: ten equally likely bands of a normal rating distribution."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BandModel:
    """Normal rating model: the matcher assumes mean 1500, deviation 300, ten bands."""

    mean: float = 1500.0
    stddev: float = 300.0
    bands: int = 10

    def cuts(self) -> list[float]:
        """Inner cuts ``mean + stddev * z(i / bands)`` for i = 1 .. bands - 1.

        For the default model these are 1115.5345, 1247.5136, 1342.6798, 1423.9959,
        1500, 1576.0041, 1657.3202, 1752.4864, 1884.4655 (rounded to 4 places).
        """
        z = NormalDist()
        return [self.mean + self.stddev * z.inv_cdf(i / self.bands)
                for i in range(1, self.bands)]

    def integer_cuts(self) -> list[int]:
        """Lowest whole rating of bands 1 .. bands - 1 (the cuts rounded up)."""
        import math
        return [math.ceil(c) for c in self.cuts()]


DEFAULT_BANDS = BandModel()


def band_of(rating: Column, model: BandModel = DEFAULT_BANDS) -> Column:
    """Number of inner cuts at or below ``rating``: a rating on a cut goes up.

    Written as a sum of comparisons against literals so it stays inside generated
    code; a null rating gives a null band.
    """
    terms = [(rating >= F.lit(c)).cast("int") for c in model.cuts()]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def lower_cut_table(spark, model: BandModel = DEFAULT_BANDS):
    """One row per band with its lower cut (null for band 0), as a tiny literal table."""
    cuts = model.cuts()
    rows = [(0, None)] + [(i + 1, float(c)) for i, c in enumerate(cuts)]
    return spark.createDataFrame(rows, "bucket int, lower_cut double")


def band_rating_span(bucket: int, model: BandModel = DEFAULT_BANDS) -> tuple[int, int] | None:
    """Smallest and largest whole rating of an inner band; None for the open end bands."""
    icuts = model.integer_cuts()
    if bucket <= 0 or bucket >= model.bands - 1:
        return None
    return icuts[bucket - 1], icuts[bucket] - 1


def utc_floor(ts: Column, seconds: int) -> Column:
    """Start of the UTC-aligned interval of ``seconds`` holding ``ts``, whatever the
    session time zone (minutes and hours of the epoch, not of local time)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))

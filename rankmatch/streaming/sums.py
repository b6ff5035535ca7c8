"""A table of sums that a stream keeps up to date.

The table is kept in parts of one day. A micro-batch adds its own sums to the days they fall
in and writes these days anew. An index, which the batch publishes with its other outputs,
names the current version of each day. So the table doesn't grow with the number of
batches, and a batch that runs again finds the days as they were before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.buckets import utc_day
from ..session import materialize, remove_own

INDEX = "day date, version string"


class RunningSums:
    """Sums per key under the folder ``root``. ``time``, one of the keys, says which day a row belongs to.

    ``keys`` and ``sums`` are column definitions, such as ``"bucket int, minute timestamp"``.
    """

    def __init__(self, root: str, keys: str, sums: str, time: str):
        self.root, self.schema, self.time = root, f"{keys}, {sums}", time
        self.keys, self.sums = ([c.split()[0] for c in part.split(",")] for part in (keys, sums))
        self._written: set[str] = set()
        self._before: set[str] = set()

    def _path(self, day, version: str) -> str:
        return f"{self.root}/{version}/day={day}"

    def read(self, spark: SparkSession, versions: dict) -> DataFrame:
        """The days named in ``versions``, a version by day."""
        if not versions:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[self._path(*v) for v in versions.items()])

    def add(self, changes: DataFrame, index: DataFrame) -> DataFrame:
        """Write the days that ``changes`` fall in anew, with these added, and return the new index.

        ``index`` is the one published by the batch before. It has a row per day, as has the
        list of days that is gathered here.
        """
        spark = changes.sparkSession
        versions = {r["day"]: r["version"] for r in index.collect()}
        self._remove_old(spark, {self._path(*v) for v in versions.items()})
        new = materialize(self._added_up(changes).withColumn("day", utc_day(F.col(self.time))))
        days = [r["day"] for r in new.select("day").distinct().collect()]
        if days:
            version = uuid.uuid4().hex
            current = self.read(spark, {d: versions[d] for d in days if d in versions})
            (self._added_up(new.drop("day").unionByName(current)).withColumn("day", utc_day(F.col(self.time)))
             .repartition("day").write.partitionBy("day").parquet(f"{self.root}/{version}"))
            versions |= dict.fromkeys(days, version)
            self._written |= {self._path(d, version) for d in days}
        return spark.createDataFrame(list(versions.items()), INDEX)

    def _added_up(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def _remove_old(self, spark: SparkSession, current: set[str]) -> None:
        """Remove versions that this object wrote and that were replaced before the last batch.

        Whoever began to read a version has until the end of the next batch. Versions
        written by an earlier run of the job stay.
        """
        for path in self._written - current - self._before:
            remove_own(spark, path)
            self._written.discard(path)
        self._before = current

"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one comparable type, a link per row in either
    direction, repeats allowed; links with a null end are ignored. Returns
    ``node, root`` for every node with a link to another one (roots included); an
    empty table for no links.

    Alternates two steps until nothing changes. First every node hands its larger
    neighbours to its smallest neighbour; then its smaller neighbours. Each step
    keeps components whole, and long chains shrink by a factor per round, so the
    rounds grow with the logarithm of the largest component. Minima are combined
    before the shuffle, and a hub's links are split by Spark's skew joins. No join is a
    broadcast, for which the driver would build a table of nodes in its own memory.
    """
    a, b = links.columns
    edges = written(links.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("node", "m").alias("m"))
        up = (both.where(F.col("root") > F.col("node")).join(least.hint("merge"), "node")
              .select(F.col("root").alias("node"), F.col("m").alias("root")).distinct())
        low = up.groupBy("node").agg(F.min("root").alias("m"))
        down = (up.join(low.hint("merge"), "node").where(F.col("root") != F.col("m"))
                .select(F.col("root").alias("node"), F.col("m").alias("root")))
        edges = written(down.union(low.select("node", F.col("m").alias("root"))).distinct())
    return edges.union(edges.select("root", "root").distinct())

"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Each pass points nodes at the smallest node near them, first from above and then from below,
    until the links no longer change; long chains shrink by half or more each time. Only counts
    and sums reach the driver. Links from a node to itself and repeated links are harmless.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        from_above = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .where("a > b").distinct())
        lowest = from_above.groupBy("a").agg(F.min("b").alias("m"))
        links = stored(from_above.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(lowest.select("a", F.col("m").alias("b"))).where("a > b").distinct())
        row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")).first()
        if tuple(row) == state:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return roots.union(links.select("a", "b"))
        state = tuple(row)

"""Connected components of a graph given as links between comparable ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round: every id points its neighbours, then itself, to the smallest id it knows of."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    # Larger neighbours move on to the smallest id in the neighbourhood ...
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    larger = larger.where("a > b").distinct()
    # ... and smaller ones are tied together under the smallest of them.
    lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
    tied = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return tied.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id of its component, for every id that is not itself the root.

    ``links`` has the columns ``a`` and ``b``; order and repeats do not matter,
    links of an id to itself or to NULL are passed over. Every round is written
    to the shared folder; the number of rounds grows with the logarithm of the
    longest chain. Only counts and a checksum reach the driver.
    """
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before, now = state, stored(_to_smallest(now), "links")

"""Groups of things that are linked directly or by a chain of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.workdir import cut_lineage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("_m"))


def linked_groups(links: DataFrame) -> DataFrame:
    """Each linked item ``a`` with the smallest one of its group as ``b``.

    ``links`` holds pairs ``a``, ``b`` of any one type that can be ordered; direction and repeats
    play no part. Two steps alternate until nothing changes: every item hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Long chains shrink quickly, and
    smallest neighbours come from grouped minima, so an item with very many links is never
    gathered in one task.
    """
    stars, before = links.where("a <> b").select("a", "b"), None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a")
        down = larger.select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
        smallest = _smallest_neighbour(down)
        handed = down.join(smallest, "a").where("b <> _m").select(F.col("b").alias("a"), F.col("_m").alias("b"))
        stars = cut_lineage(handed.unionByName(smallest.select("a", F.col("_m").alias("b"))).distinct())
        now = tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == before:
            return stars
        before = now

"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable id for every id in ``links`` (columns ``a``, ``b``).

    Returns one row ``(id, component_id)`` per id that has a link to another id.
    Every round points each id's larger neighbours, then its smaller ones, at the
    smallest id in its neighbourhood, until each component is a star around its
    smallest id. Minima are combined before the shuffle and joined back from a
    written table, so an id with very many links is split over tasks. Links of an
    id with itself and repeated links change nothing.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = staged(links.where("a <> b").select(a, b).distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = staged(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = staged(larger.distinct(), "larger")

        lowest = staged(larger.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        smaller = larger.join(lowest, "a")
        after = smaller.select("a", F.col("low").alias("b")).union(smaller.select("b", "low")).where("a <> b")
        after = staged(after.distinct(), "links")
        if after.count() == stars.count() and after.exceptAll(stars).isEmpty():
            return after.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        stars = after

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.sources.staging import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node for every node that isn't the smallest itself.

    ``edges`` has two long columns ``a`` and ``b``. Returns distinct rows
    ``a`` (node) and ``b`` (smallest node of its component); nodes that are
    the smallest of theirs, or alone, have no row. Alternates the large-star
    and small-star steps of Kiveris et al. until nothing changes: each step
    hangs the neighbours of a node on the smallest of them, so the number of
    rounds grows with the logarithm of the graph, and no step gathers a
    node's neighbours in one place.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before = None
    while True:
        links = materialize(links)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        links = (small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .union(least.select("a", F.col("m").alias("b"))).distinct())

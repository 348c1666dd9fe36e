"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyshare.sources.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) linked, directly or not, to each ``node``, for links with columns ``a`` and ``b``.

    Every round moves links to smaller nodes: first each node's larger
    neighbours, then its smaller ones, are tied to its smallest neighbour.  The
    number of rounds grows with the logarithm of the longest chain.  The roots
    themselves, and nodes without links, are not listed.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "components")
    state = _fingerprint(edges)
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(lowest, "a")
        small = tied.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(lowest.select("a", F.col("m").alias("b")))
        edges = stored(small.distinct(), "components")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of different links and a hash of their set, to tell whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipnotes.config import materialize


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least node among them and it.

    ``both_ways`` moves the larger neighbours only, seen from both ends of each
    link; otherwise each link is seen from its larger end alone.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Stored first, so that Spark can split the links of a node that has very many.
    least = materialize(links.groupBy("a").agg(F.min("b").alias("least")))
    least = least.select("a", F.least("a", "least").alias("least"))
    seen = links.join(least, "a")
    if both_ways:
        # From its smaller end, a link leads to a larger neighbour.
        seen = seen.filter("b > a")
    moved = seen.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The nodes that have links, ``a``, with the least node each is connected to, ``b``.

    ``links`` has two columns of one orderable type. Links to the node itself
    and repeated links change nothing. Least nodes are not returned themselves.

    The links are rewired until every node points straight at its component's
    least node, which takes a number of steps that grows with the logarithm of
    the size. Each step stores the links in the checkpoint folder.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.distinct())

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()

    before = state(links)
    while before[0]:
        links = materialize(_point_to_least(links, both_ways=True))
        links = materialize(_point_to_least(links, both_ways=False))
        now = state(links)
        if now == before:
            break
        before = now
    return links

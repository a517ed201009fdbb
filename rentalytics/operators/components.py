"""Connected components of a table of links, as a sequence of joins and group minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links (a, b)``: the smallest node that links lead to.

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then does the same among its smaller ones. The links of a component turn
    into a star around its smallest node within a number of rounds that grows
    with the logarithm of its longest path. Rounds are written to the shared
    folder; only counts reach the driver. Neighbour minima are partial sums of
    a kind, so a node with any number of links is no hot spot. Links of a node
    to itself or with a null end are ignored.
    """
    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "components")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "components")
        large = (both.where("b > a").join(least, "a")
                 .select(F.least("a", "m").alias("a"), "b").where("a <> b").distinct())
        large = stored(large, "components")
        # Now every link leads from a smaller node a to a larger node b.
        least = stored(large.groupBy("b").agg(F.min("a").alias("m")), "components")
        hung = large.join(least, "b")
        links = stored(hung.select(F.col("m").alias("a"), F.col("a").alias("b")).where("a <> b")
                       .unionByName(least.select(F.col("m").alias("a"), "b")).distinct(), "components")
        new = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select(F.col("b").alias("node"), F.col("a").alias("label")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct())
        state = new

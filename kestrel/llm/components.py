"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node.

    Each pass first points a node's larger neighbours to its smallest one, then
    does the same along smaller neighbours, until every link ends in a root.
    The number of passes grows with the logarithm of the longest chain.  Links
    with a null end, and links of a node with itself, are left out.
    """
    links = scratch.save(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = scratch.save(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a")
                 .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                 .select("x.*").where("a != b").distinct())
        small = scratch.save(small)
        # Stars only: no node is both below one node and above another.
        inner = small.select("a").join(small.select(F.col("b").alias("a")), "a", "left_semi").limit(1).count()
        several = 0 if inner else small.groupBy("a").count().where("count > 1").limit(1).count()
        scratch.drop(links, large)
        if not inner and not several:
            roots = small.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        links = small

"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitflow.session import checkpoint_frame


def connected_components(links: DataFrame) -> DataFrame:
    """``(a, b)`` links between nodes of any sortable type -> ``(node, component)``, the smallest node reachable.

    Only nodes with a link to another node are returned; links with a null end and links of
    a node to itself say nothing and are ignored.  Every step is a partial aggregation and a
    join against one row per node, so a node with very many links is summed before the
    shuffle and its join side can be split.  Each round is checkpointed.
    """
    tree = checkpoint_frame(
        links.dropna(subset=["a", "b"])
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct()
    )
    state = None
    while True:
        both = tree.union(tree.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Large star: every larger neighbour hangs on the smallest node seen from here.
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        # Small star: the smaller neighbours of a node hang on the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        tree = checkpoint_frame(small.union(least).distinct())
        seen = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            break
        state = tuple(seen)
    roots = tree.select(F.col("b").alias("node")).distinct()
    return tree.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )

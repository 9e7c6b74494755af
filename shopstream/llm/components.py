"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's least node) for each node of ``links`` (``a``, ``b``).

    Alternates two contractions: every node's larger neighbours, then its smaller
    ones, are linked to its least neighbour.  The links never grow in number, a
    node's neighbours are only ever reduced to their minimum, and the number of
    passes grows with the logarithm of the longest path.  It ends when a pass moves no link.
    """
    link = lambda a, b, moved: F.struct(F.col(a).alias("a"), F.col(b).alias("b"), moved.alias("moved"))
    still = F.lit(False)
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.select(F.inline(F.array(link("a", "b", still), link("b", "a", still)))).select("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"), (F.col("m") != F.col("a")).alias("moved"))
        pairs = larger.join(larger.groupBy("a").agg(F.min("b").alias("m")), "a")
        kept, more = link("a", "m", F.col("moved")), link("b", "m", F.lit(True))
        linked = pairs.select(F.inline(F.when(F.col("b") == F.col("m"), F.array(kept)).otherwise(F.array(kept, more))))
        edges = stored(linked.groupBy("a", "b").agg(F.max("moved").alias("moved")))
        if edges.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Training samples of bounded size, the same whatever the order or split of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def least_hashed(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``rows`` (``label``, ``draw`` and any others), with an equal share for each label.

    ``draw`` is a 64-bit hash of what is sampled; the rows of each label's least draws are
    taken, one for each draw.  A first pass estimates each label's number of distinct draws.
    From it follows a bound that a few times the share stay under, so that the task which
    ranks them gets no more, however large the table is and however often a text repeats.
    Neither ``label`` nor ``draw`` may be null.  Labels must be few.
    """
    sizes = rows.groupBy("label").agg(F.approx_count_distinct("draw").alias("draws")).collect()
    if not sizes:
        return rows.limit(0)
    share = max(1, most // len(sizes))
    highest = lambda draws: min(2**63 - 1, -(2**63) + int(2**64 * (4 * share + 20) / max(draws, 1)))
    bounds = F.create_map(*[F.lit(x) for r in sizes for x in (r["label"], highest(r["draws"]))])
    under = rows.where(F.col("draw") <= bounds[F.col("label")]).dropDuplicates(["label", "draw"])
    place = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return under.withColumn("place", place).where(F.col("place") <= share).drop("place")

"""Mixing of document sources to target weights.

Words are summed per source, a target is set for each source, and each document is
emitted ``floor(rate)`` times, with ``rate`` its source's target over its size, plus one
more time with the fraction as probability.  The draw is a hash of the document and a
seed, so reruns agree.  Of a fixed number of seeds each source takes the one whose
draws come nearest its target, since a few long documents can sway a single draw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from documents' ``source`` and ``size``.

    Sources in the order of their names, null last, take the weights in turn.  Together
    the targets are ``share`` times all words; none is above ``most`` times its source,
    and what a source cannot take goes to the others by weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = totals.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight"),
                           (F.col("source_size") * most).alias("limit"))
    # Sources reach their limits in the order of limit over weight as the common level rises.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / rest
    return limits.withColumn("level", level).select(
        "source", "source_size",
        F.least("limit", F.col("weight") * F.coalesce(
            F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything), F.lit(float("inf")))).alias("target"))


def _draw(seed: Column | int) -> Column:
    seed = seed if isinstance(seed, Column) else F.lit(seed)
    return F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id"), F.col("size")), 11) * F.lit(2.0**-53)


def _plan(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's size, target, whole copies, chance of one more copy, and seed."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, weights, share, most).withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.floor(rate)))
    drawn = sizes.join(targets.select(F.col("source").alias("of"), "chance"), F.col("source").eqNullSafe(F.col("of"))).groupBy("source").agg(
        *(F.sum(F.when(_draw(k) < F.col("chance"), F.col("size")).otherwise(0)).alias(f"s{k}") for k in range(SEEDS)))
    missed = lambda k: F.abs(F.col("target") - F.col("whole") * F.col("source_size") - F.col(f"s{k}"))
    best = F.array_min(F.array(*(F.struct(missed(k).alias("missed"), F.lit(k).alias("seed")) for k in range(SEEDS))))["seed"]
    return stored(drawn.withColumnRenamed("source", "of").join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("of"), "source_size", "target", "whole", "chance", best.alias("seed")))


def _copies() -> Column:
    return F.col("whole") + F.when(_draw(F.col("seed")) < F.col("chance"), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns
    per row ``doc_id``, ``size`` (words), ``source_size`` and ``target`` of its source,
    ``copies``, and ``taken``, the words of all copies.  A null source is a source of its
    own, a null text has size 0, and repeated rows share one draw.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    plan = _plan(sizes, weights, share, most)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", _copies().cast("long").alias("copies"), (_copies() * F.col("size")).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    held = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    plan = _plan(stored(held.select("doc_id", "source", "size")), weights, share, most)
    return held.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        F.explode(F.array_repeat("row", _copies().cast("int"))).alias("row")).select("row.*")

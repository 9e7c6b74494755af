"""Erasing buyers from stored orders and messages, while their orders stay for the revenue reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.codec import decode_payload, encode_payload, order_fields, payload_text
from shopstream.session import bounded_broadcast


def _erased(ids: DataFrame) -> DataFrame:
    return bounded_broadcast(ids.select(F.col("user_id").alias("_erased")).where(F.col("_erased").isNotNull()).distinct())


def erase_from_orders(bronze: DataFrame, ids: DataFrame) -> DataFrame:
    """The raw table with a null ``user_id`` wherever ``ids`` holds it; all else is unchanged."""
    kept = F.when(F.col("_erased").isNull(), F.col("user_id")).alias("user_id")
    return bronze.join(_erased(ids), F.col("user_id") == F.col("_erased"), "left").select(
        *(kept if c == "user_id" else F.col(c) for c in bronze.columns))


def _naming_values(unread: DataFrame, ids: DataFrame) -> DataFrame:
    """Hashes of the values whose text holds an erased id anywhere.

    Every piece of a text that is as long as some id is looked up among the ids, so no text is
    compared with each id.  Only the lengths that occur reach Spark's driver.
    """
    lengths = [r[0] for r in ids.select(F.length("user_id")).where(F.length("user_id") > 0).distinct().collect()]
    chars = unread.select("_hash", F.filter(F.split(payload_text(F.col("value")), ""), lambda c: c != "").alias("chars"))
    sized = chars.distinct().select("_hash", "chars", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).where(F.size("chars") >= F.col("n"))
    starts = F.sequence(F.lit(1), F.size("chars") - F.col("n") + 1)
    pieces = sized.select("_hash", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("chars", i, F.col("n")), ""))).alias("piece"))
    return pieces.join(_erased(ids), F.col("piece") == F.col("_erased"), "left_semi").select(F.col("_hash").alias("_naming")).distinct()


def erase_from_messages(records: DataFrame, ids: DataFrame) -> DataFrame:
    """Topic messages without the erased ids.

    An order of an erased buyer is written anew with a null ``user_id``.  It decodes to the same
    order otherwise; fields outside the order schema go, since they may describe the buyer.  A
    value that gives no order becomes null if an erased id stands anywhere in it.
    """
    read = records.withColumn("_order", decode_payload(F.col("value"))).withColumn("_hash", F.md5("value"))
    is_order = F.col("_order.order_id").isNotNull()
    naming = bounded_broadcast(_naming_values(read.where(~is_order & F.col("value").isNotNull()), ids))
    known = read.join(_erased(ids), F.col("_order.user_id") == F.col("_erased"), "left").join(naming, F.col("_hash") == F.col("_naming"), "left")
    anonymous = encode_payload(*(F.lit(None).cast("string").alias("user_id") if name == "user_id" else column
                                 for name, column in zip(read.schema["_order"].dataType.fieldNames(), order_fields("_order"), strict=True)))
    value = F.when(is_order & F.col("_erased").isNotNull(), anonymous).when(is_order | (F.col("_naming").isNull()), F.col("value"))
    return known.select(*(value.alias("value") if c == "value" else F.col(c) for c in records.columns))

"""Reports that follow orders and buyers over time: cleaned orders, refunds, cohorts, common baskets."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schemas import BRONZE_SCHEMA
from shopstream.session import bounded_broadcast


def _plain(text: Column) -> Column:
    """``text`` without spaces at its ends and with ASCII letters in lower case."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def clean_orders(bronze: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per order message: its stored copies merged, its category spelled as in the catalog.

    Copies agree in every column but the ingest time.  ``first_ingest`` is their earliest and
    ``copies`` their number.  Of several catalog spellings that differ only in case or outer
    spaces, the stored one wins, else the first by byte order.  Unknown categories stay as stored.
    """
    same = [c for c in BRONZE_SCHEMA.fieldNames() if c != "kafka_ingest_time"]
    merged = bronze.groupBy(*same).agg(F.min("kafka_ingest_time").alias("first_ingest"), F.count(F.lit(1)).alias("copies"))
    spellings = catalog.where(F.col("category").isNotNull()).groupBy(_plain(F.col("category")).alias("_plain")).agg(
        F.min("category").alias("_first"), F.collect_set("category").alias("_all"))
    joined = merged.withColumn("_plain", _plain(F.col("category"))).join(bounded_broadcast(spellings), "_plain", "left")
    known = F.when(F.array_contains("_all", F.col("category")), F.col("category")).otherwise(F.coalesce("_first", "category"))
    return joined.withColumn("category", known).select(*same, "first_ingest", "copies")


def refund_rate(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Orders per category and UTC event day, and the share that a later event cancels.

    ``events`` are status events (``order_id``, ``status``, ``kafka_ingest_time``).  An order counts
    once in each group it appears in; a cancellation counts if it came after the order did.
    """
    orders = bronze.groupBy("category", F.to_date("event_time").alias("day"), "order_id").agg(
        F.min("kafka_ingest_time").alias("_seen"))
    cancelled = events.where(F.col("status") == "cancelled").groupBy("order_id").agg(
        F.max("kafka_ingest_time").alias("_cancelled"))
    counts = orders.join(cancelled, "order_id", "left").groupBy("category", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_cancelled") > F.col("_seen")).alias("cancelled_orders"))
    return counts.withColumn("refund_rate", F.col("cancelled_orders") / F.col("orders"))


def buyer_cohorts(bronze: DataFrame) -> DataFrame:
    """Buyers by the UTC month of their first order, and how many order again in each later month.

    Each buyer is reduced to the set of their months before the shuffle, so a buyer
    with a large share of all orders is no larger than others.
    """
    month = F.trunc(F.to_date("event_time"), "month")
    buyers = bronze.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_id").agg(
        F.collect_set(month).alias("_months"))
    active = buyers.select(F.array_min("_months").alias("cohort_month"), F.explode("_months").alias("_month"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("buyers"))
    # Every buyer is active in the month of their first order.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("buyers") / F.col("cohort_size"))


def _baskets(bronze: DataFrame) -> DataFrame:
    """Every buyer with the set of products that they ordered."""
    return bronze.where(F.col("user_id").isNotNull() & F.col("product").isNotNull()).groupBy("user_id").agg(
        F.sort_array(F.collect_set("product")).alias("_set"))


def bought_together(bronze: DataFrame) -> DataFrame:
    """Pairs of products with common buyers: their number, and the buyers of each product.

    Buyers with the same set of products are counted together first, so pairs are made
    once per distinct set instead of once per buyer.
    """
    sets = _baskets(bronze).groupBy("_set").agg(F.count(F.lit(1)).alias("_n"))
    each = sets.select("_set", "_n", F.posexplode("_set").alias("_at", "product_a"))
    rest = F.slice("_set", F.col("_at") + 2, F.size("_set"))
    pairs = each.select("product_a", "_n", F.explode(rest).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.sum("_n").alias("buyers"))
    single = each.groupBy("product_a").agg(F.sum("_n").alias("buyers_a"))
    other = single.select(F.col("product_a").alias("product_b"), F.col("buyers_a").alias("buyers_b"))
    return pairs.join(single, "product_a").join(other, "product_b").select(
        "product_a", "product_b", "buyers", "buyers_a", "buyers_b")


def recommend_products(bronze: DataFrame, catalog: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` catalog products for each buyer that they haven't ordered, best first.

    A product scores by the buyers' product it goes best with: the share of that product's
    buyers who ordered both.  Equal scores go by product text.  Buyers who ordered the same
    products get the same advice, so it is worked out once for each distinct set.
    """
    pairs = bought_together(bronze)
    ways = [pairs.select(F.col(a).alias("owned"), F.col(b).alias("product"), (F.col("buyers") / F.col(n)).alias("score"))
            for a, b, n in (("product_a", "product_b", "buyers_a"), ("product_b", "product_a", "buyers_b"))]
    sold = catalog.select("product").where(F.col("product").isNotNull()).distinct()
    advice = ways[0].unionByName(ways[1]).join(sold, "product", "left_semi").groupBy("owned").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("low"), "product"))).alias("_advice"))
    baskets = _baskets(bronze)
    # A set's best products are each among the first new ones of the product they go best with, so no others are kept.
    first = F.slice(F.filter("_advice", lambda x: ~F.array_contains("_set", x["product"])), 1, most)
    wanted = baskets.select("_set").distinct().select("_set", F.explode("_set").alias("owned")).join(advice, "owned").groupBy("_set").agg(
        F.sort_array(F.flatten(F.collect_list(first))).alias("_wanted"))
    names = F.slice(F.array_distinct("_wanted.product"), 1, most)
    best = wanted.select("_set", F.transform(names, lambda p: F.struct(
        p.alias("product"), (-F.filter("_wanted", lambda x: x["product"] == p)[0]["low"]).alias("score"))).alias("_best"))
    return baskets.join(best, "_set").select("user_id", F.posexplode("_best").alias("_at", "_to")).select(
        "user_id", (F.col("_at") + 1).alias("rank"), "_to.product", "_to.score")

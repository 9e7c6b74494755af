"""Data-quality checks on the topic and the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import ORDER_FIELDS
from shopstream.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Producer resends: the same (partition, key, value, timestamp) at more than one offset."""
    return (
        records.groupBy("partition", "key", "value", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
        )
        .filter(F.col("copies") > 1)
        .select("partition", "key", "value", "copies", "first_offset", "last_offset")
    )


def partition_offsets(records: DataFrame) -> DataFrame:
    """Per topic partition: messages, offset range, offsets missing in between, time range."""
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        .select(
            "topic", "partition", "messages", "first_offset", "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
            "first_time", "last_time",
        )
    )


def duplicate_orders(orders: DataFrame) -> DataFrame:
    """Order ids stored on more than one row, with distinct payloads and ingest range.

    Two-step aggregation: first per (order id, payload) -- which combines
    resends map-side -- then per order id, so a hot id is reduced before the
    final shuffle.  Grouping treats null as null and NaN as NaN.
    """
    payload = F.struct(*[F.col(f) for f in ORDER_FIELDS])
    per_payload = orders.groupBy("order_id", payload.alias("_payload")).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("kafka_ingest_time").alias("_first"),
        F.max("kafka_ingest_time").alias("_last"),
    )
    return (
        per_payload.groupBy("order_id")
        .agg(
            F.sum("_copies").alias("copies"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min("_first").alias("first_ingest"),
            F.max("_last").alias("last_ingest"),
        )
        .filter(F.col("copies") > 1)
    )


def catalog_validation(orders: DataFrame, catalog: DataFrame,
                       broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Orders breaking the product catalog, with the first rule broken.

    Rules in order: 'unknown_product', 'category_mismatch', 'bad_amount'.
    The catalog is joined by product; it is broadcast once its size is
    checked, so the raw table is never shuffled for the lookup.
    """
    cat = bounded_broadcast(catalog.select(
        F.col("product").alias("_product"), F.col("category").alias("_category"),
        F.col("min_amount").alias("_min"), F.col("max_amount").alias("_max"),
    ), broadcast_rows)
    joined = orders.join(cat, orders["product"] == cat["_product"], "left")
    amount = F.col("amount")
    reason = (
        F.when(F.col("_product").isNull(), F.lit("unknown_product"))
        .when(~F.col("category").eqNullSafe(F.col("_category")), F.lit("category_mismatch"))
        .when(amount.isNull() | F.isnan(amount) | (amount < F.col("_min")) | (amount > F.col("_max")),
              F.lit("bad_amount"))
    )
    return (
        joined.select("order_id", "product", "category", "amount", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def product_revenue(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, units and revenue per product text, beside its catalog category.

    Revenue skips NaN and null amounts; ``in_catalog`` tells whether the product
    is listed.  Rows are aggregated per product first (map-side), so the
    catalog lookup joins one row per product.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    per_product = (
        orders.filter(F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("long").alias("units"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"),
            F.count_distinct("category").alias("categories_sent"),
        )
    )
    cat = catalog.select(F.col("product").alias("_product"), F.col("category").alias("catalog_category"))
    joined = per_product.join(bounded_broadcast(cat), per_product["product"] == cat["_product"], "left")
    return joined.select(
        "product", "catalog_category", F.col("_product").isNotNull().alias("in_catalog"),
        "orders", "units", "revenue", "categories_sent",
    )

"""Reproducible simulated orders drawn from the product catalog.

Each order's draws are hashes of (seed, order number, draw name), so the
rows do not depend on how the work is split across tasks.  The catalog is
indexed with small window functions and joined back by index; only its
category count reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.timeparse import MICROS_PER_SECOND, iso_utc_text
from shopstream.schemas import ORDER_STATUSES

_UNIT = float(2 ** 53)


def uniform(seed: int, name: str) -> Column:
    """A uniform draw in [0, 1) from the row's ``id``, the seed and a draw name."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(name))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_UNIT)


def uuid4_text(seed: int, name: str) -> Column:
    """A version-4 UUID text from two 64-bit hashes of (seed, id, name)."""
    hi = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name), F.lit(1)))), 16, "0")
    lo = F.lpad(F.lower(F.hex(F.xxhash64(F.lit(seed), F.col("id"), F.lit(name), F.lit(2)))), 16, "0")
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(lo, 1, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(hi, 1, 8),
        F.substring(hi, 9, 4),
        F.concat(F.lit("4"), F.substring(hi, 14, 3)),
        F.concat(variant, F.substring(lo, 2, 3)),
        F.substring(lo, 5, 12),
    )


def _indexed_catalog(catalog: DataFrame):
    """Catalog rows numbered by category and by product within it, and the category count."""
    cats = catalog.select("category").distinct()
    cats = cats.select("category", (F.row_number().over(Window.orderBy("category")) - 1).alias("cat_idx"))
    products = catalog.join(cats, "category").select(
        "cat_idx", "product", "category", "min_amount", "max_amount",
        (F.row_number().over(Window.partitionBy("cat_idx").orderBy("product")) - 1).alias("prod_idx"),
        F.count(F.lit(1)).over(Window.partitionBy("cat_idx")).alias("n_products"),
    )
    return products, cats.count()


def draw_orders(ids: DataFrame, catalog: DataFrame, seed: int, stamp: Column) -> DataFrame:
    """Orders drawn for each row of ``ids`` (an ``id`` column), stamped ``stamp`` (a timestamp).

    Works on batch and streaming ``ids`` alike; the catalog is a static table,
    indexed on the driver side only by its category count (one number).  The
    two catalog lookups are equi-joins on small catalog-derived tables, which
    the planner broadcasts from their measured or estimated size.
    """
    products, n_cats = _indexed_catalog(catalog)
    sizes = products.select("cat_idx", "n_products").distinct()
    draws = ids.select(
        "id",
        F.floor(uniform(seed, "category") * n_cats).cast("int").alias("cat_idx"),
        uniform(seed, "product").alias("_u_product"),
        uniform(seed, "amount").alias("_u_amount"),
        (F.floor(uniform(seed, "quantity") * 5) + 1).cast("int").alias("quantity"),
        F.element_at(F.array(*[F.lit(s) for s in ORDER_STATUSES]),
                     (F.floor(uniform(seed, "status") * len(ORDER_STATUSES)) + 1).cast("int")).alias("status"),
        uuid4_text(seed, "order").alias("order_id"),
        uuid4_text(seed, "user").alias("user_id"),
        iso_utc_text(stamp).alias("timestamp"),
    )
    with_size = draws.join(sizes, "cat_idx").withColumn(
        "prod_idx", F.floor(F.col("_u_product") * F.col("n_products")).cast("int")
    )
    picked = with_size.join(products.drop("n_products"), ["cat_idx", "prod_idx"])
    amount = F.round(F.col("min_amount") + F.col("_u_amount") * (F.col("max_amount") - F.col("min_amount")), 2)
    return picked.select(
        "order_id", "user_id", "product", "category", amount.alias("amount"), "quantity", "status",
        "timestamp",
    )


def generate_orders(spark: SparkSession, catalog: DataFrame, n: int, seed: int = 42,
                    start: dt.datetime | None = None, interval_seconds: float = 1.0,
                    partitions: int | None = None) -> DataFrame:
    """``n`` simulated orders, the i-th stamped ``start + i * interval``.

    The category is uniform over the catalog's categories, the product uniform
    within it, the amount uniform in the product's range (2 decimals), the
    quantity uniform in 1..5 and the status uniform over the three statuses.
    """
    start = start or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    if start.tzinfo is None:
        start = start.replace(tzinfo=dt.timezone.utc)
    start_micros = int(start.timestamp()) * MICROS_PER_SECOND + start.microsecond
    step = int(interval_seconds * MICROS_PER_SECOND)
    stamp = F.timestamp_micros(F.lit(start_micros) + F.col("id") * F.lit(step))
    return draw_orders(spark.range(0, n, 1, partitions), catalog, seed, stamp)


def order_stream(spark: SparkSession, catalog: DataFrame, seed: int = 42,
                 rows_per_second: float = 1) -> DataFrame:
    """An endless stream of simulated orders at ``rows_per_second``, stamped when made.

    Built on the ``rate`` source; publish it with
    :func:`shopstream.sources.topic.publish_stream`.  A rate below 1 gives an order
    every so many whole seconds; one above is rounded to a whole number.
    """
    if rows_per_second <= 0:
        raise ValueError("rows_per_second must be above 0")
    ticks = spark.readStream.format("rate").option("rowsPerSecond", str(max(1, round(rows_per_second)))).load()
    if rows_per_second < 1:
        ticks = ticks.where(F.col("value") % round(1 / rows_per_second) == 0)
    return draw_orders(ticks.select(F.col("value").alias("id"), "timestamp"), catalog, seed, F.col("timestamp"))

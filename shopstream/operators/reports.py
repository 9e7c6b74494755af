"""Dashboard and batch reports over the raw orders table.

All of them are declarative aggregations: Spark combines partial aggregates
map-side, so a category, status or day holding a large share of the rows
costs one partial row per task, not a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.money import counting_amount, currency, grouped_count
from shopstream.functions.timeparse import (
    MICROS_PER_SECOND, parse_event_time, utc_day, utc_hour,
)

RECENT_COLUMNS = ("order_id", "product", "category", "amount", "quantity", "status", "event_time")
HISTOGRAM_BINS = 30
LATE_AFTER_SECONDS = 120


def record_count(orders: DataFrame) -> DataFrame:
    """Number of rows, repeats and rows with nulls included."""
    return orders.agg(F.count(F.lit(1)).alias("total_records"))


def preview_rows(orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, as a quick look (no order implied)."""
    return orders.limit(n)


def kpi_measures() -> list[Column]:
    """Headline figures: revenue (NaN and null amounts skipped), orders, average, categories."""
    amount = counting_amount(F.col("amount"))
    return [
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(amount).alias("avg_order_value"),
        F.count_distinct(F.col("category")).alias("active_categories"),
    ]


def kpis(orders: DataFrame) -> DataFrame:
    """The dashboard's KPI row over the whole table."""
    return orders.agg(*kpi_measures())


def formatted_kpis(kpi_row: DataFrame) -> DataFrame:
    """KPIs as the dashboard renders them: '$1,234.50', '12,345', '$1234.50', '6'."""
    return kpi_row.select(
        currency(F.col("total_revenue")).alias("total_revenue"),
        grouped_count(F.col("total_orders")).alias("total_orders"),
        currency(F.col("avg_order_value"), thousands=False).alias("avg_order_value"),
        F.col("active_categories").cast("string").alias("active_categories"),
    )


def daily_kpis(orders: DataFrame) -> DataFrame:
    """KPIs per UTC day of event time; rows without event time form the null day."""
    return orders.groupBy(utc_day(F.col("event_time")).alias("day")).agg(*kpi_measures())


def revenue_by_category(orders: DataFrame) -> DataFrame:
    """Revenue per non-null category, smallest first (the bar chart)."""
    return (
        orders.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.coalesce(F.sum(counting_amount(F.col("amount"))), F.lit(0.0)).alias("total_revenue"))
        .orderBy(F.col("total_revenue").asc(), F.col("category").asc())
    )


def status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders per non-null status with its share of all, largest first (the pie chart).

    The total is a scalar subquery over the grouped counts, so no row set is
    gathered into one task.
    """
    counts = (
        orders.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    total = counts.select(F.sum("orders")).scalar()
    return (
        counts.select("status", "orders", (F.col("orders") / total).alias("share"))
        .orderBy(F.col("orders").desc(), F.col("status").asc())
    )


def status_by_category(orders: DataFrame) -> DataFrame:
    """Orders per (category, status) with the share within the category.

    The share's denominator is a window over the already grouped rows
    (statuses of one category), never over raw rows.
    """
    counts = (
        orders.filter(F.col("category").isNotNull() & F.col("status").isNotNull())
        .groupBy("category", "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(per_category))


def amount_histogram(orders: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Orders per category in ``bins`` equal-width amount bins shared by all categories.

    Amounts are taken in whole cents (half away from zero), kept as doubles so
    that no amount, however large, overflows; below 2**53 cents the bin
    arithmetic is exact.  The overall least and greatest cents are one scalar
    subquery.
    """
    valid = orders.filter(
        F.col("amount").isNotNull() & ~F.isnan("amount") & F.col("category").isNotNull()
    ).select("category", F.round(F.col("amount") * 100, 0).alias("cents"))
    bounds = valid.select(F.struct(F.min("cents").alias("lo"), F.max("cents").alias("hi"))).scalar()
    lo = bounds.getField("lo")
    span = bounds.getField("hi") - lo
    bin_idx = F.when(
        span == 0, F.lit(0)
    ).otherwise(F.least(F.lit(bins - 1), F.floor((F.col("cents") - lo) * bins / span))).try_cast("int")
    counted = valid.groupBy("category", bin_idx.alias("bin")).agg(F.count(F.lit(1)).alias("orders"))

    def edge(k: Column) -> Column:
        return ((lo + k * span / F.lit(bins)) / 100).cast("double")

    return counted.select(
        "category", "bin",
        edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"),
        "orders",
    )


def recent_orders(orders: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest orders by event time (null times last), as a top-k, not a full sort."""
    if not 1 <= n:
        raise ValueError("n must be positive")
    keys = [F.col("event_time").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("order_id", "product", "category", "amount", "quantity", "status")
    ]
    return orders.select(*RECENT_COLUMNS).orderBy(*keys).limit(n)


def approx_amount_quantiles(orders: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Median, 90th and 99th percentile amount per category, within a rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so a
    hot category is summarised in parallel and only summaries are shuffled.
    """
    accuracy = int(round(1.0 / relative_error))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter(F.col("category").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("category", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def approx_distinct_orders_by_day(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an HyperLogLog++ estimate of distinct order ids per UTC ingest day."""
    return orders.groupBy(utc_day(F.col("kafka_ingest_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd).alias("distinct_orders"),
    )


def ingest_lag_profile(orders: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC ingest hour: rows, rows without event time, late and ahead rows, largest lag."""
    lag = (F.unix_micros("kafka_ingest_time") - F.unix_micros("event_time")) / F.lit(MICROS_PER_SECOND)
    return orders.groupBy(utc_hour(F.col("kafka_ingest_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_time").isNull()).alias("no_event_time"),
        F.count_if(lag > late_after_seconds).alias("late_rows"),
        F.count_if(F.col("event_time") > F.col("kafka_ingest_time")).alias("ahead_rows"),
        F.max(lag).cast("double").alias("max_lag_seconds"),
    )


def event_time_failures(orders: DataFrame) -> DataFrame:
    """Non-null event-time texts that do not read as ISO-8601, with their row counts."""
    return (
        orders.filter(F.col("timestamp").isNotNull() & parse_event_time(F.col("timestamp")).isNull())
        .groupBy("timestamp")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue (NaN and null amounts skipped) and units per UTC event hour and category.

    Rows without event time are left out; a null category is its own group.
    """
    return (
        orders.filter(F.col("event_time").isNotNull())
        .groupBy(utc_hour(F.col("event_time")).alias("hour"), "category")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(counting_amount(F.col("amount"))), F.lit(0.0)).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
        )
    )


def category_mix_shift(orders: DataFrame) -> DataFrame:
    """Each category's share of daily revenue and its change from the previous day it sold.

    Per UTC event day and category: revenue (NaN and null amounts skipped) and
    its share of the day's revenue; ``share_change`` is the share minus the
    category's share on its previous day with sales (null on its first day).
    The shares and the lag are windows over the aggregated (day, category)
    rows, never over raw rows.
    """
    daily = (
        orders.filter(F.col("event_time").isNotNull() & F.col("category").isNotNull())
        .groupBy(utc_day(F.col("event_time")).alias("day"), "category")
        .agg(F.coalesce(F.sum(counting_amount(F.col("amount"))), F.lit(0.0)).alias("revenue"))
    )
    day_total = F.sum("revenue").over(Window.partitionBy("day"))
    shares = daily.withColumn("share", F.when(day_total != 0, F.col("revenue") / day_total))
    previous = F.lag("share").over(Window.partitionBy("category").orderBy("day"))
    return shares.withColumn("share_change", F.col("share") - previous)


def user_concentration(orders: DataFrame) -> DataFrame:
    """Per UTC ingest day: orders, distinct buyers and the busiest buyer's share of orders.

    Orders are first counted per (day, user) -- a reseller holding a large share
    of the rows becomes one partial row per task -- and the busiest user per
    day (ties to the smallest id) is a minimum over those counts.
    """
    day = utc_day(F.col("kafka_ingest_time")).alias("day")
    totals = orders.groupBy(day).agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"))
    per_user = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy(utc_day(F.col("kafka_ingest_time")).alias("day"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per_user.groupBy("day").agg(F.min(F.struct((-F.col("n")).alias("neg"), "user_id")).alias("t"))
    return totals.join(top, "day", "left").select(
        "day", "orders", "users",
        F.col("t.user_id").alias("top_user_id"),
        (-F.col("t.neg")).alias("top_user_orders"),
        ((-F.col("t.neg")) / F.col("orders")).alias("top_user_share"),
    )

"""One-minute revenue windows per category (batch and streaming)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "2 minutes"
WINDOW_MICROS = 60_000_000
WATERMARK_MICROS = 120_000_000


def window_measures() -> list[Column]:
    """Measures of a (window, category) group.

    Revenue and the largest order are the sum and maximum of ``amount``; the
    average is over non-null amounts; a NaN amount makes all three NaN and a
    measure over only nulls is null.  ``order_count`` counts rows.
    """
    return [
        F.sum("amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.avg("amount").alias("avg_order_value"),
        F.max("amount").alias("max_order_value"),
        F.sum("quantity").cast("long").alias("total_units_sold"),
    ]


def silver_columns(window_col: str = "window") -> list[Column]:
    """Flatten the window struct into the window table's columns."""
    return [
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
        "category", "total_revenue", "order_count", "avg_order_value",
        "max_order_value", "total_units_sold",
    ]


def windowed_revenue(orders: DataFrame, duration: str = WINDOW_DURATION,
                     watermark: str | None = None) -> DataFrame:
    """Revenue per category in epoch-aligned tumbling event-time windows.

    On a stream, pass ``watermark`` (the pipeline uses 2 minutes):
    state is kept until the watermark passes a window's end, rows for closed
    windows are dropped, and append mode emits each window once.  In batch
    every row with an event time counts.  A null category is its own group;
    rows without event time fall in no window.
    """
    src = orders.filter(F.col("event_time").isNotNull())
    if watermark:
        src = src.withWatermark("event_time", watermark)
    return (
        src.groupBy(F.window("event_time", duration).alias("window"), F.col("category"))
        .agg(*window_measures())
        .select(*silver_columns())
    )


def closed_windows(windows: DataFrame, orders: DataFrame,
                   delay_micros: int = WATERMARK_MICROS) -> DataFrame:
    """Keep the windows a watermark trailing the latest event time would have closed.

    The latest event time is a scalar subquery (one aggregate job); far-future
    times count, as they do in a stream.
    """
    latest = orders.select(F.max("event_time")).scalar()
    cutoff = F.timestamp_micros(F.unix_micros(latest) - F.lit(delay_micros))
    return windows.filter(F.col("window_end") <= cutoff)


def silver_backfill(orders: DataFrame) -> DataFrame:
    """Rebuild the window table from raw orders: closed windows only, no late drops."""
    return closed_windows(windowed_revenue(orders), orders)

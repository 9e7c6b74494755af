"""Orders and revenue per day, kept as one row for each day and load so that late orders only add rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES_SCHEMA = "day date, load string, orders long, revenue double"


def daily_figures(orders: DataFrame) -> DataFrame:
    """What each ``load`` of orders adds to each UTC day of event time; a null day holds orders without one.

    Amounts that are null or NaN add nothing.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    return orders.groupBy(F.to_date("event_time").alias("day"), "load").agg(
        F.count("*").alias("orders"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("revenue"))


def corrected_days(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Figures before and after ``added`` for each day that it touches."""
    both = stored.withColumn("new", F.lit(False)).unionByName(added.withColumn("new", F.lit(True)))
    before = lambda c, zero: F.coalesce(F.sum(F.when(~F.col("new"), F.col(c))), F.lit(zero))
    days = both.groupBy("day").agg(
        before("orders", 0).alias("orders_before"), F.sum("orders").alias("orders_after"),
        before("revenue", 0.0).alias("revenue_before"), F.sum("revenue").alias("revenue_after"), F.max("new").alias("new"))
    return days.where("new").drop("new")

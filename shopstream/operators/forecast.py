"""Forecast of each product's orders per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.session import cut_lineage

AHEAD = 14  # days forecast, and days of the test
LEVEL_DAYS, WEEK_DAYS = 28, 84
WEEK_PRIOR = 200  # orders on each weekday that speak for equal weekdays


def forecast_demand(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Expected orders per catalog product and day, for the last two weeks known and the next two.

    ``orders`` are cleaned orders.  A product's mean over ``LEVEL_DAYS`` is scaled by how
    busy the weekday is in the whole shop over ``WEEK_DAYS``.  The first two weeks are a test: they are forecast
    from earlier days alone, and ``orders`` holds what came.  The last day known is that of the newest
    order's first storage; orders dated later, or not at all, don't count.  Without orders there is no forecast.
    """
    day = F.to_date("event_time").alias("day")
    daily = cut_lineage(orders.groupBy("product", day).agg(F.count("*").alias("n"), F.max(F.to_date("first_ingest")).alias("stored")), "daily_orders")
    last = daily.agg(F.max("stored")).first()[0]
    products = catalog.select("product").distinct()
    if last is None:
        return products.limit(0).select("product", F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("forecast"), F.lit(None).cast("long").alias("orders"))
    tested = last - dt.timedelta(days=AHEAD)
    known = daily.where(F.col("day") <= last).join(products, "product", "left_semi").select("product", "day", "n")

    seen = known.select("*", F.explode(F.array(F.lit(tested), F.lit(last))).alias("until"), F.dayofweek("day").alias("weekday"))
    seen = seen.withColumn("age", F.date_diff("until", "day")).where(F.col("age").between(0, WEEK_DAYS - 1))
    level = seen.where(F.col("age") < LEVEL_DAYS).groupBy("product", "until").agg((F.sum("n") / LEVEL_DAYS).alias("level"))
    mean = F.sum("busy").over(Window.partitionBy("until")) / 7
    week = seen.groupBy("until", "weekday").agg(F.sum("n").alias("busy")).select(
        "until", "weekday", ((F.col("busy") + WEEK_PRIOR) / (mean + WEEK_PRIOR)).alias("factor"))

    days = F.sequence(F.lit(tested + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=AHEAD)))
    asked = products.select("product", F.explode(days).alias("day")).select(
        "*", F.when(F.col("day") <= last, F.lit(tested)).otherwise(F.lit(last)).alias("until"), F.dayofweek("day").alias("weekday"))
    joined = asked.join(level, ["product", "until"], "left").join(week, ["until", "weekday"], "left").join(known, ["product", "day"], "left")
    return joined.select(
        "product", "day", (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast"),
        F.when(F.col("day") <= last, F.coalesce("n", F.lit(0))).cast("long").alias("orders"))

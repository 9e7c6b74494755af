"""How many orders stand in each status at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_backlog(bronze: DataFrame, events: DataFrame) -> DataFrame:
    """Orders per UTC day and status at the day's end, from the first to the last day of the raw table.

    An order exists from the day its first row was stored.  Its status is that of its newest
    event so far, else of its newest row; null is a status of its own.  Repeated rows
    change nothing.

    An order is first reduced to the days on which it got rows, then to the stretches
    between changes, and stretches to one row for each day and status on which they begin or end.  So
    the days themselves are only laid out for statuses, not for orders.
    """
    def newest(rows: DataFrame, name: str) -> DataFrame:
        status = F.when(F.col("status").isNotNull(), F.struct(F.col("kafka_ingest_time").alias("at"), "status"))
        return rows.groupBy("order_id", F.to_date("kafka_ingest_time").alias("day")).agg(F.max(status).alias(name))

    both = newest(bronze, "row").withColumn("stored", F.col("day")).unionByName(newest(events, "event"), allowMissingColumns=True)
    daily = both.groupBy("order_id", "day").agg(F.max("row").alias("row"), F.max("event").alias("event"), F.min("stored").alias("stored"))
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.coalesce(F.max("event").over(so_far), F.max("row").over(so_far))
    first, following = F.min("stored").over(order), F.lead("day").over(order.orderBy("day"))
    stretches = daily.select(
        known["status"].alias("status"), F.greatest("day", first).alias("day"), first.alias("first"),
        F.when(following.isNotNull(), F.greatest(following, first)).alias("until"))
    # Orders without a row have no first day; what changed before it never showed.
    stretches = stretches.where(F.col("first").isNotNull() & (F.col("until").isNull() | (F.col("until") > F.col("day"))))
    turns = stretches.select("status", F.inline(F.array(F.struct("day", F.lit(1).alias("n")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("n")))))
    last = bronze.select(F.to_date(F.max("kafka_ingest_time"))).scalar()
    changes = turns.where(F.col("day") <= last).groupBy("status", "day").agg(F.sum("n").alias("n"))
    by_day = Window.partitionBy("status").orderBy("day")
    standing = changes.select("status", "day", F.sum("n").over(by_day).alias("orders"),
                              F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("to"))
    return standing.where("orders > 0").select(F.explode(F.sequence("day", "to")).alias("day"), "status", "orders")

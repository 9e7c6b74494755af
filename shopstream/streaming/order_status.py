"""The current status of every order, kept by merging a stream of status events by order id.

Each micro-batch adds its newest status per order to a log of changes, in a folder named by
the batch id, so a batch that runs again replaces its own changes.  Readers take each
order's newest change; which batch brought it doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

CHANGES_SCHEMA = "order_id string, newest struct<status_time: timestamp, status: string>"


def newest_status(rows: DataFrame) -> DataFrame:
    """``newest`` (time and status) per order id; ties take the greatest text, null statuses don't count."""
    status = F.when(F.col("status").isNotNull(), F.struct(F.col("kafka_ingest_time").alias("status_time"), "status"))
    return rows.groupBy("order_id").agg(F.max(status).alias("newest"))


def write_status_changes(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge a stream of status events into the change log at ``path``, every 10 seconds by default."""

    def merge(batch: DataFrame, number: int) -> None:
        newest_status(batch.where(F.col("status").isNotNull())).write.mode("overwrite").parquet(f"{path}/batch={number}")

    writer = events.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.foreachBatch(merge).start()


def current_status(bronze: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id``, ``status`` and ``status_time`` of every stored order.

    An order's newest event wins over the statuses in the raw table, whenever it came.
    """
    events = changes.groupBy("order_id").agg(F.max("newest").alias("_event"))
    now = F.coalesce("_event", "newest")
    return newest_status(bronze).join(events, "order_id", "left").select(
        "order_id", now.getField("status").alias("status"), now.getField("status_time").alias("status_time"))

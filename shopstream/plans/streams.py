"""Streaming jobs over the order topic and the raw table.

Every job here runs real Structured Streaming queries until they have caught
up, then reads what they wrote.  The window table is written by the
batches of message time (``shopstream.streaming.window_state``), so it equals what
a live stream with 10-second triggers writes, even when a backlog is read in
fewer, larger micro-batches.  Jobs whose output is per-batch bookkeeping of
the window stream (late rows, watermark timeline, preview updates) come from
the batch replay in ``shopstream.operators.replay``.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import replay
from shopstream.operators.codec import decode_all, decode_orders
from shopstream.operators.generate import generate_orders
from shopstream.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from shopstream.session import cut_lineage, use_utc, work_path
from shopstream.sources.tables import load_named, load_or_empty, table_path
from shopstream.sources.topic import publish_orders, read_order_stream, stage_topic_files, topic_partitions
from shopstream.streaming.bursts import REPORT_COLUMNS, current_bursts, write_burst_reports
from shopstream.streaming.pipeline import PipelinePaths, await_all, decoded_messages, start_pipeline, start_preview
from shopstream.streaming.sinks import current_windows, write_bronze
from shopstream.streaming.window_state import announce_end, write_windows

CATCH_UP = {"availableNow": True}


# --------------------------------------------------------------------------- live streams

def topic_glob(base_dir: str) -> str:
    """The topic table as a file-stream path (a glob, since a stream source needs one)."""
    path = table_path(base_dir, "order_messages")
    return path[:-1] + "[" + path[-1] + "]"


def bronze_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the topic into the raw table until caught up; return the table."""
    use_utc(spark)
    root = target or work_path(spark, "bronze_ingest")
    orders = decode_orders(read_order_stream(spark, "parquet", topic_glob(base_dir)))
    query = write_bronze(orders, f"{root}/table", f"{root}/checkpoint", trigger=CATCH_UP)
    query.awaitTermination()
    return load_or_empty(spark, f"{root}/table", BRONZE_SCHEMA)


def _wait_for_commit(query, timeout_seconds: float = 600.0) -> None:
    """Block until ``query`` has committed a micro-batch with input; raise if it failed."""
    deadline = time.time() + timeout_seconds
    while time.time() < deadline:
        if not query.isActive:
            error = query.exception()
            if error is not None:
                raise error
            return
        if any(p["numInputRows"] > 0 for p in query.recentProgress):
            return
        time.sleep(0.2)
    raise TimeoutError("no micro-batch committed in time")


def ingest_restart(spark: SparkSession, base_dir: str, files: int = 4,
                   target: str | None = None) -> DataFrame:
    """Stop the raw-table ingest after a committed batch, restart it from its checkpoint.

    The topic is laid out as ``files`` files in message-time order and read
    one file per micro-batch, so the first run stops part-way.  The file sink
    and the checkpointed source offsets make the restarted run write exactly
    the rows not yet committed.  Returns the table.
    """
    use_utc(spark)
    root = target or work_path(spark, "ingest_restart")
    topic = f"{root}/topic"
    stage_topic_files(load_named(spark, base_dir, "order_messages"), topic, files)
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"

    def run(trigger: dict):
        stream = read_order_stream(spark, "parquet", topic, maxFilesPerTrigger="1")
        return write_bronze(decode_orders(stream), table, checkpoint, trigger=trigger)

    first = run({"processingTime": "1 second"})
    try:
        _wait_for_commit(first)
    finally:
        first.stop()
    second = run(CATCH_UP)
    second.awaitTermination()
    return load_or_empty(spark, table, BRONZE_SCHEMA)


def run_application(spark: SparkSession, root: str, topic: str, preview: bool = False) -> PipelinePaths:
    """Run the application on a file-backed topic until its tables hold all there is; returns where they are."""
    paths = PipelinePaths(root)
    if preview:
        announce_end(spark, paths.preview_ends)
    app = start_pipeline(spark, root, source_format="parquet", source_path=topic, preview=preview, trigger=CATCH_UP)
    await_all(app.queries)
    app.settle(spark)
    return paths


def order_stream_app(spark: SparkSession, base_dir: str, preview: bool = False,
                     target: str | None = None) -> DataFrame:
    """Run the application (raw and window sinks, optional preview) until caught up.

    Returns one row per written table with its row count.
    """
    use_utc(spark)
    root = target or work_path(spark, "order_stream_app")
    paths = run_application(spark, root, topic_glob(base_dir), preview)
    bronze = spark.read.parquet(paths.bronze).agg(F.count(F.lit(1)).alias("rows"))
    silver = spark.read.parquet(paths.silver).agg(F.count(F.lit(1)).alias("rows"))
    return bronze.select(F.lit("bronze").alias("table"), "rows").unionByName(
        silver.select(F.lit("silver").alias("table"), "rows"))


def _whole_windows(messages: DataFrame, root: str, partitions: list[int], changes: bool = False) -> DataFrame:
    """The window table of a stream that is read to its end in one micro-batch, so the end can be announced before."""
    announce_end(messages.sparkSession, f"{root}/ends")
    write_windows(messages, f"{root}/table", f"{root}/checkpoint", f"{root}/ends", partitions, changes=changes,
                  trigger=CATCH_UP).awaitTermination()
    return messages.sparkSession.read.parquet(f"{root}/table")


def _topic_stream(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[int]]:
    messages = decoded_messages(read_order_stream(spark, "parquet", topic_glob(base_dir)))
    return messages, topic_partitions(load_named(spark, base_dir, "order_messages"))


def silver_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the topic into the window table (append, closed windows once) until caught up."""
    use_utc(spark)
    messages, partitions = _topic_stream(spark, base_dir)
    return _whole_windows(messages, target or work_path(spark, "silver_stream"), partitions).select(*SILVER_COLUMNS)


def silver_restart(spark: SparkSession, base_dir: str, files: int = 4, target: str | None = None) -> DataFrame:
    """Stop the window stream after a committed batch and restart it from its checkpoint.

    The topic is laid out as ``files`` slices in message-time order and read one
    file per micro-batch, so the first run stops part-way.  The checkpoint
    restores the offsets, the greatest event times and the open windows.
    """
    use_utc(spark)
    root = target or work_path(spark, "silver_restart")
    topic, records = f"{root}/topic", load_named(spark, base_dir, "order_messages")
    stage_topic_files(records, topic, files)
    partitions = topic_partitions(records)

    def run(trigger: dict):
        messages = decoded_messages(read_order_stream(spark, "parquet", topic, maxFilesPerTrigger="1"))
        return write_windows(messages, f"{root}/table", f"{root}/checkpoint", f"{root}/ends", partitions, trigger=trigger)

    first = run({"processingTime": "1 second"})
    try:
        _wait_for_commit(first)
    finally:
        first.stop()
    run(CATCH_UP).awaitTermination()
    announce_end(spark, f"{root}/ends")
    run(CATCH_UP).awaitTermination()
    return spark.read.parquet(f"{root}/table").select(*SILVER_COLUMNS)


def silver_upsert(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge each batch's changed windows into the window table by (window_start, category)."""
    use_utc(spark)
    messages, partitions = _topic_stream(spark, base_dir)
    log = _whole_windows(messages, target or work_path(spark, "silver_upsert"), partitions, changes=True)
    return current_windows(log, "version")


def silver_from_bronze_stream(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stream the raw table (by ingest time) into the window table, closed windows appended once."""
    use_utc(spark)
    path = table_path(base_dir, "bronze_orders")
    rows = spark.readStream.schema(BRONZE_SCHEMA).parquet(path[:-1] + "[" + path[-1] + "]")
    messages = rows.select("*", F.col("kafka_ingest_time").alias("arrival"), F.lit(True).alias("is_row"), F.lit(0).alias("partition"))
    return _whole_windows(messages, target or work_path(spark, "silver_from_bronze"), [0]).select(*SILVER_COLUMNS)


def live_window_preview(spark: SparkSession, base_dir: str, print_rows: int = 20,
                        target: str | None = None) -> DataFrame:
    """Run the live preview (15 s message-time batches, changed windows printed) until caught up.

    The query keeps no durable checkpoint; returns the final state it printed
    from: every window with a counted row, with its running totals.
    """
    use_utc(spark)
    root = target or work_path(spark, "live_preview")
    messages, partitions = _topic_stream(spark, base_dir)
    announce_end(spark, f"{root}/ends")
    start_preview(messages, f"{root}/ends", partitions, CATCH_UP, print_rows, f"{root}/printed").awaitTermination()
    return current_windows(spark.read.parquet(f"{root}/printed"), "version")


def load_test(spark: SparkSession, base_dir: str, n: int = 100_000, every_seconds: float = 0.2,
              start: dt.datetime = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), seed: int = 1,
              target: str | None = None) -> DataFrame:
    """Send ``n`` simulated orders, one every ``every_seconds``, through the application; orders and revenue per window.

    The orders go to a new topic, stamped with their own times, and the application runs
    until it has caught up.  Fails unless the raw table then holds every order once.
    """
    use_utc(spark)
    root = target or work_path(spark, "load_test")
    orders = generate_orders(spark, load_named(spark, base_dir, "product_catalog"), n, seed, start, every_seconds)
    publish_orders(orders, "parquet", f"{root}/topic", own_time=True)
    paths = run_application(spark, root, f"{root}/topic")
    stored = spark.read.parquet(paths.bronze).groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    rows, distinct = stored.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first()
    if (rows, distinct) != (n, n):
        raise RuntimeError(f"{n} orders were sent; the raw table holds {rows} rows of {distinct} orders")
    return spark.read.parquet(paths.silver).groupBy("window_start").agg(
        F.sum("order_count").alias("orders"), F.sum("total_revenue").alias("revenue"))


def order_bursts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Watch the topic for buyers with three or more orders within minutes; their bursts once caught up."""
    use_utc(spark)
    root = target or work_path(spark, "order_bursts")
    topic = read_order_stream(spark, "parquet", topic_glob(base_dir))
    write_burst_reports(topic, f"{root}/reports", f"{root}/checkpoint", CATCH_UP).awaitTermination()
    return current_bursts(spark.read.schema(REPORT_COLUMNS).parquet(f"{root}/reports"))


# --------------------------------------------------------------------------- replays

def _topic_replay(spark: SparkSession, base_dir: str, interval_micros: int):
    """Batch plan and tagged order rows of the topic replayed in ``interval_micros`` batches.

    The topic is decoded once and checkpointed to the shared folder; the plan
    (one row per batch) is checkpointed too, since the row tagging, the
    watermark scalars and the timeline all read it.
    """
    use_utc(spark)
    messages = load_named(spark, base_dir, "order_messages")
    decoded = cut_lineage(
        decode_all(messages, keep=("partition", "offset")).withColumn("arrival", F.col("kafka_ingest_time"))
    )
    plan = cut_lineage(replay.batch_plan(decoded.select("arrival", "is_row", "event_time"), interval_micros))
    rows = decoded.filter(F.col("is_row")).drop("is_row")
    return plan, replay.mark_late(rows, plan, interval_micros)


def preview_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changed windows with running totals, batch by batch, of the 15 s preview."""
    _, tagged = _topic_replay(spark, base_dir, replay.PREVIEW_INTERVAL_MICROS)
    return replay.update_batches(tagged)


def late_data_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages the 10 s window stream drops as late."""
    _, tagged = _topic_replay(spark, base_dir, replay.SINK_INTERVAL_MICROS)
    return replay.late_rows(tagged).select(
        "partition", "offset", "order_id", "category", "event_time", "window_start")


def late_revenue_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late rows and revenue per (window, category)."""
    _, tagged = _topic_replay(spark, base_dir, replay.SINK_INTERVAL_MICROS)
    return replay.late_revenue(tagged)


def watermark_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 10 s batch: messages, rows, late rows, watermark and windows appended."""
    plan, tagged = _topic_replay(spark, base_dir, replay.SINK_INTERVAL_MICROS)
    return replay.watermark_timeline(tagged, plan)


def late_share_by_partition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of order rows the 10 s window stream drops as late, per topic partition and hour."""
    _, tagged = _topic_replay(spark, base_dir, replay.SINK_INTERVAL_MICROS)
    return replay.late_share_by_partition(tagged)

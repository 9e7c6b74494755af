"""The order stream application: raw-table sink, window-table sink, optional preview."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopstream.operators.codec import decode_all, decode_orders
from shopstream.schemas import BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from shopstream.sources.tables import load_or_empty
from shopstream.sources.topic import read_order_stream, read_topic, topic_partitions
from shopstream.streaming.sinks import PREVIEW_ROWS, PREVIEW_TRIGGER, write_bronze, write_quarantine
from shopstream.streaming.window_state import PREVIEW_INTERVAL_MICROS, announce_end, write_windows


@dataclass
class PipelinePaths:
    """Where the application keeps its tables and checkpoints."""

    base_dir: str

    @property
    def bronze(self) -> str:
        return f"{self.base_dir}/raw_orders"

    @property
    def repairs(self) -> str:
        """Orders that the stream missed.  A stream's table shows only what the stream wrote, so they lie beside it."""
        return f"{self.base_dir}/raw_repairs"

    @property
    def silver(self) -> str:
        return f"{self.base_dir}/aggregated"

    @property
    def ends(self) -> str:
        return f"{self.base_dir}/ends"

    @property
    def preview_ends(self) -> str:
        return f"{self.base_dir}/preview_ends"

    @property
    def quarantine(self) -> str:
        return f"{self.base_dir}/quarantine"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.base_dir}/checkpoints/quarantine"

    @property
    def bronze_checkpoint(self) -> str:
        return f"{self.base_dir}/checkpoints/raw_orders"

    @property
    def silver_checkpoint(self) -> str:
        return f"{self.base_dir}/checkpoints/aggregated"


def application_tables(spark: SparkSession, app_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw and the window table that the application keeps in ``app_dir``; empty before it has written any."""
    paths = PipelinePaths(app_dir.rstrip("/"))
    written = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("batch_time", T.TimestampType())])
    raw = load_or_empty(spark, paths.bronze, written).unionByName(load_or_empty(spark, paths.repairs, written))
    return raw, load_or_empty(spark, paths.silver, SILVER_SCHEMA)


@dataclass
class Pipeline:
    """The running queries of the application."""

    queries: list[StreamingQuery]
    base_dir: str
    restart_windows: Callable[[], StreamingQuery]

    def settle(self, spark: SparkSession) -> None:
        """Once the queries have caught up and ended: close the windows that no more messages will come for."""
        announce_end(spark, PipelinePaths(self.base_dir).ends)
        self.restart_windows().awaitTermination()


def decoded_messages(records: DataFrame) -> DataFrame:
    """Every record of the topic as the window stream reads it."""
    return decode_all(records, keep=("partition",)).withColumn("arrival", F.col("kafka_ingest_time"))


def start_preview(messages: DataFrame, ends: str, partitions: Collection[int], trigger: dict | None = None,
                  rows: int = PREVIEW_ROWS, keep: str | None = None) -> StreamingQuery:
    """Print the windows that each 15-second batch of messages changed, with running totals.

    Up to ``rows`` of them are printed, untruncated.  The query keeps no durable checkpoint.
    With ``keep`` all that it could print from is also stored in that folder.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        if keep:
            batch.write.mode("overwrite").parquet(f"{keep}/batch={batch_id}")
        batch.select(*SILVER_COLUMNS).orderBy("window_start", "category").show(rows, truncate=False)
        batch.unpersist()

    return write_windows(messages, "", None, ends, partitions, PREVIEW_INTERVAL_MICROS, changes=True,
                         trigger=trigger or PREVIEW_TRIGGER, on_batch=show)


def start_pipeline(spark: SparkSession, base_dir: str, source_format: str = "kafka",
                   source_path: str | None = None, preview: bool = False, fmt: str = "parquet",
                   trigger: dict | None = None, source_options: dict | None = None,
                   partitions: Collection[int] | None = None, quarantine: bool = False) -> Pipeline:
    """Start the raw and window sinks (each reads the topic itself, with its own checkpoint).

    The window table waits for all ``partitions`` of the topic, so that it is the same live,
    caught up or restarted.  Kafka needs them named; a file-backed topic is asked for them.
    ``trigger`` overrides the 10 s / 15 s processing-time
    triggers (e.g. ``{"availableNow": True}`` to catch up and stop).  The live
    preview is off by default.  With ``quarantine`` a third sink keeps every
    message decoding drops, with its reason, so none vanishes silently.
    """
    base_dir = base_dir.rstrip("/")
    paths, options = PipelinePaths(base_dir), source_options or {}
    if partitions is None:
        if source_format == "kafka":
            raise ValueError("name the partitions of the Kafka topic")
        partitions = topic_partitions(read_topic(spark, source_path, source_format))

    def records() -> DataFrame:
        return read_order_stream(spark, source_format, source_path, **options)

    def windows() -> StreamingQuery:
        return write_windows(decoded_messages(records()), paths.silver, paths.silver_checkpoint, paths.ends, partitions,
                             trigger=trigger, fmt=fmt)

    queries = [write_bronze(decode_orders(records()), paths.bronze, paths.bronze_checkpoint, fmt, trigger), windows()]
    if quarantine:
        queries.append(write_quarantine(records(), paths.quarantine, paths.quarantine_checkpoint, fmt, trigger))
    if preview:
        queries.append(start_preview(decoded_messages(records()), paths.preview_ends, partitions, trigger))
    return Pipeline(queries, base_dir, windows)


def run_until_any_stops(spark: SparkSession, queries: list[StreamingQuery],
                        timeout_seconds: float | None = None) -> None:
    """Block until one of ``queries`` ends (or the timeout passes), then stop them all.

    Other queries of the session play no part.  An interrupt (Ctrl+C) also stops
    every query.  A failed query's error is raised after the others are stopped.
    """
    until = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    try:
        while all(q.isActive for q in queries) and (until is None or time.monotonic() < until):
            time.sleep(0.2)
    except KeyboardInterrupt:
        pass
    failed = [q.exception() for q in queries]
    for q in queries:
        if q.isActive:
            q.stop()
    for error in failed:
        if error is not None:
            raise error


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every (available-now) query to finish; stop the rest if one fails."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()

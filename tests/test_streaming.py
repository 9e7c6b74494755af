"""Structured Streaming jobs: ingest, restart, the application and the merge sink."""

import datetime as dt
import os
import shutil
import time

import pytest
from shopstream.operators.codec import decode_all, decode_orders
from shopstream.plans import streams
from shopstream.sources.tables import load_named
from shopstream.streaming.pipeline import PipelinePaths, run_until_any_stops
from tests.frames import assert_same_rows, spark_rows


def test_ingest_equals_decoding(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    got = streams.bronze_ingest(spark, base, str(tmp_path / "ingest"))
    want = decode_orders(load_named(spark, base, "order_messages"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_restart_neither_loses_nor_repeats(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    got = streams.ingest_restart(spark, base, files=6, target=str(tmp_path / "restart"))
    commits = os.listdir(tmp_path / "restart" / "checkpoint" / "commits")
    assert len([c for c in commits if not c.startswith(".")]) >= 2
    want = decode_orders(load_named(spark, base, "order_messages"))
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_application_writes_both_tables(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    counts = {r.table: r.rows for r in streams.order_stream_app(spark, base, target=str(tmp_path / "app")).collect()}
    assert counts["bronze"] == decode_orders(load_named(spark, base, "order_messages")).count()
    assert counts["silver"] > 0


def test_pipeline_quarantine_sink(spark, data_dir, tmp_path):
    from shopstream.operators.codec import decode_rejects
    from shopstream.streaming.pipeline import PipelinePaths, await_all, start_pipeline

    base = f"{data_dir}/sf0.001"
    app = start_pipeline(spark, str(tmp_path / "app"), source_format="parquet",
                         source_path=streams.topic_glob(base), trigger={"availableNow": True}, quarantine=True)
    await_all(app.queries)
    app.settle(spark)
    got = spark.read.parquet(PipelinePaths(str(tmp_path / "app")).quarantine)
    want = decode_rejects(load_named(spark, base, "order_messages"))
    assert_same_rows(spark_rows(got.select("partition", "offset", "reason")),
                     spark_rows(want.select("partition", "offset", "reason")))


def _deliver(records, topic, parts):
    """Lay out a topic so that a stream reads ``parts`` one after another."""
    for i, part in enumerate(parts):
        records.where(part).coalesce(1).write.mode("append").parquet(topic)
        for file in os.scandir(topic):
            if file.name.endswith(".parquet") and file.stat().st_mtime < 2_000_000_000:
                os.utime(file.path, (2_000_000_000 + i, 2_000_000_000 + i))


def test_readers_see_committed_batches_only(spark, data_dir, tmp_path):
    base, root = f"{data_dir}/sf0.001", str(tmp_path / "app")
    streams.order_stream_app(spark, base, target=root)
    for table in (PipelinePaths(root).bronze, PipelinePaths(root).silver):
        before = spark.read.parquet(table)
        rows, file = before.count(), next(f for f in os.scandir(table) if f.name.endswith(".parquet") and f.stat().st_size > 0)
        # A file that a batch has written but not committed yet.
        shutil.copy(file.path, f"{table}/part-99999-half-written.parquet")
        assert spark.read.parquet(table).count() == rows


def test_one_ended_query_stops_the_others_only(spark, tmp_path):
    def start(name):
        return spark.readStream.format("rate").load().writeStream.format("noop").option(
            "checkpointLocation", str(tmp_path / name)).start()

    earlier = start("earlier")
    earlier.stop()
    a, b = start("a"), start("b")
    run_until_any_stops(spark, [a, b], timeout_seconds=None if not a.isActive else 1)
    assert not a.isActive and not b.isActive
    a, b = start("c"), start("d")
    a.stop()
    run_until_any_stops(spark, [a, b])
    assert not b.isActive

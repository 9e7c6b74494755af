"""Reports from the tables that the application writes itself, and its load test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.operators.history import written_history
from shopstream.plans import overview, streams
from shopstream.streaming.pipeline import PipelinePaths
from tests.frames import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_equal_those_of_the_single_streams(spark, data_dir, tmp_path, folder, capsys):
    base, root = f"{data_dir}/{folder}", str(tmp_path / "app")
    got = overview.app_reports(spark, base, root)
    printed = capsys.readouterr().out
    assert "no orders yet" in printed and "STREAMING UPDATE" in printed
    want = overview.category_totals(streams.bronze_ingest(spark, base), streams.silver_stream(spark, base))
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert all(r["window_orders"] <= r["raw_orders"] for r in got.collect())
    panels = overview.dashboard_panels(spark, root, app=True)
    assert panels["recent_orders"].count() == 20


def test_history_lists_the_newest_batches(spark, data_dir, tmp_path):
    root = str(tmp_path)
    table = streams.ingest_restart(spark, f"{data_dir}/sf0.001", files=6, target=root)
    written = spark.read.parquet(f"{root}/table")
    history = written_history(written).collect()
    assert [r["version"] for r in history] == [5, 4, 3, 2, 1]
    assert [r["timestamp"] for r in history] == sorted((r["timestamp"] for r in history), reverse=True)
    assert sum(r["num_output_rows"] for r in written_history(written, 100).collect()) == table.count()


def test_dashboard_before_any_table_exists(spark, tmp_path):
    for app in (False, True):
        panels = overview.dashboard_panels(spark, str(tmp_path / "nothing"), app=app)
        rows = {name: df.collect() for name, df in panels.items()}
        assert len(rows.pop("kpis")) == 1 and not any(rows.values())


def test_load_run_fills_every_minute(spark, data_dir):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    windows = streams.load_test(spark, f"{data_dir}/sf0.001", n=2000, every_seconds=0.5, start=start)
    rows = windows.select(F.unix_seconds("window_start").alias("at"), "orders", "revenue").orderBy("at").collect()
    # The last order comes after 999.5 s; windows close two minutes behind it.
    assert [(r["at"] - int(start.timestamp()), r["orders"]) for r in rows] == [(60 * i, 120) for i in range(14)]
    low, high = spark.read.parquet(f"{data_dir}/sf0.001/product_catalog.parquet").agg(F.min("min_amount"), F.max("max_amount")).first()
    assert all(120 * low <= r["revenue"] <= 120 * high for r in rows)

"""The batch replay of the window stream against a brute-force model and a real stream."""

import datetime as dt

import pytest
from shopstream.operators.codec import decode_all
from shopstream.plans import streams
from shopstream.sources.tables import load_named
from tests.frames import assert_same_rows, spark_rows, _rows
from tests.simulate import simulate

UTC = dt.timezone.utc


def _naive(t):
    return None if t is None else t.astimezone(UTC).replace(tzinfo=None) if t.tzinfo else t


def _topic_model(spark, base, interval):
    messages = load_named(spark, base, "order_messages")
    decoded = decode_all(messages, keep=("partition", "offset")).collect()
    arrivals = [_naive(r["kafka_ingest_time"]) for r in decoded]
    rows = [dict(r.asDict(), arrival=_naive(r["kafka_ingest_time"]), event_time=_naive(r["event_time"]))
            for r in decoded if r["is_row"]]
    return simulate(arrivals, rows, interval)


def _window_rows(d):
    return _rows([(k[0], k[0] + dt.timedelta(minutes=1), k[1], m["total_revenue"], m["order_count"],
                   m["avg_order_value"], m["max_order_value"], m["total_units_sold"]) for k, m in d.items()])


@pytest.fixture(scope="module")
def model10(spark, data_dir):
    return _topic_model(spark, f"{data_dir}/sf0.01", 10)


@pytest.fixture(scope="module")
def model15(spark, data_dir):
    return _topic_model(spark, f"{data_dir}/sf0.01", 15)


def test_silver_stream_matches_model(spark, data_dir, model10):
    got = spark_rows(streams.silver_stream(spark, f"{data_dir}/sf0.01"))
    assert_same_rows(got, _window_rows(model10["closed"]))


def test_silver_upsert_matches_model(spark, data_dir, model10):
    got = spark_rows(streams.silver_upsert(spark, f"{data_dir}/sf0.01"))
    assert_same_rows(got, _window_rows(model10["final"]))


def test_live_preview_matches_model(spark, data_dir, model15):
    got = spark_rows(streams.live_window_preview(spark, f"{data_dir}/sf0.01"))
    assert_same_rows(got, _window_rows(model15["final"]))


def test_preview_updates_match_model(spark, data_dir, model15):
    got = spark_rows(streams.preview_updates(spark, f"{data_dir}/sf0.01"))
    want = _rows([(b, k[0], k[0] + dt.timedelta(minutes=1), k[1], m["total_revenue"], m["order_count"],
                   m["avg_order_value"], m["max_order_value"], m["total_units_sold"])
                  for b, k, m in model15["updates"]])
    assert_same_rows(got, want)


def test_late_drops_match_model(spark, data_dir, model10):
    got = spark_rows(streams.late_data_drops(spark, f"{data_dir}/sf0.01"))
    want = _rows([(r["partition"], r["offset"], r["order_id"], r["category"], r["event_time"],
                   r["window_start"]) for r in model10["late"]])
    assert len(want) > 0
    assert_same_rows(got, want)


def test_watermark_timeline_matches_model(spark, data_dir, model10):
    got = spark_rows(streams.watermark_timeline(spark, f"{data_dir}/sf0.01"))
    want = _rows([tuple(t.values()) for t in model10["timeline"]])
    assert_same_rows(got, want)


# Made-up orders of one category on 2024-01-15, one batch per ten seconds of arrival.
TIMELINE = [
    (0, "a", "10:00:10"), (0, "b", "10:00:59.999999"), (0, "c", "10:01:00"), (0, "n", None),
    (1, "d", "10:02:30"), (2, "e", "10:00:20"), (3, "f", "10:03:00"), (4, "g", "10:00:30"),
    (5, "h", "10:00:40"), (5, "i", "10:01:30"), (6, "j", "10:10:00"),
]


def _timeline_rows(spark):
    base = dt.datetime(2024, 1, 15, 12, 0, 0)
    data = []
    for batch, name, t in TIMELINE:
        et = None if t is None else dt.datetime.fromisoformat(f"2024-01-15T{t}")
        data.append((name, "Books", 1.0, 1, base + dt.timedelta(seconds=10 * batch), et, batch))
    return spark.createDataFrame(
        data, "order_id string, category string, amount double, quantity int, arrival timestamp, "
              "event_time timestamp, file int")


def test_late_share_matches_model(spark, data_dir, model10):
    got = {(r.partition, r.hour.replace(tzinfo=None)): (r.rows, r.late_rows)
           for r in streams.late_share_by_partition(spark, f"{data_dir}/sf0.01").collect()}
    want = {}
    for r in model10["late"]:
        key = (r["partition"], r["arrival"].replace(minute=0, second=0, microsecond=0))
        want[key] = want.get(key, 0) + 1
    assert sum(late for _, late in got.values()) == len(model10["late"])
    for key, late in want.items():
        assert got[key][1] == late


@pytest.fixture(scope="module")
def model_odd(spark, data_dir):
    return _topic_model(spark, f"{data_dir}/odd", 10)


def test_odd_tables_match_model(spark, data_dir, model_odd):
    base = f"{data_dir}/odd"
    assert_same_rows(spark_rows(streams.silver_stream(spark, base)), _window_rows(model_odd["closed"]))
    timeline = spark_rows(streams.watermark_timeline(spark, base))
    assert_same_rows(timeline, _rows([tuple(t.values()) for t in model_odd["timeline"]]))
    late = spark_rows(streams.late_data_drops(spark, base))
    want = _rows([(r["partition"], r["offset"], r["order_id"], r["category"], r["event_time"],
                   r["window_start"]) for r in model_odd["late"]])
    assert_same_rows(late, want)

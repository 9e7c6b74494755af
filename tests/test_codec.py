"""Decoding, quarantine, schema drift and encoding of order messages."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shopstream.functions.codec import decode_payload
from shopstream.operators.codec import decode_orders, decode_rejects, encode_orders, schema_drift_fields
from shopstream.schemas import BRONZE_COLUMNS, ORDER_FIELDS, TOPIC_SCHEMA
from shopstream.sources.tables import load_named
from tests.frames import _rows, assert_same_rows, spark_rows

# Made-up payloads, several deliberately malformed, with the expected decoding.
PAYLOADS = [
    (b"not json", None, "not_object"),
    (b"{}", None, "no_order_id"),
    (b'{"order_id":"a","amount":1', None, "not_object"),
    (b'[{"order_id":"a"}]', None, "not_object"),
    (b'{"ORDER_ID":"a"}', None, "no_order_id"),
    (b'{"order_id":null,"amount":NaN}', None, "no_order_id"),
    (b"", None, "empty"),
    (None, None, "empty"),
    (b"\x00\x00\x00\x17", None, "not_object"),
    (b'{"order_id":""}', ("order_id", ""), None),
    (b'{"order_id":7}', ("order_id", "7"), None),
    (b'{"order_id":"a","extra":1}', ("order_id", "a"), None),
    (b'{"order_id":"a","amount":3}', ("amount", 3.0), None),
    (b'{"order_id":"a","amount":"12.5"}', ("amount", None), None),
    (b'{"order_id":"a","amount":"NaN"}', ("amount", "nan"), None),
    (b'{"order_id":"a","amount":NaN}', ("amount", "nan"), None),
    (b'{"order_id":"a","quantity":2.5}', ("quantity", None), None),
    (b'{"order_id":"a","quantity":3000000000}', ("quantity", None), None),
    (b'{"order_id":"a","timestamp":"junk"}', ("event_time", None), None),
    (b'{"order_id":"a","timestamp":"2024-01-15T10:30:00"}', ("event_time", dt.datetime(2024, 1, 15, 10, 30)), None),
    (b'{"order_id":"a","timestamp":"2024-01-15T10:30:00+02:00"}', ("event_time", dt.datetime(2024, 1, 15, 8, 30)), None),
    (b'{"order_id":"a","timestamp":"2024-01-15 10:30:00.5Z"}',
     ("event_time", dt.datetime(2024, 1, 15, 10, 30, 0, 500000)), None),
    (b'{"order_id":"a","timestamp":"2024-01-15"}', ("event_time", None), None),
    (b'{"order_id":"a","timestamp":"2025-13-45T99:99:99"}', ("event_time", None), None),
    ('{"order_id":"a","product":"Caf\\u00e9 ❄"}'.encode(), ("product", "Café ❄"), None),
]


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(None if v is None else bytearray(v), "orders", 0, i, dt.datetime(2024, 1, 15, 12, 0), 0)
            for i, (v, _, _) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestamp_type int")
    return df.select(F.lit(None).cast("binary").alias("key"), *df.columns).select(
        *[f.name for f in TOPIC_SCHEMA.fields])


def test_decode_keeps_and_converts(messages):
    got = {r["offset"]: r for r in decode_orders(messages, keep=("offset",)).collect()}
    for i, (_, check, reason) in enumerate(PAYLOADS):
        if reason is not None:
            assert i not in got, PAYLOADS[i]
            continue
        column, want = check
        value = got[i][column]
        if want == "nan":
            assert math.isnan(value)
        else:
            assert value == want, (PAYLOADS[i], value)


def test_rejects_are_the_complement(messages):
    rejects = {r["offset"]: r["reason"] for r in decode_rejects(messages).collect()}
    kept = {r["offset"] for r in decode_orders(messages, keep=("offset",)).collect()}
    assert not set(rejects) & kept
    assert len(rejects) + len(kept) == len(PAYLOADS)
    for i, (_, _, reason) in enumerate(PAYLOADS):
        assert rejects.get(i) == reason, PAYLOADS[i]


def test_rejects_complement_on_topic(spark, data_dir):
    msgs = load_named(spark, f"{data_dir}/odd", "order_messages")
    assert decode_rejects(msgs).count() + decode_orders(msgs).count() == msgs.count()


def test_schema_drift(messages):
    got = {r.field: r.messages for r in schema_drift_fields(messages).collect()}
    assert got == {"ORDER_ID": 1, "extra": 1}


def test_encode_round_trip(spark, data_dir):
    bronze = load_named(spark, f"{data_dir}/odd", "bronze_orders")
    encoded = encode_orders(bronze)
    records = encoded.select(
        "key", "value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"))
    back = decode_orders(records).select(*ORDER_FIELDS)
    assert_same_rows(spark_rows(back), spark_rows(bronze.select(*ORDER_FIELDS)))
    keys = encoded.select(F.col("key").cast("string").alias("k")).collect()
    assert sorted(r.k for r in keys) == sorted(r.order_id for r in bronze.select("order_id").collect())


def test_encode_writes_nulls(spark):
    row = spark.createDataFrame([("x",) + (None,) * 9], ", ".join(
        f"{c} {t}" for c, t in zip(BRONZE_COLUMNS, ["string"] * 4 + ["double", "int", "string", "string",
                                                                       "timestamp", "timestamp"])))
    text = encode_orders(row).select(F.col("value").cast("string")).first()[0]
    for f in ORDER_FIELDS[1:]:
        assert f'"{f}":null' in text


def test_quarantine_summary_counts_rejects(messages):
    from shopstream.operators.codec import quarantine_summary

    got = {r.reason: r.messages for r in quarantine_summary(messages).collect()}
    want = {}
    for _, _, reason in PAYLOADS:
        if reason:
            want[reason] = want.get(reason, 0) + 1
    assert got == want


def test_event_time_parsing_matches_stored_times(spark, data_dir):
    from shopstream.functions.timeparse import parse_event_time

    bronze = load_named(spark, f"{data_dir}/sf0.01", "bronze_orders")
    differs = bronze.filter(~parse_event_time(F.col("timestamp")).eqNullSafe(F.col("event_time")))
    assert differs.count() == 0


def _python_decode(value):
    """Brute-force decoding with the standard library, for comparison."""
    import json
    import re

    if value is None or len(value) == 0:
        return "empty", None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return "not_object", None
    if not isinstance(obj, dict):
        return "not_object", None
    if obj.get("order_id") is None:
        return "no_order_id", None

    def text(x):
        if x is None or isinstance(x, str):
            return x
        return json.dumps(x)

    amount = obj.get("amount")
    if isinstance(amount, bool) or not isinstance(amount, (int, float)):
        amount = float("nan") if amount == "NaN" else None
    else:
        amount = float(amount)
    qty = obj.get("quantity")
    if isinstance(qty, bool) or not isinstance(qty, int) or not -(2 ** 31) <= qty < 2 ** 31:
        qty = None
    ts = text(obj.get("timestamp"))
    event = None
    pattern = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
    if ts is not None and re.fullmatch(pattern, ts):
        try:
            parsed = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
            if parsed.tzinfo is None:
                parsed = parsed.replace(tzinfo=dt.timezone.utc)
            event = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            event = None
    fields = [text(obj.get(f)) for f in ("order_id", "user_id", "product", "category")]
    return None, tuple(fields + [amount, qty, text(obj.get("status")), ts, event])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_matches_standard_library(spark, data_dir, folder):
    msgs = load_named(spark, f"{data_dir}/{folder}", "order_messages")
    want_rows, want_reasons = [], {}
    for r in msgs.select("partition", "offset", "value").collect():
        reason, row = _python_decode(r.value)
        if reason:
            want_reasons[(r.partition, r.offset)] = want_reasons.get((r.partition, r.offset), []) + [reason]
        else:
            want_rows.append(row)
    got = decode_orders(msgs).select(*ORDER_FIELDS, "event_time")
    assert_same_rows(spark_rows(got), _rows(want_rows))
    got_reasons = {}
    for r in decode_rejects(msgs).collect():
        got_reasons[(r.partition, r.offset)] = got_reasons.get((r.partition, r.offset), []) + [r.reason]
    assert got_reasons == want_reasons


def test_only_one_complete_object_is_an_order(spark):
    # Made-up payloads, deliberately malformed.
    bad = ['{"order_id":"a"} junk', '{"order_id":"a"}{"order_id":"b"}', '{"order_id":"a"}]', "{'order_id':'a'}"]
    good = ['{"order_id":"a","amount":"Infinity"}', ' {"order_id":"a","amount":"-INF"} ', '{"order_id":"a","amount":1.5}']
    records = spark.createDataFrame([(bytearray(x.encode()), i) for i, x in enumerate(bad + good)], "value binary, offset int").withColumn(
        "timestamp", F.current_timestamp())
    got = {r.offset: r.amount for r in decode_orders(records, keep=("offset",)).collect()}
    assert got == {4: None, 5: None, 6: 1.5}


@pytest.mark.parametrize("text", [
    '{"order_id":"a"},"x":1', '1,"d":{"order_id":"b"}', '{"order_id":"a"}],"x":[1', '{"order_id":"a"},{"order_id":"b"}',
    '{"order_id":"a"}]] [[{"order_id":"b"}', '{"order_id":"a"}],[{"order_id":"b"}', '{"order_id":"a"} x',
])
def test_only_one_complete_object_gives_an_order(spark, text):
    # Made-up broken messages.
    row = spark.createDataFrame([(text.encode(),)], "value binary").select(decode_payload(F.col("value")).alias("d")).first()
    assert row["d"] is None

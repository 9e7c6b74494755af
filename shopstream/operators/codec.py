"""Decoding order messages, quarantining rejects, encoding orders, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.codec import decode_payload, encode_key, encode_payload, order_fields, payload_fields
from shopstream.functions.timeparse import parse_event_time, utc_hour
from shopstream.schemas import ORDER_FIELDS


def decode_orders(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records into raw-table rows (batch or streaming input).

    Each value is parsed against the fixed order schema; messages without an
    ``order_id`` (including bad JSON, arrays and empty values) are dropped.
    The record's ``timestamp`` becomes ``kafka_ingest_time`` before the payload
    fields are flattened, so the two timestamps cannot collide; ``event_time``
    is the payload time read as UTC.  ``keep`` names record columns to carry
    along after the raw-table columns (e.g. ``partition``, ``offset``).

    The drop is an ``explode`` over a one-element array filtered on the order
    id: a plain ``filter`` would be pushed below the parse and every message
    would be parsed twice.
    """
    parsed = records.select(
        decode_payload(F.col("value")).alias("d"),
        F.col("timestamp").alias("kafka_ingest_time"),
        *[F.col(c) for c in keep],
    )
    kept = parsed.select(
        F.explode(F.filter(F.array("d"), lambda d: d.getField("order_id").isNotNull())).alias("d"),
        "kafka_ingest_time",
        *keep,
    )
    return kept.select(
        *order_fields("d"),
        "kafka_ingest_time",
        parse_event_time(F.col("d.timestamp")).alias("event_time"),
        *keep,
    )


def decode_all(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its decoded fields and ``is_row`` (the record gives an order row).

    One JSON parse serves both the kept rows and the per-record bookkeeping
    of a replay.  Columns: the raw-table columns, ``is_row`` and ``keep``.
    """
    decoded = records.select(
        decode_payload(F.col("value")).alias("d"),
        F.col("timestamp").alias("kafka_ingest_time"),
        *[F.col(c) for c in keep],
    )
    is_row = F.col("d.order_id").isNotNull()
    return decoded.select(
        *order_fields("d"),
        "kafka_ingest_time",
        F.when(is_row, parse_event_time(F.col("d.timestamp"))).alias("event_time"),
        is_row.alias("is_row"),
        *keep,
    )


def reject_reason() -> F.Column:
    """Why a message gives no order row, or null when it decodes to one.

    'empty' (null or zero bytes), 'not_object' (not one complete JSON object),
    'no_order_id' (an object whose order_id is absent or null).
    """
    value = F.col("value")
    order_id = decode_payload(value).getField("order_id")
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(order_id.isNotNull(), F.lit(None).cast("string"))
        .when(payload_fields(value).isNull(), F.lit("not_object"))
        .otherwise(F.lit("no_order_id"))
    )


def _rejected(records: DataFrame, *columns: F.Column) -> DataFrame:
    """``columns`` plus ``reason`` for the records decoding drops, each parsed once.

    As in :func:`decode_orders`, rows are dropped by exploding a filtered
    one-element array, so the reason is not recomputed in a pushed-down filter.
    """
    tagged = records.select(F.struct(*columns, reject_reason().alias("reason")).alias("r"))
    return tagged.select(
        F.explode(F.filter(F.array("r"), lambda r: r.getField("reason").isNotNull())).alias("r")
    ).select("r.*")


def decode_rejects(records: DataFrame) -> DataFrame:
    """Messages that decoding drops, each once, with the reason (the complement of decode_orders)."""
    return _rejected(records, F.col("partition"), F.col("offset"), F.col("key"), F.col("value"))


def schema_drift_fields(records: DataFrame) -> DataFrame:
    """Top-level payload fields outside the order schema, with the messages carrying each.

    Names are compared case-sensitively; each message counts once per name.
    The per-name count is a plain aggregation, so partial counts are combined
    map-side before the shuffle.
    """
    known = F.array(*[F.lit(f) for f in ORDER_FIELDS])
    names = F.array_distinct(F.map_keys(payload_fields(F.col("value"))))
    return (
        records.select(F.explode(F.array_except(names, known)).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def encode_orders(orders: DataFrame) -> DataFrame:
    """Raw-table rows as message key (order id bytes) and JSON value bytes.

    All eight payload fields are written, a null as JSON null; decoding the
    value gives the fields back exactly (NaN amounts and non-ASCII text included).
    """
    return orders.select(
        encode_key(F.col("order_id")).alias("key"),
        encode_payload(*[F.col(f) for f in ORDER_FIELDS]).alias("value"),
    )


def quarantine_summary(records: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour of message time, topic partition and reason."""
    rejected = _rejected(records, utc_hour(F.col("timestamp")).alias("hour"), F.col("partition"))
    return rejected.groupBy("hour", "partition", "reason").agg(F.count(F.lit(1)).alias("messages"))

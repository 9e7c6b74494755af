"""JSON codec of order messages: payload bytes <-> the eight order fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopstream.schemas import ORDER_FIELDS, ORDER_SCHEMA

# Jackson options of the decoder: 'NaN' (bare or quoted) reads as NaN.
DECODE_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def payload_text(value: Column) -> Column:
    """Message value bytes as UTF-8 text."""
    return value.cast("string")


def _whole_object(value: Column, kind: str) -> Column:
    """A value that is one complete JSON object, read as ``kind``; else null.

    The parser stops at the end of the first value and would accept text after it.  So
    the value is read as the only element of an array, with a hash of it in a
    second array: a text that ends the first array by itself can't go on with its own hash.
    """
    seal = F.xxhash64(value).cast("string")
    wrapped = F.concat(F.lit("[["), payload_text(value), F.lit('],[{"order_id":"'), seal, F.lit('"}]]'))
    read = F.from_json(wrapped, f"array<array<{kind}>>", DECODE_OPTIONS)

    def whole(x: Column) -> Column:
        return (F.size(x) == 2) & (F.size(x[0]) == 1) & (F.get(x[1], F.lit(0))["order_id"] == seal)

    return F.get(F.filter(F.array(read), whole), F.lit(0))[0][0]


def decode_payload(value: Column) -> Column:
    """Parse a message value into the order struct.

    Names match case-sensitively; extra fields are ignored; a mistyped field
    alone becomes null; a number in a text field becomes text.  Anything but one
    complete JSON object gives null.
    """
    return _whole_object(value, ORDER_SCHEMA.simpleString())


def order_fields(order: str) -> list[Column]:
    """The columns of a decoded order; an infinite amount becomes null."""
    amount = F.col(f"{order}.amount")
    return [(F.when(F.abs(amount) != float("inf"), amount) if f == "amount" else F.col(f"{order}.{f}")).alias(f) for f in ORDER_FIELDS]


def payload_fields(value: Column) -> Column:
    """Top-level fields of a value that is one JSON object, as a text map; else null."""
    return _whole_object(value, "map<string,string>")


def encode_key(order_id: Column) -> Column:
    """Message key: the order id as UTF-8 bytes."""
    return F.encode(order_id, "UTF-8")


def encode_payload(*fields: Column) -> Column:
    """Message value: UTF-8 JSON of the eight order fields, nulls written as null."""
    cols = fields or tuple(F.col(f) for f in ORDER_FIELDS)
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")

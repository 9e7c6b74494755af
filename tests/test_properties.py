"""Property: decoding inverts encoding for arbitrary order rows."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.operators.codec import decode_orders, encode_orders
from shopstream.schemas import ORDER_FIELDS, ORDER_SCHEMA

text = st.one_of(st.none(), st.text(max_size=12))
rows = st.lists(
    st.tuples(
        st.text(max_size=10), text, text, text,
        st.one_of(st.none(), st.floats(allow_infinity=False), st.just(float("nan"))),
        st.one_of(st.none(), st.integers(min_value=-(2 ** 31), max_value=2 ** 31 - 1)),
        text, text,
    ),
    min_size=1, max_size=12,
)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_decode_inverts_encode(spark, data):
    orders = spark.createDataFrame(data, ORDER_SCHEMA)
    records = encode_orders(orders).select(
        "key", "value", F.lit("orders").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"))
    back = [tuple(r) for r in decode_orders(records).select(*ORDER_FIELDS).collect()]
    want = list(data)
    assert len(back) == len(want)
    for got_row, want_row in zip(sorted(back, key=repr), sorted(want, key=repr)):
        assert all(_same(a, b) for a, b in zip(got_row, want_row)), (got_row, want_row)

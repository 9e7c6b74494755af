"""Erasing buyers from messages; all ids and payloads are made up for the test."""

import json

from shopstream.operators.erasure import erase_from_messages


def test_values_without_the_erased_ids(spark):
    order = {"order_id": "1", "user_id": "ann", "amount": 2.5, "note": "for ann"}
    values = [json.dumps(order), json.dumps(order | {"user_id": "anna"}), '{"user_id": "ann"}', "x" * 5000 + "ann", "bé{an", "", None, "zoë?"]
    records = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)], "offset long, value binary")
    ids = spark.createDataFrame([("ann",), ("zoë",), ("",), (None,), ("ann",)], "user_id string")
    got = {r.offset: None if r.value is None else bytes(r.value).decode() for r in erase_from_messages(records, ids).collect()}
    new = json.loads(got.pop(0))
    assert new["user_id"] is None and new["order_id"] == "1" and new["amount"] == 2.5 and "note" not in new
    assert got == {1: values[1], 2: None, 3: None, 4: values[4], 5: "", 6: None, 7: None}
    none = erase_from_messages(records, ids.limit(0)).collect()
    assert {r.offset: None if r.value is None else bytes(r.value).decode() for r in none} == dict(enumerate(values))

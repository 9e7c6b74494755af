"""Bursts of orders by one buyer, from a stream in one or many micro-batches."""

import datetime as dt
import json
from collections import defaultdict

from shopstream.operators.codec import decode_orders
from shopstream.plans import streams
from shopstream.sources.tables import load_named

GAP = dt.timedelta(minutes=10)


def plain_bursts(records):
    orders = decode_orders(records.dropDuplicates(["key", "value", "timestamp"])).where("user_id is not null")
    by_user = defaultdict(list)
    for r in orders.select("user_id", "kafka_ingest_time", "amount").collect():
        by_user[r.user_id].append((r.kafka_ingest_time, r.amount if r.amount is not None and r.amount == r.amount else 0.0))
    found = {}
    for user, rows in by_user.items():
        runs = []
        for at, amount in sorted(rows):
            if not runs or at - runs[-1][-1][0] > GAP:
                runs.append([])
            runs[-1].append((at, amount))
        found |= {(user, x[0][0]): (x[-1][0], len(x), round(sum(a for _, a in x), 2)) for x in runs if len(x) >= 3}
    return found


def as_found(bursts):
    rows = bursts.collect()
    found = {(r.user_id, r.burst_start): (r.burst_end, r.orders, round(r.revenue, 2)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_job_finds_what_a_plain_search_finds(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd"):
        want = plain_bursts(load_named(spark, f"{data_dir}/{folder}", "order_messages"))
        assert as_found(streams.order_bursts(spark, f"{data_dir}/{folder}", str(tmp_path / folder))) == want
        assert want

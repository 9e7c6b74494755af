"""Buyers who place several orders within minutes, told while they are still at it.

The state holds the open runs of orders, not the orders: two runs of a buyer that come
within the gap of each other are one.  So it doesn't matter in which order, or in which
micro-batch, messages arrive.  A run is reported when it reaches the least size and again
whenever it grows, and :func:`current_bursts` reads the newest report of each.

Buyers are dealt over a fixed number of lanes, each with one state, since a visit to a
state costs far more than the few orders of one buyer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from shopstream.operators.codec import decode_orders
from shopstream.streaming.sinks import SINK_TRIGGER
from shopstream.streaming.window_state import keyed_state

GAP_MICROS = 600_000_000
LEAST_ORDERS = 3
#: How far a message may be behind the newest one.  The topic keeps messages for a day.
DELAY = "1 day"
BUYER_LANES = 1024

RUN = ["user_id", "first", "last", "orders", "revenue"]
REPORT_COLUMNS = "user_id string, burst_start timestamp, burst_end timestamp, orders long, revenue double"
RUNS = "user_id string, first long, last long, orders long, revenue double"


def merge_runs(runs: pd.DataFrame, gap: int = GAP_MICROS) -> pd.DataFrame:
    """Runs with those of a buyer joined that are at most ``gap`` apart; ``fresh`` is set if any part was."""
    runs = runs.sort_values(["user_id", "first"], kind="stable")
    reached = runs.groupby("user_id")["last"].cummax().shift(fill_value=0)
    apart = (runs["user_id"] != runs["user_id"].shift()) | (runs["first"] > reached + gap)
    return runs.groupby(apart.cumsum().to_numpy()).agg(
        {"user_id": "first", "first": "min", "last": "max", "orders": "sum", "revenue": "sum", "fresh": "max"})


class OrderRuns(StatefulProcessor):
    """Keeps the runs of orders of a lane's buyers; those that no message can join any more go when the next ones come."""

    def __init__(self, gap: int, least: int):
        self.gap, self.least = gap, least

    def init(self, handle) -> None:
        self.runs = handle.getValueState(
            "runs", "user_id array<string>, first array<long>, last array<long>, orders array<long>, revenue array<double>")

    def close(self) -> None:
        pass

    def _held(self) -> pd.DataFrame:
        held = self.runs.get() if self.runs.exists() else [[] for _ in RUN]
        return pd.DataFrame(dict(zip(RUN, map(list, held), strict=True))).astype(
            {"first": "int64", "last": "int64", "orders": "int64", "revenue": "float64"}).assign(fresh=False)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        runs = self._held()
        for part in rows:
            fresh = pd.DataFrame({"user_id": part["user_id"], "first": part["arrived"], "last": part["arrived"], "orders": 1,
                                  "revenue": part["revenue"], "fresh": True})
            runs = merge_runs(pd.concat([runs, fresh]) if len(runs) else fresh, self.gap)
        open_runs = runs[runs["last"] + self.gap >= timerValues.getCurrentWatermarkInMs() * 1000]
        self.runs.update(tuple(open_runs[c].tolist() for c in RUN))
        told = runs[runs["fresh"] & (runs["orders"] >= self.least)]
        if len(told):
            yield told[RUN]


def burst_reports(records: DataFrame, gap_micros: int = GAP_MICROS, least: int = LEAST_ORDERS, delay: str = DELAY) -> DataFrame:
    """Reports of bursts in a stream of topic records: the burst so far, each time it has grown.

    A burst is a longest run of one buyer's orders, by message time, each at most
    ``gap_micros`` after the one before.  Messages equal in key, value and time are one order.
    Orders without a buyer don't count; amounts that are null or not a number add nothing.
    Messages more than ``delay`` behind the newest are ignored.
    """
    orders = decode_orders(records.withColumn("digest", F.sha2("value", 256)), keep=("key", "digest")).where(F.col("user_id").isNotNull())
    once = orders.withWatermark("kafka_ingest_time", delay).dropDuplicates(["key", "digest", "kafka_ingest_time"])
    amount = F.when(F.col("amount").isNull() | F.isnan("amount"), 0.0).otherwise(F.col("amount"))
    lane = F.pmod(F.xxhash64("user_id"), F.lit(BUYER_LANES)).cast("int")
    rows = once.select(lane.alias("lane"), "user_id", "kafka_ingest_time", F.unix_micros("kafka_ingest_time").alias("arrived"), amount.alias("revenue"))
    runs = rows.groupBy("lane").transformWithStateInPandas(OrderRuns(gap_micros, least), RUNS, "append", "EventTime")
    return runs.select("user_id", F.timestamp_micros("first").alias("burst_start"), F.timestamp_micros("last").alias("burst_end"), "orders", "revenue")


def write_burst_reports(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append burst reports to the table at ``path``; a restart from ``checkpoint`` goes on with all running bursts."""
    with keyed_state(records.sparkSession):
        writer = burst_reports(records).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or SINK_TRIGGER)).format("parquet").start(path)


def current_bursts(reports: DataFrame) -> DataFrame:
    """The newest state of every reported burst; bursts that were joined to an earlier one are part of it."""
    newest = reports.groupBy("user_id", "burst_start").agg(F.max(F.struct("orders", "burst_end", "revenue")).alias("now")).select(
        "user_id", "burst_start", "now.burst_end", "now.orders", "now.revenue")
    before = Window.partitionBy("user_id").orderBy("burst_start").rowsBetween(Window.unboundedPreceding, -1)
    return newest.withColumn("reached", F.max("burst_end").over(before)).where(
        F.col("reached").isNull() | (F.col("burst_start") > F.col("reached"))).drop("reached")

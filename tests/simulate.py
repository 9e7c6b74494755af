"""Brute-force, row-by-row model of the watermarked one-minute window stream.

Written straight from the stream's rules with plain Python loops, as an
independent check of the batch replay in ``shopstream.operators.replay``.
"""

from __future__ import annotations

import datetime as dt
import math

MINUTE = dt.timedelta(minutes=1)
DELAY = dt.timedelta(minutes=2)
EPOCH = dt.datetime(1970, 1, 1)


def floor_time(t: dt.datetime, seconds: int) -> dt.datetime:
    micros = (t - EPOCH) // dt.timedelta(microseconds=1)
    unit = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=micros - micros % unit)


def measures(rows):
    amounts = [r["amount"] for r in rows if r["amount"] is not None]
    qty = [r["quantity"] for r in rows if r["quantity"] is not None]
    total = sum(amounts) if amounts else None
    if not amounts:
        biggest = None
    elif any(math.isnan(a) for a in amounts):
        biggest = float("nan")
    else:
        biggest = max(amounts)
    return {
        "total_revenue": total,
        "order_count": len(rows),
        "avg_order_value": (total / len(amounts)) if amounts else None,
        "max_order_value": biggest,
        "total_units_sold": sum(qty) if qty else None,
    }


def simulate(message_arrivals, rows, interval_seconds: int):
    """``message_arrivals``: arrival time of every message; ``rows``: dicts of decoded rows with ``arrival``."""
    starts = sorted({floor_time(a, interval_seconds) for a in message_arrivals})
    index = {s: i + 1 for i, s in enumerate(starts)}
    batch_max = {}
    for r in rows:
        i = index[floor_time(r["arrival"], interval_seconds)]
        r["batch"] = i
        if r["event_time"] is not None:
            batch_max[i] = max(batch_max.get(i, r["event_time"]), r["event_time"])
    g, running = {}, None
    for i in range(1, len(starts) + 1):
        if i in batch_max:
            running = batch_max[i] if running is None else max(running, batch_max[i])
        g[i] = running
    for r in rows:
        r["window_start"] = floor_time(r["event_time"], 60) if r["event_time"] is not None else None
        g2 = g.get(r["batch"] - 2)
        r["late"] = (r["event_time"] is not None and g2 is not None
                     and r["window_start"] + MINUTE <= g2 - DELAY)
    counted = [r for r in rows if r["event_time"] is not None and not r["late"]]
    groups = {}
    for r in counted:
        groups.setdefault((r["window_start"], r["category"]), []).append(r)
    final = {k: measures(v) for k, v in groups.items()}
    last = g[len(starts)] if starts else None
    closed = {k: v for k, v in final.items() if last is not None and k[0] + MINUTE <= last - DELAY}
    by_batch = {}
    for r in counted:
        by_batch.setdefault(r["batch"], []).append(r)
    messages_in = {}
    for a in message_arrivals:
        s = floor_time(a, interval_seconds)
        messages_in[s] = messages_in.get(s, 0) + 1
    rows_in, late_in = {}, {}
    for r in rows:
        rows_in[r["batch"]] = rows_in.get(r["batch"], 0) + 1
        late_in[r["batch"]] = late_in.get(r["batch"], 0) + int(r["late"])
    updates, timeline = [], []
    emitted, seen = set(), set()
    for i in range(1, len(starts) + 1):
        touched = {(r["window_start"], r["category"]) for r in by_batch.get(i, [])}
        for key in touched:
            so_far = [r for r in groups[key] if r["batch"] <= i]
            updates.append((starts[i - 1], key, measures(so_far)))
        seen |= touched
        wm = (g[i - 1] - DELAY) if i > 1 and g[i - 1] is not None else None
        new = {k for k in seen if wm is not None and k[0] + MINUTE <= wm and k not in emitted}
        emitted |= new
        timeline.append({
            "batch_start": starts[i - 1],
            "messages": messages_in[starts[i - 1]],
            "rows": rows_in.get(i, 0),
            "late_rows": late_in.get(i, 0),
            "watermark": wm,
            "appended": len(new),
        })
    close_wm = last - DELAY if last is not None else None
    closing = {k for k in groups if close_wm is not None and k[0] + MINUTE <= close_wm and k not in emitted}
    timeline.append({"batch_start": None, "messages": 0, "rows": 0, "late_rows": 0,
                     "watermark": close_wm, "appended": len(closing)})
    return {"final": final, "closed": closed, "updates": updates, "timeline": timeline,
            "late": [r for r in rows if r["late"]]}

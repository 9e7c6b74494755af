"""Approximate reports stay within their stated error against exact brute-force answers."""

import bisect

from shopstream.operators import reports
from shopstream.sources.tables import load_named


def test_quantiles_within_rank_error(spark, data_dir):
    bronze = load_named(spark, f"{data_dir}/odd", "bronze_orders")
    got = {r.category: r for r in reports.approx_amount_quantiles(bronze).collect()}
    values = {}
    for r in bronze.select("category", "amount").collect():
        if r.category is not None and r.amount is not None and r.amount == r.amount:
            values.setdefault(r.category, []).append(r.amount)
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[cat], col)
            at_most = bisect.bisect_right(vals, v)
            at_least = n - bisect.bisect_left(vals, v)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, (cat, q, v)


def test_distinct_orders_within_five_percent(spark, data_dir):
    bronze = load_named(spark, f"{data_dir}/sf0.01", "bronze_orders")
    got = {r.day: r for r in reports.approx_distinct_orders_by_day(bronze).collect()}
    exact_rows, exact_ids = {}, {}
    from shopstream.functions.timeparse import utc_day
    from pyspark.sql import functions as F

    for r in bronze.select(utc_day(F.col("kafka_ingest_time")).alias("day"), "order_id").collect():
        exact_rows[r.day] = exact_rows.get(r.day, 0) + 1
        exact_ids.setdefault(r.day, set()).add(r.order_id)
    assert set(got) == set(exact_rows)
    for day, row in got.items():
        assert row.rows == exact_rows[day]
        exact = len(exact_ids[day])
        assert abs(row.distinct_orders - exact) <= 0.05 * exact


def test_status_shares_sum_to_one_per_category(spark, data_dir):
    bronze = load_named(spark, f"{data_dir}/odd", "bronze_orders")
    sums = {}
    for r in reports.status_by_category(bronze).collect():
        sums[r.category] = sums.get(r.category, 0.0) + r.share
    assert all(abs(s - 1.0) < 1e-9 for s in sums.values())

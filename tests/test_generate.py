"""The order generator draws reproducibly from the catalog."""

import datetime as dt
import re

from shopstream.operators.generate import generate_orders
from shopstream.sources.tables import load_named
from tests.frames import spark_rows

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
START = dt.datetime(2026, 2, 24, 0, 0, tzinfo=dt.timezone.utc)


def test_same_rows_however_split(spark, data_dir):
    catalog = load_named(spark, f"{data_dir}/sf0.001", "product_catalog")
    one = generate_orders(spark, catalog, 2000, 7, START, partitions=1)
    many = generate_orders(spark, catalog, 2000, 7, START, partitions=13)
    assert spark_rows(one) == spark_rows(many)
    other = generate_orders(spark, catalog, 2000, 8, START, partitions=3)
    assert spark_rows(one) != spark_rows(other)


def test_draws_follow_the_catalog(spark, data_dir):
    catalog = load_named(spark, f"{data_dir}/sf0.001", "product_catalog")
    rows = generate_orders(spark, catalog, 5000, 42, START).collect()
    ranges = {r.product: (r.category, r.min_amount, r.max_amount) for r in catalog.collect()}
    assert len(rows) == 5000
    assert len({r.order_id for r in rows}) == 5000
    assert len({r.user_id for r in rows}) == 5000
    for r in rows:
        assert UUID4.match(r.order_id) and UUID4.match(r.user_id)
        category, lo, hi = ranges[r.product]
        assert r.category == category
        assert lo <= r.amount <= hi and round(r.amount, 2) == r.amount
        assert 1 <= r.quantity <= 5
        assert r.status in ("pending", "confirmed", "shipped")
    stamps = sorted(r.timestamp for r in rows)
    assert stamps[0] == "2026-02-24T00:00:00.000000"
    assert stamps[-1] == "2026-02-24T01:23:19.000000"
    categories = {r.category for r in rows}
    assert categories == {c for c, _, _ in ranges.values()}
    per_category = {}
    for r in rows:
        per_category[r.category] = per_category.get(r.category, 0) + 1
    expected = 5000 / len(categories)
    assert all(abs(n - expected) < 0.2 * expected for n in per_category.values())

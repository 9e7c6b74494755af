"""The demand forecast: exact on steady made-up orders, and no worse than a plain mean on the tables."""

import datetime as dt

import pytest

from shopstream.operators.forecast import forecast_demand
from shopstream.plans.reports import clean_orders, demand_forecast
from shopstream.sources.tables import load_named


def test_steady_orders(spark):
    start = dt.datetime(2026, 1, 1, 12)
    rows = [("tea", start + dt.timedelta(days=i), start + dt.timedelta(days=i)) for i in range(98) for _ in range(3)]
    rows += [("tea", None, start), ("tea", dt.datetime(2099, 1, 1), start), (None, start, start), ("pen", start, start)]
    orders = spark.createDataFrame(rows, "product string, event_time timestamp, first_ingest timestamp")
    catalog = spark.createDataFrame([("tea",), ("cup",)], "product string")
    got = forecast_demand(orders, catalog).collect()
    last = (start + dt.timedelta(days=97)).date()
    assert len(got) == 56 and {(r.day - last).days for r in got} == set(range(-13, 15))
    for r in got:
        assert r.forecast == pytest.approx(3 if r.product == "tea" else 0)
        assert r.orders == (None if r.day > last else 3 if r.product == "tea" else 0)
    assert forecast_demand(orders.limit(0), catalog).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_error_against_the_plain_mean(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    got = [r for r in demand_forecast(spark, base).collect() if r.orders is not None]
    first = min(r.day for r in got)
    assert len(got) == 14 * load_named(spark, base, "product_catalog").count()
    before = clean_orders(spark, base).selectExpr("product", "to_date(event_time) day").where(
        f"day < '{first}' and day >= '{first - dt.timedelta(days=28)}'").groupBy("product").count()
    mean = {r["product"]: r["count"] / 28 for r in before.collect()}
    error = sum((r.forecast - r.orders) ** 2 for r in got)
    plain = sum((mean.get(r.product, 0) - r.orders) ** 2 for r in got)
    print(folder, error / plain)
    assert error <= 1.05 * plain

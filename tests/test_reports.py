"""Report operators on small hand-built tables with nulls, NaN, ties and repeats."""

import datetime as dt
import math

from pyspark.sql import functions as F
from shopstream.operators import quality, reports
from shopstream.plans import overview
from shopstream.schemas import BRONZE_SCHEMA, CATALOG_SCHEMA, SILVER_SCHEMA
from shopstream.sources.tables import load_named

T0 = dt.datetime(2024, 1, 15, 10, 0)
NAN = float("nan")


def bronze(spark, rows):
    full = []
    for r in rows:
        base = dict(order_id="o", user_id=None, product=None, category=None, amount=None, quantity=None,
                    status=None, timestamp=None, kafka_ingest_time=T0, event_time=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_kpis_skip_nan_and_handle_empty(spark):
    df = bronze(spark, [dict(amount=10.0, category="a"), dict(amount=NAN, category="A"),
                        dict(amount=None, category=None), dict(amount=5.0, category="a")])
    k = reports.kpis(df).first()
    assert (k.total_revenue, k.total_orders, k.avg_order_value, k.active_categories) == (15.0, 4, 7.5, 2)
    empty = reports.kpis(bronze(spark, [])).first()
    assert (empty.total_revenue, empty.total_orders, empty.avg_order_value, empty.active_categories) == (0.0, 0, None, 0)
    text = reports.formatted_kpis(reports.kpis(bronze(spark, []))).first()
    assert text.avg_order_value == "$nan" and text.total_revenue == "$0.00"


def test_status_breakdown_order_and_share(spark):
    df = bronze(spark, [dict(status="b"), dict(status="a"), dict(status="b"), dict(status="a"),
                        dict(status=""), dict(status=None)])
    rows = reports.status_breakdown(df).collect()
    assert [(r.status, r.orders) for r in rows] == [("a", 2), ("b", 2), ("", 1)]
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_recent_orders_null_times_last(spark):
    df = bronze(spark, [dict(order_id="x", event_time=None), dict(order_id="b", event_time=T0),
                        dict(order_id="a", event_time=T0), dict(order_id="z", event_time=dt.datetime(2099, 1, 1))])
    assert [r.order_id for r in reports.recent_orders(df, 5).collect()] == ["z", "a", "b", "x"]
    assert [r.order_id for r in reports.recent_orders(df, 2).collect()] == ["z", "a"]


def test_histogram_single_value(spark):
    df = bronze(spark, [dict(amount=5.0, category="a"), dict(amount=5.0, category="b"),
                        dict(amount=NAN, category="a"), dict(amount=7.0, category=None)])
    rows = sorted(reports.amount_histogram(df).collect())
    assert [(r.category, r.bin, r.bin_start, r.bin_end, r.orders) for r in rows] == [
        ("a", 0, 5.0, 5.0, 1), ("b", 0, 5.0, 5.0, 1)]


def test_histogram_edges(spark):
    df = bronze(spark, [dict(amount=0.0, category="a"), dict(amount=30.0, category="a"),
                        dict(amount=14.999, category="b")])
    rows = {(r.category, r.bin): r for r in reports.amount_histogram(df).collect()}
    assert set(rows) == {("a", 0), ("a", 29), ("b", 15)}
    assert rows[("a", 29)].bin_end == 30.0 and rows[("b", 15)].bin_start == 15.0


def test_catalog_rules_in_order(spark):
    catalog = spark.createDataFrame([("P", "C", 1.0, 10.0)], CATALOG_SCHEMA)
    df = bronze(spark, [
        dict(order_id="1", product="Q", category="C", amount=5.0),
        dict(order_id="2", product=None, category="C", amount=5.0),
        dict(order_id="3", product="P", category="c", amount=50.0),
        dict(order_id="4", product="P", category=None, amount=5.0),
        dict(order_id="5", product="P", category="C", amount=NAN),
        dict(order_id="6", product="P", category="C", amount=10.5),
        dict(order_id="7", product="P", category="C", amount=10.0),
    ])
    got = {r.order_id: r.reason for r in quality.catalog_validation(df, catalog).collect()}
    assert got == {"1": "unknown_product", "2": "unknown_product", "3": "category_mismatch",
                   "4": "category_mismatch", "5": "bad_amount", "6": "bad_amount"}


def test_duplicate_orders_null_and_nan_payloads(spark):
    df = bronze(spark, [dict(order_id="a", amount=NAN), dict(order_id="a", amount=NAN),
                        dict(order_id="a", amount=None), dict(order_id="b"), dict(order_id="", amount=1.0),
                        dict(order_id="", amount=1.0, kafka_ingest_time=T0 + dt.timedelta(hours=1))])
    got = {r.order_id: (r.copies, r.distinct_payloads) for r in quality.duplicate_orders(df).collect()}
    assert got == {"a": (3, 2), "": (2, 1)}


def plan_text(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_plans_stay_in_the_jvm_and_use_top_k(spark, data_dir):
    from shopstream.plans import reports as plans

    base = f"{data_dir}/sf0.001"
    for job in (plans.kpis, plans.windowed_revenue, plans.amount_histogram, plans.catalog_validation,
                plans.silver_reconciliation, plans.duplicate_orders):
        text = plan_text(job(spark, base))
        assert "EvalPython" not in text
    for job in (plans.recent_orders, plans.latest_windows):
        text = plan_text(job(spark, base))
        assert "TakeOrderedAndProject" in text
    text = plan_text(plans.revenue_by_category(spark, base))
    assert "ReadSchema: struct<category:string,amount:double>" in text


def test_dashboard_refresh_rounds(spark, data_dir):
    from shopstream.plans.overview import refresh_dashboard

    seen = []
    refresh_dashboard(spark, f"{data_dir}/sf0.001", lambda panels: seen.append(panels["kpis"].first()),
                      every_seconds=0.1, rounds=2)
    assert len(seen) == 2 and seen[0] == seen[1]


def test_histogram_survives_extreme_amounts(spark):
    df = bronze(spark, [dict(amount=1e300, category="a"), dict(amount=-5.0, category="a"),
                        dict(amount=float("inf"), category=None)])
    rows = sorted(reports.amount_histogram(df).collect())
    assert [(r.category, r.bin, r.orders) for r in rows] == [("a", 0, 1), ("a", 29, 1)]


def test_histogram_with_infinite_amount_does_not_fail(spark):
    df = bronze(spark, [dict(amount=float("inf"), category="a"), dict(amount=5.0, category="a")])
    assert reports.amount_histogram(df).count() >= 1


def test_report_set_holds_the_single_reports(spark, data_dir):
    base = f"{data_dir}/odd"
    for stacked, parts in ((overview.batch_reports(spark, base), overview.batch_report_set(spark, base)),
                           (overview.dashboard_refresh(spark, base), overview.dashboard_panels(spark, base))):
        rows = stacked.orderBy("report", "place").collect()
        assert {r.report for r in rows} == set(parts)
        for name, df in parts.items():
            if name != "preview_rows":  # any ten rows
                assert [r.row for r in rows if r.report == name] == [
                    r[0] for r in df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()], name


def test_preview_rows_are_rows_of_the_table(spark, data_dir):
    bronze = load_named(spark, f"{data_dir}/odd", "bronze_orders")
    preview = reports.preview_rows(bronze, 10)
    assert preview.count() == 10 and preview.exceptAll(bronze).count() == 0

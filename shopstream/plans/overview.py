"""The batch report set and the dashboard refresh, as jobs.

Both gather several reports; each report stays a distributed DataFrame, and
its rows are returned as JSON beside the report's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.money import counting_amount
from shopstream.operators import history, reports, silver_reports
from shopstream.plans.streams import run_application, topic_glob
from shopstream.schemas import TABLE_SCHEMAS
from shopstream.session import use_utc, work_path
from shopstream.sources.tables import load_named, load_or_empty, table_path
from shopstream.streaming.pipeline import application_tables


def _panel(name: str, df: DataFrame) -> DataFrame:
    """A report's rows as ``report``, ``place`` (rises in the report's order) and ``row`` (JSON)."""
    return df.select(F.lit(name).alias("report"), F.monotonically_increasing_id().alias("place"),
                     F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))


def show_all(df: DataFrame) -> None:
    """Print every row of a report, whatever their number."""
    df.show(max(df.count(), 1), truncate=False)


def _stack(panels: list[DataFrame]) -> DataFrame:
    out = panels[0]
    for p in panels[1:]:
        out = out.unionByName(p)
    return out


def batch_report_set(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Row count, a ten-row preview, the category summary, the newest windows, the history."""
    use_utc(spark)
    bronze = load_named(spark, base_dir, "bronze_orders")
    silver = load_named(spark, base_dir, "silver_windows")
    log = load_named(spark, base_dir, "bronze_history")
    return {
        "record_count": reports.record_count(bronze),
        "preview_rows": reports.preview_rows(bronze, 10),
        "category_summary": silver_reports.category_summary(silver),
        "latest_windows": silver_reports.latest_windows(silver, 20),
        "table_history": history.table_history(log, 5),
    }


def batch_reports(spark: SparkSession, base_dir: str, show: bool = False) -> DataFrame:
    """The batch report set; prints each report in full when ``show``; returns their rows."""
    parts = batch_report_set(spark, base_dir)
    if show:
        for name, df in parts.items():
            print(f"== {name}")
            show_all(df)
    return _stack([_panel(name, df) for name, df in parts.items()])


def dashboard_panels(spark: SparkSession, base_dir: str, recent: int = 20, app: bool = False) -> dict[str, DataFrame]:
    """The dashboard's KPI row and panels over freshly loaded tables, empty ones while a table doesn't exist.

    ``base_dir`` holds the named tables or, with ``app``, those that the application writes.
    """
    use_utc(spark)
    bronze, silver = application_tables(spark, base_dir) if app else (
        load_or_empty(spark, table_path(base_dir, name), TABLE_SCHEMAS[name]) for name in ("bronze_orders", "silver_windows"))
    return {
        "kpis": reports.formatted_kpis(reports.kpis(bronze)),
        "revenue_by_category": reports.revenue_by_category(bronze),
        "revenue_over_time": silver_reports.revenue_over_time(silver),
        "status_breakdown": reports.status_breakdown(bronze),
        "amount_histogram": reports.amount_histogram(bronze),
        "dashboard_windows": silver_reports.dashboard_windows(silver, 30),
        "recent_orders": reports.recent_orders(bronze, recent),
    }


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """One dashboard refresh: every panel recomputed; returns the panels' rows."""
    return _stack([_panel(name, df) for name, df in dashboard_panels(spark, base_dir).items()])


def refresh_dashboard(spark: SparkSession, base_dir: str, on_refresh, every_seconds: float = 5.0,
                      rounds: int | None = None, recent: int = 20, app: bool = False) -> None:
    """Recompute the dashboard panels every ``every_seconds`` and hand them to ``on_refresh``.

    ``on_refresh`` receives the dict of panel DataFrames (it decides what to
    show or collect).  Runs ``rounds`` times, or until interrupted.
    """
    import time

    done = 0
    try:
        while rounds is None or done < rounds:
            on_refresh(dashboard_panels(spark, base_dir, recent, app))
            done += 1
            if rounds is None or done < rounds:
                time.sleep(every_seconds)
    except KeyboardInterrupt:
        return


def category_totals(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Orders and revenue per category text in the raw table beside those in the window table.

    Null is a category of its own, and what a table lacks counts 0.  Both tables go
    through one aggregation, so that no category text has to be joined.
    """
    none, zero = F.lit(0).cast("long"), F.lit(0.0)
    raw = bronze.select("category", F.lit(1).cast("long").alias("raw_orders"), counting_amount(F.col("amount")).alias("raw_revenue"),
                        none.alias("window_orders"), zero.alias("window_revenue"))
    windows = silver.select("category", none.alias("raw_orders"), zero.alias("raw_revenue"),
                            F.col("order_count").alias("window_orders"), F.col("total_revenue").alias("window_revenue"))
    return raw.unionByName(windows).groupBy("category").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("raw_orders", "raw_revenue", "window_orders", "window_revenue")])


def app_reports(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Run the application on the topic and report from the tables it writes: totals per category.

    Reports before the first start too, when there are no tables yet, and prints the raw
    table's five newest commits at the end.
    """
    use_utc(spark)
    root = target or work_path(spark, "app_reports")
    if category_totals(*application_tables(spark, root)).isEmpty():
        print("no orders yet")
    run_application(spark, root, topic_glob(base_dir))
    bronze, silver = application_tables(spark, root)
    show_all(history.written_history(bronze))
    return category_totals(bronze, silver)

"""Report jobs over the raw table, the window table and the commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators import backlog, customers, forecast, history, quality, reports, silver_reports
from shopstream.operators.windows import silver_backfill as rebuild_windows
from shopstream.operators.windows import windowed_revenue as minute_windows
from shopstream.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from shopstream.session import use_utc, work_path
from shopstream.sources.tables import load_named, load_or_empty as tolerant_load, table_path


def _bronze(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_named(spark, base_dir, "bronze_orders")


def _silver(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_named(spark, base_dir, "silver_windows")


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return load_named(spark, base_dir, "bronze_history")


def record_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw table, repeats included."""
    return reports.record_count(_bronze(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any ten raw rows."""
    return reports.preview_rows(_bronze(spark, base_dir), 10)


def kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard KPI row."""
    return reports.kpis(_bronze(spark, base_dir))


def formatted_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard KPI row as display text."""
    return reports.formatted_kpis(reports.kpis(_bronze(spark, base_dir)))


def daily_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """KPIs per UTC event day."""
    return reports.daily_kpis(_bronze(spark, base_dir))


def revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per category, smallest first."""
    return reports.revenue_by_category(_bronze(spark, base_dir))


def status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and share per status."""
    return reports.status_breakdown(_bronze(spark, base_dir))


def status_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and share per status within each category."""
    return reports.status_by_category(_bronze(spark, base_dir))


def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per category in 30 shared amount bins."""
    return reports.amount_histogram(_bronze(spark, base_dir))


def recent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 newest orders by event time."""
    return reports.recent_orders(_bronze(spark, base_dir), 20)


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles per category."""
    return reports.approx_amount_quantiles(_bronze(spark, base_dir))


def approx_distinct_orders_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and estimated distinct order ids per ingest day."""
    return reports.approx_distinct_orders_by_day(_bronze(spark, base_dir))


def ingest_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time lag behind ingest, per ingest hour."""
    return reports.ingest_lag_profile(_bronze(spark, base_dir))


def event_time_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event-time texts that cannot be read as a time."""
    return reports.event_time_failures(_bronze(spark, base_dir))


def duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order ids stored more than once."""
    return quality.duplicate_orders(_bronze(spark, base_dir))


def catalog_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders breaking the product catalog."""
    return quality.catalog_validation(_bronze(spark, base_dir), load_named(spark, base_dir, "product_catalog"))


def windowed_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute category revenue over the whole raw table, in one batch."""
    return minute_windows(_bronze(spark, base_dir))


def silver_backfill(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the window table from raw orders and replace the table at ``target``.

    Without ``target`` the rebuilt table goes to a new folder under the
    shared checkpoint folder.  Returns the written table.
    """
    target = target or work_path(spark, "silver_backfill")
    rebuild_windows(_bronze(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time revenue, orders and averages per category."""
    return silver_reports.category_summary(_silver(spark, base_dir))


def revenue_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per window start."""
    return silver_reports.revenue_over_time(_silver(spark, base_dir))


def latest_window_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest window rows of each category."""
    return silver_reports.latest_window_per_category(_silver(spark, base_dir))


def latest_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty newest window rows."""
    return silver_reports.latest_windows(_silver(spark, base_dir), 20)


def dashboard_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The thirty newest window rows, money as currency text."""
    return silver_reports.dashboard_windows(_silver(spark, base_dir), 30)


def formatted_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every window row with money as currency text."""
    return silver_reports.format_windows(_silver(spark, base_dir))


def silver_duplicate_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows stored on more than one row."""
    return silver_reports.silver_duplicate_windows(_silver(spark, base_dir))


def silver_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windows where the stored table and a rebuild from raw orders disagree."""
    return silver_reports.silver_reconciliation(_bronze(spark, base_dir), _silver(spark, base_dir))


def table_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five newest commits of the raw table."""
    return history.table_history(_history(spark, base_dir), 5)


def commit_rate_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commits, streaming commits and appended rows per day."""
    return history.commit_rate_by_day(_history(spark, base_dir))


def load_or_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of the raw table, the window table and a table that does not exist."""
    use_utc(spark)
    tables = [
        ("bronze_orders", table_path(base_dir, "bronze_orders"), BRONZE_SCHEMA),
        ("silver_windows", table_path(base_dir, "silver_windows"), SILVER_SCHEMA),
        ("missing", table_path(base_dir, "missing_table_never_written"), SILVER_SCHEMA),
    ]
    counts = [
        tolerant_load(spark, path, schema).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("name"), "rows")
        for name, path, schema in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, revenue and units per UTC event hour and category."""
    return reports.hourly_revenue(_bronze(spark, base_dir))


def product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units and revenue per product beside its catalog category."""
    return quality.product_revenue(_bronze(spark, base_dir), load_named(spark, base_dir, "product_catalog"))


def category_mix_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue share per category and its day-over-day change."""
    return reports.category_mix_shift(_bronze(spark, base_dir))


def user_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, buyers and the busiest buyer's share per ingest day."""
    return reports.user_concentration(_bronze(spark, base_dir))


def clean_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per order message, its category spelled as in the catalog."""
    return customers.clean_orders(_bronze(spark, base_dir), load_named(spark, base_dir, "product_catalog"))


def refund_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of orders per category and event day that a later event cancels."""
    return customers.refund_rate(_bronze(spark, base_dir), load_named(spark, base_dir, "order_status_events"))


def buyer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Buyers by month of first order, and how many order again in each later month."""
    return customers.buyer_cohorts(_bronze(spark, base_dir))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of products with common buyers."""
    return customers.bought_together(_bronze(spark, base_dir))


def recommend_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to five products for each buyer, by what buyers of the same products order."""
    return customers.recommend_products(_bronze(spark, base_dir), load_named(spark, base_dir, "product_catalog"))


def order_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in each status at the end of each day."""
    return backlog.order_backlog(_bronze(spark, base_dir), load_named(spark, base_dir, "order_status_events"))


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected orders of every catalog product per day, for the last two weeks known and the next two."""
    return forecast.forecast_demand(clean_orders(spark, base_dir), load_named(spark, base_dir, "product_catalog"))

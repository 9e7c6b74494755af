"""Named jobs: each reads the tables under a folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the tables as
``<name>.parquet`` (``order_messages``, ``bronze_orders``, ``silver_windows``,
``bronze_history``, ``product_catalog``).
"""

from importlib import resources


def check_sql(name: str) -> str:
    """DuckDB statement stating the result of job ``name`` over views named like the tables."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def checked_jobs() -> list[str]:
    """Names of the jobs that have a DuckDB statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))

"""Reports over the raw table's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.functions.timeparse import utc_day
from shopstream.sources.tables import read_history

STREAMING_OPERATION = "STREAMING UPDATE"


def table_history(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest commits: version, commit time, operation and rows written."""
    return (
        history.orderBy(F.col("version").desc())
        .limit(n)
        .select("version", "timestamp", "operation",
                F.col("operation_metrics.num_output_rows").alias("num_output_rows"))
    )


def commit_rate_by_day(history: DataFrame) -> DataFrame:
    """Per UTC day: commits, streaming commits and rows the stream appended."""
    streaming = F.col("operation") == F.lit(STREAMING_OPERATION)
    return history.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(streaming).alias("streaming_commits"),
        F.coalesce(
            F.sum(F.when(streaming, F.col("operation_metrics.num_output_rows"))), F.lit(0)
        ).cast("long").alias("rows_appended"),
    )


def history_of(spark: SparkSession, path: str, fmt: str = "parquet", n: int = 5) -> DataFrame:
    """The ``n`` newest commits of the table at ``path`` (Delta's log, or a stored history table)."""
    return table_history(read_history(spark, path, fmt), n)


def written_history(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest commits of a raw table that a stream wrote, in the shape of :func:`table_history`.

    Every row of such a table carries the time of its micro-batch; only that column is
    read.  Versions count the commits with rows from 0.
    """
    commits = table.groupBy(F.col("batch_time").alias("timestamp")).agg(F.count(F.lit(1)).alias("num_output_rows"))
    newest = commits.orderBy(F.desc("timestamp")).limit(n)
    place = F.row_number().over(Window.orderBy(F.desc("timestamp")))
    total = commits.agg(F.count(F.lit(1))).scalar()
    return newest.select((total - place).cast("long").alias("version"), "timestamp", F.lit(STREAMING_OPERATION).alias("operation"), "num_output_rows")

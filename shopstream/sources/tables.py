"""Batch access to the raw, window, history and catalog tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.schemas import TABLE_SCHEMAS

DEFAULT_FORMAT = "parquet"


def table_path(base_dir: str, name: str, fmt: str = DEFAULT_FORMAT) -> str:
    """Location of table ``name`` inside ``base_dir`` (``<name>.parquet`` for Parquet)."""
    base = base_dir.rstrip("/")
    return f"{base}/{name}.parquet" if fmt == "parquet" else f"{base}/{name}"


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Snapshot of the committed rows of a table (Parquet, or Delta when installed)."""
    return spark.read.format(fmt).load(path)


def load_table(spark: SparkSession, base_dir: str, name: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read one of the named tables from ``base_dir``."""
    return read_table(spark, table_path(base_dir, name, fmt), fmt)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns with its types (time columns come back as timestamps)."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_or_empty(spark: SparkSession, path: str, schema: T.StructType,
                  fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Read a table tolerantly: a path that does not exist gives an empty frame.

    Only a missing path is tolerated; every other read error propagates.
    """
    try:
        df = read_table(spark, path, fmt)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return conform(df, schema)


def load_named(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a named table with its declared schema."""
    return conform(load_table(spark, base_dir, name), TABLE_SCHEMAS[name])


def delta_history(spark: SparkSession, path: str) -> DataFrame:
    """The commit log of a Delta table in the shape of ``bronze_history``.

    ``DESCRIBE HISTORY`` gives maps of text; the streaming parameters and the
    output metrics are typed into the structs the history reports read.
    """
    log = spark.sql(f"DESCRIBE HISTORY delta.`{path}`")
    params, metrics = F.col("operationParameters"), F.col("operationMetrics")
    return log.select(
        F.col("version").cast("long").alias("version"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("operation"),
        F.struct(
            params.getItem("outputMode").alias("output_mode"),
            params.getItem("queryId").alias("query_id"),
            params.getItem("epochId").try_cast("long").alias("epoch_id"),
        ).alias("operation_parameters"),
        F.col("readVersion").cast("long").alias("read_version"),
        F.col("isolationLevel").alias("isolation_level"),
        F.col("isBlindAppend").alias("is_blind_append"),
        F.struct(
            metrics.getItem("numOutputRows").try_cast("long").alias("num_output_rows"),
            metrics.getItem("numAddedFiles").try_cast("long").alias("num_added_files"),
            metrics.getItem("numOutputBytes").try_cast("long").alias("num_output_bytes"),
        ).alias("operation_metrics"),
        F.col("engineInfo").alias("engine_info"),
    )


def read_history(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """Commit history of the raw table: Delta's own log, or a stored history table."""
    if fmt == "delta":
        return delta_history(spark, path)
    return conform(read_table(spark, path, fmt), TABLE_SCHEMAS["bronze_history"])

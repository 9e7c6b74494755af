"""Intermediate results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    The files outlive any executor, and Spark removes them when the frame is no
    longer referenced and its checkpoint cleaner is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

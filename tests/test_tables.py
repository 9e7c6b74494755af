"""Tolerant table loading."""

import pytest
from pyspark.errors import AnalysisException

from shopstream.schemas import SILVER_SCHEMA
from shopstream.sources.tables import load_or_empty, table_path


def test_missing_table_is_empty(spark, tmp_path):
    df = load_or_empty(spark, str(tmp_path / "nothing_here"), SILVER_SCHEMA)
    assert df.count() == 0
    assert df.schema == SILVER_SCHEMA


def test_present_table_is_read(spark, data_dir):
    df = load_or_empty(spark, table_path(f"{data_dir}/sf0.001", "silver_windows"), SILVER_SCHEMA)
    assert df.count() == 32
    assert dict(df.dtypes)["window_start"] == "timestamp"


def test_other_errors_propagate(spark, tmp_path):
    bad = tmp_path / "not_parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("this is not parquet")
    with pytest.raises(Exception) as info:
        load_or_empty(spark, str(bad), SILVER_SCHEMA).count()
    assert not isinstance(info.value, AnalysisException) or "PATH_NOT_FOUND" not in str(info.value)


def test_history_table_reads_with_its_schema(spark, data_dir):
    from shopstream.schemas import HISTORY_SCHEMA
    from shopstream.sources.tables import read_history

    df = read_history(spark, table_path(f"{data_dir}/sf0.001", "bronze_history"))
    assert df.schema == HISTORY_SCHEMA
    assert df.count() == 20


def test_history_of_a_stored_log(spark, data_dir):
    from shopstream.operators.history import history_of

    rows = history_of(spark, table_path(f"{data_dir}/sf0.001", "bronze_history")).collect()
    assert len(rows) == 5
    assert [r.version for r in rows] == sorted((r.version for r in rows), reverse=True)

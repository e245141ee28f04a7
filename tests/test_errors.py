"""Failures surface: missing inputs and broken streams raise instead of returning partial results."""

import pytest
from pyspark.errors import AnalysisException

from versadoc.plans import store
from versadoc.streaming import jobs


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        store.snapshot_read(spark, str(tmp_path / "nowhere")).collect()


def test_failing_stream_raises(spark, tmp_path):
    tables = tmp_path / "tables"
    # The log below lacks the columns the job reads, so the job must fail rather than return nothing.
    spark.createDataFrame([(1,)], "x int").write.parquet(str(tables / "doc_versions.parquet"))
    with pytest.raises(Exception):
        jobs.run_latest_documents(spark, str(tables), str(tmp_path / "job"))

"""Rows of workbooks stay in their tasks when the ingest joins them with tables of files."""

import pytest

from fuelstar.streaming import ingest


@pytest.fixture
def unknown_sizes(spark):
    """Without size estimates only joins that ask for it are broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_changed_files_are_found_in_place(unknown_sizes):
    raw = unknown_sizes.createDataFrame(
        [("a", 1, 0, 202501), ("b", 1, 0, 202501), ("a", 2, 1, 202501), ("a", 3, 2, 202501)],
        "file_path string, row_no long, batch_id long, period long")
    rows = ingest.rows_of_changed_files(raw, 1)
    assert "SortMergeJoin" not in _plan(rows)
    assert sorted((r.file_path, r.row_no) for r in rows.collect()) == [("a", 1), ("a", 2)]

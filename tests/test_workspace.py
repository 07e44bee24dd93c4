"""Run folders live under the session's shared checkpoint folder and never collide."""

from __future__ import annotations

from ledgerflow.workspace import new_run_dir, shared_dir, table_path


def test_run_folders_are_unique_and_shared(spark):
    base = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{base}/ledgerflow/job-") and b.startswith(f"{base}/ledgerflow/job-")


def test_table_path():
    assert table_path("/data/sales/", "revenue_records") == "/data/sales/revenue_records.parquet"

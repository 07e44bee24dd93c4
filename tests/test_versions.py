"""Versioned tables: publish in place, read the latest committed version, reruns change nothing."""

from __future__ import annotations

import os

import pytest

from ledgerflow.reports import sales
from ledgerflow.reports.text import merge_text_into_current
from ledgerflow.sinks.versions import current_version, publish, read_current
from ledgerflow.workspace import load
from tests.conftest import data_root


def test_publish_and_read_current(spark, tmp_path):
    root = f"{tmp_path}/t"
    assert current_version(spark, root) is None
    with pytest.raises(ValueError):
        read_current(spark, root)
    assert publish(spark.range(3), root) == 1
    assert publish(read_current(spark, root).where("id > 0"), root) == 2
    assert sorted(r["id"] for r in read_current(spark, root).collect()) == [1, 2]
    # A folder without its commit marker is not a version.
    os.makedirs(f"{root}/data/version=3")
    assert current_version(spark, root) == 2


def test_merging_twice_changes_nothing(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    records, text, listing = (load(spark, d, t) for t in ("revenue_records", "revenue_text", "landed_files"))
    root = f"{tmp_path}/current"
    publish(sales.latest_records(records), root)
    publish(merge_text_into_current(read_current(spark, root), text, listing), root)
    first = read_current(spark, root)
    publish(merge_text_into_current(first, text, listing), root)
    second = read_current(spark, root)
    assert current_version(spark, root) == 3
    cols = [c for c in first.columns if c != "origin"]
    assert first.select(cols).exceptAll(second.select(cols)).isEmpty()
    assert second.select(cols).exceptAll(first.select(cols)).isEmpty()

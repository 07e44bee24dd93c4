"""Shares that are kept up to date over several loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.refresh import take_in, taken_in, with_shares
from ledgerflow.reports.history import share_refresh_job
from tests.conftest import  rows_of_spark

SHARES = {"p": "of_p", "c": "of_c"}


def test_any_division_and_order_of_loads_gives_the_same_bits(spark, tmp_path):
    """Rows made up for the test."""
    rows = spark.range(400).selectExpr("id", "if(id % 11 = 0, null, id % 7) AS p", "if(id % 13 = 0, null, id % 3) AS c", "(id * 37 % 101) / 7 - 3 AS v").cache()
    results = []
    for i, parts in enumerate((["true"], ["id < 5", "id >= 5 AND id < 5", "id >= 5"], ["id % 3 = 1", "id % 3 = 0", "id % 3 = 2"])):
        for part in [*parts, parts[0]]:
            take_in(rows.where(part), f"{tmp_path}/{i}", part, ("p", "c"), "v")
        assert taken_in(spark, f"{tmp_path}/{i}") == parts
        results.append({tuple(r) for r in with_shares(spark, f"{tmp_path}/{i}", SHARES, "v").select("id", "of_p", "of_c").collect()})
    assert len(results[0]) == rows.where("p is not null AND c is not null").count() and results[0] == results[1] == results[2]


def test_a_load_touches_its_own_totals_only_and_can_be_repeated(spark, tmp_path):
    """Rows made up for the test."""
    schema, root = "id int, p string, c string, v double", str(tmp_path)
    take_in(spark.createDataFrame([(1, "a", "x", 1.0), (2, "b", "x", 2.0)], schema), root, "first", ("p", "c"), "v")
    second = spark.createDataFrame([(3, "a", "y", 3.0)], schema)
    # The second load stopped before its name was recorded: its rows and totals are there, but don't count.
    second.write.parquet(f"{root}/rows/load=2")
    spark.read.parquet(f"{root}/totals_p/load=1").write.parquet(f"{root}/totals_p/load=2")
    assert with_shares(spark, root, SHARES, "v").count() == 2
    take_in(second, root, "second", ("p", "c"), "v")
    assert [r.p for r in spark.read.parquet(f"{root}/totals_p/load=2").collect()] == ["a"]
    found = with_shares(spark, root, SHARES, "v").select("id", F.round("of_p", 6).alias("p"), F.round("of_c", 6).alias("c"))
    assert rows_of_spark(found) == {(1, 25.0, 33.333333): 1, (2, 100.0, 66.666667): 1, (3, 75.0, 100.0): 1}

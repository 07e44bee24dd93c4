"""The named sales transformations on hand-built rows, with ANSI mode on and off."""

from __future__ import annotations

import pytest
from ledgerflow.operators.aggregates import group_total, table_shape
from tests.fixtures import sales_small


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def by_id(df, *cols):
    return {r["Id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_group_total_and_shape(spark):
    df = sales_small(spark)
    got = {r["Category"]: (r["total"], r["n"]) for r in group_total(df, "Category", "Revenue", count_name="n").collect()}
    assert got == {"Home": (800.0, 3), "Office": (125.0, 2)}
    assert table_shape(df).first().asDict() == {"row_count": 5, "column_count": 11}
    ints = group_total(df, "Category", "Quantity").collect()
    assert sorted(r["total"] for r in ints) == [15, 33]

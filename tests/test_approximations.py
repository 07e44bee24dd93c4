"""Approximate reports stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.reports import sales
from ledgerflow.workspace import load
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ids_within_two_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    got = sales.approx_distinct_ids(spark, d).first()
    records = load(spark, d, "revenue_records")
    exact = records.select(F.count_distinct("Id")).first()[0]
    assert got["total_rows"] == records.count()
    assert abs(got["distinct_ids"] - exact) <= 0.02 * exact


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_products_per_country_within_five_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["Country"]: r["distinct_products"] for r in sales.approx_distinct_products_per_country(spark, d).collect()}
    exact = {
        r["Country"]: r["n"]
        for r in load(spark, d, "revenue_records").groupBy("Country").agg(F.count_distinct("Product").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        if n == 0:
            assert got[country] == 0
        else:
            assert abs(got[country] - n) <= 0.05 * n, country


@pytest.mark.parametrize("scale", SCALES)
def test_quantile_positions_within_one_percent(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["Category"]: r for r in sales.approx_revenue_quantiles_by_category(spark, d).collect()}
    values = {}
    for r in load(spark, d, "revenue_records").where(F.col("Category").isNotNull()).select("Category", "Revenue").collect():
        values.setdefault(r["Category"], [])
        if r["Revenue"] is not None:
            values[r["Category"]].append(r["Revenue"])
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat]["n"] == n
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = got[cat][name]
            if n == 0:
                assert v is None
                continue
            k = math.ceil(p * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            # Some position the value occupies (lo..hi) lies within 0.01 * n of the exact position k.
            assert hi >= lo and lo <= k + 0.01 * n and hi >= k - 0.01 * n, (cat, name)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_products_meet_the_support_rule(spark, scale):
    d = os.path.join(data_root(), scale)
    got = {r["Product"]: r for r in sales.frequent_products(spark, d).collect()}
    records = load(spark, d, "revenue_records").where(F.col("Product").isNotNull())
    n = records.count()
    exact = {r["Product"]: r["c"] for r in records.groupBy("Product").agg(F.count("*").alias("c")).collect()}
    for product, c in exact.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    for product, row in got.items():
        assert abs(row["est_rows"] - exact[product]) <= 0.001 * n
        assert math.isclose(row["share_pct"], row["est_rows"] / n * 100)

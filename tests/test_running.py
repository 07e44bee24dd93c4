"""Running totals over slices of a sorted table, with rows made up for the test."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.running import running


@pytest.mark.parametrize("keyed", [True, False])
def test_running_totals_over_several_slices(spark, keyed):
    rng = random.Random(1)
    rows = [("a" if i % 5 else "b", i, rng.randint(-9, 9)) for i in range(2000)]
    table = spark.createDataFrame(rng.sample(rows, len(rows)), "k string, at int, v int").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        total = {r["at"]: r.total for r in running(table, ["k"] * keyed, [F.col("at")], {"total": (F.sum, "v")}).collect()}
        top = {r["at"]: r.top for r in running(table, ["k"] * keyed, [F.col("at")], {"top": (F.max, "v")}, before=True).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for key in ("a", "b") if keyed else (None,):
        own = [r for r in rows if key in (None, r[0])]
        assert [total[r[1]] for r in own] == list(accumulate(r[2] for r in own))
        assert [top[r[1]] for r in own] == [None, *accumulate((r[2] for r in own), max)][:-1]

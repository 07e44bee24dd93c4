"""Properties: shares add up, results do not depend on partitioning, text parsing matches a plain Python parser."""

from __future__ import annotations

import glob
import math
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.functions.numeric import decimal_text
from ledgerflow.operators.aggregates import group_total
from ledgerflow.sinks.writers import write_table
from ledgerflow.workspace import load
from tests.conftest import data_root


def records(spark):
    return load(spark, os.path.join(data_root(), "sf0.001"), "revenue_records")


def test_totals_do_not_depend_on_partitioning(spark):
    df = records(spark)
    want = {r["Country"]: r["total"] for r in group_total(df.repartition(1), "Country", "Revenue").collect()}
    for parts in (3, 11):
        got = {r["Country"]: r["total"] for r in group_total(df.repartition(parts), "Country", "Revenue").collect()}
        assert got.keys() == want.keys()
        for k, v in got.items():
            assert (v is None and want[k] is None) or math.isclose(v, want[k], rel_tol=1e-9, abs_tol=1e-6)


_PLAIN_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    return float(t) if _PLAIN_DECIMAL.fullmatch(t) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.+-eE ,$x", max_size=8)), min_size=1, max_size=30))
def test_decimal_text_matches_python_parser(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(decimal_text("v")).collect()]
    want = [python_decimal(v) for v in values]
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w)) or (
            g is not None and w is not None and math.isinf(g) and math.isinf(w)
        )


def test_writes_stay_parallel_unless_one_file_is_asked_for(spark, tmp_path):
    df = records(spark).repartition(4)
    write_table(df, f"{tmp_path}/many", "json")
    write_table(df, f"{tmp_path}/one", "json", single_file=True)
    assert len(glob.glob(f"{tmp_path}/many/part-*")) == 4
    assert len(glob.glob(f"{tmp_path}/one/part-*")) == 1


def test_percentiles_and_dense_rank_against_brute_force(spark):
    from ledgerflow.operators.aggregates import dense_rank_desc, nearest_rank_percentiles

    rows = [(g, v) for g in (None, "a", "b") for v in (5.0, 1.0, 3.0, 3.0, None, 8.0, 2.0)] + [("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(3)
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    ordered = sorted([1.0, 2.0, 3.0, 3.0, 5.0, 8.0])
    want = (6, ordered[math.ceil(0.5 * 6) - 1], ordered[math.ceil(0.9 * 6) - 1])
    assert got == {None: want, "a": want, "b": want, "c": (0, None, None)}
    ranks = {(r["g"], r["v"]): r["dense_rank"] for r in dense_rank_desc(df, ["g"], "v").collect()}
    assert ranks[("a", 8.0)] == 1 and ranks[("a", 3.0)] == 3 and ranks[("a", 1.0)] == 5
    assert ranks[(None, 5.0)] == 2 and ranks[("a", None)] is None

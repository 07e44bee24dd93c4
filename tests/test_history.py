"""Versions of sales and past states."""

from __future__ import annotations

import time
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.history import restatement, version_history
from ledgerflow.reports import history
from ledgerflow.reports.sales import latest_records
from ledgerflow.sinks import parts
from ledgerflow.sinks.parts import TotalsDifferError, part_totals, publish_parts, read_published
from ledgerflow.workspace import load
from tests.conftest import assert_same_rows, duck, rows_of_spark, sf_dir


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "report,sql",
    [
        (history.sale_version_history, history.SALE_VERSION_HISTORY_SQL),
        (history.revenue_restatement, history.REVENUE_RESTATEMENT_SQL),
        (history.load_rollback_job, history.LOAD_ROLLBACK_SQL),
        (history.monthly_publish_job, history.MONTHLY_PUBLISH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_reports_match_sql(spark, report, sql, data_set):
    assert_same_rows(report(spark, sf_dir(data_set)), duck(sf_dir(data_set)), sql)


def test_current_versions_are_the_latest_records(spark):
    records = load(spark, sf_dir(), "revenue_records")
    current = version_history(records).where("is_current").withColumnRenamed("valid_from", "LoadedAt")
    assert rows_of_spark(current.select(records.columns)) == rows_of_spark(latest_records(records))


def test_last_restatement_equals_the_current_month(spark):
    records = load(spark, sf_dir(), "revenue_records")
    last = restatement(version_history(records)).groupBy("sale_month").agg(F.max(F.struct("known_month", "sales", "revenue")).alias("s"))
    now = latest_records(records).where("Date is not null").groupBy(F.trunc("Date", "month").alias("m")).agg(F.count("*"), F.coalesce(F.sum("Revenue"), F.lit(0.0)))
    assert {(r.sale_month, r.s.sales, round(r.s.revenue, 6)) for r in last.collect()} == {(m, n, round(v, 6)) for m, n, v in now.collect()}


def test_one_sale_with_most_versions_is_spread_and_numbered_through(spark):
    """Versions made up for the test: one sale has a third of all rows."""
    rows = spark.range(3000).selectExpr("if(id < 1000, 7, id) AS Id", "timestamp_seconds(id) AS LoadedAt", "id AS Revenue").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = version_history(rows).where("Id = 7").orderBy("version_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.version_no, r.Revenue) for r in found] == [(i + 1, i) for i in range(1000)]
    assert [r.valid_to for r in found] == [r.valid_from for r in found[1:]] + [None]


def test_only_changed_parts_are_written(spark, tmp_path):
    """Rows made up for the test."""
    schema = "k int, part string, v double"
    first = [(1, "a", 0.1), (2, "a", None), (3, "b", 0.2), (4, None, 5.0), (5, "gone", 1.0)]
    then = [(1, "a", None), (2, "a", 0.1), (3, "b", 0.2), (4, None, 5.0), (6, "new", 1.0)]
    for rows, changed in ((first, {"a", "b", None, "gone"}), (then, {"a", "gone", "new"}), (then, set()), ([], {"a", "b", None, "new"})):
        before = {p: p.stat().st_mtime_ns for p in tmp_path.glob("rows/*/*/*.parquet")}
        manifest = publish_parts(spark.createDataFrame(rows, schema), str(tmp_path), "part", "v").collect()
        assert {r.part for r in manifest if r.rewritten} == changed
        assert {r.part: r.rows for r in manifest if r.rows} == {p: sum(x[1] == p for x in rows) for p in {x[1] for x in rows}}
        assert sorted(map(str, read_published(spark, str(tmp_path)).select("k", "part", "v").collect())) == sorted(map(str, spark.createDataFrame(rows, schema).collect()))
        assert before.items() <= {p: p.stat().st_mtime_ns for p in tmp_path.glob("rows/*/*/*.parquet")}.items()


def test_rows_that_change_while_they_are_written_are_not_committed(spark, tmp_path):
    now = F.udf(time.time_ns, "long").asNondeterministic()
    with pytest.raises(TotalsDifferError):
        publish_parts(spark.range(50).select("id", F.lit("a").alias("part"), now().alias("v")), str(tmp_path), "part", "v")
    assert not list(tmp_path.glob("manifest/commits/*"))


def counted(df, seen):
    """The same rows; each adds 1 to ``seen`` whenever it is computed."""
    count = F.udf(lambda _: seen.add(1) or True, "boolean").asNondeterministic()
    return df.where(count(F.lit(1)))


def test_rows_are_read_once_for_their_totals_and_once_to_check_what_was_written(spark, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(parts, "part_totals", lambda df, *names: part_totals(counted(df, seen), *names))
    publish_parts(spark.range(30).selectExpr("id", "id % 3 AS part", "id / 7 AS v"), str(tmp_path), "part", "v")
    assert seen.value == 60


def test_each_publication_finds_the_current_sales_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(history, "latest_records", lambda df: counted(latest_records(df), seen))
    history.monthly_publish_job(spark, sf_dir()).collect()
    records = load(spark, sf_dir(), "revenue_records")
    before = records.where("LoadedAt < timestamp '2024-07-01 00:00:00+00:00'")
    assert seen.value == latest_records(before).count() + latest_records(records).count()


def test_totals_of_odd_parts(spark):
    """Rows made up for the test: no part, no value, zero, NaN and a row that comes twice."""
    rows = [(None, 1.5), (None, None), ("zero", 0.0), ("zero", -2.0), ("none", None), ("nan", float("nan")), ("nan", 1.0), ("twice", 0.1), ("twice", 0.1)]
    df = spark.createDataFrame(rows, "part string, v double").repartition(3)
    hashes = df.selectExpr("part", *[f"xxhash64({i}, part IS NULL, part, v IS NULL, v) AS h{i}" for i in (1, 2)]).collect()
    want = {p: [reduce(xor, (h[i] for h in hashes if h.part == p)) for i in (1, 2)] for p, _ in rows}
    found = part_totals(df, "part", "v").collect()
    assert {r.part: [r.digest1, r.digest2] for r in found} == want
    assert {r.part: (r.rows, str(r.total)) for r in found} == {None: (2, "1.5"), "zero": (2, "-2.0"), "none": (1, "None"), "nan": (2, "nan"), "twice": (2, "0.2")}
    assert part_totals(df.where("false"), "part", "v").isEmpty()

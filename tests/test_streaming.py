"""Streaming jobs over several files, stopped and restarted, end equal to the batch answers."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.reports import sales
from ledgerflow.streaming import jobs
from ledgerflow.workspace import load
from tests.conftest import data_root


@pytest.fixture(scope="module")
def records(spark):
    return load(spark, os.path.join(data_root(), "odd"), "revenue_records")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def close_rows(got, want, keys, value, tol=1e-6):
    """Same keys (NULL keys included) and values within ``tol``."""
    w = want.withColumnRenamed(value, "_want")
    cond = [got[k].eqNullSafe(w[k]) for k in keys]
    j = got.join(w, cond, "full_outer")
    bad = j.where(
        (F.col(value).isNull() != F.col("_want").isNull())
        | (F.abs(F.col(value) - F.col("_want")) > tol)
    )
    return got.count() == want.count() and bad.isEmpty()


def stream_in_two_runs(spark, records, tmp_path, job):
    """Run ``job`` over half the files, stop, add the rest, run again with the same checkpoint."""
    staging = f"{tmp_path}/staging"
    records.repartition(4, F.xxhash64(*records.columns)).write.parquet(staging)
    files = sorted(glob.glob(f"{staging}/part-*.parquet"))
    source = f"{tmp_path}/source"
    os.makedirs(source)
    for f in files[:2]:
        os.rename(f, f"{source}/{os.path.basename(f)}")
    out, ck = f"{tmp_path}/out", f"{tmp_path}/ck"
    job(jobs.read_stream(spark, source, records.schema, files_per_trigger=1), out, ck)
    for f in files[2:]:
        os.rename(f, f"{source}/{os.path.basename(f)}")
    result = job(jobs.read_stream(spark, source, records.schema, files_per_trigger=1), out, ck)
    # A third run with nothing new changes nothing.
    again = job(jobs.read_stream(spark, source, records.schema, files_per_trigger=1), out, ck)
    assert same_rows(result, again)
    return result


def test_product_totals_after_restart(spark, records, tmp_path):
    got = stream_in_two_runs(spark, records, tmp_path, jobs.stream_product_totals)
    want = records.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales"))
    assert close_rows(got, want, ["Product"], "TotalSales")


def test_dedup_after_restart(spark, records, tmp_path):
    got = stream_in_two_runs(spark, records, tmp_path, jobs.stream_dedup_records)
    assert same_rows(got, records.dropDuplicates())


def test_latest_per_id_after_restart(spark, records, tmp_path):
    got = stream_in_two_runs(spark, records, tmp_path, jobs.stream_latest_per_id)
    assert same_rows(got, sales.latest_records(records))


def test_unit_ratios_after_restart(spark, records, tmp_path):
    got = stream_in_two_runs(spark, records, tmp_path, jobs.stream_unit_ratios)
    assert got.count() == records.count()


def test_category_month_totals_after_restart(spark, records, tmp_path):
    got = stream_in_two_runs(spark, records, tmp_path, jobs.stream_category_month_totals)
    want = sales.monthly_category_totals(records)
    keys = ["Category", "Year", "Month", "quantity", "row_count"]
    assert close_rows(got, want, keys, "revenue")


def test_replayed_batch_leaves_log_unchanged(spark, records, tmp_path):
    log = f"{tmp_path}/log"
    batch = records.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales"))
    writer = jobs._log_batch(log)
    writer(batch, 0)
    writer(batch, 0)
    current = jobs.current_rows(spark, log, ["Product"], batch.schema)
    assert same_rows(current, batch)


LOAD_SCHEMA = "Id long, Revenue double, LoadedAt timestamp"


def test_load_windows_close_with_the_watermark_and_drop_late_rows(spark, tmp_path):
    import datetime as dt

    t0 = dt.datetime(2024, 5, 1, 0, 0, 0)

    def at(h, m=0):
        return t0 + dt.timedelta(hours=h, minutes=m)

    schema = spark.createDataFrame([], LOAD_SCHEMA).schema
    source, out, ck = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ck"
    os.makedirs(source)

    def arrive(name, rows):
        spark.createDataFrame(rows, LOAD_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        os.rename(glob.glob(f"{tmp_path}/{name}/part-*.parquet")[0], f"{source}/{name}.parquet")

    def run():
        got = jobs.stream_load_windows(jobs.read_stream(spark, source, schema, files_per_trigger=1), out, ck)
        return {r["window_start"]: (r["loads"], r["revenue"]) for r in got.collect()}

    arrive("a", [(1, 10.0, at(0, 5)), (2, 5.0, at(0, 50)), (3, 1.0, at(1, 10)), (4, 2.0, at(5, 0))])
    first = run()
    # Later: one row far behind the watermark (dropped), one that moves event time forward.
    arrive("b", [(5, 100.0, at(0, 30)), (6, 3.0, at(9, 0))])
    second = run()
    assert set(first) <= set(second)
    assert second[at(0)] == (2, 15.0)
    assert second[at(1)] == (1, 1.0)
    assert second[at(5)] == (1, 2.0)
    # The newest window is still open: the watermark has not passed its end.
    assert at(9) not in second
    assert run() == second


def test_text_quarantine_after_restart(spark, tmp_path):
    from ledgerflow.operators.cleanse import cleanse_text

    text = load(spark, os.path.join(data_root(), "odd"), "revenue_text")
    got = stream_in_two_runs(spark, text, tmp_path, jobs.stream_text_quarantine)
    want = cleanse_text(text)
    assert got.count() == text.count()
    assert same_rows(got.select(*want.columns), want)


def test_compacted_log_reads_the_same_rows(spark, records, tmp_path):
    log = f"{tmp_path}/log"
    schema = records.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales")).schema
    halves = records.randomSplit([0.5, 0.5], seed=3)
    write = jobs._log_batch(log)
    running = None
    for batch_id, part in enumerate(halves):
        running = part if running is None else running.unionByName(part)
        write(running.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales")), batch_id)
        if batch_id == 0:
            assert jobs.compact_log(spark, log, ["Product"], schema) == 1
    after = jobs.current_rows(spark, log, ["Product"], schema)
    want = records.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales"))
    assert close_rows(after, want, ["Product"], "TotalSales")
    assert jobs.compact_log(spark, log, ["Product"], schema) == 2
    assert close_rows(jobs.current_rows(spark, log, ["Product"], schema), want, ["Product"], "TotalSales")


SALE_SCHEMA = "Id long, Revenue double, Date date"


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def time_zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sale_days_finalize_after_the_lateness_allowance(spark, tmp_path, time_zone):
    import datetime as dt

    def day(n):
        return dt.date(2024, 1, 1) + dt.timedelta(days=n)

    schema = spark.createDataFrame([], SALE_SCHEMA).schema
    source, out, ck = f"{tmp_path}/src", f"{tmp_path}/out", f"{tmp_path}/ck"
    os.makedirs(source)

    def arrive(name, rows):
        spark.createDataFrame(rows, SALE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/{name}")
        os.rename(glob.glob(f"{tmp_path}/{name}/part-*.parquet")[0], f"{source}/{name}.parquet")

    def run():
        got = jobs.stream_sale_day_windows(jobs.read_stream(spark, source, schema, files_per_trigger=1), out, ck)
        return {r["sale_date"]: (r["rows"], r["revenue"]) for r in got.collect()}

    arrive("a", [(1, 10.0, day(0)), (2, 5.0, day(0)), (3, 1.0, day(1)), (4, 2.0, day(10))])
    run()
    # A late row for day 1, more than three days behind day 10, is dropped; day 20 moves time on.
    arrive("b", [(5, 100.0, day(1)), (6, 7.0, day(20))])
    got = run()
    assert got[day(0)] == (2, 15.0)
    assert got[day(1)] == (1, 1.0)
    assert got[day(10)] == (1, 2.0)
    assert day(20) not in got


def test_stream_over_a_folder_that_is_still_empty(spark, records, tmp_path):
    source = f"{tmp_path}/later"
    os.makedirs(source)
    got = jobs.stream_unit_ratios(jobs.read_stream(spark, source, records.schema), f"{tmp_path}/o", f"{tmp_path}/c")
    assert got.count() == 0
    records.coalesce(1).write.parquet(f"{tmp_path}/staged")
    os.rename(glob.glob(f"{tmp_path}/staged/part-*.parquet")[0], f"{source}/first.parquet")
    got = jobs.stream_unit_ratios(jobs.read_stream(spark, source, records.schema), f"{tmp_path}/o", f"{tmp_path}/c")
    assert got.count() == records.count()

"""Readers and writers on small files built by each test in its own temporary folder."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerflow.sinks import writers
from ledgerflow.sinks.writers import convert_format, read_written, write_table
from tests.fixtures import sales_small

HEADER = "Id,Product,Category,Date,Revenue,Quantity,Weight,Color,Manufacturer,Country,Rating"


def csv_lines(rows):
    return [HEADER] + [",".join("" if v is None else str(v) for v in r) for r in rows]


def write_text(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if lines else ""))


def records(rows):
    names = HEADER.split(",")
    return [{k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in zip(names, r)} for r in rows]


# Made-up awkward values for the round trip: padding, empty text, quotes, a newline, non-ASCII and
# decomposed Unicode, and microsecond timestamps.
AWKWARD = [
    (1, "  padded  ", "", dt.datetime(2024, 2, 29, 23, 59, 59, 123456), 0.1 + 0.2, dt.date(2021, 1, 1)),
    (2, None, 'say "hi", ok', dt.datetime(2021, 1, 1, 0, 0, 0, 1), -0.0, None),
    (3, "line\nbreak", "Café Zürich", None, 1e-300, dt.date(2024, 12, 31)),
    (3, "line\nbreak", "Café Zürich", None, 1e-300, dt.date(2024, 12, 31)),
]
AWKWARD_SCHEMA = "id int, a string, b string, ts timestamp, x double, d date"


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_exact_round_trip(spark, tmp_path, fmt):
    df = spark.createDataFrame(AWKWARD, AWKWARD_SCHEMA)
    write_table(df, f"{tmp_path}/out", fmt)
    back = read_written(spark, f"{tmp_path}/out", fmt, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_single_file_replaces_previous_write(spark, tmp_path):
    df = sales_small(spark)
    write_table(df, f"{tmp_path}/one", "json", single_file=True)
    write_table(df.limit(2), f"{tmp_path}/one", "json", single_file=True)
    parts = glob.glob(f"{tmp_path}/one/part-*")
    assert len(parts) == 1
    assert read_written(spark, f"{tmp_path}/one", "json", df.schema).count() == 2


def test_convert_format_keeps_rows(spark, tmp_path):
    sales_small(spark).write.parquet(f"{tmp_path}/src.parquet")
    out = convert_format(spark, f"{tmp_path}/src.parquet", f"{tmp_path}/dst", "json")
    assert out.exceptAll(sales_small(spark)).isEmpty() and out.count() == 5


def test_csv_rejects_nested_columns(spark, tmp_path):
    df = sales_small(spark).withColumn("tags", F.array(F.lit("a")))
    with pytest.raises(Exception):
        write_table(df, f"{tmp_path}/nested", "csv")

"""Reads, chains and ranks that must not lose or swap data."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerflow.reports import sales
from ledgerflow.sinks.writers import read_written, write_table
from ledgerflow.sources.json_bodies import records as json_records
from ledgerflow.sources.json_bodies import with_layout


def test_every_manufacturer_gets_a_rank(spark, tmp_path):
    rows = [(f"m{i % 40}", dt.date(2023, 1, 1), 0.1 * i) for i in range(4000)]
    table = spark.createDataFrame(rows, "Manufacturer string, Date date, Revenue double").repartition(16)
    table.write.parquet(f"{tmp_path}/revenue_records.parquet")
    ranks = [r.dense_rank for r in sales.manufacturer_yearly_rank(spark, str(tmp_path)).collect()]
    assert len(ranks) == 40 and None not in ranks


def test_json_bodies_are_judged_by_their_whole_text(spark):
    """Bodies made up for the test, some damaged on purpose."""
    bodies = ['{"Id":1}] junk', '{"Id":1},"x"] junk', '{"Id":1}', '[{"Id":1}]]', '{"Id":1}\n{"Id":2}', '{"Id":1', '"text"']
    table = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    assert [r.layout for r in with_layout(table).orderBy("doc_id").collect()] == ["invalid", "invalid", "object", "invalid", "lines", "invalid", "invalid"]


def test_json_fields_of_another_type_are_null(spark):
    body = '[{"Tags":[1,2],"Shipping":{"Carrier":"x","Days":"3"}},{"Tags":["a"],"Shipping":[1]},{"Tags":[],"Shipping":{"Days":3}}]'
    found = json_records(spark.createDataFrame([(1, body)], "doc_id long, body string")).orderBy("record_label").collect()
    assert [r.Tags for r in found] == [None, ["a"], []]
    assert [r.Shipping and tuple(r.Shipping) for r in found] == [("x", None), None, (None, 3)]


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_tells_null_from_every_text(spark, tmp_path, columns):
    texts = ["\\N", "", " ", None, '"', '""', "a,b", "x\ny", "\\", "#", "null"]
    table = spark.createDataFrame([(t, None)[:columns] for t in texts], "a string, b string" if columns == 2 else "a string")
    write_table(table, f"{tmp_path}/out", "csv")
    back = read_written(spark, f"{tmp_path}/out", "csv", table.schema)
    assert sorted(map(repr, (r.a for r in back.collect()))) == sorted(map(repr, texts))

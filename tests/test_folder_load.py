"""Loading whole landing folders against a plain reading with Python's own csv and json modules."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerflow.functions.text import PANDAS_NA_TOKENS
from ledgerflow.reports.landing import folder_load_job
from ledgerflow.sources.csv_bodies import csv_records, sales_fields
from ledgerflow.sources.folders import LOADED_FIELDS, load_folders
from ledgerflow.workspace import load
from tests.conftest import sf_dir

LITERAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def number(value, whole: bool):
    if isinstance(value, str):
        value = value.strip(" ")
        value = Decimal(value) if LITERAL.fullmatch(value) else None
    if value is None or isinstance(value, bool):
        return None
    if not whole:
        return float(value)
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


def csv_rows(body: str):
    records = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
    names = [n.lower() for n in records[0]] if records else []
    for record in records[1:]:
        if len(record) <= len(names):
            found = {n: v for n, v in zip(names, record, strict=False) if v not in PANDAS_NA_TOKENS}
            yield [found.get(c.lower()) if t == "string" else number(found.get(c.lower()), t == "bigint") for c, t in LOADED_FIELDS.items()]


def json_rows(body: str):
    try:
        found = json.loads(body)
    except ValueError:
        try:
            found = [json.loads(line) for line in body.splitlines() if line.strip()]
        except ValueError:
            return
    if isinstance(found, dict):
        columns = found and all(isinstance(v, dict) for v in found.values())
        labels = list(dict.fromkeys(k for v in found.values() for k in v)) if columns else []
        found = [{c: v.get(k) for c, v in found.items()} for k in labels] if columns else [found]
    for r in found:
        if isinstance(r, dict):
            whole = {c: r.get(c) if isinstance(r.get(c), int) else None for c in ("Id", "Quantity")}
            yield [
                (r.get(c) if isinstance(r.get(c), str) else None) if t == "string" else number((r | whole).get(c), t == "bigint")
                for c, t in LOADED_FIELDS.items()
            ]


def expected(spark, data_dir: str) -> Counter:
    kept = defaultdict(list)
    folders = set()
    for f in load(spark, data_dir, "landed_files").collect():
        folder, kind = f.folder.removesuffix("/"), f.name.rpartition(".")[2].lower()
        folders.add(folder)
        if "/" not in f.name and f.name[0] not in "._" and f.size_bytes > 0 and kind in ("json", "csv", "parquet"):
            kept[folder].append((("json", "csv", "parquet").index(kind), kind, f.file_id))
    bodies = {"csv": defaultdict(list), "json": defaultdict(list), "parquet": defaultdict(list)}
    for r in load(spark, data_dir, "csv_docs").collect():
        bodies["csv"][r.file_id] += csv_rows(r.body)
    for r in load(spark, data_dir, "json_docs").collect():
        bodies["json"][r.file_id] += json_rows(r.body)
    for r in load(spark, data_dir, "revenue_records").collect():
        bodies["parquet"][r.file_id].append([r[c] if c != "Date" or r.Date is None else r.Date.isoformat() for c in LOADED_FIELDS])
    return Counter(
        (folder, file_id, kind, *row)
        for folder, files in kept.items() for order, kind, file_id in files if order == min(files)[0]
        for row in bodies[kind][file_id]
    )


@pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01", "odd"])
def test_every_folder_gives_the_rows_of_a_plain_reading(spark, data_set):
    found = folder_load_job(spark, sf_dir(data_set))
    assert found.columns == ["folder", "file_id", "format", *LOADED_FIELDS]
    assert Counter(map(tuple, found.collect())) == expected(spark, sf_dir(data_set))


def test_what_gives_no_rows_is_listed(spark, tmp_path):
    """File bodies made up for the test, some of them damaged on purpose."""
    listing = spark.createDataFrame(
        [(1, "a/", "x.csv", 9), (2, "a", "y.json.txt", 9), (3, "b", "x.json", 9), (4, "b", "y.JSON", 9), (5, "c/", "_SUCCESS", 0), (6, "d", "t.parquet", 9)],
        "file_id long, folder string, name string, size_bytes long",
    )
    text = 'id,Product,Extra\r\n1,"a ""b"",\r\nc",x\r\n\r\n2.0,NA\r\n3,x,y,z\r\n4e0,"open,\n'
    csv_files = spark.createDataFrame([(1, text), (6, "Id\n9\n")], "file_id long, body string")
    json_files = spark.createDataFrame([(3, '{"Id": 5}'), (4, "[1, 2]")], "file_id long, body string")
    records = load(spark, sf_dir(), "revenue_records").limit(0)
    done = load_folders(listing, csv_files, json_files, records, str(tmp_path))
    assert sorted((r.file_id, r.Id, r.Product) for r in done.rows.collect()) == [(1, 1, 'a "b",\r\nc'), (1, 2, None), (1, 4, "open,\n"), (3, 5, None)]
    assert [tuple(r) for r in done.rejected_records.collect()] == [("a", 1, 3, "3,x,y,z")]
    assert [r.folder for r in done.unreadable_folders.collect()] == ["c"]
    assert [tuple(r) for r in done.empty_documents.collect()] == [("b", 4, "array")]


@pytest.mark.parametrize("body", ["", "\n\n", "Id,Product\n", "Id,Product", ",\n,\n", '"a"x,b\n"1"2,3', "a,b\n" + '"""",' * 2 + "\n", 'a\n"' + '""' * 20_000 + '"'])
def test_records_equal_those_of_the_csv_module(spark, body):
    found = csv_records(spark.createDataFrame([(1, body)], "file_id long, body string")).orderBy("record_no").collect()
    assert [r.fields for r in found] == [r for r in csv.reader(io.StringIO(body, newline="")) if r][1:]


def test_whole_numbers(spark):
    values = ["7", " -7.0 ", "7e2", "7.5", "9223372036854775807", "9223372036854775808", "1e40", "", "x", "+.0"]
    body = "n\n" + "\n".join(f'"{v}"' for v in values)
    rows = sales_fields(csv_records(spark.createDataFrame([(1, body)], "file_id long, body string")), {"n": "bigint"})
    assert [r.n for r in rows.collect()] == [7, -7, 700, None, 2**63 - 1, None, None, None, None, 0]

"""One schema from many files against a plain count with Python's own csv and json modules."""

from __future__ import annotations

import csv
import io
import json
from collections import Counter, defaultdict

import pytest

from ledgerflow.functions.text import PANDAS_NA_TOKENS
from ledgerflow.reports.landing import landed_schema_union
from ledgerflow.sources.schema_union import field_votes, merged_schema
from ledgerflow.workspace import load
from tests.conftest import sf_dir
from tests.test_folder_load import LITERAL


def kind(value) -> str | None:
    if isinstance(value, (list, dict)):
        return "nested"
    if value is None or value in PANDAS_NA_TOKENS:
        return None
    if isinstance(value, bool):
        return "text"
    text = str(value).strip(" ")
    if text.lstrip("+-").isdigit() and LITERAL.fullmatch(text) and -(2**63) <= int(text) < 2**63:
        return "whole"
    return "decimal" if LITERAL.fullmatch(text) else "text"


def json_records(body: str) -> list:
    try:
        found = json.loads(body)
    except ValueError:
        try:
            return [json.loads(line) for line in body.splitlines() if line.strip()]
        except ValueError:
            return []
    if isinstance(found, dict) and found and all(isinstance(v, dict) for v in found.values()):
        labels = dict.fromkeys(k for v in found.values() for k in v)
        return [{c: v.get(k) for c, v in found.items()} for k in labels]
    return found if isinstance(found, list) else [found]


@pytest.mark.parametrize("data_set", ["sf0.001", "sf0.01", "odd"])
def test_columns_and_counts_equal_a_plain_count(spark, data_set):
    counts = defaultdict(Counter)
    for r in load(spark, sf_dir(data_set), "csv_docs").collect():
        records = [x for x in csv.reader(io.StringIO(r.body, newline="")) if x]
        names = [n.lower() for n in records[0]] if records else []
        for name in names:
            counts[name]["csv_files"] += 1
        for record in records[1:]:
            for name, value in zip(names, record, strict=False) if len(record) <= len(names) else ():
                counts[name][kind(value)] += 1
    for r in load(spark, sf_dir(data_set), "json_docs").collect():
        records = [x for x in json_records(r.body) if isinstance(x, dict)]
        for name in {k.lower() for x in records for k in x}:
            counts[name]["json_files"] += 1
        for x in records:
            for name, value in x.items():
                counts[name.lower()][kind(value)] += 1
    found = {r.column_name: tuple(r)[1:-1] for r in landed_schema_union(spark, sf_dir(data_set)).collect()}
    assert found == {n: tuple(c[k] for k in ("csv_files", "json_files", "whole", "decimal", "nested", "text")) for n, c in counts.items()}


def test_types_widen_by_rule(spark):
    """Files made up for the test."""
    csv_files = spark.createDataFrame([(1, "A,b,c,d,e\n1,2.5,x,NA,\n-7,3\n"), (2, "a,f\n"), (3, "")], "file_id long, body string")
    json_files = spark.createDataFrame([(4, '{"b": 3, "c": [1], "g": {"x": 1}, "h": true, "e": null}\n{"a": "9223372036854775808", "i": 3.0}')], "file_id long, body string")
    found = {r.column_name: r.merged_type for r in merged_schema(field_votes(csv_files, json_files)).collect()}
    assert found == {"a": "double", "b": "double", "c": "string", "d": None, "e": None, "f": None, "g": "nested", "h": "string", "i": "double"}

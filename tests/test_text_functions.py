"""Strict text typing: decimal literals, ISO dates, cleansing rules and name normalization."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions.numeric import decimal_text, digits_bigint, integer_text
from ledgerflow.functions.temporal import iso_text_to_timestamp
from ledgerflow.functions.text import normalized_name
from ledgerflow.operators.cleanse import cleanse_text
from ledgerflow.sources.json_bodies import records, with_layout


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_decimal_literals(spark):
    got = one_col(spark, [" 3.0 ", "1e2", "-.5", "+7.", "1,234", "$5", "NaN", "oops", "", None, "1.2.3"], decimal_text)
    assert got == [3.0, 100.0, -0.5, 7.0, None, None, None, None, None, None, None]


def test_integer_and_id_text(spark):
    assert one_col(spark, ["3", "3.0", "3.5", "99999999999", "-2", None], integer_text) == [3, 3, None, None, -2, None]
    assert one_col(spark, ["007", " 12 ", "-1", "99999999999999999999", "1e3"], digits_bigint) == [7, 12, None, None, None]


def test_iso_dates_only(spark):
    got = one_col(
        spark,
        ["2023-01-15", "2024-02-29", "2023-02-29", "2023-01-15 10:30:00", "2023-01-15T10:30:00.123456",
         "2023-01-15 24:00:00", "15-Jan-2023", "01/15/2023", "2023-1-5", "NA", "", None, " 2023-03-01 "],
        iso_text_to_timestamp,
    )
    assert got == [
        dt.datetime(2023, 1, 15), dt.datetime(2024, 2, 29), None, dt.datetime(2023, 1, 15, 10, 30),
        dt.datetime(2023, 1, 15, 10, 30, 0, 123456), None, None, None, None, None, None, None,
        dt.datetime(2023, 3, 1),
    ]


def test_name_key(spark):
    # "Cafe\u0301" is the decomposed spelling of "Café".
    got = one_col(spark, [" Lamp ", "LAMP", "Cafe\u0301", "Café", None], normalized_name)
    assert got == ["lamp", "lamp", "café", "café", None]


def test_cleanse_rules(spark):
    cols = "file_id long, line_no int, Id string, Product string, Category string, Date string, Revenue string, Quantity string, Weight string, Color string, Manufacturer string, Country string, Rating string"
    rows = [
        (1, 2, " 0042 ", " Lamp ", "Home", "2023-01-15", "10.5", "3.0", "2", "Red", "M", " US ", "NA"),
        (1, 3, "12", "Mug", None, "2023-02-30", "5", "1", "1", None, None, None, None),
        (1, 4, "13", "Mug", "", "2023-02-01", "1,000", "1", "1", None, None, None, None),
        (1, 5, "x1", "Mug", "null", "bad", "bad", "bad", "bad", None, None, None, None),
        (1, 6, "14", "Cafe\u0301", "NULL", None, None, "2147483648", None, None, None, None, "<NA>"),
    ]
    out = {r["line_no"]: r for r in cleanse_text(spark.createDataFrame(rows, cols)).collect()}
    ok = out[2]
    assert (ok["status"], ok["Id"], ok["Product"], ok["Date"], ok["Quantity"], ok["Country"], ok["Rating"]) == (
        "ok", 42, "Lamp", dt.date(2023, 1, 15), 3, "US", None)
    assert (out[3]["status"], out[3]["reason"], out[3]["Id"]) == ("quarantine", "Date", None)
    assert (out[4]["reason"], out[4]["Category"]) == ("Revenue", None)
    assert out[5]["reason"] == "Id"
    assert (out[6]["reason"], out[6]["Product"]) == ("Quantity", "Café")


# Made-up JSON bodies, one per layout, plus a truncated one and a blank one.
BODIES = [
    (1, '[{"Id": 1, "Product": "A", "Revenue": 1.5}, 7, {"Id": 2, "Revenue": "2.5"}]'),
    (2, '{"Id": 3, "Product": "B", "Quantity": 4, "Tags": ["x"], "Shipping": {"Carrier": "C", "Days": 2}}'),
    (3, '{"Id": 4}\n\n{"Id": 5, "Revenue": "oops"}\n'),
    (4, '{"Id": {"0": 6, "1": 7}, "Product": {"0": "D"}}'),
    (5, '[{"Id": 8}, {"Id"'),
    (6, "   \n"),
]


def test_json_layouts_and_records(spark):
    docs = spark.createDataFrame(BODIES, "doc_id long, body string")
    layouts = {r["doc_id"]: (r["layout"], r["record_count"]) for r in with_layout(docs).collect()}
    assert layouts == {1: ("array", 3), 2: ("object", 1), 3: ("lines", 2), 4: ("columns", 2), 5: ("invalid", 0), 6: ("empty", 0)}
    got = {(r["doc_id"], r["record_label"]): r for r in records(docs).collect()}
    assert sorted(got) == [(1, "0"), (1, "2"), (2, "0"), (3, "0"), (3, "1"), (4, "0"), (4, "1")]
    assert got[(1, "2")]["Revenue"] == 2.5 and got[(1, "0")]["Product"] == "A"
    assert got[(2, "0")]["Tags"] == ["x"] and got[(2, "0")]["Shipping"]["Days"] == 2
    assert got[(3, "1")]["Id"] == 5 and got[(3, "1")]["Revenue"] is None
    assert (got[(4, "1")]["Id"], got[(4, "1")]["Product"], got[(4, "0")]["Product"]) == (7, None, "D")

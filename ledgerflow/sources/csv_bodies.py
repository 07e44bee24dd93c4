"""CSV files held as text: records and their fields, each file read by its own header.

Files of one folder may order or name their columns differently, so every record is
read by the names in the first line of its own file, never by position.  Records are
told apart by patterns that know quoted fields, which may hold commas, line breaks and
doubled quotes.  Everything runs in the JVM, one file per row, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import decimal_text, whole_number_text
from ledgerflow.functions.text import PANDAS_NA_TOKENS
from ledgerflow.operators.parallelism import spread

# A quoted field (open to the end of the file if its quote is never closed) or plain text.
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
_FIELD = rf'(?:"[^"]*+(?:""[^"]*+)*+(?:"|\z){_PLAIN}|{_PLAIN})'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def record_texts(body: Column) -> Column:
    """The records of a file as text, header first; empty lines don't count."""
    return F.filter(F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0)), lambda r: r != "")


def record_fields(record: Column) -> Column:
    """The fields of one record, without their quotes."""
    quoted = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)

    # With a comma in front of each field, no match is empty and none is skipped.
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), F.lit(1)), unquoted)


def csv_headers(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """``keep`` and the column names, in lower case, of every file that has a header, with or without records."""
    first = spread(files.select(*keep, body)).select(*keep, F.get(record_texts(F.col(body)), F.lit(0)).alias("_first"))
    return first.where("_first is not null").select(*keep, F.transform(record_fields(F.col("_first")), F.lower).alias("names"))


def csv_records(files: DataFrame, body: str = "body", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per record: ``keep``, record_no (from 1), record (as written), names, fields, is_rejected.

    ``names`` holds the file's column names in lower case.  A record with more fields
    than names is rejected: which of its fields belongs to which name can't be known.
    """
    texts = spread(files.select(*keep, body)).select(*keep, record_texts(F.col(body)).alias("_texts"))
    named = texts.where(F.size("_texts") > 1).select(
        *keep, F.transform(record_fields(F.element_at("_texts", 1)), F.lower).alias("names"), "_texts"
    )
    records = named.select(*keep, "names", F.posexplode("_texts").alias("record_no", "record")).where("record_no > 0")
    split = records.withColumn("fields", record_fields(F.col("record")))
    return split.withColumn("is_rejected", F.size("fields") > F.size("names"))


def named_field(name: str) -> Column:
    """The field of a :func:`csv_records` row under ``name``, case ignored; NULL if the file or the record lacks it."""
    place = F.array_position("names", name.lower())
    return F.when(place > 0, F.get("fields", (place - 1).cast("int")))


def sales_fields(records: DataFrame, types: dict[str, str], keep: tuple[str, ...] = ("file_id",), tokens=PANDAS_NA_TOKENS) -> DataFrame:
    """Typed columns from :func:`csv_records` rows, rejected ones left out.

    ``tokens`` are missing values.  A ``double`` is a decimal literal, a ``bigint`` one
    without a fraction; text that is neither gives NULL.  ``string`` columns stay as
    written.
    """
    texts = records.where(~F.col("is_rejected")).select(*keep, *[named_field(name).alias(name) for name in types])

    def typed(name: str, kind: str) -> Column:
        value = F.when(~F.col(name).isin(*tokens), F.col(name))
        return {"double": decimal_text, "bigint": whole_number_text, "string": lambda v: v}[kind](value)

    return texts.select(*keep, *[typed(name, kind).alias(name) for name, kind in types.items()])

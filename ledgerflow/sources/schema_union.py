"""One schema for many files, so that reading them together loses no column and no value.

Every value votes for the narrowest type that can hold it; a column gets the narrowest
type above all votes (bigint, then double, else string; nested only if every value is).
Votes are counts, so they can be added up in any order and kept for files already seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import DECIMAL_LITERAL
from ledgerflow.functions.text import PANDAS_NA_TOKENS
from ledgerflow.sources.csv_bodies import csv_headers, csv_records
from ledgerflow.sources.json_bodies import record_maps

KINDS = ("whole", "decimal", "nested", "text")


def text_kind(value: Column, tokens=PANDAS_NA_TOKENS) -> Column:
    """``whole``, ``decimal`` or ``text``; NULL for a missing value."""
    trimmed = F.trim(value)
    whole = trimmed.rlike(r"^[+-]?[0-9]+$") & trimmed.try_cast("bigint").isNotNull()
    return F.when(~value.isin(*tokens), F.when(whole, "whole").when(trimmed.rlike(DECIMAL_LITERAL), "decimal").otherwise("text"))


def _json_kind(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", text_kind(F.try_variant_get(value, "$", "string")))
        .when(kind.rlike("^(ARRAY|OBJECT|STRUCT)"), "nested").when(kind == "BIGINT", "whole")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "decimal").when(kind != "VOID", "text")
    )


def field_votes(csv_files: DataFrame, json_files: DataFrame) -> DataFrame:
    """Per column name in lower case: csv_files, json_files and a count of values of each kind.

    Both tables hold one file per row (``file_id, body``).
    """
    headers = csv_headers(csv_files).select(F.explode(F.array_distinct("names")).alias("column_name"))
    cells = csv_records(csv_files).where("NOT is_rejected").select(F.explode(F.arrays_zip("names", "fields")).alias("c"))
    fields = record_maps(json_files, keep=("file_id",)).select("file_id", F.explode("rec").alias("name", "value"))
    fields = fields.select("file_id", F.lower("name").alias("column_name"), _json_kind(F.col("value")).alias("kind"))
    by_file = fields.groupBy("file_id", "column_name").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in KINDS])

    def counted(rows: DataFrame, csv: int, json: int, kind: Column | None = None) -> DataFrame:
        kinds = [F.col(k) if kind is None else F.coalesce((kind == k).cast("bigint"), F.lit(0)).alias(k) for k in KINDS]
        return rows.select("column_name", F.lit(csv).alias("csv_files"), F.lit(json).alias("json_files"), *kinds)

    values = cells.select(F.col("c.names").alias("column_name"), text_kind(F.col("c.fields")).alias("kind"))
    votes = counted(headers, 1, 0, F.lit(None)).unionByName(counted(values, 0, 0, F.col("kind"))).unionByName(counted(by_file, 0, 1))
    return votes.groupBy("column_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("csv_files", "json_files", *KINDS)])


def merged_schema(votes: DataFrame) -> DataFrame:
    """Append merged_type to :func:`field_votes`: the narrowest type that holds every value, NULL without any."""
    whole, decimal, nested, text = (F.col(k) > 0 for k in KINDS)
    merged = F.when(text | (nested & (whole | decimal)), "string").when(nested, "nested").when(decimal, "double").when(whole, "bigint")
    return votes.withColumn("merged_type", merged)

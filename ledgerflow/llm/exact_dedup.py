"""Exact duplicates by distributed radix partitioning of whole texts.

Documents are split by their length and first characters, then by successive
stretches of text, each longer than the one before.  A document leaves the
recursion once it is alone in its group; a group ends when its text does.  What
remains together to the end is equal, character by character, so equality never
rests on a digest.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import one_row_per_id, saved
from ledgerflow.workspace import load

#: Characters compared in the first split, and how much longer each next stretch is.
FIRST_STRETCH = 64
STRETCH_GROWTH = 16


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents whose text equals another's: ``id_col``, keep_id and group_size.

    Texts are equal when identical after lower-casing A-Z only; NULL text counts
    as empty.  ``keep_id`` is the largest id of the group.  ``docs`` must hold
    each id once.

    Every split is a grouped count with map-side aggregation, and members are
    joined to the saved groups, so a group of copies that holds a large part of
    all rows is spread over many tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    heads = docs.select(
        F.col(id_col).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
        _lower_ascii(F.substring(text, 1, FIRST_STRETCH)).alias("stretch"),
    )
    groups = saved(_members(heads.groupBy("size", "stretch")), "copies-heads")
    members = heads.join(groups, ["size", "stretch"]).select("id", "node", "size", "n")
    rest = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    tails = saved(
        rest.join(members, "id").select(
            "id", "node", "size", "n", F.expr(f"substring(text, {FIRST_STRETCH + 1})").alias("rest")
        ),
        "copies-tails",
    )

    done, width = [], FIRST_STRETCH
    while True:
        done.append(tails.where("rest = ''").select("id", "node", "n"))
        tails = tails.where("rest != ''")
        if tails.isEmpty():
            break
        width *= STRETCH_GROWTH
        split = tails.withColumn("stretch", _lower_ascii(F.substring("rest", 1, width)))
        groups = saved(_members(split.groupBy(F.col("node").alias("parent"), "stretch")), "copies-groups")
        tails = saved(
            split.drop("n").withColumnRenamed("node", "parent").join(groups, ["parent", "stretch"]).select(
                "id", "node", "size", "n", F.expr(f"substring(rest, {width + 1})").alias("rest")
            ),
            "copies-tails",
        )
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found.select(F.col("id").alias(id_col), F.col("node").alias("keep_id"), F.col("n").alias("group_size"))


def _members(grouped) -> DataFrame:
    """Groups of two or more, each named by its largest id."""
    return grouped.agg(F.max("id").alias("node"), F.count(F.lit(1)).alias("n")).where("n > 1")


def exact_dedup(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the copy that stays, the size of its group and whether it is kept.

    Returns ``id_col``, keep_id, group_size, kept, text_sha256 (of the text after
    lower-casing A-Z, in UTF-8).  NULL text counts as empty; documents with a NULL
    id are left out; a repeated id counts once, with its greatest text.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    rows = one_row_per_id(docs, id_col, text_col)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [hashlib.sha256((t or "").encode().lower()).hexdigest() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.string())], ["id", "text_sha256"])

    id_type = rows.schema[id_col].dataType.simpleString()
    sums = rows.mapInArrow(digest, f"id {id_type}, text_sha256 string").withColumnRenamed("id", id_col)
    return sums.join(copy_groups(rows, id_col, text_col), id_col, "left").select(
        id_col,
        F.coalesce("keep_id", id_col).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col(id_col), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, ignoring the case of A-Z; the largest doc_id of each group stays."""
    return exact_dedup(load(spark, data_dir, "documents"))

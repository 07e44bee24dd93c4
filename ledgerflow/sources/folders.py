"""Load many landing folders in one job, each with its chosen format, and account for what gave no rows.

A folder read takes the files of one format (see :mod:`ledgerflow.sources.landing`).
Here all folders of a listing are read together, one plan per format, into one table
whose rows carry their folder and file.  What can't be loaded is listed beside it, so
that no file or record disappears without a trace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.shares import join_checked
from ledgerflow.sources.csv_bodies import csv_records, sales_fields
from ledgerflow.sources.json_bodies import records as json_records
from ledgerflow.sources.json_bodies import with_layout
from ledgerflow.sources.landing import folder_choices, with_read_choice

# Columns of loaded sales and their types; dates stay as written.
LOADED_FIELDS = {
    "Id": "bigint", "Product": "string", "Category": "string", "Date": "string", "Revenue": "double", "Quantity": "bigint",
    "Weight": "double", "Color": "string", "Manufacturer": "string", "Country": "string", "Rating": "double",
}


@dataclass
class FolderLoad:
    """The loaded rows, and what gave none: folders, CSV records and JSON files."""

    rows: DataFrame
    unreadable_folders: DataFrame
    rejected_records: DataFrame
    empty_documents: DataFrame


def load_folders(listing: DataFrame, csv_files: DataFrame, json_files: DataFrame, parquet_rows: DataFrame, out: str) -> FolderLoad:
    """Load every folder of ``listing`` into ``out`` and return what was written.

    ``csv_files`` and ``json_files`` hold one file per row (``file_id, body``) and
    ``parquet_rows`` typed sales with the ``file_id`` they came from.  ``out`` gets the
    folders ``rows`` (by format), ``unreadable_folders``, ``rejected_records`` (more
    fields than their header, with file and position) and ``empty_documents`` (JSON
    files without a record, with their layout).
    """
    spark = listing.sparkSession
    chosen = with_read_choice(listing).where("is_read").select("file_id", F.col("folder_key").alias("folder"), F.col("chosen_format").alias("format"))

    def of_format(files: DataFrame, fmt: str) -> DataFrame:
        return join_checked(files, chosen.where(F.col("format") == fmt), "file_id")

    keep = ("folder", "file_id", "format")
    csv = csv_records(of_format(csv_files, "csv"), keep=keep)
    documents = of_format(json_files, "json")
    dated = F.date_format("Date", "yyyy-MM-dd").alias("Date")
    typed = of_format(parquet_rows, "parquet").select(*keep, *[dated if c == "Date" else F.col(c).cast(t) for c, t in LOADED_FIELDS.items()])
    rows = sales_fields(csv, LOADED_FIELDS, keep).unionByName(json_records(documents, keep=keep).select(*keep, *LOADED_FIELDS)).unionByName(typed)

    tables = {
        "rows": rows,
        "unreadable_folders": folder_choices(listing).where("chosen_format is null").select(F.col("folder_key").alias("folder")),
        "rejected_records": csv.where("is_rejected").select("folder", "file_id", "record_no", "record"),
    }
    written = {}
    for name, table in tables.items():
        table.write.mode("overwrite").partitionBy(*["format"] * (name == "rows")).parquet(f"{out}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{out}/{name}").select(table.columns)
    # Judged by what was loaded: an array of numbers is a whole document without a record.
    gave_rows = written["rows"].where("format = 'json'").select("file_id").distinct()
    without = with_layout(documents.join(gave_rows, "file_id", "left_anti")).select("folder", "file_id", "layout")
    without.write.mode("overwrite").parquet(f"{out}/empty_documents")
    return FolderLoad(**written, empty_documents=spark.read.schema(without.schema).parquet(f"{out}/empty_documents"))

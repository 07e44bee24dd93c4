"""Reports over the landing-folder listing ``landed_files`` and the JSON bodies ``json_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources import landing
from ledgerflow.sources.csv_bodies import csv_records
from ledgerflow.sources.folders import load_folders
from ledgerflow.sources.json_bodies import records as json_records
from ledgerflow.sources.json_bodies import with_layout
from ledgerflow.sources.schema_union import KINDS, field_votes, merged_schema
from ledgerflow.workspace import load, new_run_dir

_FOLDER = "regexp_replace(folder, '/$', '')"
_SUFFIX = "CASE WHEN contains(name, '.') THEN lower(split_part(name, '.', -1)) END"
_KEPT = "(NOT contains(name, '/') AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND size_bytes > 0)"

_CHOICE_SQL = f"""
WITH l AS (SELECT *, {_FOLDER} AS fk, {_SUFFIX} AS sfx, {_KEPT} AS kept FROM landed_files),
c AS (SELECT fk,
  CASE WHEN bool_or(kept AND sfx = 'json') THEN 'json' WHEN bool_or(kept AND sfx = 'csv') THEN 'csv'
       WHEN bool_or(kept AND sfx = 'parquet') THEN 'parquet' END AS chosen
  FROM l GROUP BY fk),
lc AS (SELECT l.*, c.chosen, coalesce(l.kept AND l.sfx = c.chosen, false) AS is_read FROM l JOIN c USING (fk))"""

FOLDER_READ_PLAN_SQL = _CHOICE_SQL + """
SELECT fk AS folder, any_value(chosen) AS chosen_format,
  count(*) FILTER (WHERE is_read) AS files_read, coalesce(sum(size_bytes) FILTER (WHERE is_read), 0)::BIGINT AS bytes_read
FROM lc GROUP BY fk
"""


def folder_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: the single format a folder read uses, and how many files and bytes it reads."""
    return landing.folder_read_plan(load(spark, data_dir, "landed_files"))


SKIPPED_OBJECTS_SQL = _CHOICE_SQL + """
SELECT file_id, fk AS folder, name,
  CASE WHEN contains(name, '/') THEN 'nested'
       WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
       WHEN size_bytes = 0 THEN 'empty'
       WHEN sfx IN ('json', 'csv', 'parquet') THEN 'other_format'
       ELSE 'unsupported' END AS reason
FROM lc WHERE NOT is_read
"""


def skipped_objects_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed object a folder read leaves out, with the reason."""
    return landing.skipped_objects(load(spark, data_dir, "landed_files"))


EXTENSION_FORMAT_DISPATCH_SQL = f"""
WITH d AS (SELECT file_id, declared_type,
  CASE WHEN {_SUFFIX} IN ('json', 'csv', 'parquet') THEN {_SUFFIX} END AS by_suffix,
  CASE WHEN lower(trim(declared_type)) IN ('json', 'csv', 'parquet') THEN lower(trim(declared_type)) END AS by_declared
  FROM landed_files),
r AS (SELECT *, ((declared_type IS NOT NULL AND by_declared IS NULL) OR (declared_type IS NULL AND by_suffix IS NULL)) AS rejected FROM d)
SELECT file_id, by_suffix, by_declared, CASE WHEN NOT rejected THEN coalesce(by_declared, by_suffix) END AS reader,
  rejected, coalesce(by_suffix <> by_declared, false) AS mismatch
FROM r
"""


def extension_format_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed object: the reader by suffix, by declared type, the one used, and whether it is rejected."""
    return landing.format_dispatch(load(spark, data_dir, "landed_files"))


CSV_HEADER_CONSISTENCY_SQL = f"""
WITH c AS (SELECT {_FOLDER} AS folder, header,
    array_to_string(list_sort(list_distinct(string_split(header, ','))), ',') AS field_set
  FROM landed_files
  WHERE NOT contains(name, '/') AND {_SUFFIX} = 'csv' AND size_bytes > 0
    AND NOT (starts_with(name, '_') OR starts_with(name, '.')) AND header IS NOT NULL),
s AS (SELECT folder, field_set, count(*) AS files, count(DISTINCT header) AS headers FROM c GROUP BY ALL)
SELECT folder, sum(files)::BIGINT AS csv_files, sum(headers)::BIGINT AS distinct_headers,
  sum(headers) = 1 AS consistent, max(headers) > 1 AS reordered
FROM s GROUP BY folder
"""


def csv_header_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing folders whose CSV files disagree in header (and whether only the order differs)."""
    return landing.csv_header_consistency(load(spark, data_dir, "landed_files"))


LANDING_COMPLETENESS_SQL = _CHOICE_SQL + """,
rc AS (SELECT file_id, count(*) AS n FROM revenue_records GROUP BY file_id)
SELECT fk AS folder, count(*) FILTER (WHERE is_read) AS files_read,
  count(*) FILTER (WHERE is_read AND rc.n > 0) AS files_loaded,
  coalesce(sum(rc.n) FILTER (WHERE is_read), 0)::BIGINT AS rows_loaded,
  coalesce(sum(rc.n) FILTER (WHERE NOT is_read), 0)::BIGINT AS stray_rows,
  count(*) FILTER (WHERE is_read) = count(*) FILTER (WHERE is_read AND rc.n > 0) AS complete
FROM lc LEFT JOIN rc ON lc.file_id = rc.file_id GROUP BY fk
"""


def landing_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: whether every file a folder read uses produced loaded rows, and rows from other files.

    Loaded rows are counted per file first (one small aggregate over the sales
    table), then joined to the listing on ``file_id``.
    """
    listing = landing.with_read_choice(load(spark, data_dir, "landed_files"))
    counts = load(spark, data_dir, "revenue_records").groupBy("file_id").agg(F.count("*").alias("_n"))
    j = listing.join(counts, "file_id", "left")
    read = F.col("is_read")
    g = j.groupBy(F.col("folder_key").alias("folder")).agg(
        F.count_if(read).alias("files_read"),
        F.count_if(read & (F.col("_n") > 0)).alias("files_loaded"),
        F.coalesce(F.sum(F.when(read, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(~read, F.col("_n"))), F.lit(0)).cast("bigint").alias("stray_rows"),
    )
    return g.withColumn("complete", F.col("files_read") == F.col("files_loaded"))


FILE_REVENUE_LINEAGE_SQL = """
WITH g AS (SELECT file_id, count(*) AS rows, sum(Revenue) AS revenue, min(LoadedAt) AS first_loaded,
  max(LoadedAt) AS last_loaded FROM revenue_records GROUP BY file_id)
SELECT g.file_id, l.folder, l.name, l.file_id IS NULL AS orphan, g.rows, g.revenue, g.first_loaded, g.last_loaded
FROM g LEFT JOIN landed_files l ON g.file_id = l.file_id
"""


def file_revenue_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, revenue and load times per source file, with its folder and name (orphans flagged)."""
    g = load(spark, data_dir, "revenue_records").groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.sum("Revenue").alias("revenue"),
        F.min("LoadedAt").alias("first_loaded"),
        F.max("LoadedAt").alias("last_loaded"),
    )
    files = load(spark, data_dir, "landed_files").select(
        "file_id", "folder", "name", F.lit(True).alias("_known")
    )
    j = g.join(files, "file_id", "left")
    return j.select(
        "file_id", "folder", "name", F.col("_known").isNull().alias("orphan"),
        "rows", "revenue", "first_loaded", "last_loaded",
    )


def folder_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: objects, data files, bytes, last modification and the ``_SUCCESS`` marker."""
    return landing.folder_arrivals(load(spark, data_dir, "landed_files"))


FOLDER_ARRIVALS_SQL = f"""
SELECT {_FOLDER} AS folder, count(*) AS objects,
  count(*) FILTER (WHERE {_KEPT} AND {_SUFFIX} IN ('json', 'csv', 'parquet')) AS data_files,
  sum(size_bytes)::BIGINT AS bytes, max(modified_at) AS last_modified,
  coalesce(bool_or(name = '_SUCCESS'), false) AS ready
FROM landed_files GROUP BY 1
"""

_LINES = "list_filter(string_split(regexp_replace(body, '\\r\\n?', chr(10), 'g'), chr(10)), lambda x: NOT regexp_full_match(x, '\\s*'))"

JSON_LAYOUT_SQL = f"""
WITH d0 AS (SELECT doc_id, body, {_LINES} AS lines,
  CASE WHEN json_valid(body) THEN json_type(body) END AS t FROM json_docs),
d AS (SELECT *, CASE WHEN t = 'OBJECT' THEN body END AS obj, CASE WHEN t = 'ARRAY' THEN body END AS arr,
  list_bool_and(list_transform(lines, lambda x: coalesce(json_type(CASE WHEN json_valid(x) THEN x END) = 'OBJECT', false))) AS all_objects
  FROM d0),
e AS (SELECT *,
  coalesce(len(json_keys(obj)) >= 1
    AND list_bool_and(list_transform(json_keys(obj), lambda k: json_type(json_extract(obj, '$."' || k || '"')) = 'OBJECT')), false) AS is_columns
  FROM d)
SELECT doc_id,
  CASE WHEN regexp_full_match(body, '\\s*') THEN 'empty'
       WHEN t = 'ARRAY' THEN 'array'
       WHEN is_columns THEN 'columns'
       WHEN t = 'OBJECT' THEN 'object'
       WHEN len(lines) >= 2 AND all_objects THEN 'lines'
       ELSE 'invalid' END AS layout,
  CAST(CASE WHEN regexp_full_match(body, '\\s*') THEN 0
       WHEN t = 'ARRAY' THEN json_array_length(arr)
       WHEN is_columns THEN len(list_distinct(flatten(list_transform(json_keys(obj), lambda k: json_keys(json_extract(obj, '$."' || k || '"'))))))
       WHEN t = 'OBJECT' THEN 1
       WHEN len(lines) >= 2 AND all_objects THEN len(lines)
       ELSE 0 END AS BIGINT) AS record_count
FROM e
"""


def json_layout_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layout of each landed JSON body and the number of records it holds."""
    return with_layout(load(spark, data_dir, "json_docs")).select("doc_id", "layout", "record_count")


def json_records_all_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records from every landed JSON body, whatever its layout."""
    return json_records(load(spark, data_dir, "json_docs"))


JSON_REJECTED_BODIES_SQL = f"""
WITH l AS ({JSON_LAYOUT_SQL})
SELECT d.doc_id, d.file_id, f.folder, f.name, l.layout, CAST(length(d.body) AS INT) AS body_chars
FROM json_docs d JOIN l ON d.doc_id = l.doc_id LEFT JOIN landed_files f ON d.file_id = f.file_id
WHERE l.layout IN ('invalid', 'empty')
"""


def json_rejected_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON bodies that yield no records (invalid or blank), with the file they came from.

    A record read skips these documents; this report lists them so none is
    lost silently.
    """
    docs = load(spark, data_dir, "json_docs")
    laid = with_layout(docs).where(F.col("layout").isin("invalid", "empty"))
    files = load(spark, data_dir, "landed_files").select("file_id", "folder", "name")
    return laid.join(files, "file_id", "left").select(
        "doc_id", "file_id", "folder", "name", "layout", F.length("body").cast("int").alias("body_chars")
    )


def folder_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales from every landing folder, each read in its chosen format and by each file's own header."""
    tables = [load(spark, data_dir, name) for name in ("landed_files", "csv_docs", "json_docs", "revenue_records")]
    return load_folders(*tables, new_run_dir(spark, "folder_load")).rows


def landed_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schema for all landed CSV and JSON files, with the files and values behind each column's type.

    Records and documents that can't take part are written beside the schema.
    """
    root = new_run_dir(spark, "schema_union")
    csv_files, json_files = load(spark, data_dir, "csv_docs"), load(spark, data_dir, "json_docs")
    csv_records(csv_files).where("is_rejected").select("file_id", "record_no", "record").write.parquet(f"{root}/rejected_records")
    with_layout(json_files).where("layout = 'invalid'").select("file_id", "doc_id").write.parquet(f"{root}/invalid_documents")
    merged_schema(field_votes(csv_files, json_files)).write.parquet(f"{root}/schema")
    found = spark.read.parquet(f"{root}/schema")
    return found.withColumnsRenamed({k: f"{k}_values" for k in KINDS})

"""Reports and jobs over ``revenue_text``: landed CSV lines with every field as text.

All typing is per-row projection (no shuffle) with strict, NULL-on-failure
rules, so a dirty value never fails a job and never silently turns into a
wrong number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import decimal_text, digits_bigint
from ledgerflow.functions.temporal import iso_text_to_date, iso_text_to_timestamp
from ledgerflow.operators.cleanse import SALES_FIELDS, cleanse_text, cleanse_with_quarantine, read_cleansed, with_raw_text
from ledgerflow.operators.parallelism import spread
from ledgerflow.operators.versions import greatest_by, merge_latest
from ledgerflow.reports.sales import RECORD_COLUMNS, latest_records
from ledgerflow.sinks.versions import publish, read_current
from ledgerflow.sources.json_bodies import records as json_records
from ledgerflow.sources.landing import EXPECTED_SALES_HEADER
from ledgerflow.sources.readers import column_type_summary
from ledgerflow.functions.text import PANDAS_NA_TOKENS
from ledgerflow.workspace import load, new_run_dir


def text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "revenue_text")


DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

TEXT_NUMERIC_COERCION_SQL = f"""
SELECT file_id, line_no,
  CASE WHEN regexp_full_match(trim(Revenue), '{DECIMAL_RE}') THEN TRY_CAST(trim(Revenue) AS DOUBLE) END AS RevenueNum,
  CASE WHEN regexp_full_match(trim(Quantity), '{DECIMAL_RE}') THEN TRY_CAST(trim(Quantity) AS DOUBLE) END AS QuantityNum,
  CASE WHEN regexp_full_match(trim(Weight), '{DECIMAL_RE}') THEN TRY_CAST(trim(Weight) AS DOUBLE) END AS WeightNum,
  CASE WHEN regexp_full_match(trim(Rating), '{DECIMAL_RE}') THEN TRY_CAST(trim(Rating) AS DOUBLE) END AS RatingNum
FROM revenue_text
"""


def text_numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four measures of each text row as doubles; NULL for text that is not a plain decimal literal."""
    t = text_rows(spark, data_dir)
    return t.select(
        "file_id", "line_no",
        *[decimal_text(c).alias(f"{c}Num") for c in ("Revenue", "Quantity", "Weight", "Rating")],
    )


_ISO_TS_SQL = """CASE
  WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(Date), '%Y-%m-%d')
  WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(replace(trim(Date), 'T', ' '), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim(Date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{1,6}')
    THEN try_strptime(replace(trim(Date), 'T', ' '), '%Y-%m-%d %H:%M:%S.%f') END"""

TEXT_CALENDAR_FIELDS_SQL = f"""
WITH t AS (SELECT file_id, line_no, {_ISO_TS_SQL} AS DateTs FROM revenue_text)
SELECT file_id, line_no, DateTs, CAST(year(DateTs) AS INT) AS Year, CAST(month(DateTs) AS INT) AS Month FROM t
"""


def text_calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text as a timestamp in the session time zone, with calendar year and month; NULL unless strict ISO."""
    t = text_rows(spark, data_dir).select("file_id", "line_no", iso_text_to_timestamp("Date").alias("DateTs"))
    return t.withColumns({"Year": F.year("DateTs"), "Month": F.month("DateTs")})


def csv_na_token_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a spreadsheet-style reader would choose for each text column, after missing-value tokens."""
    return column_type_summary(text_rows(spark, data_dir), list(SALES_FIELDS), PANDAS_NA_TOKENS)


CSV_NA_TOKEN_TYPING_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  CASE WHEN count(*) FILTER (WHERE NOT m) = 0 THEN 'double'
       WHEN bool_and(regexp_full_match(trim({c}), '[+-]?[0-9]+') AND TRY_CAST(trim({c}) AS BIGINT) IS NOT NULL) FILTER (WHERE NOT m) THEN 'bigint'
       WHEN bool_and(regexp_full_match(trim({c}), '{DECIMAL_RE}')) FILTER (WHERE NOT m) THEN 'double'
       ELSE 'string' END AS chosen_type,
  count(*) FILTER (WHERE m) AS missing_count, count(*) FILTER (WHERE NOT m) AS present_count
FROM (SELECT {c}, ({c} IS NULL OR {c} IN ({", ".join("'" + t.replace("'", "''") + "'" for t in PANDAS_NA_TOKENS)})) AS m FROM revenue_text)"""
    for c in SALES_FIELDS
)


def cleanse_text_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and clean every text row; ok rows form the clean table, the rest go to quarantine with a reason.

    Written once, partitioned by status (``status=ok`` is the clean table,
    ``status=quarantine`` keeps the raw text), and read back.
    """
    out = new_run_dir(spark, "cleanse_text")
    cleanse_with_quarantine(text_rows(spark, data_dir), out)
    return read_cleansed(spark, out)


TEXT_VS_RECORDS_SQL = f"""
WITH typed AS (SELECT * FROM revenue_records
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY
  LoadedAt DESC NULLS LAST, Product DESC NULLS LAST, Category DESC NULLS LAST, Date DESC NULLS LAST,
  Revenue DESC NULLS LAST, Quantity DESC NULLS LAST, Weight DESC NULLS LAST, Color DESC NULLS LAST,
  Manufacturer DESC NULLS LAST, Country DESC NULLS LAST, Rating DESC NULLS LAST, file_id DESC NULLS LAST) = 1),
txt AS (
  SELECT TRY_CAST(trim(Id) AS BIGINT) AS Id, count(*) AS text_rows,
         max(CASE WHEN regexp_full_match(trim(Revenue), '{DECIMAL_RE}') THEN TRY_CAST(trim(Revenue) AS DOUBLE) END) AS text_revenue
  FROM revenue_text WHERE regexp_full_match(trim(Id), '[0-9]+') AND TRY_CAST(trim(Id) AS BIGINT) IS NOT NULL
  GROUP BY 1)
SELECT typed.Id, typed.Revenue AS typed_revenue, txt.text_revenue, txt.text_rows,
  CASE WHEN typed.Revenue IS NULL AND txt.text_revenue IS NULL THEN true
       WHEN typed.Revenue IS NULL OR txt.text_revenue IS NULL THEN false
       ELSE abs(typed.Revenue - txt.text_revenue) <= 0.005 END AS agrees
FROM typed JOIN txt ON typed.Id = txt.Id
"""


def text_vs_records_reconcile(spark: SparkSession, data_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Sales that arrived both typed and as text, with a flag for revenue disagreement.

    Both sides are reduced to one row per Id before the join, so the join is
    one-to-one on a near-unique key.
    """
    typed = latest_records(load(spark, data_dir, "revenue_records")).select("Id", F.col("Revenue").alias("typed_revenue"))
    t = text_rows(spark, data_dir)
    tid = digits_bigint("Id")
    txt = (
        t.where(tid.isNotNull())
        .groupBy(tid.alias("Id"))
        .agg(F.count("*").alias("text_rows"), F.max(decimal_text("Revenue")).alias("text_revenue"))
    )
    j = typed.join(txt, "Id")
    a, b = F.col("typed_revenue"), F.col("text_revenue")
    agrees = F.when(a.isNull() & b.isNull(), True).when(a.isNull() | b.isNull(), False).otherwise(F.abs(a - b) <= tolerance)
    return j.select("Id", "typed_revenue", "text_revenue", "text_rows", agrees.alias("agrees"))


def merge_text_into_current(current: DataFrame, text: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge cleansed text rows into a current sales table (one row per Id) by Id.

    Updates are ok text rows with an Id; an update's load time is its landed
    file's modification time; per Id the update with the greatest (load time,
    file_id, line_no) wins.  With an update the whole row is replaced (origin
    ``text``), otherwise the current row stays (origin ``records``).
    """
    current = current.select(*RECORD_COLUMNS)
    ok = cleanse_text(text).where((F.col("status") == "ok") & F.col("Id").isNotNull())
    loads = listing.select("file_id", F.col("modified_at").alias("_load"))
    upd = ok.join(loads, "file_id", "left")
    best = greatest_by(
        upd.select("Id", *[c for c in SALES_FIELDS if c != "Id"], "file_id", "line_no", "_load"),
        "Id",
        [F.col("_load"), F.col("file_id"), F.col("line_no")],
    )
    updates = best.select(
        "Id", *[c for c in SALES_FIELDS if c != "Id"], "file_id", F.col("_load").alias("LoadedAt")
    )
    return merge_latest(current, updates, "Id")


def upserted_records(records: DataFrame, text: DataFrame, listing: DataFrame) -> DataFrame:
    """The latest version per Id of ``records``, with cleansed text rows merged in."""
    return merge_text_into_current(latest_records(records), text, listing)


def upsert_text_into_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge text rows into the current table and publish the result as its next version.

    The current table is first published from the sales rows (latest version
    per Id); the merge then reads that version and writes the next one, so the
    table is replaced in place and a rerun with the same inputs publishes the
    same rows again.
    """
    root = new_run_dir(spark, "current_records")
    text, listing = spread(text_rows(spark, data_dir)), load(spark, data_dir, "landed_files")
    publish(latest_records(load(spark, data_dir, "revenue_records")), root)
    merged = merge_text_into_current(read_current(spark, root), text, listing)
    publish(merged, root)
    return read_current(spark, root)


MIXED_COLUMNS = (
    "Id", "Product", "Category", "Date", "Revenue", "Quantity", "Weight", "Color",
    "Manufacturer", "Country", "Rating",
)


def mixed_format_union(records: DataFrame, text: DataFrame, docs: DataFrame) -> DataFrame:
    """One typed table from Parquet rows, ok cleansed CSV text rows and JSON records, tagged by source."""
    strict_date = F.when(F.col("Date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso_text_to_date("Date"))
    parts = [
        records.select(F.lit("parquet").alias("source"), *MIXED_COLUMNS),
        cleanse_text(text).where(F.col("status") == "ok").select(F.lit("csv").alias("source"), *MIXED_COLUMNS),
        json_records(docs).withColumn("Date", strict_date).select(F.lit("json").alias("source"), *MIXED_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.withColumn("Quantity", F.col("Quantity").cast("bigint"))


def mixed_format_union_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Parquet, CSV-text and JSON sales into one typed table, write it and read it back.

    Text rows that can't be typed are written beside it, with the reason and their raw text.
    """
    out, text = new_run_dir(spark, "mixed_format_union"), spread(text_rows(spark, data_dir))
    df = mixed_format_union(spread(load(spark, data_dir, "revenue_records")), text, load(spark, data_dir, "json_docs"))
    df.write.parquet(f"{out}/sales")
    with_raw_text(text, ("file_id", "line_no")).where("status = 'quarantine'").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/sales")


FILE_SHAPE_REPORT_SQL = f"""
SELECT t.file_id, count(*) AS row_count,
  CAST(len(string_split(any_value(l.header), ',')) AS INT) AS column_count,
  coalesce(any_value(l.header) = '{EXPECTED_SALES_HEADER}', false) AS header_ok
FROM revenue_text t LEFT JOIN landed_files l ON t.file_id = l.file_id GROUP BY t.file_id
"""


def file_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landed CSV file, its header's field count, and whether the header is the expected one."""
    counts = text_rows(spark, data_dir).groupBy("file_id").agg(F.count("*").alias("row_count"))
    headers = load(spark, data_dir, "landed_files").select("file_id", "header")
    j = counts.join(headers, "file_id", "left")
    h = F.col("header")
    return j.select(
        "file_id",
        "row_count",
        F.when(h.isNotNull(), F.size(F.split(h, ",", -1))).cast("int").alias("column_count"),
        F.coalesce(h == F.lit(EXPECTED_SALES_HEADER), F.lit(False)).alias("header_ok"),
    )


_TOKENS_SQL = ", ".join("'" + t + "'" for t in ("", "NA", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-nan", "None", "#N/A", "<NA>"))
_CLEAN_SQL = ",\n    ".join(
    f"CASE WHEN trim({c}) IN ({_TOKENS_SQL}) THEN NULL ELSE trim({c}) END AS {c}" for c in SALES_FIELDS
)
_TYPED_SQL = f"""
    CASE WHEN regexp_full_match(Id, '[0-9]+') THEN TRY_CAST(Id AS BIGINT) END AS pId,
    CAST({_ISO_TS_SQL} AS DATE) AS pDate,
    CASE WHEN regexp_full_match(Revenue, '{DECIMAL_RE}') THEN TRY_CAST(Revenue AS DOUBLE) END AS pRevenue,
    CASE WHEN regexp_full_match(Quantity, '[+-]?[0-9]+([.]0)?') THEN TRY_CAST(regexp_replace(Quantity, '[.]0$', '') AS INTEGER) END AS pQuantity,
    CASE WHEN regexp_full_match(Weight, '{DECIMAL_RE}') THEN TRY_CAST(Weight AS DOUBLE) END AS pWeight,
    CASE WHEN regexp_full_match(Rating, '{DECIMAL_RE}') THEN TRY_CAST(Rating AS DOUBLE) END AS pRating"""
_REASON_SQL = "CASE " + " ".join(
    f"WHEN {c} IS NOT NULL AND p{c} IS NULL THEN '{c}'" for c in ("Id", "Date", "Revenue", "Quantity", "Weight", "Rating")
) + " END"

CLEANSE_TEXT_SQL = f"""
WITH c AS (SELECT file_id, line_no,
    {_CLEAN_SQL}
  FROM revenue_text),
p AS (SELECT *, {_TYPED_SQL} FROM c),
r AS (SELECT *, {_REASON_SQL} AS reason FROM p)
SELECT file_id, line_no,
  CASE WHEN reason IS NULL THEN pId END AS Id,
  nfc_normalize(Product) AS Product, nfc_normalize(Category) AS Category,
  CASE WHEN reason IS NULL THEN pDate END AS Date,
  CASE WHEN reason IS NULL THEN pRevenue END AS Revenue,
  CASE WHEN reason IS NULL THEN pQuantity END AS Quantity,
  CASE WHEN reason IS NULL THEN pWeight END AS Weight,
  nfc_normalize(Color) AS Color, nfc_normalize(Manufacturer) AS Manufacturer, nfc_normalize(Country) AS Country,
  CASE WHEN reason IS NULL THEN pRating END AS Rating,
  CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantine' END AS status, reason
FROM r
"""


_LATEST_SQL = """SELECT * FROM revenue_records
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY
  LoadedAt DESC NULLS LAST, Product DESC NULLS LAST, Category DESC NULLS LAST, Date DESC NULLS LAST,
  Revenue DESC NULLS LAST, Quantity DESC NULLS LAST, Weight DESC NULLS LAST, Color DESC NULLS LAST,
  Manufacturer DESC NULLS LAST, Country DESC NULLS LAST, Rating DESC NULLS LAST, file_id DESC NULLS LAST) = 1"""

UPSERT_TEXT_INTO_RECORDS_SQL = f"""
WITH cur AS ({_LATEST_SQL}),
cl AS ({CLEANSE_TEXT_SQL}),
u AS (SELECT cl.*, l.modified_at AS load_time FROM cl LEFT JOIN landed_files l ON cl.file_id = l.file_id
      WHERE cl.status = 'ok' AND cl.Id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY cl.Id ORDER BY load_time DESC NULLS LAST,
                                 cl.file_id DESC, cl.line_no DESC) = 1)
SELECT coalesce(u.Id, cur.Id) AS Id,
  {", ".join(f"CASE WHEN u.Id IS NOT NULL THEN u.{c} ELSE cur.{c} END AS {c}" for c in SALES_FIELDS if c != "Id")},
  CASE WHEN u.Id IS NOT NULL THEN u.file_id ELSE cur.file_id END AS file_id,
  CASE WHEN u.Id IS NOT NULL THEN u.load_time ELSE cur.LoadedAt END AS LoadedAt,
  CASE WHEN u.Id IS NOT NULL THEN 'text' ELSE 'records' END AS origin
FROM cur FULL OUTER JOIN u ON cur.Id = u.Id
"""

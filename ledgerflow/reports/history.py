"""Reports and jobs over the versions of sales: past states, restatements, withdrawals and publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ledgerflow.functions.text import composed_name, normalized_name
from ledgerflow.operators.history import restatement, version_history, withdraw_loads
from ledgerflow.operators.refresh import take_in, with_shares
from ledgerflow.operators.shares import join_checked
from ledgerflow.reports.sales import latest_records
from ledgerflow.sinks.parts import publish_parts
from ledgerflow.sinks.versions import publish, read_current
from ledgerflow.workspace import load, new_run_dir

_ORDER = ", ".join(
    f"{c} DESC NULLS LAST" for c in ("Product", "Category", "Date", "Revenue", "Quantity", "Weight", "Color", "Manufacturer", "Country", "Rating", "file_id")
)
_VERSIONS = f"SELECT * FROM revenue_records QUALIFY row_number() OVER (PARTITION BY Id, LoadedAt ORDER BY {_ORDER}) = 1"

SALE_VERSION_HISTORY_SQL = f"""
WITH v AS ({_VERSIONS}),
h AS (SELECT *, row_number() OVER w AS no, lead(LoadedAt) OVER w AS ends FROM v WINDOW w AS (PARTITION BY Id ORDER BY LoadedAt))
SELECT Id, CAST(no AS INT) AS version_no, LoadedAt AS valid_from, ends AS valid_to, ends IS NULL AS is_current,
  Product, Category, Date, Revenue, Quantity, Weight, Color, Manufacturer, Country, Rating, file_id
FROM h
"""


def sale_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every sale with the period in which it was the valid one, published as the history table."""
    root = new_run_dir(spark, "sale_history")
    publish(version_history(load(spark, data_dir, "revenue_records")), root)
    return read_current(spark, root)


REVENUE_RESTATEMENT_SQL = f"""
WITH h AS ({SALE_VERSION_HISTORY_SQL}),
e AS (SELECT date_trunc('month', Date) AS sale_month, date_trunc('month', valid_from) AS known_month FROM h WHERE Date IS NOT NULL
  UNION SELECT date_trunc('month', Date), date_trunc('month', valid_to) FROM h WHERE Date IS NOT NULL AND valid_to IS NOT NULL)
SELECT CAST(e.sale_month AS DATE) AS sale_month, CAST(e.known_month AS DATE) AS known_month, count(h.Id) AS sales,
  coalesce(CAST(sum(CAST(h.Revenue AS DECIMAL(38, 9))) AS DOUBLE), 0) AS revenue
FROM e LEFT JOIN h ON date_trunc('month', h.Date) = e.sale_month AND h.valid_from < e.known_month + INTERVAL 1 MONTH
  AND (h.valid_to IS NULL OR h.valid_to >= e.known_month + INTERVAL 1 MONTH)
GROUP BY ALL
"""


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale month's sales and revenue as they stood at the end of every month in which they changed."""
    return restatement(version_history(load(spark, data_dir, "revenue_records")))


LOAD_ROLLBACK_SQL = f"""
WITH b AS (SELECT * FROM ({_VERSIONS}) QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadedAt DESC) = 1),
a AS (SELECT * FROM ({_VERSIONS}) WHERE NOT (LoadedAt >= TIMESTAMPTZ '2023-04-01 00:00:00+00' AND LoadedAt < TIMESTAMPTZ '2023-07-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadedAt DESC) = 1)
SELECT b.Id, CASE WHEN a.Id IS NULL THEN 'removed' ELSE 'restored' END AS action, b.Revenue AS revenue_before,
  a.Revenue AS revenue_after, a.LoadedAt AS loaded_after
FROM b LEFT JOIN a ON b.Id = a.Id
WHERE b.LoadedAt >= TIMESTAMPTZ '2023-04-01 00:00:00+00' AND b.LoadedAt < TIMESTAMPTZ '2023-07-01 00:00:00+00'
"""


def load_rollback_job(
    spark: SparkSession, data_dir: str, start: str = "2023-04-01 00:00:00+00:00", end: str = "2023-07-01 00:00:00+00:00"
) -> DataFrame:
    """Withdraw all sales loaded in a period and bring back the versions they had replaced.

    The current table is published without them; the withdrawn rows are kept beside it.
    """
    root, rows = new_run_dir(spark, "load_rollback"), load(spark, data_dir, "revenue_records")
    faulty = (F.col("LoadedAt") >= F.lit(start).cast("timestamp")) & (F.col("LoadedAt") < F.lit(end).cast("timestamp"))
    after, undone = withdraw_loads(rows, faulty)
    rows.where(faulty).write.parquet(f"{root}/withdrawn")
    publish(after, f"{root}/current")
    undone.write.parquet(f"{root}/undone")
    return spark.read.schema(undone.schema).parquet(f"{root}/undone")


_MONTHLY = """SELECT date_trunc('month', Date) AS sale_month, * FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadedAt DESC) = 1"""
MONTHLY_PUBLISH_SQL = f"""
WITH a AS ({_MONTHLY.format(rows=f"SELECT * FROM ({_VERSIONS}) WHERE LoadedAt < TIMESTAMPTZ '2024-07-01 00:00:00+00'")}),
b AS ({_MONTHLY.format(rows=_VERSIONS)}),
changed AS (SELECT DISTINCT sale_month FROM ((FROM a EXCEPT FROM b) UNION ALL (FROM b EXCEPT FROM a))),
months AS (SELECT sale_month FROM a UNION SELECT sale_month FROM b)
SELECT CAST(m.sale_month AS DATE) AS sale_month, count(b.Id) AS sales, CAST(sum(CAST(b.Revenue AS DECIMAL(38, 9))) AS DOUBLE) AS revenue,
  EXISTS (FROM changed c WHERE c.sale_month IS NOT DISTINCT FROM m.sale_month) AS rewritten
FROM months m LEFT JOIN b ON b.sale_month IS NOT DISTINCT FROM m.sale_month GROUP BY ALL
"""


def monthly_publish_job(spark: SparkSession, data_dir: str, mark: str = "2024-07-01 00:00:00+00:00") -> DataFrame:
    """Publish the current sales by month as of ``mark``, then as of now, rewriting only the months that changed."""
    root, rows = new_run_dir(spark, "monthly_sales"), load(spark, data_dir, "revenue_records")
    for loaded in (rows.where(F.col("LoadedAt") < F.lit(mark).cast("timestamp")), rows):
        # Kept on disk, as the rows are needed for the totals and again for the months to write.
        current = latest_records(loaded).withColumn("sale_month", F.trunc("Date", "month")).persist(StorageLevel.DISK_ONLY)
        try:
            manifest = publish_parts(current, root, "sale_month", "Revenue")
        finally:
            current.unpersist()
    return manifest.select("sale_month", F.col("rows").alias("sales"), F.col("total").alias("revenue"), "rewritten")


SHARES = {"Product": "SalesPercentage_Product", "Category": "SalesPercentage_Category"}


def share_refresh_job(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Every sale's share of its product's and category's revenue, kept up to date over yearly loads."""
    root, rows = new_run_dir(spark, "share_refresh"), load(spark, data_dir, "revenue_records")
    years = [F.col("LoadedAt") < F.lit(f"{y}-01-01 00:00:00+00:00").cast("timestamp") for y in (2023, 2024)]
    parts = {"to 2022": years[0], "2023": years[1] & ~years[0], "from 2024": ~years[1]}
    for name in list(parts)[:loads]:
        take_in(rows.where(parts[name]), root, name, tuple(SHARES), "Revenue")
    dated = with_shares(spark, root, SHARES, "Revenue").withColumn("Date", F.col("Date").cast("timestamp"))
    dated = dated.withColumns({"Year": F.year("Date"), "Month": F.month("Date")})
    first = ["Category", "Product"]
    return dated.select(*first, *[c for c in rows.columns if c not in first], "Year", "Month", *SHARES.values())


CATEGORY_PREVIEW_SQL = f"""
WITH c AS (SELECT * FROM ({_VERSIONS}) QUALIFY row_number() OVER (PARTITION BY Id ORDER BY LoadedAt DESC) = 1)
SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY Category ORDER BY sha256(CAST(Id AS VARCHAR))) <= 20
"""


def category_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable random selection of ``n`` current sales from every category, rare ones included.

    Sales are drawn by a digest of their Id.  Each task keeps its lowest ``n`` per
    category before the shuffle, so a large category costs no more than a small one.
    """
    drawn = Window.partitionBy("Category").orderBy(F.sha2(F.col("Id").cast("string"), 256))
    current = latest_records(load(spark, data_dir, "revenue_records"))
    return current.withColumn("_place", F.row_number().over(drawn)).where(F.col("_place") <= n).drop("_place")


PRODUCT_SPELLING_SQL = """
WITH n AS (SELECT nfc_normalize(trim(Product, ' ' || chr(9) || chr(10) || chr(13))) AS name, count(*) AS n FROM revenue_records WHERE Product IS NOT NULL GROUP BY 1),
c AS (SELECT lower(name) AS k, name FROM n QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY n DESC, name) = 1)
SELECT r.* REPLACE (c.name AS Product) FROM revenue_records r
LEFT JOIN c ON c.k = lower(nfc_normalize(trim(r.Product, ' ' || chr(9) || chr(10) || chr(13))))
"""


def product_spelling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sales with one spelling per product: the most frequent of the names that differ only in case, space or Unicode form.

    The list of replaced spellings is written beside the sales.
    """
    root, rows = new_run_dir(spark, "product_spelling"), load(spark, data_dir, "revenue_records")
    names = rows.where("Product is not null").groupBy("Product").agg(F.count(F.lit(1)).alias("rows"))
    keyed = names.select("Product", "rows", normalized_name("Product").alias("key"), composed_name("Product").alias("name")).checkpoint()
    spellings = keyed.groupBy("key", "name").agg(F.sum("rows").alias("n"))
    chosen = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("spelling"))
    replaced = keyed.join(chosen, "key").select("Product", "spelling", "rows")
    replaced.where("Product != spelling").write.parquet(f"{root}/replaced")
    join_checked(rows, replaced.drop("rows"), "Product", "left").withColumn("Product", F.col("spelling")).select(rows.columns).write.parquet(f"{root}/sales")
    return spark.read.schema(rows.schema).parquet(f"{root}/sales")

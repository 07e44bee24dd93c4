"""Reports over the typed sales table ``revenue_records``.

Every aggregation is a hash aggregate with map-side partial aggregation, so
the hot product (about a tenth of all rows) and the dominant country are
pre-summed inside each task before anything is shuffled.  Windows only ever
run over already-aggregated rows (one per product, month or day), never over
raw sales rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import percent_of
from ledgerflow.functions.temporal import utc_date, utc_day_start_micros
from ledgerflow.functions.text import normalized_name
from ledgerflow.operators.aggregates import dense_rank_desc, nearest_rank_percentiles, preview, table_shape
from ledgerflow.operators.profile import column_null_profile, ratio_null_reasons
from ledgerflow.operators.shares import join_group_total
from ledgerflow.operators.versions import dedup_exact, duplicate_key_report, latest_per_key
from ledgerflow.sinks.writers import write_table
from ledgerflow.workspace import load, new_run_dir

RECORD_COLUMNS = (
    "Id", "Product", "Category", "Date", "Revenue", "Quantity", "Weight", "Color",
    "Manufacturer", "Country", "Rating", "file_id", "LoadedAt",
)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "revenue_records")


# ---------------------------------------------------------------------------
# Totals and shares


GROUP_TOTAL_BY_KEY_SQL = """
SELECT Manufacturer, Country, sum(Revenue) AS total_revenue, count(*) AS row_count
FROM revenue_records GROUP BY Manufacturer, Country
"""


def group_total_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue and row count per (Manufacturer, Country); NULL keys are groups."""
    return records(spark, data_dir).groupBy("Manufacturer", "Country").agg(
        F.sum("Revenue").alias("total_revenue"), F.count("*").alias("row_count")
    )


JOIN_COUNTRY_TOTAL_SQL = """
SELECT r.Country, r.Id, r.Product, r.Category, r.Date, r.Revenue, r.Quantity, r.Weight,
       r.Color, r.Manufacturer, r.Rating, r.file_id, r.LoadedAt, t.CountryTotal
FROM revenue_records r
JOIN (SELECT Country, sum(Revenue) AS CountryTotal FROM revenue_records GROUP BY Country) t
  ON r.Country = t.Country
"""


def join_country_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with a non-NULL country, with the total revenue of its country appended."""
    return join_group_total(records(spark, data_dir), "Country", "Revenue", "CountryTotal")


COUNTRY_SHARE_WITHIN_CATEGORY_SQL = """
WITH g AS (
  SELECT Category, Country, sum(Revenue) AS revenue FROM revenue_records
  WHERE Category IS NOT NULL AND Country IS NOT NULL GROUP BY Category, Country)
SELECT Category, Country, revenue,
       revenue / NULLIF(sum(revenue) OVER (PARTITION BY Category), 0) * 100 AS share_pct
FROM g
"""


def country_share_within_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's percentage of its category's revenue.

    Aggregated first to one row per (category, country); the category total is
    then a window over those few rows.
    """
    g = (
        records(spark, data_dir)
        .where(F.col("Category").isNotNull() & F.col("Country").isNotNull())
        .groupBy("Category", "Country")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy("Category"))
    return g.withColumn("share_pct", percent_of(F.col("revenue"), total))


MONTHLY_CATEGORY_REVENUE_SQL = """
SELECT Category, CAST(year(Date) AS INT) AS Year, CAST(month(Date) AS INT) AS Month,
       sum(Revenue) AS revenue, CAST(sum(Quantity) AS BIGINT) AS quantity, count(*) AS row_count
FROM revenue_records GROUP BY ALL
"""


def monthly_category_totals(df: DataFrame) -> DataFrame:
    """Revenue, quantity and rows per (Category, Year, Month); NULLs form their own groups."""
    return df.groupBy(
        "Category", F.year("Date").alias("Year"), F.month("Date").alias("Month")
    ).agg(
        F.sum("Revenue").alias("revenue"),
        F.try_sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.count("*").alias("row_count"),
    )


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and row count per category and calendar month."""
    return monthly_category_totals(records(spark, data_dir))


REFUND_SUMMARY_SQL = """
SELECT Category, CAST(year(Date) AS INT) AS Year,
       coalesce(sum(CASE WHEN Revenue > 0 THEN Revenue END), 0) AS gross,
       count(*) FILTER (WHERE Revenue < 0) AS refunds,
       coalesce(-sum(CASE WHEN Revenue < 0 THEN Revenue END), 0) AS refund_amount,
       coalesce(-sum(CASE WHEN Revenue < 0 THEN Revenue END), 0)
         / NULLIF(coalesce(sum(CASE WHEN Revenue > 0 THEN Revenue END), 0), 0) * 100 AS refund_pct
FROM revenue_records
WHERE Category IS NOT NULL AND Date IS NOT NULL AND Revenue IS NOT NULL
GROUP BY ALL
"""


def refund_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund rows and amounts per category and year, with their share of gross revenue."""
    r = F.col("Revenue")
    g = (
        records(spark, data_dir)
        .where(F.col("Category").isNotNull() & F.col("Date").isNotNull() & r.isNotNull())
        .groupBy("Category", F.year("Date").alias("Year"))
        .agg(
            F.coalesce(F.sum(F.when(r > 0, r)), F.lit(0.0)).alias("gross"),
            F.count_if(r < 0).alias("refunds"),
            F.coalesce(-F.sum(F.when(r < 0, r)), F.lit(0.0)).alias("refund_amount"),
        )
    )
    return g.withColumn("refund_pct", percent_of(F.col("refund_amount"), F.col("gross")))


COUNTRY_YEAR_PIVOT_SQL = """
SELECT Country,
  sum(Revenue) FILTER (WHERE year(Date) = 2021) AS y2021,
  sum(Revenue) FILTER (WHERE year(Date) = 2022) AS y2022,
  sum(Revenue) FILTER (WHERE year(Date) = 2023) AS y2023,
  sum(Revenue) FILTER (WHERE year(Date) = 2024) AS y2024
FROM revenue_records WHERE Revenue IS NOT NULL AND Date IS NOT NULL GROUP BY Country
"""


def country_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by country with one column per year 2021 to 2024 (a pivot with fixed values: one aggregate)."""
    years = [2021, 2022, 2023, 2024]
    p = (
        records(spark, data_dir)
        .where(F.col("Revenue").isNotNull() & F.col("Date").isNotNull())
        .withColumn("_year", F.year("Date"))
        .groupBy("Country")
        .pivot("_year", years)
        .agg(F.sum("Revenue"))
    )
    return p.select("Country", *[F.col(str(y)).alias(f"y{y}") for y in years])


CATEGORY_PRODUCT_ROLLUP_SQL = """
SELECT CAST(2 - grouping(Category) - grouping(Product) AS INT) AS level,
       Category, Product, sum(Revenue) AS revenue, count(*) AS row_count
FROM revenue_records GROUP BY ROLLUP (Category, Product)
"""


def category_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue subtotals per (category, product), per category and in total, with the level of each row."""
    g = records(spark, data_dir).rollup("Category", "Product").agg(
        F.sum("Revenue").alias("revenue"),
        F.count("*").alias("row_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.lit(2) - F.bit_count(F.col("_gid"))).cast("int")
    return g.select(level.alias("level"), "Category", "Product", "revenue", "row_count")


# ---------------------------------------------------------------------------
# Rankings and running totals (windows over aggregated rows only)


TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (
  SELECT Category, Product, sum(Revenue) AS revenue FROM revenue_records
  WHERE Category IS NOT NULL AND Product IS NOT NULL AND Revenue IS NOT NULL
  GROUP BY Category, Product),
r AS (SELECT *, row_number() OVER (PARTITION BY Category ORDER BY revenue DESC, Product ASC) AS rk FROM g)
SELECT Category, CAST(rk AS INT) AS rank, Product, revenue FROM r WHERE rk <= 5
"""


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue in each category (ties by product name).

    ``row_number() <= k`` lets Spark keep a per-partition top-k before the
    window's shuffle, so at most ``k`` rows per category and task travel.
    """
    g = (
        records(spark, data_dir)
        .where(F.col("Category").isNotNull() & F.col("Product").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Category", "Product")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    w = Window.partitionBy("Category").orderBy(F.col("revenue").desc(), F.col("Product").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("Category", F.col("rank").cast("int").alias("rank"), "Product", "revenue")


MANUFACTURER_YEARLY_RANK_SQL = """
WITH g AS (
  SELECT CAST(year(Date) AS INT) AS Year, Manufacturer, sum(Revenue) AS revenue FROM revenue_records
  WHERE Manufacturer IS NOT NULL AND Date IS NOT NULL AND Revenue IS NOT NULL GROUP BY ALL)
SELECT Year, Manufacturer, revenue,
       CAST(dense_rank() OVER (PARTITION BY Year ORDER BY revenue DESC) AS INT) AS dense_rank
FROM g
"""


def manufacturer_yearly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturers ranked by revenue within each year (dense ranking).

    The rank is computed by a distributed running count over the distinct
    revenues of each year, so no year's manufacturers meet in one task.
    """
    g = (
        records(spark, data_dir)
        .where(F.col("Manufacturer").isNotNull() & F.col("Date").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy(F.year("Date").alias("Year"), "Manufacturer")
        .agg(F.sum("Revenue").alias("revenue"))
    )
    return dense_rank_desc(g, ["Year"], "revenue").select("Year", "Manufacturer", "revenue", "dense_rank")


PRODUCT_DAILY_RUNNING_TOTAL_SQL = """
WITH g AS (
  SELECT Product, Date, sum(Revenue) AS day_revenue FROM revenue_records
  WHERE Product IS NOT NULL AND Date IS NOT NULL GROUP BY Product, Date)
SELECT Product, Date, day_revenue,
       sum(day_revenue) OVER (PARTITION BY Product ORDER BY Date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM g
"""


def product_daily_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per product with the running total to date."""
    g = (
        records(spark, data_dir)
        .where(F.col("Product").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Product", "Date")
        .agg(F.sum("Revenue").alias("day_revenue"))
    )
    w = Window.partitionBy("Product").orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("running_revenue", F.sum("day_revenue").over(w))


CATEGORY_MONTH_GROWTH_SQL = """
WITH g AS (
  SELECT Category, CAST(year(Date) AS INT) AS Year, CAST(month(Date) AS INT) AS Month,
         sum(Revenue) AS revenue FROM revenue_records
  WHERE Category IS NOT NULL AND Date IS NOT NULL AND Revenue IS NOT NULL GROUP BY ALL)
SELECT a.Category, a.Year, a.Month, a.revenue, b.revenue AS prev_revenue,
       (a.revenue - b.revenue) / NULLIF(b.revenue, 0) * 100 AS growth_pct
FROM g a LEFT JOIN g b ON a.Category = b.Category
  AND b.Year * 12 + b.Month = a.Year * 12 + a.Month - 1
"""


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue change per category; no gap filling."""
    g = (
        records(spark, data_dir)
        .where(F.col("Category").isNotNull() & F.col("Date").isNotNull() & F.col("Revenue").isNotNull())
        .groupBy("Category", F.year("Date").alias("Year"), F.month("Date").alias("Month"))
        .agg(F.sum("Revenue").alias("revenue"))
        .withColumn("_m", F.col("Year") * 12 + F.col("Month"))
    )
    w = Window.partitionBy("Category").orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("revenue").over(w))
    out = g.withColumn("prev_revenue", prev)
    growth = percent_of(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return out.select("Category", "Year", "Month", "revenue", "prev_revenue", growth.alias("growth_pct"))


# ---------------------------------------------------------------------------
# Product profiles


PRODUCT_RATING_SUMMARY_SQL = """
SELECT Product, count(*) AS rows, count(Rating) AS rated, avg(Rating) AS avg_rating,
       min(Rating) AS min_rating, max(Rating) AS max_rating
FROM revenue_records GROUP BY Product
"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average, least and greatest rating and rating coverage per product (NULL product included)."""
    return records(spark, data_dir).groupBy("Product").agg(
        F.count("*").alias("rows"),
        F.count("Rating").alias("rated"),
        F.avg("Rating").alias("avg_rating"),
        F.min("Rating").alias("min_rating"),
        F.max("Rating").alias("max_rating"),
    )


PRODUCT_SALES_SPAN_SQL = """
SELECT Product, min(Date) AS first_sale, max(Date) AS last_sale,
       count(DISTINCT Date) AS active_days, CAST(max(Date) - min(Date) AS INT) AS span_days
FROM revenue_records WHERE Product IS NOT NULL AND Date IS NOT NULL GROUP BY Product
"""


def product_sales_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale date, active days and span in days per product.

    Distinct days are counted from a (product, date) pre-aggregate, which the
    hot product reduces to at most one row per day and task before shuffling.
    """
    days = (
        records(spark, data_dir)
        .where(F.col("Product").isNotNull() & F.col("Date").isNotNull())
        .groupBy("Product", "Date")
        .agg(F.count("*").alias("_n"))
    )
    g = days.groupBy("Product").agg(
        F.min("Date").alias("first_sale"), F.max("Date").alias("last_sale"), F.count("*").alias("active_days")
    )
    return g.withColumn("span_days", F.datediff("last_sale", "first_sale").cast("int"))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
WITH g AS (
  SELECT Product, Category, count(*) AS rows FROM revenue_records
  WHERE Product IS NOT NULL AND Category IS NOT NULL GROUP BY Product, Category),
p AS (SELECT Product, count(*) AS cats, sum(rows) AS total FROM g GROUP BY Product)
SELECT g.Product, g.Category, g.rows, g.rows / p.total * 100 AS share_pct
FROM g JOIN p USING (Product) WHERE p.cats >= 2
"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold under two or more categories, with rows and row share per category."""
    g = (
        records(spark, data_dir)
        .where(F.col("Product").isNotNull() & F.col("Category").isNotNull())
        .groupBy("Product", "Category")
        .agg(F.count("*").alias("rows"))
    )
    w = Window.partitionBy("Product")
    out = g.withColumns({"_cats": F.count("*").over(w), "_total": F.sum("rows").over(w)})
    return out.where(F.col("_cats") >= 2).select(
        "Product", "Category", "rows", percent_of(F.col("rows"), F.col("_total")).alias("share_pct")
    )


PRODUCT_NAME_VARIANTS_SQL = """
SELECT lower(nfc_normalize(trim(Product, ' ' || chr(9) || chr(10) || chr(13)))) AS normalized_product,
       count(DISTINCT Product) AS variants, count(*) AS rows, sum(Revenue) AS revenue
FROM revenue_records WHERE Product IS NOT NULL GROUP BY 1
"""


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that differ only in case, surrounding space or Unicode form, grouped.

    Rows are first aggregated per raw name, so the normalizing function runs
    once per distinct name rather than once per sale.
    """
    raw = (
        records(spark, data_dir)
        .where(F.col("Product").isNotNull())
        .groupBy("Product")
        .agg(F.count("*").alias("_rows"), F.sum("Revenue").alias("_rev"))
    )
    keyed = raw.withColumn("normalized_product", normalized_name(F.col("Product")))
    return keyed.groupBy("normalized_product").agg(
        F.count("*").alias("variants"), F.sum("_rows").cast("bigint").alias("rows"), F.sum("_rev").alias("revenue")
    )


# ---------------------------------------------------------------------------
# Percentiles and approximations


EXACT_REVENUE_PERCENTILES_SQL = """
WITH v AS (
  SELECT Category, Revenue,
         row_number() OVER (PARTITION BY Category ORDER BY Revenue) AS pos,
         count(*) OVER (PARTITION BY Category) AS n
  FROM revenue_records WHERE Category IS NOT NULL AND Revenue IS NOT NULL),
c AS (SELECT DISTINCT Category FROM revenue_records WHERE Category IS NOT NULL)
SELECT c.Category, coalesce(max(v.n), 0) AS n,
       max(CASE WHEN v.pos = (v.n * 1 + 1) // 2 THEN v.Revenue END) AS p50,
       max(CASE WHEN v.pos = (v.n * 9 + 9) // 10 THEN v.Revenue END) AS p90
FROM c LEFT JOIN v ON c.Category = v.Category GROUP BY c.Category
"""


def exact_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of row revenue per category."""
    df = records(spark, data_dir).where(F.col("Category").isNotNull())
    return nearest_rank_percentiles(df, ["Category"], "Revenue", {"p50": 0.5, "p90": 0.9})


def approx_revenue_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row revenue per category.

    ``percentile_approx`` keeps a mergeable quantile sketch per category and
    task, so no category's values are ever gathered in one place; its rank
    error is at most ``n / 10000``.
    """
    df = records(spark, data_dir).where(F.col("Category").isNotNull())
    q = F.percentile_approx("Revenue", [0.5, 0.9, 0.99], 10000)
    g = df.groupBy("Category").agg(F.count("Revenue").alias("n"), q.alias("_q"))
    return g.select("Category", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sale Ids (HyperLogLog++, 0.4% relative standard error) and the exact row count."""
    return records(spark, data_dir).agg(
        F.approx_count_distinct("Id", 0.004).cast("double").alias("distinct_ids"),
        F.count("*").alias("total_rows"),
    )


def approx_distinct_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-NULL products per country (NULL country included), one sketch per country."""
    return records(spark, data_dir).groupBy("Country").agg(
        F.approx_count_distinct("Product", 0.01).cast("double").alias("distinct_products")
    )


FREQUENT_PRODUCTS_SQL = """
WITH c AS (SELECT Product, count(*) AS k FROM revenue_records WHERE Product IS NOT NULL GROUP BY Product),
t AS (SELECT count(Product) AS n FROM revenue_records)
SELECT Product, CAST(k AS DOUBLE) AS est_rows, k / n * 100 AS share_pct
FROM c, t WHERE k >= 0.01 * n
"""


def frequent_products(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of the non-NULL product rows, with their row counts.

    One pass over the rows: counts per product are combined map-side (the
    number of distinct products is what crosses the shuffle), and the total is
    a scalar subquery summing those counts, which reuses the same shuffle, so
    no second scan, join or window is needed.
    """
    df = records(spark, data_dir).where(F.col("Product").isNotNull())
    counts = df.groupBy("Product").agg(F.count("*").cast("double").alias("est_rows"))
    n = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(support) * n).select(
        "Product", "est_rows", (F.col("est_rows") / n * 100).alias("share_pct")
    )


def sampled_category_revenue(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Revenue per category estimated from a Bernoulli sample of about ``fraction`` of the rows.

    The sample is taken inside each scan task, so only sampled rows are
    aggregated.  ``est_revenue`` scales the sampled sum by ``1 / fraction``
    (unbiased under Bernoulli sampling); ``est_stderr`` is its estimated
    standard error, ``sqrt((1 - f) / f^2 * sum(revenue^2))`` over the sample;
    ``sampled_rows`` tells how much evidence stands behind each estimate.
    """
    s = records(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    f = float(fraction)
    return s.groupBy("Category").agg(
        F.count("*").alias("sampled_rows"),
        F.sum("Revenue").alias("sampled_revenue"),
        (F.sum("Revenue") / F.lit(f)).alias("est_revenue"),
        F.sqrt(F.sum(F.col("Revenue") * F.col("Revenue")) * F.lit((1.0 - f) / (f * f))).alias("est_stderr"),
    )


# ---------------------------------------------------------------------------
# Quality, shape and load timing


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values,
    {"count(*) FILTER (WHERE " + c + " IS NOT NULL AND (" + c + " <> trim(" + c + ") OR " + c + " = ''))" if c in ("Product", "Category", "Color", "Manufacturer", "Country") else "CAST(NULL AS BIGINT)"} AS padded,
    (count(*) - count({c})) / count(*) * 100 AS null_pct FROM revenue_records"""
    for c in RECORD_COLUMNS
)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and padded texts per column of the typed sales table."""
    return column_null_profile(records(spark, data_dir))


RATIO_NULL_REASONS_SQL = """
WITH r AS (
  SELECT 'SalesPerQuantity' AS ratio,
    CASE WHEN Revenue IS NULL THEN 'revenue_null' WHEN Quantity IS NULL THEN 'divisor_null'
         WHEN Quantity = 0 THEN 'divisor_zero' ELSE 'ok' END AS reason FROM revenue_records
  UNION ALL
  SELECT 'SalesPerWeight',
    CASE WHEN Revenue IS NULL THEN 'revenue_null' WHEN Weight IS NULL THEN 'divisor_null'
         WHEN Weight = 0 THEN 'divisor_zero' ELSE 'ok' END FROM revenue_records),
k AS (SELECT * FROM (VALUES ('SalesPerQuantity'), ('SalesPerWeight')) a(ratio),
        (VALUES ('revenue_null'), ('divisor_null'), ('divisor_zero'), ('ok')) b(reason))
SELECT k.ratio, k.reason, count(r.reason) AS rows
FROM k LEFT JOIN r ON k.ratio = r.ratio AND k.reason = r.reason GROUP BY k.ratio, k.reason
"""


def unit_ratio_null_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each unit ratio would be NULL, counted by first reason, zero counts included."""
    return ratio_null_reasons(records(spark, data_dir))


TABLE_SHAPE_SQL = """
SELECT 'revenue_records' AS table_name, count(*) AS row_count, 13 AS column_count FROM revenue_records
UNION ALL
SELECT 'revenue_text', count(*), 13 FROM revenue_text
"""


def sales_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the typed and the text sales tables."""
    a = table_shape(records(spark, data_dir), "revenue_records")
    b = table_shape(load(spark, data_dir, "revenue_text"), "revenue_text")
    return a.unionByName(b).select("table_name", "row_count", F.col("column_count").cast("int"))


ORDERED_PREVIEW_SQL = """
SELECT * FROM revenue_records
ORDER BY Id NULLS FIRST, LoadedAt NULLS FIRST, Product NULLS FIRST, Category NULLS FIRST,
  Date NULLS FIRST, Revenue NULLS FIRST, Quantity NULLS FIRST, Weight NULLS FIRST, Color NULLS FIRST,
  Manufacturer NULLS FIRST, Country NULLS FIRST, Rating NULLS FIRST, file_id NULLS FIRST
LIMIT 20
"""


def ordered_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` sales rows in a fixed order (Id, LoadedAt, then the other columns).

    Planned as a top-n: each task keeps its ``n`` smallest rows, so no full
    sort of the table happens.
    """
    order = ["Id", "LoadedAt"] + [c for c in RECORD_COLUMNS if c not in ("Id", "LoadedAt")]
    return preview(records(spark, data_dir), n, [F.col(c).asc_nulls_first() for c in order])


LATE_ARRIVAL_SQL = """
SELECT CAST(year(Date) AS INT) AS Year, CAST(month(Date) AS INT) AS Month, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(LoadedAt) > epoch_us(CAST(Date + INTERVAL 8 DAY AS TIMESTAMP))) AS late_rows,
  sum(Revenue) FILTER (WHERE epoch_us(LoadedAt) > epoch_us(CAST(Date + INTERVAL 8 DAY AS TIMESTAMP))) AS late_revenue,
  CAST(max(CAST(timezone('UTC', LoadedAt) AS DATE) - Date) AS INT) AS max_delay_days
FROM revenue_records WHERE Date IS NOT NULL GROUP BY ALL
"""


def late_arrival_report(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Rows loaded more than ``days`` days after their sale date, per sale month, in UTC."""
    late = F.unix_micros("LoadedAt") > utc_day_start_micros("Date", days + 1)
    return (
        records(spark, data_dir)
        .where(F.col("Date").isNotNull())
        .groupBy(F.year("Date").alias("Year"), F.month("Date").alias("Month"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(late).alias("late_rows"),
            F.sum(F.when(late, F.col("Revenue"))).alias("late_revenue"),
            F.max(F.datediff(utc_date("LoadedAt"), F.col("Date"))).cast("int").alias("max_delay_days"),
        )
    )


# ---------------------------------------------------------------------------
# Versions of a sale


DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM revenue_records"


def dedup_exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one of each set of identical sales rows; written as Parquet and read back."""
    out = new_run_dir(spark, "dedup_exact_rows")
    write_table(dedup_exact(records(spark, data_dir)), out, "parquet")
    return spark.read.parquet(out)


LATEST_RECORD_PER_ID_SQL = """
SELECT * FROM revenue_records
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY
  LoadedAt DESC NULLS LAST, Product DESC NULLS LAST, Category DESC NULLS LAST, Date DESC NULLS LAST,
  Revenue DESC NULLS LAST, Quantity DESC NULLS LAST, Weight DESC NULLS LAST, Color DESC NULLS LAST,
  Manufacturer DESC NULLS LAST, Country DESC NULLS LAST, Rating DESC NULLS LAST, file_id DESC NULLS LAST) = 1
"""


def latest_records(df: DataFrame) -> DataFrame:
    """For each Id the most recently loaded row; ties by the other columns in table order."""
    return latest_per_key(df, "Id", ["LoadedAt"])


def latest_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each sale, published as the next version of the current table and read back."""
    from ledgerflow.sinks.versions import publish, read_current

    root = new_run_dir(spark, "latest_record_per_id")
    publish(latest_records(records(spark, data_dir)), root)
    return read_current(spark, root)


DUPLICATE_ID_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS c FROM revenue_records GROUP BY ALL)
SELECT Id, sum(c)::BIGINT AS copies, count(*) AS versions, min(LoadedAt) AS first_loaded,
       max(LoadedAt) AS last_loaded,
       (count(DISTINCT Revenue) > 1 OR (count(Revenue) > 0 AND count(Revenue) < count(*))) AS revenue_changed
FROM v GROUP BY Id HAVING sum(c) > 1
"""


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale Ids with more than one row, split into exact copies and differing versions."""
    return duplicate_key_report(records(spark, data_dir), "Id", "LoadedAt", "Revenue")

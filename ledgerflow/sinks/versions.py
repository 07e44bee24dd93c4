"""Replace a table in place by publishing numbered versions.

Spark cannot overwrite a folder that the same job reads, so a table that is
rewritten from itself (a current-state table merged with new rows) is kept as
``<root>/data/version=<n>`` folders.  Publishing writes the next number's data,
then records the number under ``<root>/commits``; readers take the highest
committed number.  A failed write leaves an uncommitted folder that no reader
sees; old versions stay readable.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest committed version number under ``root``, or ``None``."""
    try:
        row = spark.read.schema("version bigint").json(f"{root.rstrip('/')}/commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return int(row[0]) if row and row[0] is not None else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the highest committed version."""
    v = current_version(spark, root)
    if v is None:
        raise ValueError(f"no committed version under {root!r}")
    return spark.read.parquet(f"{root.rstrip('/')}/data/version={v}")


def publish(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``, commit it, and return its number."""
    spark = df.sparkSession
    base = root.rstrip("/")
    v = (current_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{base}/data/version={v}")
    spark.range(1).select(F.lit(v).cast("bigint").alias("version")).write.mode("overwrite").json(
        f"{base}/commits/commit={v}"
    )
    return v

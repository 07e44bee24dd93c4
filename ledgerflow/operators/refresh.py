"""Shares of totals kept up to date as loads arrive, without summing earlier rows again.

Each load's rows lie in a folder of their own, and beside them the new totals of the
products and categories that the load touched.  The current total of a key is the one
from the last load that touched it.  Totals are kept unrounded, so they are the same
however the rows were divided into loads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.exact import added, compact, exact_parts, rounded
from ledgerflow.functions.numeric import percent_of
from ledgerflow.operators.shares import join_checked


def taken_in(spark: SparkSession, root: str) -> list[str]:
    """Names of the loads that have been taken in completely, in order."""
    try:
        return [r.load for r in spark.read.schema("no int, load string").json(f"{root}/loads").orderBy("no").collect()]
    except AnalysisException:  # none yet
        return []


def current_totals(spark: SparkSession, root: str, key: str, last: int) -> DataFrame:
    """``key`` and its unrounded total after load number ``last``."""
    totals = spark.read.parquet(f"{root}/totals_{key}").where(F.col("load") <= last)
    return totals.groupBy(key).agg(F.max_by("total", "load").alias("total"))


def take_in(rows: DataFrame, root: str, load: str, keys: tuple[str, ...], measure: str) -> bool:
    """Add a load's rows to the table under ``root`` and bring the totals of their ``keys`` up to date.

    A load that was taken in before is left out (False).  One that stopped halfway is
    written anew: until its name is recorded, nothing of it counts.
    """
    spark, before = rows.sparkSession, taken_in(rows.sparkSession, root)
    if load in before:
        return False
    no = len(before) + 1
    rows.write.mode("overwrite").parquet(f"{root}/rows/load={no}")
    stored = spark.read.schema(rows.schema).parquet(f"{root}/rows/load={no}")
    for key in keys:
        new = exact_parts(stored.where(F.col(key).isNotNull()), [key], F.col(measure), "new")
        totals = new.withColumnRenamed("new", "total")
        if before:
            known = new.join(current_totals(spark, root, key, no - 1), key, "left")
            totals = known.select(key, compact(added(F.array("total", "new"))).alias("total"))
        totals.write.mode("overwrite").parquet(f"{root}/totals_{key}/load={no}")
    spark.createDataFrame([(no, load)], "no int, load string").coalesce(1).write.mode("append").json(f"{root}/loads")
    return True


def with_shares(spark: SparkSession, root: str, shares: dict[str, str], measure: str) -> DataFrame:
    """All rows taken in so far, with each row's percentage of the total of its key, for ``shares`` (key to column).

    Rows with a NULL key leave, but count in the totals of their other keys.
    """
    last = len(taken_in(spark, root))
    rows = spark.read.parquet(f"{root}/rows").where(F.col("load") <= last).drop("load")
    for key, share in shares.items():
        totals = current_totals(spark, root, key, last).select(key, rounded("total").alias("_total"))
        rows = join_checked(rows, totals, key).withColumn(share, percent_of(measure, "_total")).drop("_total")
    return rows

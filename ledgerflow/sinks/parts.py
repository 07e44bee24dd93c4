"""Publish a table in parts and write only the parts that changed.

The rows of each part (such as a month) lie in a folder of the publication that last
changed them.  A small manifest says which, with the part's control totals; it is
committed as a numbered version once every rewritten part has been checked, so readers
see the old publication or the new one and never a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.exact import exact_parts, rounded
from ledgerflow.operators.shares import join_checked
from ledgerflow.sinks.versions import current_version, publish, read_current


class TotalsDifferError(RuntimeError):
    """Raised before the commit when a written part doesn't hold what it should."""


def part_totals(df: DataFrame, part: str, measure: str) -> DataFrame:
    """``part``, rows, total (exact, so equal for equal rows) and digest, which differs if any value of any row does.

    Rows must differ from each other, as those of a table with a key do.
    """
    cells = [c for name in df.columns for c in (F.col(name).isNull(), F.col(name))]
    digests = {f"digest{i}": F.xxhash64(F.lit(i), *cells) for i in (1, 2)}
    totals = exact_parts(df, [part], F.col(measure), "_sum", {"rows": F.lit(1).cast("bigint")}, digests)
    return totals.select(part, "rows", rounded("_sum").alias("total"), *digests)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the last committed publication."""
    manifest = read_current(spark, f"{root}/manifest").where("rows > 0")
    part = manifest.columns[0]
    current = manifest.select(F.col(part).alias("_current"), F.col("publication").alias("_of"))
    stored = spark.read.parquet(f"{root}/rows")
    return stored.join(current, stored[part].eqNullSafe(F.col("_current")) & (stored["publication"] == F.col("_of"))).drop("_current", "_of", "publication", "_part")


def publish_parts(df: DataFrame, root: str, part: str, measure: str) -> DataFrame:
    """Make ``df`` the published table under ``root``, writing only parts that differ from the last publication.

    Returns the new manifest: ``part``, rows, total, the digests, publication (in which
    the part was last written) and rewritten.  Parts without rows stay listed with 0.
    """
    spark = df.sparkSession
    number = (current_version(spark, f"{root}/manifest") or 0) + 1
    digests = ["digest1", "digest2"]
    manifest = part_totals(df, part, measure)
    if number == 1:
        manifest = manifest.withColumns({"publication": F.lit(1), "rewritten": F.lit(True)})
    else:
        old = read_current(spark, f"{root}/manifest")
        old = old.select(*[F.col(c).alias(f"_{c}") for c in old.columns])
        both = manifest.join(old, manifest[part].eqNullSafe(old[f"_{part}"]), "full_outer")
        both = both.withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("rows", "_rows")})
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in digests]
        rewritten = (F.col("rows") != F.col("_rows")) | ((F.col("rows") > 0) & ~(same[0] & same[1]))
        manifest = both.select(
            F.coalesce(part, f"_{part}").alias(part), "rows", "total", *digests,
            F.when(rewritten, number).otherwise(F.col("_publication")).alias("publication"), rewritten.alias("rewritten"),
        )
    manifest = manifest.checkpoint()
    changed = manifest.where("rewritten AND rows > 0").select(part, "rows", "total", *digests)
    if not changed.isEmpty():
        folder = f"{root}/rows/publication={number}"
        rows = join_checked(df, changed.select(part), part, null_safe=True)
        rows.withColumn("_part", F.col(part)).write.mode("overwrite").partitionBy("_part").parquet(folder)
        written = part_totals(spark.read.schema(df.schema).parquet(folder).select(df.columns), part, measure)
        both = written.withColumn("_side", F.lit(1)).union(changed.withColumn("_side", F.lit(-1)))
        if not both.groupBy(*changed.columns).agg(F.sum("_side").alias("_surplus")).where("_surplus != 0").isEmpty():
            raise TotalsDifferError(f"rows in {folder!r} differ from those to be published; nothing was committed")
    publish(manifest, f"{root}/manifest")
    return manifest

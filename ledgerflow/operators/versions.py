"""Row versions: exact de-duplication, the latest version per key, and merges.

Ordering ties are broken by a struct of the remaining columns: Spark compares
structs field by field with NULL lowest and text in code-point order, which is
exactly the tie-break these operators promise.  The greatest struct is found
with one aggregate per key (partial, shuffle, final), not a window, so copies
are merged map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.parallelism import spread


def dedup_exact(df: DataFrame) -> DataFrame:
    """One row per distinct row, all columns compared, NULLs equal."""
    return spread(df).dropDuplicates()


def latest_per_key(df: DataFrame, key: str, order_first: list[str]) -> DataFrame:
    """For each ``key``, the row that is greatest by ``order_first`` then the remaining columns in table order.

    Identical copies give one row.  Idempotent: applying it to its output
    returns the output.
    """
    rest = [c for c in df.columns if c != key and c not in order_first]
    ordering = order_first + rest
    best = F.max(F.struct(*[F.col(c) for c in ordering])).alias("_best")
    picked = spread(df).groupBy(key).agg(best)
    return picked.select(key, *[F.col("_best")[c].alias(c) for c in ordering]).select(*df.columns)


def duplicate_key_report(df: DataFrame, key: str, time_col: str, measure: str) -> DataFrame:
    """Keys that occur in more than one row: copies, distinct versions, time range and whether ``measure`` changed.

    Exact copies are counted first (grouping on every column, combined inside
    each task before the shuffle, so a key with millions of re-sent copies
    shrinks to its distinct versions), then versions are summarized per key.
    """
    versions = spread(df).groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    m = F.col(measure)
    summary = versions.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count("*").alias("versions"),
        F.min(time_col).alias("first_loaded"),
        F.max(time_col).alias("last_loaded"),
        (
            F.coalesce(F.max(m) != F.min(m), F.lit(False))
            | ((F.count(m) > 0) & (F.count(m) < F.count("*")))
        ).alias("revenue_changed"),
    )
    return summary.where(F.col("copies") > 1)


def merge_latest(
    current: DataFrame,
    updates: DataFrame,
    key: str,
    *,
    origin: str = "origin",
    current_label: str = "records",
    update_label: str = "text",
) -> DataFrame:
    """Upsert: every key of either side; an update replaces the whole current row.

    ``updates`` must hold at most one row per key and the same columns as
    ``current``.  ``origin`` tells which side each output row came from.  A
    full outer join on the key; rerunning with the same inputs gives the same
    rows.
    """
    cols = [c for c in current.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"__u_{c}") for c in cols]).withColumn("__has_u", F.lit(True))
    joined = current.join(u, key, "full_outer")
    has_u = F.coalesce(F.col("__has_u"), F.lit(False))
    picked = [F.when(has_u, F.col(f"__u_{c}")).otherwise(F.col(c)).alias(c) for c in cols]
    return joined.select(
        key, *picked, F.when(has_u, update_label).otherwise(current_label).alias(origin)
    )


def greatest_by(df: DataFrame, key: str, ordering: list[Column]) -> DataFrame:
    """For each key, the row with the greatest ``ordering`` (NULL lowest); other columns follow it."""
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(ordering)], *[F.col(c) for c in rest])
    picked = df.groupBy(key).agg(F.max(packed).alias("_best"))
    return picked.select(key, *[F.col("_best")[c].alias(c) for c in rest])

"""Keep per-row work parallel when an input arrives in too few partitions.

A small dataset stored as one Parquet row group, or one unsplittable CSV or
JSON document, scans as a single task; every narrow step after it (typing,
parsing, serializing a write) then runs on one core.  ``spread`` adds a
round-robin exchange only in that case.  A large input already has at least
as many partitions as the cluster has cores, so on big data it returns the
plan unchanged and costs nothing.

Apply it to scans (or narrow projections of scans) only: asking a plan that
already contains an exchange for its partition count makes adaptive
execution run those stages first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, target: int | None = None) -> DataFrame:
    """``df`` (a scan) repartitioned to ``target`` (default: the cluster's cores) if it has fewer partitions."""
    if df.isStreaming:
        return df
    want = target or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)

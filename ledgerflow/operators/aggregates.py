"""Aggregations: grouped totals, table shape, previews and exact percentiles."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def group_total(
    df: DataFrame,
    keys: str | list[str],
    measure: str,
    name: str = "total",
    *,
    count_name: str | None = None,
) -> DataFrame:
    """Sum ``measure`` per key; a NULL key is its own group, NULL measures are skipped.

    An all-NULL group gives NULL.  Integral sums use ``try_sum`` (NULL on
    overflow instead of an error).  Runs as a partial (map-side) then final
    hash aggregate, so a hot key is pre-summed before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    dtype = df.schema[measure].dataType
    total = F.try_sum(measure) if isinstance(dtype, IntegralType) else F.sum(measure)
    aggs = [total.alias(name)]
    if count_name:
        aggs.append(F.count("*").alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def table_shape(df: DataFrame, name: str | None = None) -> DataFrame:
    """A one-row table with the row count and the column count (and a table name if given)."""
    cols = [F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")]
    if name is not None:
        cols.insert(0, F.lit(name).alias("table_name"))
    return df.agg(*cols)


def preview(df: DataFrame, n: int = 20, order_by: list[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-n sort, not a full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def running_count(
    df: DataFrame, keys: list[str], order: str, weight: str, descending: bool = False
) -> DataFrame:
    """Append ``_cum``: the sum of ``weight`` over rows of the same group up to this row's ``order`` value.

    Rows must be unique per (group, ``order``).  The running sum is computed
    without gathering a group in one task: rows are range-partitioned by
    (group, order) so a large group spreads over many slices; each slice sums
    its rows in order; the slice totals (one row per slice and group) get a
    prefix sum, which is added back as an offset.  Every step is balanced
    however large one group is.  The per-slice result is checkpointed (to
    ``spark.checkpoint.dir``) because two later steps read it.
    """
    o = F.col(order).desc() if descending else F.col(order).asc()
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], o).withColumn("_slice", F.spark_partition_id())
    within = Window.partitionBy("_slice", *keys).orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    # Saved to the shared checkpoint folder: both the slice totals and the final
    # join read it, so the range partitioning runs once.
    local = ranged.withColumn("_local", F.sum(weight).over(within)).checkpoint()
    totals = local.groupBy("_slice", *keys).agg(F.sum(weight).alias("_slice_total"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_slice_total").over(before), F.lit(0))).drop("_slice_total")
    from ledgerflow.operators.shares import join_checked

    joined = join_checked(local, offsets, ["_slice", *keys], null_safe=True)
    return joined.withColumn("_cum", F.col("_local") + F.col("_offset")).drop("_local", "_offset", "_slice")


def nearest_rank_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    percentiles: dict[str, float | Fraction],
    count_name: str = "n",
) -> DataFrame:
    """Exact nearest-rank percentiles per group: the value at position ``ceil(p * n)``.

    ``n`` counts the group's non-NULL values.  Rows are first counted per
    (group, value), so repeated values travel once; :func:`running_count`
    then gives each distinct value its cumulative count without gathering any
    group in one task, and the percentile is the least value whose cumulative
    count reaches ``ceil(p * n)`` (integer arithmetic).  A group with no
    non-NULL value gets ``n = 0`` and NULLs.
    """
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("_c")).checkpoint()
    sizes = counted.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("_n")
    )
    cum = running_count(counted.where(F.col(value).isNotNull()), keys, value, "_c")
    from ledgerflow.operators.shares import join_checked

    ranked = join_checked(cum, sizes, keys, null_safe=True)
    aggs = []
    for name, p in percentiles.items():
        frac = Fraction(p).limit_denominator(10**6)
        rank = F.expr(f"(_n * {frac.numerator} + {frac.denominator - 1}) div {frac.denominator}")
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    found = ranked.groupBy(*keys).agg(*aggs)
    out = sizes.join(found, [sizes[k].eqNullSafe(found[k]) for k in keys], "left")
    return out.select(
        *[sizes[k] for k in keys], F.col("_n").alias(count_name), *[found[n] for n in percentiles]
    )


def dense_rank_desc(df: DataFrame, keys: list[str], value: str, name: str = "dense_rank") -> DataFrame:
    """Append the dense rank of ``value`` within each group, highest first (ties share a rank).

    The rank of a value is the number of distinct values at least as high, so
    it is a running count over the distinct (group, value) pairs in descending
    order, computed with :func:`running_count` and joined back.
    """
    # Sums of doubles can differ between two runs: rank and join the same saved values.
    df = df.checkpoint()
    distinct = df.where(F.col(value).isNotNull()).select(*keys, value).distinct().withColumn("_one", F.lit(1)).checkpoint()
    ranks = running_count(distinct, keys, value, "_one", descending=True).select(
        *keys, value, F.col("_cum").cast("int").alias(name)
    )
    from ledgerflow.operators.shares import join_checked

    return join_checked(df, ranks, [*keys, value], "left", null_safe=True)

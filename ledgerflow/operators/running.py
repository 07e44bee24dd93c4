"""Running totals over rows in order, however long the order or one group of it is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running(
    df: DataFrame, keys: list[str], order: list[Column], values: dict[str, tuple[Callable, str]], before: bool = False
) -> DataFrame:
    """Append, for each ``name: (F.sum or F.max, column)``, that aggregate from the group's first row up to this one.

    With ``before`` the row itself doesn't count, and the first one gets NULL.  ``keys``
    may be empty and must not be NULL; rows equal in ``order`` come in any order.

    Rows are sorted into slices, each with running totals of its own.  A slice's start is
    then moved by the totals of those before it, of which there is one row per slice.
    """
    ranged = df.repartitionByRange(*keys, *order).withColumn("_slice", F.spark_partition_id())
    within = Window.partitionBy("_slice", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    local = ranged.select("*", *[f(c).over(within).alias(f"_own_{n}") for n, (f, c) in values.items()]).checkpoint()
    slices = local.groupBy("_slice", *keys).agg(*[f(c).alias(f"_all_{n}") for n, (f, c) in values.items()])
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("_slice", *keys, F.row_number().over(Window.partitionBy(*keys).orderBy("_slice")).alias("_no"), *[f(f"_all_{n}").over(earlier).alias(f"_past_{n}") for n, (f, _) in values.items()])
    joined = local.join(F.broadcast(starts.where("_no > 1").drop("_no")), ["_slice", *keys], "left")

    def both(f: Callable, name: str) -> Column:
        own, past = F.col(f"_own_{name}"), F.col(f"_past_{name}")
        return F.greatest(own, past) if f is F.max else F.coalesce(own + past, own, past)

    return joined.select(*df.columns, *[both(f, n).alias(n) for n, (f, _) in values.items()])

"""Data-quality profiles: per-column nulls and distinct values, and why ratios come out NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerflow.operators.parallelism import spread


def column_null_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, distinct non-null values, padded or empty texts, null percentage.

    All statistics come from a single aggregate.  Distinct counts are exact;
    Spark plans them by expanding each row once per column, so the work grows
    with rows times columns but no single task sees a whole column.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append(F.count_distinct(c).alias(f"d{i}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c.isNotNull() & (c.rlike(r"\A\s|\s\z") | (c == ""))).alias(f"p{i}"))
    wide = spread(df).agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("nulls"),
            F.col(f"d{i}").alias("distinct_values"),
            (F.col(f"p{i}") if isinstance(f.dataType, StringType) else F.lit(None).cast("bigint")).alias("padded"),
            (F.try_divide(F.col(f"n{i}"), F.col("_rows")) * 100).alias("null_pct"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


def ratio_null_reasons(
    df: DataFrame,
    revenue: str = "Revenue",
    ratios: tuple[tuple[str, str], ...] = (("SalesPerQuantity", "Quantity"), ("SalesPerWeight", "Weight")),
) -> DataFrame:
    """Rows per ratio and reason: ``revenue_null``, ``divisor_null``, ``divisor_zero`` or ``ok`` (first match).

    Every ratio gets all four reasons, zero counts included; one aggregate.
    """
    reasons = ("revenue_null", "divisor_null", "divisor_zero", "ok")
    aggs = []
    for name, divisor in ratios:
        r, d = F.col(revenue), F.col(divisor)
        reason = (
            F.when(r.isNull(), "revenue_null").when(d.isNull(), "divisor_null").when(d == 0, "divisor_zero").otherwise("ok")
        )
        for rs in reasons:
            aggs.append(F.count_if(reason == rs).alias(f"{name}|{rs}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("ratio"), F.lit(rs).alias("reason"), F.col(f"`{name}|{rs}`").alias("rows"))
        for name, _ in ratios
        for rs in reasons
    ]
    return wide.select(F.inline(F.array(*entries)))

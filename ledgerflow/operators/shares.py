"""Shares of group totals: attach a group's total to its rows, and row percentages.

Totals are aggregated (partial then final, so a hot key is pre-summed before
the shuffle) and joined back to the rows.  The totals side has one row per
key.  Its size is estimated first in one cheap pass over the key columns
(distinct count and key length); under a limit it is broadcast, so the large
side is never shuffled and a hot key costs nothing extra; above the limit the
join is left to the planner (sort-merge, with adaptive skew splitting).  A
window ``sum() over (partition by key)`` would instead shuffle every row and
put a hot key's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import percent_of
from ledgerflow.workspace import shared_dir

# Largest totals table that is broadcast to every task, in estimated bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame, key: str | list[str], per_row: int = 48) -> int:
    """Rough in-memory size of a one-row-per-key table: key text plus a fixed per-row overhead.

    Runs one small aggregate over ``df`` (whose own input is pruned to the key
    and measure columns).
    """
    keys = [key] if isinstance(key, str) else list(key)
    chars = sum((F.coalesce(F.length(F.col(k).cast("string")), F.lit(0)) for k in keys), F.lit(0))
    row = df.agg(F.count("*").alias("n"), F.coalesce(F.sum(chars), F.lit(0)).alias("chars")).first()
    return int(row["n"]) * per_row + int(row["chars"]) * 2


def estimated_group_bytes(df: DataFrame, keys: list[str], per_row: int = 48, within: tuple[str, ...] = ()) -> dict[str, int]:
    """Estimated size of a one-row-per-value table for each of ``keys``, from a single pass over ``df``.

    Values are told apart together with those of the columns ``within``.

    Distinct values are estimated with HyperLogLog (5% error is plenty for a
    threshold); key text length is averaged.  The scan reads only the key
    columns.
    """
    aggs = []
    for i, k in enumerate(keys):
        value = F.struct(*within, k) if within else F.col(k)
        aggs.append(F.approx_count_distinct(value, 0.05).alias(f"d{i}"))
        aggs.append(F.coalesce(F.avg(F.length(F.col(k).cast("string"))), F.lit(0.0)).alias(f"l{i}"))
    row = df.agg(*aggs).first()
    return {k: int(row[f"d{i}"] * (per_row + 2 * row[f"l{i}"])) for i, k in enumerate(keys)}


def join_checked(
    big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner", null_safe: bool = False
) -> DataFrame:
    """Join ``small`` to ``big`` on ``key``, broadcasting ``small`` only when its measured size allows.

    With ``null_safe`` a NULL key matches a NULL key; the result keeps
    ``big``'s key columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if estimated_bytes(small, keys) <= BROADCAST_LIMIT_BYTES:
        small = F.broadcast(small)
    if not null_safe:
        return big.join(small, keys, how)
    renamed = small.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in small.columns])
    cond = [big[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return big.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def join_group_total(
    df: DataFrame, key: str, measure: str | Column, total_name: str, totals_from: DataFrame | None = None
) -> DataFrame:
    """Inner equi-join of rows to their group's total of ``measure``.

    The key column moves to the front; rows with a NULL key drop out.  The total
    is taken over ``totals_from`` (default ``df``), NULL measures skipped.
    """
    src = df if totals_from is None else totals_from
    m = F.col(measure) if isinstance(measure, str) else measure
    totals = src.groupBy(key).agg(F.sum(m).alias(total_name))
    if estimated_group_bytes(src, [key])[key] <= BROADCAST_LIMIT_BYTES:
        totals = F.broadcast(totals)
    return df.join(totals, key, "inner")


def share_of_totals(
    df: DataFrame,
    measure: Column,
    keys: list[tuple[str, str]],
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Append, for each ``(key, share_name)``, the row's percentage of its key's total.

    Both totals are taken over all of ``df`` before any join, so a row with a
    NULL in one key leaves the output but still counts in the other key's total.
    Keys are joined in the given order; the last key ends up first in column
    order.  A zero or NULL total, or a NULL measure, gives a NULL share.  Totals
    are not returned.  With ``within``, each group of these (never NULL) columns has
    totals of its own.

    Each key's totals are stored (under ``spark.checkpoint.dir``) before they are joined, so
    their size is measured on them and not by another pass over ``df``.
    """
    shared_dir(df.sparkSession)
    base = df.withColumn("__measure", measure)
    out = base
    totals_names = []
    for key, _ in keys:
        tname = f"__total_{key}"
        totals = base.groupBy(*within, key).agg(F.sum("__measure").alias(tname)).checkpoint()
        if estimated_group_bytes(totals, [key], within=within)[key] <= BROADCAST_LIMIT_BYTES:
            totals = F.broadcast(totals)
        out = out.join(totals, [*within, key], "inner")
        totals_names.append(tname)
    shares = {
        share: percent_of(F.col("__measure"), F.col(f"__total_{key}")) for key, share in keys
    }
    return out.withColumns(shares).drop("__measure", *totals_names)

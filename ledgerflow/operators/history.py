"""The past of a table that is corrected by newer versions of its rows.

Two times matter: the time an event belongs to, and the time it became known.  A version
is valid from its own load until the next version of the same key is loaded.  Written as
signed changes (a version adds its value when it begins and takes it back when it ends),
any past state is a running sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.exact import added, exact_parts, rounded
from ledgerflow.functions.temporal import utc_date
from ledgerflow.operators.versions import latest_per_key


def version_history(rows: DataFrame, key: str = "Id", loaded: str = "LoadedAt") -> DataFrame:
    """One row per version: ``key``, version_no, valid_from, valid_to, is_current and the other columns.

    A version is a distinct (``key``, ``loaded``); of rows that share both, the greatest
    by the other columns in table order stands for it.  ``valid_to`` is when the next
    version was loaded, NULL for the current one.

    Versions are sorted over all tasks, so one key may have any number of them: each
    slice of the sorted table numbers its own, and the few keys that lie in several
    slices are joined up afterwards.
    """
    others = [c for c in rows.columns if c not in (key, loaded)]
    versions = latest_per_key(rows.withColumn("_version", F.struct(key, loaded)), "_version", others).drop("_version")
    in_order = Window.partitionBy("_slice", key).orderBy(loaded)
    local = versions.repartitionByRange(key, loaded).withColumn("_slice", F.spark_partition_id()).select(
        "*", F.row_number().over(in_order).alias("_no"), F.lead(loaded).over(in_order).alias("_next")
    ).checkpoint()
    slices = local.groupBy(key, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min(loaded).alias("_first"))
    by_slice = Window.partitionBy(key).orderBy("_slice")
    joints = slices.select(
        key, "_slice", F.sum("_n").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"), F.lead("_first").over(by_slice).alias("_then")
    ).where("_before is not null or _then is not null")
    # At most two keys of each slice go on in another one.
    joined = local.join(F.broadcast(joints), [key, "_slice"], "left")
    ends = F.coalesce("_next", "_then")
    return joined.select(
        key, (F.col("_no") + F.coalesce("_before", F.lit(0))).cast("int").alias("version_no"), F.col(loaded).alias("valid_from"),
        ends.alias("valid_to"), ends.isNull().alias("is_current"), *others,
    )


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def restatement(history: DataFrame, day: str = "Date", measure: str = "Revenue") -> DataFrame:
    """How each month's count and total stood whenever something about it became known.

    One row per sale_month (of ``day``) and known_month (UTC) in which a version of that
    month begins or ends, with sales and revenue over the versions valid at the end of
    known_month.  Sums are exact, so a month whose sales have all moved away shows 0.
    """
    value = F.col(measure)
    begins = history.select(_month(F.col(day)).alias("sale_month"), _month(utc_date("valid_from")).alias("known_month"), F.lit(1).alias("_sales"), value.alias("_value"))
    ends = history.where("valid_to is not null").select(
        _month(F.col(day)).alias("sale_month"), _month(utc_date("valid_to")).alias("known_month"), F.lit(-1).alias("_sales"), (-value).alias("_value")
    )
    changes = exact_parts(
        begins.unionByName(ends).where("sale_month is not null"), ["sale_month", "known_month"], F.col("_value"), "_change", {"_sales": F.col("_sales")}
    )
    so_far = Window.partitionBy("sale_month").orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    stood = changes.select("sale_month", "known_month", F.sum("_sales").over(so_far).alias("sales"), added(F.collect_list("_change").over(so_far)).alias("_sum"))
    return stood.select("sale_month", "known_month", F.col("sales").cast("bigint").alias("sales"), F.coalesce(rounded("_sum"), F.lit(0.0)).alias("revenue"))


def withdraw_loads(rows: DataFrame, withdrawn: Column, key: str = "Id", loaded: str = "LoadedAt", measure: str = "Revenue") -> tuple[DataFrame, DataFrame]:
    """Undo loads: the table without the rows that match ``withdrawn``, and what became of each key they had decided.

    The first table holds the latest remaining version of each key.  The second has one
    row per key whose latest version is withdrawn: action (``restored`` to an earlier
    version, or ``removed``), the measure before and after, and when the restored
    version was loaded.
    """
    before = latest_per_key(rows, key, [loaded]).where(withdrawn).select(key, F.col(measure).alias("revenue_before"))
    after = latest_per_key(rows.where(~withdrawn), key, [loaded])
    kept = after.select(key, F.col(measure).alias("revenue_after"), F.col(loaded).alias("loaded_after"))
    undone = before.join(kept, key, "left").select(
        key, F.when(F.col("loaded_after").isNull(), "removed").otherwise("restored").alias("action"), "revenue_before", "revenue_after", "loaded_after"
    )
    return after, undone

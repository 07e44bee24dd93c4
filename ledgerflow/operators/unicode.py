"""Unicode composed form (NFC) for whole text columns without sending every row through Python.

Only text with a non-ASCII character can change under NFC, and such text has
few distinct values.  The distinct non-ASCII values of the columns are found
with one aggregate and normalized once each by the pandas UDF.  The values
that change are then looked up: from a literal map in the plan when there are
few, else with a broadcast join whose size was checked first, else with the
planner's own join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import nfc

NON_ASCII = r"[^\x00-\x7F]"

# Most distinct changing values written into the plan as a literal map.
MAX_INLINE_VALUES = 1_000

# Most distinct changing values shipped to every task as a broadcast lookup.
MAX_BROADCAST_VALUES = 200_000


def nfc_mapping(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns`` that change under NFC, with their composed form (``_raw``, ``_nfc``)."""
    values = (
        df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("_raw"))
        .where(F.col("_raw").rlike(NON_ASCII))
        .distinct()
    )
    return values.select("_raw", nfc(F.col("_raw")).alias("_nfc")).where(F.col("_raw") != F.col("_nfc"))


def compose_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the text of ``columns`` in NFC, column order unchanged."""
    if not columns:
        return df
    mapping = nfc_mapping(df, columns)
    found = mapping.limit(MAX_BROADCAST_VALUES + 1).collect()
    if not found:
        return df
    if len(found) <= MAX_INLINE_VALUES:
        table = F.create_map(*[F.lit(v) for r in found for v in (r["_raw"], r["_nfc"])])
        return df.withColumns({c: F.coalesce(F.try_element_at(table, F.col(c)), F.col(c)) for c in columns})
    if len(found) <= MAX_BROADCAST_VALUES:
        lookup = F.broadcast(df.sparkSession.createDataFrame(found, "_raw string, _nfc string"))
    else:
        lookup = mapping
    out = df
    for c in columns:
        m = lookup.select(F.col("_raw").alias(f"__raw_{c}"), F.col("_nfc").alias(f"__nfc_{c}"))
        out = (
            out.join(m, out[c] == m[f"__raw_{c}"], "left")
            .withColumn(c, F.coalesce(F.col(f"__nfc_{c}"), F.col(c)))
            .drop(f"__raw_{c}", f"__nfc_{c}")
        )
    return out

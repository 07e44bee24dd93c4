"""Type landed CSV text rows, routing rows that cannot be typed to a quarantine.

Text fields are trimmed; empty text and the usual missing-value tokens become
NULL; text is stored in Unicode composed form (each distinct non-ASCII value
is normalized once, see :mod:`ledgerflow.operators.unicode`).  Typed fields follow strict
rules (see :func:`cleanse_text`).  A row with any non-NULL field that breaks
its rule is quarantined with the name of the first failing field.  Everything
is a per-row projection, plus one small aggregate for the Unicode lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.numeric import decimal_text, digits_bigint, integer_text
from ledgerflow.functions.temporal import iso_text_to_date
from ledgerflow.functions.text import CLEANSE_NA_TOKENS, blank_to_null
from ledgerflow.operators.unicode import compose_columns
from ledgerflow.operators.parallelism import spread
from ledgerflow.sinks.writers import write_table

TEXT_FIELDS = ("Product", "Category", "Color", "Manufacturer", "Country")
TYPED_FIELDS = ("Id", "Date", "Revenue", "Quantity", "Weight", "Rating")
SALES_FIELDS = (
    "Id", "Product", "Category", "Date", "Revenue", "Quantity", "Weight",
    "Color", "Manufacturer", "Country", "Rating",
)


def cleanse_text(df: DataFrame, keys: tuple[str, ...] = ("file_id", "line_no")) -> DataFrame:
    """Typed, cleaned rows with ``status`` (``ok`` or ``quarantine``) and ``reason``.

    Rules: ``Id`` digits within 64-bit range; ``Date`` a real ``yyyy-MM-dd``
    date, optionally with a valid ``HH:mm:ss`` time and up to six fraction
    digits after ' ' or 'T'; ``Revenue``, ``Weight``, ``Rating`` decimal
    literals; ``Quantity`` a 32-bit integer, optionally ending in ``.0``.
    Quarantined rows keep their cleaned text fields; their typed fields are NULL.
    """
    clean = {f: blank_to_null(f, CLEANSE_NA_TOKENS) for f in SALES_FIELDS}
    parsed = {
        "Id": digits_bigint(clean["Id"]),
        "Date": iso_text_to_date(clean["Date"]),
        "Revenue": decimal_text(clean["Revenue"]),
        "Quantity": integer_text(clean["Quantity"], "int"),
        "Weight": decimal_text(clean["Weight"]),
        "Rating": decimal_text(clean["Rating"]),
    }
    reason = F.coalesce(
        *[F.when(clean[f].isNotNull() & parsed[f].isNull(), F.lit(f)) for f in TYPED_FIELDS]
    )
    staged = df.select(
        *keys,
        *[parsed[f].alias(f) if f in parsed else clean[f].alias(f) for f in SALES_FIELDS],
        reason.alias("reason"),
    )
    ok = F.col("reason").isNull()
    typed = staged.select(
        *keys,
        *[F.when(ok, F.col(f)).alias(f) if f in TYPED_FIELDS else F.col(f) for f in SALES_FIELDS],
        F.when(ok, "ok").otherwise("quarantine").alias("status"),
        "reason",
    )
    return compose_columns(typed, list(TEXT_FIELDS))


def cleanse_with_quarantine(
    df: DataFrame, destination: str, keys: tuple[str, ...] = ("file_id", "line_no")
) -> str:
    """Cleanse ``df`` and write it once, partitioned by status.

    ``<destination>/status=ok`` is the clean table; ``<destination>/status=quarantine``
    holds the quarantined rows with their raw text (``raw_*`` columns) and
    reason.  One write job, plus the small aggregate that finds the text to
    normalize to NFC.
    """
    write_table(with_raw_text(spread(df), keys), destination, "parquet", partition_by=["status"])
    return destination


def with_raw_text(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Cleansed rows plus ``raw_*`` copies of the original text, kept only on quarantined rows."""
    raw_names = tuple(f"raw_{f}" for f in SALES_FIELDS)
    carried = df.withColumns({f"raw_{f}": F.col(f) for f in SALES_FIELDS})
    typed = cleanse_text(carried, keys + raw_names)
    ok = F.col("status") == "ok"
    return typed.select(
        *keys,
        *SALES_FIELDS,
        *[F.when(~ok, F.col(f"raw_{f}")).alias(f"raw_{f}") for f in SALES_FIELDS],
        "reason",
        "status",
    )


def read_cleansed(spark: SparkSession, destination: str) -> DataFrame:
    """Both partitions of a cleansed folder, in the cleansed-row layout."""
    df = spark.read.parquet(destination)
    return df.select(*[c for c in df.columns if not c.startswith("raw_") and c not in ("status", "reason")], "status", "reason")

"""Column expressions: safe arithmetic, text typing and calendar fields.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation and give NULL instead of raising, whatever the session's ANSI
setting.  The one exception is Unicode normalization, which Spark lacks; it is
an Arrow-batched pandas UDF in :mod:`ledgerflow.functions.text`.
"""

from ledgerflow.functions.numeric import (
    DECIMAL_LITERAL,
    coerce_numeric,
    decimal_text,
    digits_bigint,
    integer_text,
    percent_of,
    safe_divide,
)
from ledgerflow.functions.temporal import (
    calendar_parts,
    cast_timestamp,
    iso_text_to_date,
    iso_text_to_timestamp,
)
from ledgerflow.functions.text import (
    CLEANSE_NA_TOKENS,
    PANDAS_NA_TOKENS,
    blank_to_null,
    nfc,
    normalized_name,
)

__all__ = [
    "DECIMAL_LITERAL",
    "CLEANSE_NA_TOKENS",
    "PANDAS_NA_TOKENS",
    "blank_to_null",
    "calendar_parts",
    "cast_timestamp",
    "coerce_numeric",
    "decimal_text",
    "digits_bigint",
    "integer_text",
    "iso_text_to_date",
    "iso_text_to_timestamp",
    "nfc",
    "normalized_name",
    "percent_of",
    "safe_divide",
]

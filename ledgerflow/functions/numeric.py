"""Numeric expressions that give NULL where plain Spark arithmetic would fail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A plain decimal literal: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  Thousands separators, currency signs,
# words and NaN/Infinity spellings do not match.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An integer, optionally written with a trailing ".0".
INTEGER_LITERAL = r"^[+-]?[0-9]+(\.0)?$"

# Unsigned digits only.
DIGITS = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_divide(numerator: Column | str, divisor: Column | str) -> Column:
    """Fractional division; NULL if either side is NULL or the divisor is zero."""
    return F.try_divide(_col(numerator), _col(divisor))


def percent_of(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` with no rounding or clamping; NULL on a NULL or zero total."""
    return safe_divide(part, total) * F.lit(100.0)


def decimal_text(c: Column | str) -> Column:
    """Text that is a plain decimal literal (after trimming spaces) as double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("double"))


def integer_text(c: Column | str, type_name: str = "int") -> Column:
    """Integer text, optionally ending in ``.0``, as ``type_name``; NULL when not one or out of range."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(INTEGER_LITERAL),
        F.regexp_replace(t, r"\.0$", "").try_cast(type_name),
    )


def whole_number_text(c: Column | str) -> Column:
    """A decimal literal without a fraction (``3``, ``3.0``, ``3e2``) as bigint; NULL for other text or beyond 64 bits."""
    t = F.trim(_col(c))
    exact = F.when(t.rlike(DECIMAL_LITERAL), t.try_cast("decimal(38,18)"))
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def digits_bigint(c: Column | str) -> Column:
    """Unsigned digit text within the signed 64-bit range as bigint (leading zeros ignored)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DIGITS), t.try_cast("bigint"))


def coerce_numeric(c: Column | str, data_type=None) -> Column:
    """Treat a measure as double.

    Text columns are read as decimal literals (anything else is NULL); numeric
    columns are cast.  Pass the column's ``data_type`` when known, so text is
    recognised without analysis.
    """
    col = _col(c)
    if isinstance(data_type, StringType):
        return decimal_text(col)
    return col.try_cast("double")

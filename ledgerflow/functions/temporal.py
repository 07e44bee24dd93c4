"""Calendar expressions: strict ISO date-text parsing and year/month fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally followed by ' ' or 'T' and HH:mm:ss with up to six
# fraction digits.  Range checks on each field are left to the strict parser.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_timestamp(c: Column | str) -> Column:
    """Date or ISO text to a timestamp in the session time zone; other text gives NULL."""
    return _col(c).try_cast("timestamp")


def iso_text_to_timestamp(c: Column | str) -> Column:
    """Strictly parse trimmed ISO date or date-time text in the session time zone.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``
    with an optional fraction of up to six digits, naming a real calendar date
    and time.  Anything else (other orders, month names, impossible days, hour
    24, missing-value tokens, empty text) is NULL.
    """
    t = F.trim(_col(c))
    date_part = F.substring(t, 1, 10)
    time_part = F.substring(t, 12, 8)
    fraction = F.rpad(F.coalesce(F.substring_index(t, ".", -1), F.lit("")), 6, "0")
    has_time = F.length(t) > 10
    has_fraction = F.length(t) > 19
    normalized = F.concat_ws(
        "",
        date_part,
        F.lit(" "),
        F.when(has_time, time_part).otherwise(F.lit("00:00:00")),
        F.lit("."),
        F.when(has_fraction, fraction).otherwise(F.lit("000000")),
    )
    return F.when(
        t.rlike(ISO_DATE_TIME),
        F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
    )


def iso_text_to_date(c: Column | str) -> Column:
    """The calendar date of :func:`iso_text_to_timestamp`."""
    return iso_text_to_timestamp(c).cast("date")


def calendar_parts(
    df: DataFrame, source: str, year: str = "Year", month: str = "Month"
) -> DataFrame:
    """Append the calendar year and month (1 to 12) of ``source`` as int columns."""
    return df.withColumns({year: F.year(F.col(source)), month: F.month(F.col(source))})


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_day_start_micros(date_col: Column | str, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of 00:00 UTC on ``date_col`` plus ``plus_days``."""
    return (F.unix_date(_col(date_col)).cast("bigint") + plus_days) * F.lit(86_400_000_000)

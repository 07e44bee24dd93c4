"""Writers: CSV, JSON Lines and Parquet, with options that round-trip exactly."""

from ledgerflow.sinks.writers import (
    CSV_EXACT,
    JSON_EXACT,
    SUPPORTED_FORMATS,
    convert_format,
    read_written,
    write_table,
)

__all__ = [
    "CSV_EXACT",
    "JSON_EXACT",
    "SUPPORTED_FORMATS",
    "convert_format",
    "read_written",
    "write_table",
]

"""Write tables in CSV, JSON Lines or Parquet, replacing the target folder.

Text formats lose data under Spark's defaults: CSV trims spaces, reads an
empty string back as NULL and splits a row at an embedded newline, and both
CSV and JSON cut timestamps to milliseconds.  ``CSV_EXACT`` and ``JSON_EXACT``
are the options under which writing, then reading back with the written
schema, returns the same rows value for value.

Writes are parallel (a file or more per partition) unless ``single_file=True``, which
adds a one-partition exchange in front of the writer; ``repartition(1)`` is
used rather than ``coalesce(1)`` so the upstream stage keeps its parallelism.

Text is compressed, which takes a fifth of the space.  A compressed file, like a
CSV file whose fields may span lines, is read by one task, so no file gets more than
``FILE_ROWS`` rows.  A single file is left as plain text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUPPORTED_FORMATS = ("json", "csv", "parquet")
COMPRESSION = {"json": "gzip", "csv": "gzip", "parquet": "zstd"}
FILE_ROWS = 500_000

_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_TS_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Read as NULL: an empty field without quotes.  (A quoted one is the empty string.)
NO_NULL_TOKEN = "\u0000"

CSV_EXACT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS_NTZ,
}

JSON_EXACT = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": _TS,
    "timestampNTZFormat": _TS_NTZ,
    "ignoreNullFields": "true",
}


def exact_options(fmt: str, columns: list[str]) -> dict[str, str]:
    """Options under which a table with these columns is written without loss."""
    options = {"csv": CSV_EXACT, "json": JSON_EXACT}.get(fmt, {})
    # In a table of one column a NULL would be an empty line, which readers skip.
    return options | {"nullValue": NO_NULL_TOKEN} if fmt == "csv" and len(columns) == 1 else options


def file_options(fmt: str) -> dict[str, str | int]:
    """Options that keep the files of a parallel write small, together and each by itself."""
    return {"compression": COMPRESSION[fmt], "maxRecordsPerFile": FILE_ROWS}


def normalize_format(fmt: str | None, default: str = "json") -> str:
    """Lower-case, trimmed format name; NULL means ``default``; others are rejected."""
    if fmt is None:
        return default
    name = fmt.strip().lower()
    if name not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {SUPPORTED_FORMATS}")
    return name


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "json",
    *,
    single_file: bool = False,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    options: dict | None = None,
) -> str:
    """Write ``df`` to ``path`` in ``fmt``, replacing the folder by default.

    CSV gets a header.  Array, map and struct columns cannot be written as CSV;
    Spark rejects them.  Returns ``path``.
    """
    fmt = normalize_format(fmt)
    if single_file:
        df = df.repartition(1)
    columns = [c for c in df.columns if c not in (partition_by or [])]
    layout = {} if single_file else file_options(fmt)
    writer = df.write.format(fmt).mode(mode).options(**exact_options(fmt, columns) | layout | (options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write to the folder ran to its end, by the marker that Spark leaves then."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def read_written(
    spark: SparkSession, path: str, fmt: str, schema: StructType | None = None
) -> DataFrame:
    """Read back a folder written by :func:`write_table` with the written schema."""
    fmt = normalize_format(fmt)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_EXACT).option("nullValue", NO_NULL_TOKEN).option("multiLine", "true")
    elif fmt == "json":
        reader = reader.options(**JSON_EXACT)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def convert_format(
    spark: SparkSession,
    source: str,
    destination: str,
    output_format: str = "json",
    *,
    source_format: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Standardize a dataset into another format with its rows unchanged.

    Reads ``source`` (format from ``source_format`` or the file suffix), writes
    it to ``destination`` and returns the rows read back from there.
    """
    from ledgerflow.sources.readers import read_table

    from ledgerflow.operators.parallelism import spread

    df = read_table(spark, source, source_format)
    write_table(df if single_file else spread(df), destination, output_format, single_file=single_file)
    return read_written(spark, destination, output_format, df.schema)

"""Streaming jobs: unit ratios, running totals, de-duplication, upserts, quarantine and windows.

Sinks
-----
* Row-appending jobs use Spark's file sink, which commits each micro-batch
  exactly once through the checkpoint.
* Keyed results (running totals, latest version per key, step monitors) are
  kept with Spark's checkpointed state store and emitted in ``update`` mode.
  Each micro-batch's changed keys are written by ``foreachBatch`` to their own
  ``batch_id=<n>`` folder of a keyed log, replacing that folder, so a replayed
  batch rewrites identical content.  :func:`current_rows` reads the log and
  keeps, per key, the row of the latest batch (merge on read); nothing is ever
  rewritten in place.  :func:`compact_log` publishes the current rows as a
  committed version, after which reads only add the newer batches.

At scale the state store should be the RocksDB provider
(``spark.sql.streaming.stateStore.providerClass``); that is a session setting
and belongs to whoever creates the session.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.functions.temporal import utc_date, utc_day_start_micros
from ledgerflow.operators.cleanse import with_raw_text, read_cleansed
from ledgerflow.operators.sales import sales_unit_ratios
from ledgerflow.plans.runs import STEP_KEY, latest_poll_code, state_of_code
from ledgerflow.sources import landing


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over a folder, or over one file (its folder, filtered to that name)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    try:
        files = spark.read.format(fmt).schema(schema).load(path).inputFiles()
    except AnalysisException:
        files = []
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Append every micro-batch to a file sink, exactly once per batch."""
    _run(stream.writeStream.format(fmt).outputMode("append").option("path", sink), checkpoint)


def _log_batch(log: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    return write


def upsert_to_log(stream: DataFrame, log: str, checkpoint: str) -> None:
    """Write each micro-batch's updated rows to its own folder of a keyed log (update mode)."""
    _run(stream.writeStream.outputMode("update").foreachBatch(_log_batch(log)), checkpoint)


def _latest_by_batch(df: DataFrame, keys: list[str], rest: list[str]) -> DataFrame:
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest, "batch_id"), F.col("batch_id")).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest + ["batch_id"]])


def _logged_rows(spark: SparkSession, log: str, schema: StructType) -> DataFrame | None:
    """The compacted rows (if any) plus every log batch newer than the compaction."""
    from ledgerflow.sinks.versions import current_version, read_current

    logged = StructType(list(schema.fields) + [StructField("batch_id", LongType())])
    compacted_root = f"{log.rstrip('/')}_compacted"
    base = read_current(spark, compacted_root) if current_version(spark, compacted_root) else None
    try:
        batches = spark.read.schema(logged).parquet(log)
    except AnalysisException:
        batches = None
    if base is not None and batches is not None:
        upto = base.agg(F.max("batch_id")).first()[0]
        batches = batches.where(F.col("batch_id") > F.lit(upto))
        return base.select(*[f.name for f in logged.fields]).unionByName(batches)
    return base if base is not None else batches


def current_rows(spark: SparkSession, log: str, keys: list[str], schema: StructType) -> DataFrame:
    """Per key, the row of the latest micro-batch in a keyed log (an empty table before any batch).

    When the log has been compacted (:func:`compact_log`), only batches newer
    than the compaction are read besides it (the batch folders are
    partition-pruned).
    """
    df = _logged_rows(spark, log, schema)
    if df is None:
        return spark.createDataFrame([], schema)
    rest = [f.name for f in schema.fields if f.name not in keys]
    return _latest_by_batch(df, keys, rest).select(*[f.name for f in schema.fields])


def compact_log(spark: SparkSession, log: str, keys: list[str], schema: StructType) -> int | None:
    """Publish the current rows of a keyed log as a committed version beside it.

    Nothing is deleted; later reads start from the compaction and only look at
    newer batches.  Returns the version number, or ``None`` for an empty log.
    """
    from ledgerflow.sinks.versions import publish

    df = _logged_rows(spark, log, schema)
    if df is None:
        return None
    rest = [f.name for f in schema.fields if f.name not in keys]
    return publish(_latest_by_batch(df, keys, rest), f"{log.rstrip('/')}_compacted")


def _schema_without(stream: DataFrame) -> StructType:
    return StructType(list(stream.schema.fields))


# ---------------------------------------------------------------------------


def stream_unit_ratios(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append every sales row with its unit ratios; returns the sink's rows."""
    out = sales_unit_ratios(stream)
    append_to_files(out, sink, checkpoint)
    return stream.sparkSession.read.schema(out.schema).parquet(sink)


def _keyed(stream_agg: DataFrame, keys: list[str], log: str, checkpoint: str) -> DataFrame:
    schema = _schema_without(stream_agg)
    upsert_to_log(stream_agg, log, checkpoint)
    return current_rows(stream_agg.sparkSession, log, keys, StructType(list(schema.fields)))


def stream_product_totals(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Total revenue per product, kept up to date as rows arrive; returns the current totals."""
    agg = stream.groupBy("Product").agg(F.sum("Revenue").alias("TotalSales"))
    return _keyed(agg, ["Product"], log, checkpoint)


def stream_category_month_totals(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Revenue, quantity and rows per category and sale month; late rows update their month."""
    agg = stream.groupBy(
        "Category", F.year("Date").alias("Year"), F.month("Date").alias("Month")
    ).agg(
        F.sum("Revenue").alias("revenue"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.count("*").alias("row_count"),
    )
    return _keyed(agg, ["Category", "Year", "Month"], log, checkpoint)


def stream_dedup_records(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Emit each distinct row once, whatever order and batch it arrives in; returns the sink's rows."""
    append_to_files(stream.dropDuplicates(), sink, checkpoint)
    return stream.sparkSession.read.schema(stream.schema).parquet(sink)


def stream_latest_per_id(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Current row per Id: the greatest LoadedAt, ties broken by the other columns in table order.

    The state keeps the greatest row per Id seen so far, so an older version
    arriving late never replaces a newer one.
    """
    rest = [c for c in stream.columns if c not in ("Id", "LoadedAt")]
    order = ["LoadedAt"] + rest
    agg = stream.groupBy("Id").agg(F.max(F.struct(*order)).alias("_best"))
    flat = agg.select("Id", *[F.col("_best")[c].alias(c) for c in order]).select(*stream.columns)
    return _keyed(flat, ["Id"], log, checkpoint)


def stream_run_monitor(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Latest state and timing of every submitted step as status polls arrive.

    Identical repeated polls are dropped first, so ``polls`` counts distinct
    polls; the final state is a ``max`` over the poll code, so an older poll
    arriving late cannot change it back.
    """
    agg = stream.dropDuplicates().groupBy(*STEP_KEY).agg(
        F.min("step_name").alias("step_name"),
        F.max(latest_poll_code()).alias("_code"),
        F.min("polled_at").alias("first_polled"),
        F.max("polled_at").alias("last_polled"),
        F.count("*").alias("polls"),
    )
    current = _keyed(agg, list(STEP_KEY), log, checkpoint)
    return current.select(
        *STEP_KEY,
        "step_name",
        state_of_code(F.col("_code")).alias("final_state"),
        "first_polled",
        "last_polled",
        ((F.unix_micros("last_polled") - F.unix_micros("first_polled")) / F.lit(1_000_000.0)).alias("duration_seconds"),
        "polls",
    )


def stream_file_arrivals(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Objects, data files, bytes, last modification and readiness per landing folder."""
    return _keyed(landing.folder_arrivals(stream), ["folder"], log, checkpoint)


def stream_text_quarantine(stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Type streaming text rows; ok rows to the clean table, the rest with raw text to quarantine.

    Each micro-batch is written once under ``batch_id=<n>``, partitioned by
    status, replacing that folder, so a replay never duplicates rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with_raw_text(batch, ("file_id", "line_no")).write.mode("overwrite").partitionBy("status").parquet(
            f"{root}/batch_id={batch_id}"
        )

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    spark = stream.sparkSession
    try:
        return read_cleansed(spark, root).drop("batch_id")
    except AnalysisException:
        from ledgerflow.operators.cleanse import cleanse_text

        return spark.createDataFrame([], cleanse_text(spark.createDataFrame([], stream.schema)).schema)


def stream_load_windows(
    stream: DataFrame, sink: str, checkpoint: str, window: str = "1 hour", lateness: str = "2 hours"
) -> DataFrame:
    """Loads and revenue per ``LoadedAt`` window; the watermark closes windows and drops rows that come too late.

    Append mode: a window is written once, when the watermark passes its end;
    windows still open when the input ends stay in the state until later input
    moves the watermark.
    """
    agg = (
        stream.withWatermark("LoadedAt", lateness)
        .groupBy(F.window("LoadedAt", window).alias("w"))
        .agg(F.count("*").alias("loads"), F.sum("Revenue").alias("revenue"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "loads", "revenue")
    )
    append_to_files(agg, sink, checkpoint)
    return stream.sparkSession.read.schema(agg.schema).parquet(sink)


def stream_sale_day_windows(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "3 days") -> DataFrame:
    """Revenue and rows per sale day, each day finalized once the lateness allowance has passed.

    Days are placed at midnight UTC, as windows are, whatever the session time zone.
    """
    ts = stream.withColumn("_sale_ts", F.timestamp_micros(utc_day_start_micros("Date")))
    agg = (
        ts.withWatermark("_sale_ts", lateness)
        .groupBy(F.window("_sale_ts", "1 day").alias("w"))
        .agg(F.count("*").alias("rows"), F.sum("Revenue").alias("revenue"))
        .select(utc_date(F.col("w.start")).alias("sale_date"), "rows", "revenue")
    )
    append_to_files(agg, sink, checkpoint)
    return stream.sparkSession.read.schema(agg.schema).parquet(sink)

"""Streaming reports: each streams one whole table through a streaming job and returns its result.

The table is read as a file stream, all files that are there in one micro-batch,
with a fresh checkpoint and sink under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.streaming import jobs
from ledgerflow.workspace import load, new_run_dir, table_path


def _source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    schema = load(spark, data_dir, table).schema
    return jobs.read_stream(spark, table_path(data_dir, table), schema)


def _dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    root = new_run_dir(spark, label)
    return f"{root}/output", f"{root}/checkpoint"


def stream_unit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit ratios appended to every streamed sales row."""
    return jobs.stream_unit_ratios(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_unit_ratios"))


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue totals per product."""
    return jobs.stream_product_totals(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_product_totals"))


def stream_category_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue, quantity and rows per category and sale month."""
    return jobs.stream_category_month_totals(
        _source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_category_month")
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sales row emitted once."""
    return jobs.stream_dedup_records(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_dedup"))


def stream_latest_per_id_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row per sale Id, upserted as rows stream in."""
    return jobs.stream_latest_per_id(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_latest"))


def stream_run_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state and timing of every submitted step as polls arrive."""
    return jobs.stream_run_monitor(_source(spark, data_dir, "step_events"), *_dirs(spark, "stream_run_monitor"))


def stream_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects landing per folder as the listing streams in."""
    return jobs.stream_file_arrivals(_source(spark, data_dir, "landed_files"), *_dirs(spark, "stream_file_arrivals"))


def stream_text_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming text rows typed into the clean table or the quarantine."""
    return jobs.stream_text_quarantine(_source(spark, data_dir, "revenue_text"), *_dirs(spark, "stream_quarantine"))


def stream_load_windows_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly loads and revenue by load time, closed by a watermark."""
    return jobs.stream_load_windows(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_load_windows"))


def stream_sale_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue by sale date, finalized after a lateness allowance."""
    return jobs.stream_sale_day_windows(_source(spark, data_dir, "revenue_records"), *_dirs(spark, "stream_sale_days"))

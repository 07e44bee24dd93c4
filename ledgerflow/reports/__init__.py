"""Reports and jobs over the sales tables, one function per report.

Every report takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet
dataset per table (``revenue_records.parquet``, ``revenue_text.parquet``,
``landed_files.parquet``, ``json_docs.parquet``, ``run_requests.parquet``,
``step_events.parquet``, ``step_catalog.parquet``).  Jobs that write their
results do so under a fresh folder beneath ``spark.checkpoint.dir`` and return
the rows read back from what they wrote.

Where a report's answer can be stated in SQL, the module holds that SQL as a
constant named for what it computes; tests run it with DuckDB over the same
tables and compare.
"""

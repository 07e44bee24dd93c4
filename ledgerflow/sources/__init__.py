"""Sources: readers for CSV, JSON and Parquet datasets, landing-listing plans and JSON bodies."""

"""ledgerflow: batch and streaming sales ETL on Spark DataFrames.

The library reads CSV, JSON and Parquet datasets, runs ordered chains of named
table transformations over them and writes the results back in any of those
formats.  Every operator is a plain function over ``DataFrame`` or ``Column``,
so a whole chain is one Catalyst-optimized plan.  Reports over the sales
tables, the landing-folder listing and the run log live in
``ledgerflow.reports``; streaming variants live in ``ledgerflow.streaming``.

The library never creates, stops or reconfigures a SparkSession.
"""

__version__ = "0.1.0"

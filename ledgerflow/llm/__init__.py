"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames that
names its columns through arguments, and a thin report ``(spark, data_dir)``
that applies it to a stored table.  Nothing else in the library imports this
package.
"""

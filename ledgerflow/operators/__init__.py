"""Table operators: plain functions from DataFrame to DataFrame.

Each is usable with ``DataFrame.transform`` and composes into one logical
plan, so Catalyst prunes columns and pushes filters across a whole chain.
"""

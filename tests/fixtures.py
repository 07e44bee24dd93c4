"""Small hand-built sales tables used across tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SALES_SCHEMA = (
    "Id int, Product string, Category string, Date date, Revenue double, Quantity int, Weight double, "
    "Color string, Manufacturer string, Country string, Rating double"
)

# Ordinary values: Desk sells in two categories.
SALES_SMALL = [
    (1, "Lamp", "Home", dt.date(2023, 1, 15), 100.0, 4, 2.0, "Red", "M1", "US", 4.5),
    (2, "Lamp", "Home", dt.date(2023, 2, 1), 300.0, 10, 2.0, "Blue", "M1", "DE", 4.0),
    (3, "Desk", "Home", dt.date(2023, 12, 31), 400.0, 1, 25.0, "Brown", "M2", "US", 3.5),
    (4, "Desk", "Office", dt.date(2024, 2, 29), 100.0, 8, 20.0, "White", "M2", "FR", 3.0),
    (5, "Pen", "Office", dt.date(2024, 3, 10), 25.0, 25, 0.5, "Black", "M3", "JP", 5.0),
]

EDGE_SCHEMA = "Id string, Product string, Category string, Date string, Revenue string, Quantity string, Weight string"

# NULLs, zero divisors, a non-ISO date and a word where a number belongs.
SALES_EDGE = [
    ("11", "Lamp", "Home", "2023-01-15", "100", "0", "0"),
    ("12", None, "Home", "2023-01-16", "300", "3", "1.5"),
    ("13", "Lamp", None, "2023-01-17", "100", "2", None),
    ("14", "Mug", "Kitchen", "15-Jan-2023", "50", "5", "0.5"),
    ("15", "Mug", "Kitchen", "2023-03-01 10:30:00", "-50", "5", "0.5"),
    ("16", "Rug", "Floor", None, "oops", "1", "4"),
]


def sales_small(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SALES_SMALL, SALES_SCHEMA)


def sales_edge(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SALES_EDGE, EDGE_SCHEMA)

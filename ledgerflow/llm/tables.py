"""Small helpers shared by the corpus operators: unique ids and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.workspace import new_run_dir, remove_used


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folder of each table that ``saved`` wrote.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, label)
    with _shuffle_files_removed(df.sparkSession):
        df.write.parquet(path, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables from ``saved`` that nothing will read again."""
    for table in tables:
        remove_used(table.sparkSession, _folders.pop(table))


@contextmanager
def _shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query here as it ends, not when its plan is garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def one_row_per_id(table: DataFrame, key: str, *values: str) -> DataFrame:
    """``key`` and ``values`` with each non-NULL key once.

    Rows with a NULL key are left out.  Where a key repeats, the row with the
    greatest ``values`` stands for it (NULL is the smallest).  Only ids are
    shuffled to find repeats; values move only if there are any.
    """
    rows = table.select(key, *values).where(F.col(key).isNotNull())
    repeated = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1").select(key)
    if repeated.isEmpty():
        return rows
    greatest = (
        rows.join(repeated, key, "left_semi")
        .groupBy(key)
        .agg(F.max(F.struct(*values)).alias("greatest"))
        .select(key, *[F.col("greatest").getField(v).alias(v) for v in values])
    )
    return rows.join(repeated, key, "left_anti").unionByName(greatest)

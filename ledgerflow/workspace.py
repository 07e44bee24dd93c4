"""Where jobs keep their outputs, and how report functions find input tables.

Outputs that must outlive one action (job results, stage folders, streaming
checkpoints and sinks) go under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder, so concurrent
runs never collide and nothing needs deleting.  A job may remove folders it made for
its own intermediate rows once it has used them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable intermediate data.

    Read from ``spark.checkpoint.dir``.  On a cluster a missing setting is an
    error, since a machine-local folder would be lost with its executor; a
    ``local`` session without the setting gets a fresh local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to lose: take a fresh local folder.
        base = tempfile.mkdtemp(prefix="ledgerflow-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder for one run."""
    return f"{shared_dir(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}"


def remove_used(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made for itself under its :func:`new_run_dir`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet dataset ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

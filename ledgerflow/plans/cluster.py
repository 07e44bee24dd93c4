"""When the cluster had to be up for the logged steps, and which finished runs have fallen behind their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.running import running
from ledgerflow.plans.runs import STEP_KEY, restart_points
from ledgerflow.sources.landing import folder_key, with_read_choice


def cluster_lifetimes(events: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """The spans in which a cluster that stops after ``idle_seconds`` without a step was up, and their use.

    A step holds the cluster from its first poll to its last.  Returns started_at,
    stopped_at, steps, runs, busy_seconds (at least one step), idle_seconds and
    peak_steps (the most at one instant).
    """
    steps = events.groupBy(*STEP_KEY).agg(F.unix_micros(F.min("polled_at")).alias("first"), F.unix_micros(F.max("polled_at")).alias("last"))
    order, idle = [F.col("first"), F.col("last"), *map(F.col, STEP_KEY)], idle_seconds * 1_000_000
    seen = running(steps, [], order, {"until": (F.max, "last")}, before=True)
    begins = F.coalesce(F.col("first") >= F.col("until") + idle, F.lit(True))
    busy = F.greatest(F.lit(0), F.col("last") - F.greatest("first", F.coalesce("until", F.lit(0))))
    placed = running(seen.select("*", begins.cast("int").alias("begins"), busy.alias("busy")), [], order, {"lifetime": (F.sum, "begins")}).checkpoint()

    # At one instant, steps that begin count before others end.
    ends = [placed.select("lifetime", F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("first", 1), ("last", -1))]
    peaks = running(ends[0].union(ends[1]), [], [F.col("at"), F.col("change").desc()], {"at_once": (F.sum, "change")}).groupBy("lifetime").agg(F.max("at_once").alias("peak_steps"))
    runs = placed.select("lifetime", "run_id").distinct().groupBy("lifetime").agg(F.count(F.lit(1)).alias("runs"))
    spans = placed.groupBy("lifetime").agg(F.min("first").alias("first"), (F.max("last") + idle).alias("stop"), F.count(F.lit(1)).alias("steps"), F.sum("busy").alias("busy"))
    return spans.join(runs, "lifetime").join(peaks, "lifetime").select(
        F.timestamp_micros("first").alias("started_at"), F.timestamp_micros("stop").alias("stopped_at"), "steps", "runs",
        (F.col("busy") / 1e6).alias("busy_seconds"), ((F.col("stop") - F.col("first") - F.col("busy")) / 1e6).alias("idle_seconds"), "peak_steps",
    )


def outdated_outputs(requests: DataFrame, events: DataFrame, listing: DataFrame, records: DataFrame) -> DataFrame:
    """Finished runs whose source folder gained rows after they had read it: run_id, read_at and what they lack.

    Step 1 reads the source; its first poll in the last attempt that ran it counts as the
    time.  Rows and reads are put in one order by folder and time, so the work grows with
    their number and not with the runs on each folder times its rows.
    """
    finished = requests.where(F.size("steps") > 0).join(restart_points(requests, events), "run_id", "left_anti")
    reads = events.where("step_no = 1").groupBy("run_id", "attempt").agg(F.min("polled_at").alias("at"))
    reads = reads.groupBy("run_id").agg(F.max_by("at", "attempt").alias("at"))
    reads = finished.select("run_id", folder_key("source_path").alias("folder")).join(reads, "run_id")
    files = with_read_choice(listing).where("is_read").select("file_id", F.col("folder_key").alias("folder"))
    loads = records.join(files, "file_id").groupBy("folder", F.col("LoadedAt").alias("at")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("Revenue").alias("revenue")
    )
    together = loads.unionByName(reads, allowMissingColumns=True)
    # From the last moment back: rows loaded at the moment of a read were still read.
    is_row = F.col("run_id").isNull()
    missed = running(together, ["folder"], [F.col("at").desc(), is_row], {"rows_missed": (F.sum, "rows"), "revenue_missed": (F.sum, "revenue")})
    total = loads.groupBy("folder").agg(F.sum("rows").alias("all"))
    return missed.where("run_id is not null AND rows_missed > 0").join(total, "folder").select(
        "run_id", F.col("at").alias("read_at"), (F.col("all") - F.col("rows_missed")).alias("rows_read"), "rows_missed", "revenue_missed"
    )

"""Incremental loading of landed files into the clean table.

Each run takes the source files not yet committed, oldest receipt first,
cleans their lines, appends the kept rows under a folder of its own
(``clean/run_id=...``); only then does it record the files it loaded in the
commit log (``commits/run_id=...``, one file written by one task). Readers see
only runs present in the commit log, so a run stopped before its commit leaves
rows nobody reads, and its files are simply taken again by the next run: no
line is lost and none is loaded twice. A file's rows are committed all or none.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seaprofile.operators import quality
from seaprofile.plans.common import readings_path
from seaprofile.sources.readings import read_readings, scan_readings
from seaprofile.sources.sinks import write_table
from seaprofile.sources.workspace import run_dir

COMMITS = "commits"
CLEAN = "clean"
RUNS = "runs"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_files(spark: SparkSession, target: str) -> DataFrame | None:
    """The commit log: (source_file, run_id) of every committed file, or None before any run."""
    return _read_or_none(spark, f"{target}/{COMMITS}")


def pending_files(spark: SparkSession, readings: str, target: str) -> DataFrame:
    """Source files not yet committed, with their first and last receipt, oldest first."""
    files = (read_readings(spark, readings, ("source_file", "received_at"))
             .groupBy("source_file").agg(F.min("received_at").alias("first_received_at"),
                                         F.max("received_at").alias("last_received_at")))
    done = committed_files(spark, target)
    if done is not None:
        files = files.join(done.select("source_file"), "source_file", "left_anti")
    return files.orderBy("first_received_at", "source_file")


def load_run(spark: SparkSession, readings: str, target: str, max_files: int = 100,
             commit: bool = True) -> int:
    """Load up to ``max_files`` pending files in one run; returns how many were taken.

    ``commit=False`` stops the run after its rows are written and before they
    are committed, as a crash at that point would. The lines are selected by their
    receipt time first, which lets the Parquet reader skip what other runs load.
    """
    batch = pending_files(spark, readings, target).limit(max_files).select(
        "source_file", F.unix_micros("first_received_at").alias("first"),
        F.unix_micros("last_received_at").alias("last")).collect()
    if not batch:
        return 0
    run_id = f"{time.time_ns():020d}"
    names = [r.source_file for r in batch]
    files = spark.createDataFrame([(n,) for n in names], "source_file string")
    received = F.col("received_at")
    lines = (scan_readings(spark, readings, carry=("source_file", "received_at"))
             .filter((received >= F.timestamp_micros(F.lit(min(r["first"] for r in batch))))
                     & (received <= F.timestamp_micros(F.lit(max(r["last"] for r in batch)))))
             .join(F.broadcast(files), "source_file", "left_semi"))
    write_table(quality.clean_readings(lines), f"{target}/{CLEAN}/run_id={run_id}")
    write_table(quality.stage_counts(lines).coalesce(1), f"{target}/{RUNS}/run_id={run_id}")
    if commit:
        write_table(files.withColumn("committed_at", F.current_timestamp()).coalesce(1),
                    f"{target}/{COMMITS}/run_id={run_id}")
    return len(names)


def committed_table(spark: SparkSession, target: str) -> DataFrame:
    """The clean table as committed so far: rows of committed runs only."""
    done = committed_files(spark, target)
    rows = _read_or_none(spark, f"{target}/{CLEAN}")
    if done is None or rows is None:
        return spark.createDataFrame(
            [], "reading_id bigint, time string, latitude double, longitude double, "
                "pres_adjusted double, temp_adjusted double")
    runs = done.select("run_id").distinct()
    return rows.join(runs, "run_id", "left_semi").drop("run_id")


def load_all(spark: SparkSession, readings: str, target: str, max_files: int = 100) -> DataFrame:
    """Run loads until no file is pending; returns the committed clean table."""
    while load_run(spark, readings, target, max_files):
        pass
    return committed_table(spark, target)


def run_counts(spark: SparkSession, target: str) -> DataFrame:
    """Stage counts of every run, committed or not: (stage, row_count, run_id)."""
    return spark.read.parquet(f"{target}/{RUNS}")


def readings_incremental_load(spark: SparkSession, tables_dir: str, max_files: int = 25,
                              max_runs: int = 4) -> DataFrame:
    """Load the landed lines of ``tables_dir`` into a new clean table, ``max_files`` per run.

    Every run looks through the landed lines, so a large backlog is loaded in ``max_runs``
    larger runs: the time then grows with the lines, not with runs times lines.
    """
    readings, target = readings_path(tables_dir), run_dir(spark, "incremental")
    backlog = pending_files(spark, readings, target).count()
    return load_all(spark, readings, target, max(max_files, -(-backlog // max_runs)))

"""Tables kept in hash buckets, of which an update changes only those it touches.

Version N of a table stores rows of the buckets that it changed under ``versions/v=N``
and then lists them under ``log``: either the whole new content of a bucket, or rows
that add to it. A bucket is its last whole version and what was added since. An update
that stopped half-way is not listed, and running it again overwrites only its own version.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from seaprofile.sources.sinks import write_table

BUCKET = "bucket"
LOG_SCHEMA = f"version bigint, {BUCKET} int, n_rows bigint, added boolean"


def bucket_parts(spark: SparkSession, path: str, before: int | None = None) -> dict[int, dict[int, int]]:
    """The versions that make up each bucket, oldest first, with the rows each was written for.

    Only versions before ``before`` count, if given.
    """
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log")
    except AnalysisException:  # nothing is written yet
        return {}
    if before is not None:
        log = log.filter(F.col("version") < before)
    parts: dict[int, dict[int, int]] = {}
    for r in sorted(log.collect(), key=lambda r: r.version):
        parts[r[BUCKET]] = {**(parts.get(r[BUCKET], {}) if r.added else {}), r.version: r.n_rows or 0}
    return parts


def latest_buckets(spark: SparkSession, path: str, before: int | None = None) -> dict[int, int]:
    """The version that last changed each bucket, of those before ``before`` if given."""
    return {b: max(versions) for b, versions in bucket_parts(spark, path, before).items()}


def read_buckets(spark: SparkSession, path: str, parts: dict[int, Iterable[int]], schema) -> DataFrame:
    """The rows of the given buckets, each from its versions."""
    folders = [f"{path}/versions/v={v}/{BUCKET}={b}" for b, versions in sorted(parts.items()) for v in versions]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, path: str, version: int, whole: dict[int, int], added: dict[int, int]) -> None:
    """Store ``rows``, which name their bucket in ``bucket``, as a version of the table.

    They are all of the buckets ``whole`` and add to the buckets ``added``; both tell how many
    rows a bucket was written for. Each task writes a file for every bucket it has rows of, so
    rows should come with few buckets to a task.
    """
    write_table(rows, f"{path}/versions/v={version}", mode="overwrite",
                partition_by=(BUCKET,))
    listed = rows.sparkSession.createDataFrame(
        [(version, b, n, buckets is added) for buckets in (whole, added) for b, n in buckets.items()], LOG_SCHEMA)
    write_table(listed.coalesce(1), f"{path}/log/entry={version}", mode="overwrite")

"""Tables that a job writes to the shared folder to cut its lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from seaprofile.sources.workspace import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so they neither repeat the work behind them nor
    depend on the executors that did it. An empty result keeps its schema.
    """
    spark = df.sparkSession
    folder = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def stored_by(df: DataFrame, key: str, job: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``, so that grouping by it needs no shuffle."""
    spark = df.sparkSession
    name = f"stored_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").option("compression", "zstd").option("path", run_dir(spark, job))
     .bucketBy(n_buckets, key).saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the files stay, and only this result reads them
    return table

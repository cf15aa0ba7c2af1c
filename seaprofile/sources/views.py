"""Named relations: run SQL over DataFrames, and keep results for several consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaprofile.sources.workspace import shared_dir


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql`` over them.

    Catalyst plans SQL and DataFrame code alike, so this costs nothing over the
    DataFrame API; views live as long as the session.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    A reliable checkpoint survives lost executors, unlike a cache, and keeps long
    iterative plans short. The session must name a shared checkpoint folder.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

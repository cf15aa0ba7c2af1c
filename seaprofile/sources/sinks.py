"""Writing result tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by=None) -> str:
    """Write one table through Spark; the path must be reachable by every executor."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_results(tables: Mapping[str, DataFrame], path: str, fmt: str = "parquet",
                  mode: str = "errorifexists") -> dict[str, str]:
    """Write several named tables as ``{path}/{name}``; returns where each went."""
    out = {}
    for name, df in tables.items():
        out[name] = write_table(df, f"{path.rstrip('/')}/{name}", fmt=fmt, mode=mode)
    return out

"""Inputs shared by the jobs: every job takes the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seaprofile.operators.quality import GOOD_FLAGS, clean_readings
from seaprofile.sources.readings import scan_readings, table_path


def readings_path(tables_dir: str) -> str:
    return table_path(tables_dir, "float_readings")


def scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines as the analysis sees them (id, time, measurements, flags as text)."""
    return scan_readings(spark, readings_path(tables_dir))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean measurement table, computed from the landed lines."""
    return clean_with(spark, tables_dir, ())


def clean_with(spark: SparkSession, tables_dir: str, extra) -> DataFrame:
    """Clean rows carrying extra landed columns (for example the float id).

    The flag test is applied while reading, so Parquet skips failing lines early.
    """
    extra = tuple(extra)
    view = scan_readings(spark, readings_path(tables_dir), good_flags=GOOD_FLAGS, carry=extra)
    return clean_readings(view, keep=("reading_id", *extra))

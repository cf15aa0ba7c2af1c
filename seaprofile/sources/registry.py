"""Reader of the float registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaprofile.functions import trimmed

PLATFORMS_SCHEMA = T.StructType(
    [
        T.StructField("platform_number", T.LongType()),
        T.StructField("float_serial_no", T.StringType()),
        T.StructField("platform_type", T.StringType()),
        T.StructField("wmo_inst_type", T.IntegerType()),
        T.StructField("project_name", T.StringType()),
        T.StructField("pi_name", T.StringType()),
        T.StructField("dac", T.StringType()),
        T.StructField("launch_date", T.TimestampType()),
        T.StructField("launch_latitude", T.DoubleType()),
        T.StructField("launch_longitude", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def read_platforms(spark: SparkSession, path: str) -> DataFrame:
    """The registry as stored: one row per registered float."""
    return spark.read.schema(PLATFORMS_SCHEMA).parquet(path)


def normalized_project(c: str = "project_name"):
    """Project name trimmed and upper-cased, so spellings of one project agree."""
    return F.upper(trimmed(c))


def read_qc_flag_codes(spark: SparkSession, path: str) -> DataFrame:
    """Meaning of each quality flag."""
    return spark.read.schema("flag string, meaning string").parquet(path)

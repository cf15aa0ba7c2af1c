"""Reader and parser of the profile file listing.

A listing row names one version of one profile file:
``dac/PLATFORM/profiles/{R|D}PLATFORM_CCC[D].nc``. Parsing the path gives the
profile key (platform, cycle, direction) and the delivery mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seaprofile.functions import parse_compact_utc

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ocean", T.StringType()),
        T.StructField("profiler_type", T.IntegerType()),
        T.StructField("institution", T.StringType()),
        T.StructField("date_update", T.StringType()),
    ]
)

# Position value that marks an unknown position in the listing.
POSITION_FILL = 99999.0

# dac / platform / 'profiles' / mode letter, platform digits, '_', cycle digits, optional 'D', '.nc'
FILE_PATTERN = r"^([^/]+)/(\d+)/profiles/([RD])(\d+)_(\d+)(D?)\.nc$"

PARSED_LISTING_COLUMNS = (
    "file", "dac", "platform_number", "cycle_number", "direction", "file_mode",
    "profile_time", "latitude", "longitude", "ocean", "profiler_type", "date_update",
)


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """The raw listing with its stored columns."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def _position(c: str):
    v = F.col(c)
    return F.when(v.isNull() | (v == F.lit(POSITION_FILL)), F.lit(None).cast("double")).otherwise(v)


def parse_listing(listing: DataFrame) -> DataFrame:
    """Typed listing columns parsed from each row; one output row per input row."""
    f = F.col("file")

    def part(i: int):
        return F.regexp_extract(f, FILE_PATTERN, i)

    matched = f.rlike(FILE_PATTERN)
    return listing.select(
        "file",
        F.when(matched, F.upper(part(1))).alias("dac"),
        F.when(matched, part(4).try_cast("bigint")).alias("platform_number"),
        F.when(matched, part(5).try_cast("int")).alias("cycle_number"),
        F.when(matched, F.when(part(6) == "D", F.lit("D")).otherwise(F.lit("A"))).alias("direction"),
        F.when(matched, part(3)).alias("file_mode"),
        parse_compact_utc("date").alias("profile_time"),
        _position("latitude").alias("latitude"),
        _position("longitude").alias("longitude"),
        "ocean",
        "profiler_type",
        parse_compact_utc("date_update").alias("date_update"),
    )


def load_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse the listing."""
    return parse_listing(read_listing(spark, path))

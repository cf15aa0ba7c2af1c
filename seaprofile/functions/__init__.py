"""Column expressions shared by the operators.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark SQL functions, so it stays inside whole-stage code generation.
"""

from seaprofile.functions.bands import (
    BAND_EDGES,
    BAND_LABELS,
    band_rank,
    depth_approx,
    depth_band,
)
from seaprofile.functions.numbers import NUMBER_PATTERN, is_number_text, parse_number
from seaprofile.functions.text import (
    blank_to_null,
    platform_id,
    trimmed,
    trimmed_platform,
    year_month,
)
from seaprofile.functions.times import parse_compact_utc, parse_reading_time

__all__ = [
    "BAND_EDGES",
    "BAND_LABELS",
    "NUMBER_PATTERN",
    "band_rank",
    "blank_to_null",
    "depth_approx",
    "depth_band",
    "is_number_text",
    "parse_compact_utc",
    "parse_number",
    "parse_reading_time",
    "platform_id",
    "trimmed",
    "trimmed_platform",
    "year_month",
]

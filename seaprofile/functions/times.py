"""Parsing of time text into UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaprofile.functions.util import as_col


def parse_reading_time(c: str | Column) -> Column:
    """Reading time text as a UTC timestamp.

    Accepts 'YYYY-MM-DDTHH:MM:SSZ' and 'YYYY-MM-DD HH:MM:SS'; any other text gives
    null. The zone is fixed in the pattern, so the result does not depend on the
    session time zone.
    """
    t = as_col(c)
    iso = F.try_to_timestamp(
        F.concat(t, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'Z")
    )
    spaced = F.try_to_timestamp(
        F.concat(t, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")
    )
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"), iso)
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), spaced)
    )


def parse_compact_utc(c: str | Column) -> Column:
    """'YYYYMMDDHHMMSS' text as a UTC timestamp; null or other text gives null."""
    t = as_col(c)
    return F.when(
        t.rlike(r"^\d{14}$"),
        F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")),
    )

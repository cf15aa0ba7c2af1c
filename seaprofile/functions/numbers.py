"""Parsing of measurement text into doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaprofile.functions.util import as_col

# Text accepted as a number once surrounding white space is ignored: decimal or
# exponent notation, or the words NaN and Infinity in any letter case, each with
# an optional sign. Anything else ('n/a', unit names, 'inf', '1d', hex) is not a number.
NUMBER_PATTERN = (
    r"^\s*[+-]?("
    r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    r"|[nN][aA][nN]"
    r"|[iI][nN][fF][iI][nN][iI][tT][yY]"
    r")\s*$"
)


def is_number_text(c: str | Column) -> Column:
    """True when the text is a number as ``parse_number`` reads it; null for null."""
    return as_col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Text to double; malformed text, null and '' give null, never an error.

    Spark's own cast (used through ``try_cast`` so ANSI mode cannot raise) does
    the conversion; the pattern only narrows what it accepts. A signed NaN is the
    one accepted form the cast turns into null, hence the NaN fallback.
    """
    c = as_col(c)
    return F.when(
        c.rlike(NUMBER_PATTERN),
        F.coalesce(c.try_cast("double"), F.lit(float("nan"))),
    )

"""Text helpers: blanks, month keys and float identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaprofile.functions.util import as_col


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes null, as a CSV reader gives it; white space stays."""
    return F.nullif(as_col(c), F.lit(""))


def year_month(time_text: str | Column) -> Column:
    """First seven characters of the time text ('2019-05'); no parsing, no time zone."""
    return F.substring(as_col(time_text), 1, 7)


WHITE_SPACE = " \t\n\r\f\v"


def trimmed(c: str | Column) -> Column:
    """Text without the white space around it, tabs and line breaks included."""
    return F.trim(as_col(c), F.lit(WHITE_SPACE))


def trimmed_platform(c: str | Column = "platform_number") -> Column:
    """Float id text with surrounding white space removed ('9100003 ' -> '9100003')."""
    return trimmed(c)


def platform_id(c: str | Column = "platform_number") -> Column:
    """Float id as a bigint, after trimming; text that is not an integer gives null."""
    return trimmed_platform(c).try_cast("bigint")

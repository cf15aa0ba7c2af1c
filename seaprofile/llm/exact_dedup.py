"""Exact deduplication: of documents with equal text, the one with the smallest id stays.

Two texts are equal when they match byte for byte after every run of ASCII white
space is replaced by one space. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One white-space character that is no space, or more than one: single spaces,
# by far the most frequent case, need no replacement.
WHITE_SPACE_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with single spaces for white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")


def content_hash(body: Column) -> Column:
    """128 bits that stand for a text."""
    return F.unhex(F.md5(body))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_128: Callable[[Column], Column] = content_hash) -> DataFrame:
    """One row per input row: which document of its group stays, and the group's size.

    Rows are grouped by their 128-bit hash, and inside a hash by the bytes
    themselves, so texts whose hashes collide stay apart. Copies meet as partial
    results of their tasks, however many there are. Repeated rows count in
    ``group_size``; a null id never wins over another.
    """
    body = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), hash_128(body).alias("content_hash"),
                       F.sha2(body, 256).alias("text_sha256"), body.alias("body"))
    groups = (rows.groupBy("content_hash", "text_sha256", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .drop("body"))
    # the longer hash tells apart the groups of one content hash on the way back
    return (rows.drop("body").join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies, all columns as they were.

    Repeated rows become one. A row without an id stays, since nothing names it.
    """
    copies = (mark_copies(docs, id_col, text_col).where(~F.col("kept"))
              .select(F.col("doc_id").alias(id_col)))
    return docs.join(copies, id_col, "left_anti").select(docs.columns).distinct()

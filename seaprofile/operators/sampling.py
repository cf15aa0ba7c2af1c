"""Prefixes, samples and splits that do not depend on partitioning.

A seeded ``rand`` depends on how rows are laid out in partitions, so the same
data read with a different split size would give a different sample. Here each
row's draw is a hash of its key and the seed: the same key always gets the same
draw, on any cluster, and copies of a line (which share the key) go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaprofile.operators.plain_sql import CLEAN_READINGS_SQL

_TWO_POW_53 = float(1 << 53)


def keyed_uniform(key: str | Column, seed: int, salt: str = "") -> Column:
    """A draw in [0, 1) fixed by the key, the seed and a salt naming the use."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(f"{salt}:{seed}"), k)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def head_rows(df: DataFrame, n: int = 10_000, order_by: str | None = "reading_id") -> DataFrame:
    """At most ``n`` rows: the first ``n`` by ``order_by``, or any ``n`` when it is None.

    An ordered limit runs as a per-task top-n followed by a merge of ``n`` rows
    per task, never a full sort.
    """
    return (df.orderBy(order_by) if order_by else df).limit(n)


HEAD_ROWS_SQL = f"SELECT * FROM ({CLEAN_READINGS_SQL}) c ORDER BY reading_id LIMIT 10000"


def capped_sample(df: DataFrame, cap: int = 50_000, seed: int = 42, key: str = "reading_id",
                  n: int | None = None) -> DataFrame:
    """Bernoulli sample with expected size ``min(cap, n)``: each row kept with p = min(cap, n) / n.

    ``n`` is counted when not given. Every row is kept when ``n <= cap``.
    """
    if n is None:
        n = df.count()
    if n <= cap:
        return df
    p = cap / n
    return df.filter(keyed_uniform(key, seed, "sample") < F.lit(p))


def train_test_split(df: DataFrame, train: float = 0.7, seed: int = 42, key: str = "reading_id",
                     name: str = "split") -> DataFrame:
    """Add ``split`` = 'train' for a share ``train`` of the keys, else 'test'."""
    return df.withColumn(
        name,
        F.when(keyed_uniform(key, seed, "split") < F.lit(float(train)), F.lit("train"))
        .otherwise(F.lit("test")),
    )

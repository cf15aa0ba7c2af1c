"""Document fingerprints that tell how much two versions of a text have in common.

A text's passages (short stretches that end with a sentence or line) are hashed into
the cells of an invertible Bloom lookup sketch. Sketches of equal size subtract: what both
versions share cancels out, and the digests that differ are recovered by peeling,
cell by cell. If too many differ for that, larger sketches are tried.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.shingles import mixed

PASSAGE = re.compile(r"[^.!?\n]{1,32}[.!?\n]*|[.!?\n]+")

# Cells of a fingerprint; each passage is kept in one cell of every third.
CELLS = 18
GROWTH = 4

# Pairs of texts whose sketches are worked on together.
TOGETHER = 256

# Documents are compared with their neighbours in ranges of about so many, and in no
# more ranges than these.
RANGE_DOCUMENTS = 2_000
MAX_RANGES = 10_000
FIRST_ID = -(1 << 63)


def passage_digests(text: str) -> np.ndarray:
    """The distinct 64-bit digests of a text's passages."""
    digest = xxhash.xxh3_64_intdigest
    found = {digest(p.encode("utf-8", "surrogatepass")) for p in PASSAGE.findall(text)}
    return np.fromiter(found, np.uint64, len(found))


def places(digests: np.ndarray, cells: int) -> np.ndarray:
    """The three cells of each digest, one in every third of a sketch."""
    third = np.uint64(cells // 3)
    spread = mixed(digests + np.uint64(cells))
    return np.stack([((spread >> np.uint64(20 * k)) % third).astype(np.int64) + k * (cells // 3)
                     for k in range(3)])


def checks(digests: np.ndarray) -> np.ndarray:
    return mixed(digests) >> np.uint64(32)


def sketches(texts: list[np.ndarray], cells: int, minus: list[np.ndarray] | None = None) -> np.ndarray:
    """One sketch per text: per cell the number of digests, their sum, and that of their checks.

    With ``minus``, the sketch of each of these texts is subtracted. All numbers wrap
    around at 64 bits.
    """
    out = np.zeros((3, len(texts) * cells), np.uint64)
    for sign, side in ((1, texts), (2**64 - 1, minus or [])):
        if not side:
            continue
        digests = np.concatenate(side)
        owner = np.repeat(np.arange(len(side)), [len(t) for t in side])
        values = np.stack([np.ones_like(digests), digests, checks(digests)]) * np.uint64(sign)
        for at in places(digests, cells) + owner * cells:
            for column, value in zip(out, values):
                np.add.at(column, at, value)
    return out


def peel(left: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests recovered from sketch differences, emptying ``left`` as far as it goes.

    Returns each digest's sketch, the digest, and whether it belongs to the subtracted text.
    """
    owners, found, sides = [], [], []
    columns = np.arange(left.shape[1]) % cells // (cells // 3)
    thirds = [np.flatnonzero(columns == k) for k in range(3)]
    idle = 0
    k = 0
    while idle < 3:
        own = thirds[k]
        # inside one third, every digest lies in one cell only
        k = (k + 1) % 3
        count = left[0, own]
        own = own[(count == 1) | (count == np.uint64(2**64 - 1))]
        sign = left[0, own]
        digests = left[1, own] * sign
        sure = checks(digests) == left[2, own] * sign
        own, sign, digests = own[sure], sign[sure], digests[sure]
        if not len(own):
            idle += 1
            continue
        idle = 0
        values = np.stack([np.ones_like(digests), digests, checks(digests)]) * sign
        for at in places(digests, cells) + own // cells * cells:
            for column, value in zip(left, values):
                np.subtract.at(column, at, value)
        owners.append(own // cells)
        found.append(digests)
        sides.append(sign != 1)
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    return np.concatenate(owners), np.concatenate(found), np.concatenate(sides)


def differing(a: list[np.ndarray], b: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of texts, the digests that only one of the two has.

    All pairs start with sketches of a fingerprint's size; those that do not peel
    completely are tried again with larger ones. Returns the pair's position, the
    digest, and whether the second text has it.
    """
    pending, cells, parts = np.arange(len(a)), CELLS, []
    while len(pending):
        left = sketches([a[i] for i in pending], cells, [b[i] for i in pending])
        owner, digests, second = peel(left, cells)
        failed = left.any(axis=0).reshape(-1, cells).any(axis=1)
        kept = ~failed[owner]
        parts.append((pending[owner[kept]], digests[kept], second[kept]))
        pending, cells = pending[failed], cells * GROWTH
    if not parts:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool)
    return tuple(np.concatenate(p) for p in zip(*parts))


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Per pair the share of passages that both texts have, from 0 to 1; two empty texts are alike."""
    owner, _, second = differing(a, b)
    sizes = np.array([len(t) for t in a], float)
    only_a = np.bincount(owner[~second], minlength=len(a))
    total = sizes + np.bincount(owner[second], minlength=len(a))
    return np.where(total > 0, (sizes - only_a) / np.maximum(total, 1), 1.0)


def as_text(cells: np.ndarray) -> str:
    packed = cells[0].astype("<u4").tobytes() + cells[1].astype("<u8").tobytes() + cells[2].astype("<u8").tobytes()
    return base64.b64encode(packed).decode()


def with_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Documents dealt into ranges of ids, each range with the first document after it.

    Documents follow each other by falling id, and after the last comes the first;
    a null id counts as the smallest. Only ids are looked at to find the ranges.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_ID)).alias("order_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ids = rows.select(F.col("order_id").cast("double").alias("place"))
    n_ranges = min(MAX_RANGES, ids.count() // RANGE_DOCUMENTS + 2)
    edges = ids.approxQuantile("place", [k / n_ranges for k in range(1, n_ranges)], 0.1 / n_ranges)
    splits = [-float("inf"), *(sorted(set(edges)) or [0.0]), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    rows = ranges.transform(rows.withColumn("place", F.col("order_id").cast("double"))).drop("place")
    heads = rows.groupBy("range").agg(F.max("order_id").alias("head")).orderBy("range").collect()
    # the head of each range follows the last document of the range above; the topmost
    # head follows the last document of all
    follows = [(r.head, above.range) for r, above in zip(heads, heads[1:] + heads[:1])]
    spark = docs.sparkSession
    borrowed = F.broadcast(spark.createDataFrame(follows, "head long, above double"))
    own = F.struct(F.col("range"), F.lit(False).alias("borrowed"))
    other = F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("range"), F.lit(True).alias("borrowed")))
    rows = (rows.join(borrowed, F.col("order_id") == F.col("head"), "left")
            .select("order_id", "text", F.inline(F.array_compact(F.array(own, other)))))
    return (rows.repartition(n_ranges, "range")
            .sortWithinPartitions("range", "borrowed", F.desc("order_id"), "text"))


def compare_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edit replaces the last half of a text by the beginning of the next document, by
    falling id. ``near_edited`` compares the text with its edited version, ``near_next``
    with the next document. Null counts as empty; repeated ids follow each other by text.
    """
    rows = with_next(docs, id_col, text_col)

    def rated(pairs: list[tuple]) -> pa.RecordBatch:
        ids, texts, edited, own, changed, following = zip(*pairs)
        prints, edited_prints = (
            [as_text(c) for c in sketches(list(d), CELLS).reshape(3, -1, CELLS).swapaxes(0, 1)]
            for d in (own, changed))
        return pa.RecordBatch.from_arrays(
            [pa.array([None if i == FIRST_ID else i for i in ids], pa.int64()),
             pa.array([len(t) for t in texts], pa.int64()), pa.array(edited, pa.string()),
             pa.array(prints), pa.array(edited_prints),
             pa.array(likeness(own, changed)), pa.array(likeness(own, following))],
            ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"])

    def compare(batches):
        previous, pairs = None, []
        for batch in batches:
            for order_id, text, in_range, borrowed in zip(
                    batch[0].to_pylist(), batch[1], batch[2].to_pylist(), batch[3].to_pylist()):
                text = text.as_py()
                digests = passage_digests(text)
                if previous and previous[3] == in_range and not previous[4]:
                    before_id, before, own = previous[:3]
                    half = len(before) // 2
                    edited = before[:len(before) - half] + text[:half]
                    pairs.append((before_id, before, edited, own, passage_digests(edited), digests))
                    if len(pairs) == TOGETHER:
                        yield rated(pairs)
                        pairs = []
                previous = (order_id, text, digests, in_range, borrowed)
        if pairs:
            yield rated(pairs)

    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited string, fingerprint string, "
                                    "edited_fingerprint string, near_edited double, near_next double")

"""Passages that repeat across documents, found by chunks that their content defines.

A gear rolling hash over the last few bytes ranks the places of a text, and the lowest
of all neighbours begins a chunk. Chunks thus vary in length, and an insertion changes
those around it and no other: a shared passage is cut into the same chunks wherever it
stands. One chunk can recur by chance, several in a row don't. Such stretches of
chunks with equal digests in several documents are repeats, and repeats that follow one
another form a passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.llm.shingles import CHUNK_BYTES, WORD_STEP, mixed, powers

# Chunks in a row that are compared together. Each chunk begins a stretch, so they overlap.
CHUNKS = 3
# One of so many neighbouring places begins a chunk, so a passage shows at most this
# much less at either end, and three chunks have some 85 bytes.
NEIGHBOURS = 56
# Shorter texts (in bytes) have no stretches.
LEAST_BYTES = 100
# In text that repeats within so many bytes, only every tenth such place counts.
SHORT_PERIOD = 10

# Characters of a passage worth reporting. One of 50 words has over 250, and still shows as many.
LEAST_CHARS = 140

GEAR = np.random.default_rng(97).integers(0, 2**32, 256, dtype=np.uint32)
GEAR_BYTES = 16
DIGEST_CODES = np.random.default_rng(98).integers(0, 2**64, 256, dtype=np.uint64)
STEP_BACK = np.uint64(pow(int(WORD_STEP), -1, 2**64))


def gear_hash(data: np.ndarray) -> np.ndarray:
    """Low 16 bits of the gear hash ``h = 2 * h + GEAR[byte]`` at every byte.

    They depend on the last 16 bytes only, so they are summed up in four doublings.
    """
    h = GEAR[data]
    for step in (1, 2, 4, 8):
        shifted = np.zeros_like(h)
        shifted[step:] = h[:-step] << np.uint32(step) if len(h) > step else 0
        h = h + shifted
    return h & np.uint32(0xFFFF)


def lowest_places(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where chunks begin by content; texts lie between ``cuts`` and do not affect each other."""
    n = len(data)
    if n < GEAR_BYTES + NEIGHBOURS - 1:
        return np.empty(0, np.int64)
    hashes = gear_hash(data)
    # of equal hashes the last place is the lowest
    lowest = (hashes.astype(np.int64) << 32) + np.arange(n - 1, -1, -1)
    width = 1
    while width < NEIGHBOURS:
        step = min(width, NEIGHBOURS - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    owner = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    span = GEAR_BYTES + NEIGHBOURS - 2
    lowest = lowest[GEAR_BYTES - 1:][owner[:n - span] == owner[span:]]
    places = n - 1 - (lowest & 0xFFFFFFFF)
    places = places[np.diff(places, prepend=-1) > 0]
    periodic = ((np.diff(places, prepend=-SHORT_PERIOD) < SHORT_PERIOD)
                & (np.diff(hashes[places].astype(np.int64), prepend=-1) == 0))
    order = np.arange(len(places))
    since = order - np.maximum.accumulate(np.where(periodic, 0, order))
    return places[since % 10 == 0] - (GEAR_BYTES - 1)


def text_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per stretch of chunks: document, digest, number in the document, and its ends in characters.

    Together they cover the whole text. One with fewer chunks is a stretch as a whole.
    """

    def stretch(batches):
        for batch in batches:
            texts = batch[1].fill_null("").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            ids = batch[0].to_numpy()
            first = 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
                cuts = offsets[first:last + 1] - offsets[first]
                part = data[offsets[first]:offsets[last]]
                long = np.diff(cuts) >= LEAST_BYTES
                if long.any():
                    begins = np.unique(np.concatenate([lowest_places(part, cuts), cuts[:-1][long]]))
                    owner = np.searchsorted(cuts, begins, "right") - 1
                    begins, owner = begins[long[owner]], owner[long[owner]]
                    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
                    left = np.searchsorted(owner, owner, "right") - np.arange(len(owner))
                    # the last chunks of a text end with it
                    ends = np.where(left > CHUNKS, np.append(begins, [0] * CHUNKS)[CHUNKS:], cuts[owner + 1])
                    whole = (left >= CHUNKS) | (number == 0)
                    begins, ends, owner = begins[whole], ends[whole], owner[whole]
                    sums = np.zeros(len(part) + 1, np.uint64)
                    np.cumsum(DIGEST_CODES[part] * powers(len(part)), out=sums[1:])
                    back = np.cumprod(np.full(len(part), STEP_BACK), dtype=np.uint64)
                    digests = mixed((sums[ends] - sums[begins]) * back[begins])
                    heads = np.append((part & 0xC0) != 0x80, True)
                    chars = np.cumsum(heads) - heads
                    base = chars[cuts[owner]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first:last][owner]), pa.array(digests.view(np.int64)),
                         pa.array((np.arange(len(owner)) - np.searchsorted(owner, owner)).astype(np.int32)),
                         pa.array((chars[begins] - base).astype(np.int32)),
                         pa.array((chars[ends] - ~heads[ends] - base).astype(np.int32))],
                        ["doc_id", "digest", "place", "start", "end"])
                first = last

    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
            .mapInArrow(stretch, "doc_id long, digest long, place int, start int, end int"))


def joined_runs(runs: list[dict]) -> list[tuple[int, int, int]]:
    """(first document, start, end) of the passages that a document's repeats form.

    A passage goes on through parts that stood in still earlier documents. Such a part
    is a passage of its own as well.
    """
    found, going, end, place = [], [], 0, -2
    for run in sorted(runs, key=lambda r: (r["place"], r["last_place"])):
        if run["place"] > place + 1:
            found += [(first, start, end) for first, start in going]
            going = []
        start = run["start"]
        while going and going[-1][0] <= run["first_doc_id"]:
            first, start = going.pop()
            if first < run["first_doc_id"]:
                found.append((first, start, end))
        going.append((run["first_doc_id"], start))
        end, place = run["end"], run["last_place"]
    return found + [(first, start, end) for first, start in going]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row per passage of a document that other documents hold as well.

    ``start`` and ``end`` are its ends in characters, and ``first_doc_id`` the smallest
    id by which every stretch of it has appeared; there the passage may stay. A part that
    appeared earlier gives a row of its own too. Passages of one document alone, null and
    empty texts, and rows without an id give no row; rows that repeat an id count as one
    document.
    """
    stretches = text_stretches(docs, id_col, text_col)
    repeats = (stretches.groupBy("digest")
               .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
               .where("first_doc_id < last_doc_id").drop("last_doc_id"))
    by_place = W.partitionBy("doc_id").orderBy("place")
    goes_on = ((F.lag("place").over(by_place) >= F.col("place") - 1)
               & (F.lag("first_doc_id").over(by_place) == F.col("first_doc_id")))
    runs = (stretches.join(repeats, "digest").drop("digest")
            .withColumn("begins", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("begins").over(by_place.rowsBetween(W.unboundedPreceding, 0)))
            .groupBy("doc_id", "run")
            .agg(F.min("first_doc_id").alias("first_doc_id"), F.min("place").alias("place"),
                 F.max("place").alias("last_place"), F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("first_doc_id", "place", "last_place", "start", "end")).alias("runs")))

    def join(batches):
        for batch in batches:
            rows = [(doc, *passage) for doc, own in zip(batch[0].to_pylist(), batch[1].to_pylist())
                    for passage in joined_runs(own) if passage[2] - passage[1] >= least_chars]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
                ["doc_id", "first_doc_id", "start", "end"])

    return runs.mapInArrow(join, "doc_id long, first_doc_id long, start int, end int")


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every repeated passage left only in the first document that has it."""
    spans = (repeated_passages(docs, id_col, text_col).where("doc_id != first_doc_id")
             .groupBy(F.col("doc_id").alias("cut_doc_id"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cut_spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is not None and own is not None:
                parts, free = [], 0
                for span in own:
                    parts.append(text[free:max(free, span["start"])])
                    free = max(free, span["end"])
                text = "".join(parts) + text[free:]
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.join(spans, F.col(id_col) == F.col("cut_doc_id"), "left")
    return (joined.withColumn(text_col, cut(F.col(text_col), F.col("cut_spans")))
            .select(docs.columns))

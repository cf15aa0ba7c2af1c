"""Work on every distinct word of a corpus once, and bring the results back to its documents.

Texts are split into pre-tokens, here called words. Documents are gathered into
blocks; a block keeps each word once, and the positions of its texts as numbers of
those words. The blocks' words are shuffled by a hash of the word or of its first
letters, so equal words (and those with a common beginning) meet in one task, which
works on each distinct one once. The results return to their blocks, where every document is put
together again by position.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.byte_pairs import SPLIT_PATTERN
from seaprofile.llm.stored import stored_by

# A block is closed when it holds so many distinct words or positions.
BLOCK_WORDS = 300_000
BLOCK_POSITIONS = 4_000_000
# Parts into which a block's words are dealt out; more where the session shuffles into more.
PARTS = 256
PREFIX_LETTERS = 4

BLOCK_TYPE = ("block string, doc_ids array<long>, sizes array<int>, positions binary, "
              "words array<struct<part: int, numbers: binary, words: binary>>")


def squeezed(numbers: np.ndarray) -> bytes:
    """Unsigned numbers in about as little room as their frequencies allow.

    The length of every number in bits is compressed; its bits below the first one
    follow, packed together for all numbers of a length.
    """
    lengths = np.frexp(numbers.astype(np.float64))[1].astype(np.uint8)
    rest = []
    for n_bits in range(2, 33):
        own = numbers[lengths == n_bits].astype(np.uint32)
        if len(own):
            bits = [(own >> np.uint32(k) & np.uint32(1)).astype(np.uint8) for k in range(n_bits - 1)]
            rest.append(np.packbits(np.stack(bits)).tobytes())
    head = zstandard.compress(lengths.tobytes(), 1)
    return len(head).to_bytes(8, "little") + head + b"".join(rest)


def unsqueezed(data: bytes) -> np.ndarray:
    at = 8 + int.from_bytes(data[:8], "little")
    lengths = np.frombuffer(zstandard.decompress(data[8:at]), np.uint8)
    numbers = (lengths > 0).astype(np.uint32)
    for n_bits in range(2, 33):
        own = np.flatnonzero(lengths == n_bits)
        if len(own):
            size = (len(own) * (n_bits - 1) + 7) // 8
            bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=len(own) * (n_bits - 1))
            value = np.full(len(own), 1 << (n_bits - 1), np.uint32)
            for k, column in enumerate(bits.reshape(n_bits - 1, -1)):
                value |= column.astype(np.uint32) << np.uint32(k)
            numbers[own] = value
            at += size
    return numbers


def squeezed_words(words: list[str]) -> bytes:
    sizes = np.array([len(words), *map(len, words)], "<u4").tobytes()
    return zstandard.compress(sizes + "".join(words).encode("utf-8", "surrogatepass"), 3)


def unsqueezed_words(data: bytes) -> list[str]:
    data = zstandard.decompress(data)
    n = int.from_bytes(data[:4], "little")
    ends = np.cumsum(np.frombuffer(data, "<u4", n, 4), dtype=np.int64).tolist()
    text = data[4 * n + 4:].decode("utf-8", "surrogatepass")
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def word_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                pattern: str = SPLIT_PATTERN, letters: int | None = PREFIX_LETTERS) -> DataFrame:
    """The corpus as blocks of documents, written to the shared folder in buckets of blocks.

    The positions thus stay where they are when the results of their words return.
    Words with the same first ``letters`` share a part; with None, only equal words do.
    """
    n_parts = max(PARTS, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def gather(batches):
        split = regex.compile(pattern).findall
        n_blocks = 0
        ids, sizes, positions = [], [], []
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__

        def block() -> pa.RecordBatch:
            flat = np.concatenate(positions) if positions else np.empty(0, np.uint32)
            # frequent words get small numbers, which take less room
            by_count = np.argsort(-np.bincount(flat, minlength=len(numbers)), kind="stable")
            rank = np.empty(len(numbers), np.uint32)
            rank[by_count] = np.arange(len(numbers), dtype=np.uint32)
            parts = defaultdict(list)
            for word in sorted(numbers):
                parts[xxhash.xxh32_intdigest(word[:letters].encode("utf-8", "surrogatepass"))
                      % n_parts].append(word)
            words = [{"part": part, "words": squeezed_words(own),
                      "numbers": squeezed(rank[[numbers[w] for w in own]])}
                     for part, own in parts.items()]
            return pa.RecordBatch.from_pylist([{
                "block": f"{TaskContext.get().partitionId()}-{n_blocks}", "doc_ids": ids,
                "sizes": sizes, "positions": squeezed(rank[flat]), "words": words}],
                schema=pa.schema([
                    ("block", pa.string()), ("doc_ids", pa.list_(pa.int64())),
                    ("sizes", pa.list_(pa.int32())), ("positions", pa.binary()),
                    ("words", pa.list_(pa.struct([("part", pa.int32()), ("numbers", pa.binary()),
                                                  ("words", pa.binary())])))]))

        held = 0
        for batch in batches:
            for doc_id, text in zip(batch[0].to_pylist(), batch[1]):
                words = split(text.as_py() or "")
                ids.append(doc_id)
                sizes.append(len(words))
                positions.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
                held += len(words)
                if len(numbers) >= BLOCK_WORDS or held >= BLOCK_POSITIONS:
                    yield block()
                    n_blocks, held = n_blocks + 1, 0
                    ids, sizes, positions = [], [], []
                    numbers.clear()
        if ids:
            yield block()

    return stored_by(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
                     .mapInArrow(gather, BLOCK_TYPE), "block", "word-blocks")


def per_document(blocks: DataFrame, word_worker: Callable[[], Callable[[list[str]], list]],
                 finish: Callable[[np.ndarray, int], tuple], result_type: str,
                 arrow_types: list[pa.DataType]) -> DataFrame:
    """Results of whole documents from results of their distinct words.

    ``word_worker`` makes, once per task, the function that turns new words (sorted,
    each given once while it is remembered) into lists of unsigned numbers.
    ``finish`` gets a document's numbers in order, and its count of words, and returns
    the columns of ``result_type`` after ``doc_id``.
    """

    def work(batches: Iterator[pa.RecordBatch]):
        worker = word_worker()
        known: dict[str, list[int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                words = unsqueezed_words(row["words"])
                new = [w for w in words if w not in known]
                if len(known) + len(new) > BLOCK_WORDS:
                    known.clear()
                    new = words
                known.update(zip(new, worker(new)))
                found = [known[w] for w in words]
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "numbers": row["numbers"],
                    "sizes": squeezed(np.array([len(f) for f in found], np.uint32)),
                    "found": squeezed(np.array([v for f in found for v in f], np.uint32))}])

    results = (blocks.select("block", F.inline("words"))
               .repartition("part")
               .mapInArrow(work, "block string, numbers binary, sizes binary, found binary"))

    def assemble(block: pa.Table, found: pa.Table) -> pa.Table:
        rows = found.to_pylist()
        empty = [np.empty(0, np.uint32)]
        numbers = np.concatenate([unsqueezed(r["numbers"]) for r in rows] or empty)
        sizes = np.concatenate([unsqueezed(r["sizes"]) for r in rows] or empty).astype(np.int64)
        values = np.concatenate([unsqueezed(r["found"]) for r in rows] or empty)
        starts, lengths = np.empty(len(numbers), np.int64), np.empty(len(numbers), np.int64)
        starts[numbers], lengths[numbers] = np.cumsum(sizes) - sizes, sizes
        out, at = [], 0
        positions = unsqueezed(block["positions"][0].as_py())
        for doc_id, size in zip(block["doc_ids"][0].as_py(), block["sizes"][0].as_py()):
            own = positions[at:at + size]
            at += size
            n = lengths[own]
            before = np.cumsum(n) - n
            places = np.repeat(starts[own] - before, n) + np.arange(n.sum())
            out.append((doc_id, *finish(values[places], size)))
        names = ["doc_id", *(c.split()[0] for c in result_type.split(","))]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), *arrow_types])], names)

    payload = blocks.select("block", "doc_ids", "sizes", "positions")
    return (payload.groupBy("block").cogroup(results.groupBy("block"))
            .applyInArrow(assemble, f"doc_id long, {result_type}"))

"""Byte-level BPE over a corpus: encoding each distinct word once, and decoding."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seaprofile.llm.byte_pairs import parse_ranks, read_ranks, word_encoder
from seaprofile.llm.distinct_words import per_document, word_blocks

DECODED_ROWS = 500


class TokenBytes:
    """The token-byte table as one run of bytes, to which ids are joined by position."""

    def __init__(self, ranks: bytes):
        table = parse_ranks(ranks)
        tokens = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            tokens[rank] = token
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def text(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


def _per_text(docs: DataFrame, id_col: str, text_col: str, ranks: bytes | None,
              finish: Callable[[bytes], Callable[[np.ndarray], tuple]], result_type: str) -> DataFrame:
    """The columns that ``finish``, made from the ranks once per task, gives for each text's ids."""
    table = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())
    made = []

    def encoder():
        encode = word_encoder(table.value)
        return lambda words: [encode(word) for word in words]

    def columns(ids: np.ndarray, n_words: int) -> tuple:
        if not made:
            made.append(finish(table.value))
        return made[0](ids)

    return per_document(word_blocks(docs, id_col, text_col, letters=None), encoder, columns,
                        result_type, [pa.binary()] * (result_type.count(",") + 1))


def encode_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  ranks: bytes | None = None) -> DataFrame:
    """Per row the token ids of its whole text, as little-endian unsigned 32-bit numbers.

    A null text has none. Repeated rows and null ids are encoded like any others.
    """
    return _per_text(docs, id_col, text_col, ranks,
                     lambda _: lambda ids: (ids.astype("<u4").tobytes(),), "ids binary")


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               ranks: bytes | None = None) -> DataFrame:
    """``encode_corpus`` and ``decode_corpus`` in one: ids are decoded where their text's are put together.

    To check a corpus, this saves moving all ids to another Python worker.
    """

    def both(table: bytes):
        tokens = TokenBytes(table)
        return lambda ids: (ids.astype("<u4").tobytes(), tokens.text(ids))

    return _per_text(docs, id_col, text_col, ranks, both, "ids binary, decoded binary")


def decode_corpus(encoded: DataFrame, ranks: bytes | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with each row's text as UTF-8 bytes in ``decoded``.

    No ids give an empty text, null ids a null one; long rows are decoded one by one.
    """
    table = encoded.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def decode(batches):
        tokens = TokenBytes(table.value)
        for whole in batches:
            # in few rows at a time, as the texts and their ids take room together
            for first in range(0, len(whole), DECODED_ROWS):
                batch = whole.slice(first, DECODED_ROWS)
                texts = [tokens.text(np.frombuffer(ids.as_buffer(), "<u4")) if ids.is_valid else None
                         for ids in batch[1]]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids binary, decoded binary")

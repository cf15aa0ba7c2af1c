"""Counting the tokens of whole documents under a unigram language model.

A word's tokens are those of its most probable split into pieces. The best score of
a word's beginning is the same for every word that begins so. The words are therefore
put into a trie, whose nodes keep the best score and its number of tokens; a
word's count is read at its last node.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.byte_pairs import parse_ranks, read_ranks, word_encoder
from seaprofile.llm.distinct_words import per_document, unsqueezed, unsqueezed_words, word_blocks

# The trie starts anew beyond so many nodes.
MAX_NODES = 1_000_000


def count_pieces(blocks: DataFrame, ranks: bytes) -> dict[int, int]:
    """How often each piece of a rank file occurs in all blocks, each word being split by the ranks.

    Each word of a block is split once, whatever its count. The driver receives one
    number per piece of the vocabulary.
    """
    table = blocks.sparkSession.sparkContext.broadcast(ranks)

    def count(batches):
        encode = word_encoder(table.value)
        totals: Counter[int] = Counter()
        for batch in batches:
            for positions, parts in zip(batch[0], batch[1]):
                times = np.bincount(unsqueezed(positions.as_py()))
                for part in parts.as_py():
                    for number, word in zip(unsqueezed(part["numbers"]).tolist(), unsqueezed_words(part["words"])):
                        for piece in encode(word):
                            totals[piece] += int(times[number])
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.int64())],
                                         ["piece", "n"])

    found = blocks.select("positions", "words").mapInArrow(count, "piece int, n long")
    return {r.piece: r.n for r in found.groupBy("piece").agg(F.sum("n").alias("n")).collect()}


def piece_scores(ranks: bytes, counts: dict[int, int] | None = None) -> dict[bytes, float]:
    """Log-probability of each piece of a rank file, from its count and one more."""
    counts, table = counts or {}, parse_ranks(ranks)
    total = math.log(sum(counts.values()) + len(table))
    return {piece: math.log(counts.get(rank, 0) + 1) - total for piece, rank in table.items()}


class PieceTrie:
    """Forward scores of byte strings under a unigram model, shared by their beginnings.

    Every single byte must be a piece. Of splits with equal scores, the one with
    fewer tokens counts.
    """

    def __init__(self, scores: dict[bytes, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.clear()

    def clear(self) -> None:
        self.nodes: dict[tuple[int, int], int] = {}
        self.best = [(0.0, 0)]  # score and minus the number of tokens of each node

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``, adding its missing nodes."""
        node, path = 0, [0]
        nodes, best, scores = self.nodes, self.best, self.scores
        for end, byte in enumerate(word, 1):
            key = (node, byte)
            node = nodes.get(key)
            if node is None:
                node = nodes[key] = len(best)
                found = (-math.inf, 0)
                for start in range(max(0, end - self.longest), end):
                    piece = scores.get(word[start:end])
                    if piece is not None:
                        score, tokens = best[path[start]]
                        found = max(found, (score + piece, tokens - 1))
                best.append(found)
            path.append(node)
        return -best[node][1]


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: bytes | None = None) -> DataFrame:
    """Per row the number of its words and of its tokens.

    The probabilities of the pieces are estimated from the same documents first.
    A null or empty text has none. Repeated rows and null ids are counted like any others.
    """
    ranks = ranks or read_ranks()
    blocks = word_blocks(docs, id_col, text_col)
    table = docs.sparkSession.sparkContext.broadcast(piece_scores(ranks, count_pieces(blocks, ranks)))

    def counter():
        trie = PieceTrie(table.value)

        def count(words: list[str]) -> list[tuple[int]]:
            if len(trie.best) > MAX_NODES:
                trie.clear()
            return [(trie.count(w.encode("utf-8", "surrogatepass")),) for w in words]

        return count

    return per_document(blocks, counter,
                        lambda counts, n_words: (n_words, int(counts.sum(dtype=np.int64))),
                        "n_words long, n_tokens long", [pa.int64(), pa.int64()])

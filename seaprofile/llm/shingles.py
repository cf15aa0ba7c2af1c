"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed by numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on together up to this many bytes, which bounds the memory.
CHUNK_BYTES = 1 << 20

_random = np.random.default_rng(20240517)
BYTE_CODES = _random.integers(0, 2**64, 256, dtype=np.uint64)
WORD_STEP = np.uint64(0x9E3779B97F4A7C15)
_fold = np.arange(256)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
IS_SPACE = (_fold == 0x20) | ((_fold >= 0x09) & (_fold <= 0x0D))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number over all of it."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(max(n, 1), WORD_STEP), dtype=np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text.

    ``data`` holds the texts' bytes one after another, cut at ``offsets``.
    """
    visible = ~IS_SPACE[data]
    starts = visible.copy()
    starts[1:] &= ~visible[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[heads] = visible[heads]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = np.cumsum(starts) - 1
    place = np.arange(len(data)) - at[np.maximum(word, 0)]
    place[~visible] = 0
    codes = BYTE_CODES[data] * powers(int(place.max()) + 1)[place]
    codes[~visible] = 0
    return mixed(np.add.reduceat(codes, at)), np.searchsorted(at, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text its distinct shingles of ``words`` words, as sorted hashes.

    Words are runs of other characters than ASCII white space, with A-Z in lower
    case. A text with fewer words is one shingle; one without words, or null, has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    steps = powers(words)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        cuts = offsets[first:last + 1]
        hashes, begins = word_hashes(data[cuts[0]:cuts[-1]], cuts - cuts[0])
        joined = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            joined += hashes[k:len(hashes) - words + 1 + k] * steps[k]
        joined = mixed(joined)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= words:
                yield np.unique(joined[a:b - words + 1])
            elif b > a:
                yield mixed((hashes[a:b] * steps[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
        first = last

"""The byte-level BPE vocabulary in Spark's Python workers.

The vocabulary is a public rank file (``base64-token rank`` per line). It is read
once on the driver and shipped to the workers, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import regex
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

# The published split pattern of the vocabulary: each match is encoded on its own.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_OF_TEXT = "<|endoftext|>"

# The encoder's own splitting gives up on white space far longer than this.
LONG_BLANK = regex.compile(r"\s{50000}")

_encodings: dict[tuple[int, bool], tiktoken.Encoding] = {}


def read_ranks(path: str | None = None) -> bytes:
    """The rank file's bytes; by default the file in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
        return f.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes to rank."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in ranks.splitlines() if line)}


def encoding(ranks: bytes, end_of_text: bool = False) -> tiktoken.Encoding:
    """The encoder of a rank file, built once per worker.

    ``end_of_text`` reads that marker inside a text as one token, numbered after
    the last rank; otherwise it is ordinary text.
    """
    key = (hash(ranks), end_of_text)
    if key not in _encodings:
        table = parse_ranks(ranks)
        special = {END_OF_TEXT: len(table)} if end_of_text else {}
        _encodings[key] = tiktoken.Encoding(
            "byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=special)
    return _encodings[key]


def word_encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """A function that gives the token ids of one match of the split pattern, however long."""
    encode = encoding(ranks)._encode_single_piece
    return lambda word: encode(word.encode("utf-8", "surrogatepass"))


def text_encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of a whole text, reading END_OF_TEXT as one token.

    Texts with very long white space are split here and encoded word by word.
    """
    encoder = encoding(ranks, end_of_text=True)
    encode_word, split = word_encoder(ranks), regex.compile(SPLIT_PATTERN).findall

    def encode(text: str) -> np.ndarray:
        if len(text) < 50_000 or not LONG_BLANK.search(text):
            return encoder.encode_to_numpy(text, allowed_special="all")
        ids: list[int] = []
        for number, part in enumerate(text.split(END_OF_TEXT)):
            ids += [encoder.encode_single_token(END_OF_TEXT)] * (number > 0)
            for word in split(part):
                ids += encode_word(word)
        return np.array(ids, np.uint32)

    return encode

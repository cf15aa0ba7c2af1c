"""Packing tokenised documents into training sequences of a fixed length.

Documents are encoded and followed by a separator; those longer than a sequence
are cut into full-length pieces with the shorter piece first. Pieces are then
placed into as few sequences as possible: every full piece is a sequence of its
own, and the others are packed group by group. Each group starts from best fit
and goes on with a local search, which exchanges documents between the emptiest
sequence and fuller ones until the emptiest is empty.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.byte_pairs import read_ranks, text_encoder
from seaprofile.llm.stored import stored

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0

# Pieces that one task packs together. A group wastes about one sequence at most
# beyond what packing all rows at once would, so larger groups gain little.
GROUP_PIECES = 20_000

PIECE_TYPE = "doc_id long, piece int, start long, length long, ids binary"


def cut_document(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of each piece; only the first can be shorter than ``capacity``."""
    first = n_ids if n_ids <= capacity else n_ids % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, n_ids, capacity)]


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 ranks: bytes | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of every document: its place in the document and its token ids.

    ``ids`` holds little-endian unsigned 32-bit numbers. A null text counts as
    empty: one piece with the separator alone. A repeated row gives its pieces
    again, and a null id stays null.
    """
    table = docs.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def encode(batches):
        encoder = text_encoder(table.value)
        separator = np.array([SEPARATOR_ID], dtype="<u4")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                ids = np.concatenate([encoder(text or ""), separator])
                rows += [(doc_id, number, start, length, ids[start:start + length].tobytes())
                         for number, (start, length) in enumerate(cut_document(len(ids), capacity))]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, PIECE_TYPE)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: largest first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), dtype=np.int64)
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r places left
    n_bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, n_bins = capacity, n_bins, n_bins + 1
        bins[item] = chosen
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search that empties underfull bins, from the emptiest one on.

    Each step takes one or two items out of the emptiest bin and puts them into a
    fuller one, in exchange for a smaller item or for nothing. That raises the sum
    of squared fills; among all such steps the one moving most tokens is made. The
    search ends when the room elsewhere cannot hold what the emptiest bin has.
    """
    bins = bins.copy()
    fill = np.bincount(bins, weights=sizes).astype(np.int64)
    room = capacity - fill
    total_room = int(room.sum())
    # items of full bins can take no part: exchanges only fill the room that is left
    open_items = np.flatnonzero(room[bins] > 0)
    for emptiest in np.argsort(fill, kind="stable").tolist():
        left = capacity - int(room[emptiest])
        if total_room - int(room[emptiest]) < left:
            break
        open_items = open_items[(room[bins[open_items]] > 0)]
        own = open_items[bins[open_items] == emptiest].tolist()
        others = open_items[bins[open_items] != emptiest]
        while own:
            swap_sizes, swap_rooms = sizes[others], room[bins[others]]
            best = (0, None, None)
            sets = [(i,) for i in own]
            sets += [(i, j) for k, i in enumerate(own[:40]) for j in own[k + 1:40]]
            roomiest = int(np.argmax(swap_rooms)) if len(others) else 0
            for out in sets:
                size = int(sizes[list(out)].sum())
                if size <= best[0]:
                    continue
                if len(others) and size <= swap_rooms[roomiest]:
                    best = (size, out, None)
                    continue
                gain = size - swap_sizes
                gain[gain > swap_rooms] = 0
                k = int(np.argmax(gain)) if len(gain) else 0
                if len(gain) and gain[k] > best[0]:
                    best = (int(gain[k]), out, int(others[k]))
            gain, out, back = best
            if out is None:
                break
            if back is None:
                size = int(sizes[list(out)].sum())
                fits = np.where(swap_rooms >= size, swap_rooms, capacity + 1)
                target = int(bins[others[int(np.argmin(fits))]])
            else:
                target = int(bins[back])
                bins[back] = emptiest
                others = others[others != back]
                own.append(back)
            for item in out:
                bins[item] = target
                own.remove(item)
            others = np.append(others, out)
            room[target] -= gain
            room[emptiest] += gain
        if not own:
            total_room -= capacity
            room[emptiest] = 0
    return bins


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in the bin) of each item; bins are numbered from 0."""
    bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
    bins = np.unique(bins, return_inverse=True)[1]
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(sizes[order])
    starts = ends - sizes[order]
    first = np.searchsorted(bins[order], bins[order], side="left")
    offsets = np.empty(len(sizes), dtype=np.int64)
    offsets[order] = starts - starts[first]
    return bins, offsets


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH,
                 group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; other columns pass through.

    Pieces need ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``). Offsets
    leave no gap inside a sequence. Equal rows are placed each on its own.
    """
    n_groups = pieces.where(F.col("length") < capacity).count() // group_pieces + 1
    # full pieces need no packing: they are spread over many more groups
    full_groups = pieces.sparkSession.sparkContext.defaultParallelism * 4 + n_groups
    mixed = F.xxhash64("doc_id", "piece", "length")
    grouped = pieces.withColumn(
        "packing_group",
        F.when(F.col("length") < capacity, F.pmod(mixed, F.lit(n_groups)))
        .otherwise(-1 - F.pmod(mixed, F.lit(full_groups))))

    def pack(table: pa.Table) -> pa.Table:
        group = table["packing_group"][0].as_py()
        bins, offsets = pack_sizes(table["length"].to_numpy().astype(np.int64), capacity)
        # the group's number above, the sequence's number in the group below
        return (table.drop_columns(["packing_group"])
                .append_column("sequence_id", pa.array((group << 32) + bins, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return grouped.groupBy("packing_group").applyInArrow(
        pack, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ranks: bytes | None = None) -> DataFrame:
    """The packed corpus: every piece with its ids, its sequence and its offset there."""
    return place_pieces(stored(token_pieces(docs, id_col, text_col, ranks), "packing-pieces"))

"""Repair of conversations whose turns are lost, blank, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or has an optional system turn and then user and
assistant in turn. For every conversation the cheapest edits that make it so are found:

=======  ====================================================  ====
Letter   Edit                                                  Cost
=======  ====================================================  ====
``K``    keep a turn                                              0
``R``    give a turn to the speaker whose turn it is              2
``D``    delete a turn; blank and repeated ones always go         3
``I``    insert an empty turn of the user or the assistant        2
=======  ====================================================  ====

Each truncated turn that stays costs 1 more. Of equally cheap edits, those whose letters
come first in the alphabet are taken.

Every conversation streams through one task in order of its turns. The task carries the
best edits so far for each speaker who can be next: their cost, their order, a running
digest of the repaired text, and nothing of the text itself. For every turn it notes in
four bytes where each of these edits came from. These notes leave the task in pieces of
bounded size, which Spark sorts (on disk if need be) from the last to the first, to
be read back into the list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.functions.text import WHITE_SPACE

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# Where a repaired conversation can stand: nothing yet, after the system's turn, after
# the user's, after the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
INSERTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
        (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)

# What happens at one turn: up to two insertions, then its own edit. More insertions never pay.
STEPS = [before + own for before in ("", "I", "II") for own in "DKR"]

# Turns whose notes go into one piece.
PIECE_TURNS = 250_000

PIECE_TYPE = ("conv_id long, piece int, notes binary, end int, closing string, gaps long, blank long, "
              "duplicate long, truncated long, illegal long, cost long, repaired_sha256 string")
REPAIR_TYPE = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string, repaired_sha256 string")
TURN_TYPE = "conv_id long, place long, role string, text string"


def _after(state: int, step: str, initial: str) -> int | None:
    """Where ``step`` leads from ``state`` at a turn whose role begins with ``initial``."""
    for edit in step:
        if edit == "K":
            state = KEPT.get((state, initial))
        elif edit != "D":
            state = INSERTED[state]
    return state


@lru_cache(maxsize=100_000)
def advance(best: tuple, initial: str, removed: bool, truncated: bool) -> tuple[tuple, int, tuple, bytes]:
    """The best edits after one more turn, from those before it.

    ``best`` has (cost, order) for each state that edits can end in, else None; costs
    count from the lowest. The result has the same for the next turn, what the lowest
    cost rose by, (from, step) for each state, and these as a note of four bytes.
    """
    found: dict[int, tuple] = {}
    for state, known in enumerate(best):
        if known is None:
            continue
        for step in STEPS:
            if removed and step[-1] != "D":
                continue
            following = _after(state, step, initial)
            if following is None:
                continue
            cost = known[0] + sum(COSTS[edit] for edit in step) + (truncated and step[-1] != "D") * TRUNCATED_COST
            # no list of edits begins another: each ends with the edit of the latest turn
            option = (cost, known[1], step, state)
            found[following] = min(found.get(following, option), option)
    lowest = min(option[0] for option in found.values())
    order = {state: i for i, state in enumerate(sorted(found, key=lambda s: found[s][1:3]))}
    return (tuple((found[s][0] - lowest, order[s]) if s in found else None for s in range(4)), lowest,
            tuple((found[s][3], found[s][2]) if s in found else None for s in range(4)),
            bytes(found[s][3] * 16 + STEPS.index(found[s][2]) if s in found else 255 for s in range(4)))


def closing(best: tuple) -> tuple[int, str, int]:
    """(state, insertions, cost) that end a conversation best."""
    options = []
    for state, known in enumerate(best):
        for n in range(3):
            if known and _after(state, "I" * n, "") in ENDS:
                options.append((known[0] + n * COSTS["I"], known[1], "I" * n, state))
    cost, _, inserted, state = min(options)
    return state, inserted, cost


class Repair:
    """One conversation, turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.best: tuple = ((0, 0), None, None, None)
        self.cost = self.piece = self.blank = self.duplicate = self.truncated = self.illegal = self.distinct = 0
        self.text = [hashlib.sha256(), None, None, None]
        self.notes = bytearray()
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        # roles other than the three are all alike here
        self.best, rise, came, note = advance(self.best, initial if initial in ("s", "u", "a") else "",
                                              fault in ("blank", "duplicate"), fault == "truncated")
        self.cost += rise
        self.notes += note
        self.text = [step and self._written(*step, role, text) for step in came]

    def _written(self, state: int, step: str, role: str, text: str):
        """The digest of the repaired text after ``step``."""
        if step == "D":
            return self.text[state]  # never changed in place
        digest = self.text[state].copy()
        for edit in step:
            if edit == "D":
                continue
            line = (f"{role}:{text}" if edit == "K" else f"{SPEAKER[state]}:{text if edit == 'R' else ''}")
            digest.update(("\n" * (state != START) + line).encode("utf-8", "surrogatepass"))
            state = _after(state, edit, role[:1])
        return digest

    def taken(self) -> dict:
        """The notes since the last piece."""
        row = {"conv_id": self.conv_id, "piece": self.piece, "notes": bytes(self.notes)}
        self.notes.clear()
        self.piece += 1
        return row

    def ended(self) -> dict:
        state, inserted, cost = closing(self.best)
        digest = self._written(state, inserted, "", "")
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.taken() | {
            "end": state, "closing": inserted, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
            "truncated": self.truncated, "illegal": self.illegal, "cost": self.cost + cost,
            "repaired_sha256": digest.hexdigest()}


def _schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def _batches(rows: Iterator[dict], fields: str, size: Callable[[dict], int]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of about a megabyte."""
    schema, held, weight = _schema(fields), [], 0
    for row in rows:
        held.append(row)
        weight += 100 + size(row)
        if weight > 1_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces():
        current = None
        for batch in batches:
            for conv_id, turn, role, text, fault in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current.ended()
                    current = Repair(conv_id)
                current.add(turn, role, text, fault)
                if len(current.notes) >= 4 * PIECE_TURNS:
                    yield current.taken()
        if current:
            yield current.ended()

    yield from _batches(pieces(), PIECE_TYPE, lambda row: len(row["notes"]))


def _traced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The list of edits of each conversation, read back from its last piece of notes to its first."""
    def repairs():
        row, edits, state = None, [], None
        for batch in batches:
            for piece in batch.to_pylist():
                if piece["end"] is not None:
                    row, edits, state = piece, [piece["closing"]], piece["end"]
                own, notes = [], piece["notes"]
                for at in range(len(notes) - 4, -1, -4):
                    state, step = divmod(notes[at + state], 16)
                    own.append(STEPS[step])
                edits.append("".join(reversed(own)))
                if piece["piece"] == 0:
                    yield {name: row.get(name) for name in _schema(REPAIR_TYPE).names} | {
                        "audit": "".join(reversed(edits))}

    yield from _batches(repairs(), REPAIR_TYPE, lambda row: len(row["audit"]))


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with the first fault of each, conversation by conversation and in order."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    own = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
           .repartition("conv_id"))
    # equal turns of a conversation already lie in one task, so numbering them moves no rows
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = (F.when(last == "", "blank").when(earlier, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    return (own.select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest edits.

    ``gaps`` counts missing turn numbers; ``illegal`` the neighbours whose roles may not
    follow each other; ``audit`` has the letters of all edits in order, ``cost`` their
    cost; ``repaired_sha256`` is the digest of the repaired turns, ``role:text`` a line.
    Turns are ordered by number, null first, then by role and text. A null text is blank,
    a null role none of the three. Rows with a null ``conv_id`` form one conversation.
    """
    notes = _ordered(turns).mapInArrow(_noted, PIECE_TYPE)
    return (notes.sortWithinPartitions("conv_id", F.col("piece").desc())
            .mapInArrow(_traced, REPAIR_TYPE))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``place`` from 0, role and text.

    Each conversation's edits come first among its turns and are then applied one by one.
    """
    def applied(batches):
        def rows():
            for batch in batches:
                for conv_id, role, text, edits in zip(*(column.to_pylist() for column in batch.columns)):
                    if edits is not None:
                        audit, at, state, place = edits, 0, START, 0
                    else:
                        edit, at = audit[at], at + 1
                        if edit != "D":
                            yield {"conv_id": conv_id, "place": place,
                                   "role": role if edit == "K" else SPEAKER[state], "text": text}
                            place, state = place + 1, _after(state, edit, role[:1])
                    while audit[at:at + 1] == "I":
                        yield {"conv_id": conv_id, "place": place, "role": SPEAKER[state], "text": ""}
                        at, place, state = at + 1, place + 1, INSERTED[state]

        yield from _batches(rows(), TURN_TYPE, lambda row: len(row["text"]))

    ordered = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    audits = plan_repairs(turns).select("conv_id", F.lit(None).alias("turn"), F.lit(None).alias("role"),
                                        F.lit(None).alias("text"), F.lit(None).alias("fault"), "audit")
    return (ordered.unionByName(audits).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), F.col("turn").asc_nulls_first(),
                                  "role", "text")
            .select("conv_id", "role", "text", "audit")
            .mapInArrow(applied, TURN_TYPE))

"""Manifests, conversation repair and language identification against plain versions of the same rules.

All texts, rows and conversations are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seaprofile.llm import conversation_repair as repair
from seaprofile.llm import language_id, merkle_manifest


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes, fan_out):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    return levels


@pytest.mark.parametrize("fan_out,stored_every", [(2, 2), (3, 1), (2, 10)])
def test_proofs_equal_those_of_a_plain_tree(spark, fan_out, stored_every):
    parts = [None] * 1 + [""] * 7 + ["é"] * 8 + ["a"] * 33
    rows = [(i * 5 % 49, part, _digest(str(i)), i) for i, part in enumerate(parts)]
    table = spark.createDataFrame(rows, "id long, part string, leaf string, size long")
    manifest = merkle_manifest.build_manifest(table, "part", "id", "leaf", ("size",), fan_out, stored_every)
    found = {r.id: r for r in merkle_manifest.extract_proofs(manifest)
             .withColumn("folded", merkle_manifest.folded_root("leaf"))
             .withColumn("other", merkle_manifest.folded_root(F.lit("x"))).collect()}
    assert len(found) == len(rows)
    order = [None, "", "a", "é"]
    trees = {p: _levels([r[2] for r in sorted(rows) if r[1] == p], fan_out) for p in order}
    root = _levels([trees[p][-1][0] for p in order], fan_out)[-1][0]
    for i, part, leaf, size in rows:
        row = found[i]
        assert (row.leaf, row.size, row.subroot, row.root) == (leaf, size, trees[part][-1][0], root)
        assert row.folded == root != row.other
        at = [r[0] for r in sorted(rows) if r[1] == part].index(i)
        own = at - at % fan_out
        if len(trees[part]) > 1:
            run = trees[part][0][own:own + fan_out]
            assert (row.path[0].before, row.path[0].after) == ("".join(run[:at - own]), "".join(run[at - own + 1:]))


def test_manifest_of_odd_tables(spark):
    empty = spark.createDataFrame([], "id long, part string, leaf string")
    assert merkle_manifest.extract_proofs(merkle_manifest.build_manifest(empty, "part", "id", "leaf")).count() == 0
    # one row alone is its own root; repeated and null ids are leaves of their own
    single = spark.createDataFrame([(None, None, "ab")], empty.schema)
    row, = merkle_manifest.extract_proofs(merkle_manifest.build_manifest(single, "part", "id", "leaf")).collect()
    assert row.leaf == row.subroot == row.root == "ab" and row.path == []
    repeated = single.union(single).union(spark.createDataFrame([(1, "a", "cd")], empty.schema))
    assert merkle_manifest.extract_proofs(merkle_manifest.build_manifest(repeated, "part", "id", "leaf")).count() == 3


def test_values_of_a_record_cannot_be_shifted(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "c"), ("", "c"), ("-", "c")], "x string, y string")
    digests = [r[0] for r in rows.select(merkle_manifest.record_digest("x", "y")).collect()]
    assert digests[0] == _digest("2:ab", "1:c") and digests[2] == _digest("-", "1:c")
    assert len(set(digests)) == 5


def _cheapest(turns):
    """(cost, letters, repaired lines) of the best edits, trying every list of edits up to a length."""
    best = None
    seen, faults = set(), []
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    n = len(turns)
    for size in range(n, 2 * n + 3):
        for letters in itertools.product("DIKR", repeat=size):
            if size - letters.count("I") != n:
                continue
            cost, at, lines, initials = 0, 0, [], ""
            for letter in letters:
                turn = "a" if initials[-1:] == "u" else "u"
                speaker = {"u": "user", "a": "assistant"}[turn]
                if letter == "I":
                    cost, initials = cost + 2, initials + turn
                    lines.append(speaker + ":")
                    continue
                (role, text), fault = turns[at], faults[at]
                at += 1
                if letter == "D":
                    cost += 3
                    continue
                if fault in ("blank", "duplicate"):
                    break
                cost += (fault == "truncated") + 2 * (letter == "R")
                initials += turn if letter == "R" else role[:1] or "-"
                lines.append(f"{speaker if letter == 'R' else role}:{text}")
            else:
                if re.fullmatch("(s?(ua)+)?", initials):
                    option = (cost, "".join(letters), lines)
                    best = option if best is None else min(best, option)
    return best


def test_edits_are_the_cheapest_and_first_of_all(spark):
    draw = random.Random(4)
    turns = {c: [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                  draw.choice(["Yes.", "No!", "and so", " \n", "", "Yes. \t"])) for _ in range(draw.randint(1, 4))]
             for c in range(60)}
    rows = spark.createDataFrame([(c, i, *t, "x") for c, own in turns.items() for i, t in enumerate(own)],
                                 "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: r for r in repair.plan_repairs(rows).collect()}
    lines = {c: [] for c in turns}
    for r in repair.repaired_turns(rows).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for c, own in turns.items():
        cost, letters, expected = _cheapest(own)
        assert (found[c].cost, found[c].audit, lines[c]) == (cost, letters, expected), own
        assert found[c].repaired_sha256 == _digest("\n".join(expected))


def test_long_conversations_are_noted_in_pieces(monkeypatch):
    monkeypatch.setattr(repair, "PIECE_TURNS", 3)
    turns = [(7, i, "user" if i % 3 else "assistant", f"{i}.", None) for i in range(20)]
    table = pa.table([pa.array(c, t) for c, t in zip(
        zip(*turns), [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()])], list("abcde"))
    pieces = [row for batch in repair._noted(iter(table.to_batches(4))) for row in batch.to_pylist()]
    assert len(pieces) == 7
    back = pa.RecordBatch.from_pylist(pieces[::-1], repair._schema(repair.PIECE_TYPE))
    row, = [r for batch in repair._traced(iter([back])) for r in batch.to_pylist()]
    whole = repair.Repair(7)
    for turn in turns:
        whole.add(*turn[1:])
    assert row["cost"] == whole.ended()["cost"] and len(row["audit"].replace("I", "")) == 20


def test_odd_conversations(spark):
    fields = "conv_id long, turn long, role string, text string"
    assert repair.plan_repairs(spark.createDataFrame([], fields)).collect() == []
    rows = [(None, None, None, None), (1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 6, "assistant", "Yes.")]
    found = {r.conv_id: r for r in repair.plan_repairs(spark.createDataFrame(rows, fields)).collect()}
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("D", 1, 0)
    assert (found[1].audit, found[1].duplicate, found[1].gaps, found[1].illegal) == ("KKD", 1, 2, 1)


def test_phrases_are_the_longest_found_in_the_sample():
    draw = random.Random(1)
    for _ in range(200):
        samples = {lang: "a" + "".join(draw.choices("abc ", k=draw.randint(1, 60))) for lang in "xy"}
        model = language_id.learn(samples)
        text = language_id.symbols("".join(draw.choices("abcd ", k=50)), model.frequent)
        counts = language_id.count_phrases([text, text[:0]], model)
        for lang, count in zip("xy", counts[0]):
            sample, rest, n = bytes(language_id.symbols(samples[lang], model.frequent)), bytes(text), 0
            while rest:
                size = max([1, *(k for k in range(1, len(rest) + 1) if rest[:k] in sample)])
                rest, n = rest[size:], n + 1
            assert n == count
        assert counts[1].tolist() == [0, 0]


def test_languages_of_odd_texts(spark):
    # sentences of three languages, each with numbers that make them differ
    texts = {"en": "the quick brown fox jumps over the lazy dog while they watch and think",
             "de": "der schnelle braune fuchs springt über den faulen hund und läuft nicht weg",
             "zh": "我们今天在这里学习如何使用这个系统来处理大量的文本数据"}
    rows = [(i * 3 + k, f"{i} {text[i % 9:]} {text[:20 + i % 7]}", lang)
            for i in range(40) for k, (lang, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    asked = spark.createDataFrame(
        [(1, "They think the dog jumps", "score"), (2, "DER HUND LÄUFT", ""), (3, "学习处理文本", ""), (4, None, ""),
         (5, " 5 ", ""), (6, texts["en"] * 30_000, ""), (None, "the fox", "")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify_languages(asked, model).collect()}
    assert {i: r.lang_pred for i, r in found.items()} == {
        1: "en", 2: "de", 3: "zh", 4: "und", 5: "und", 6: "en", None: "en"}
    assert found[4].score == 0 and 0.5 < found[1].score <= 1
    untaught = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(asked, untaught).collect()} == {"und"}
    assert language_id.identify_languages(asked.limit(0), model).count() == 0


def test_held_out_languages_are_recognised(spark, medium):
    from seaprofile.llm.queries import document_languages

    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, medium).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98

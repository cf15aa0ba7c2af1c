"""Corpus operators on small odd tables. All texts and data in them are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

import corpus_pipeline
from seaprofile.llm import byte_bpe, byte_pairs, distinct_words, exact_dedup, fingerprints, ngram_join, packing
from seaprofile.llm import personal_data, sharding, substring_dedup, token_counts, toxicity

PASSAGE = " ".join(f"word{i * i} of{i}" for i in range(40))
LONG = " ".join(f"w{i}" for i in range(6000))
TEXTS = [(1, None), (2, ""), (3, "  \n"), (4, "one two three four five six"),
         (5, "one  two\nthree four five six"), (5, "one  two\nthree four five six"),
         (6, LONG), (7, LONG + " more"), (8, f"first {PASSAGE} end"), (9, f"other start {PASSAGE} stop"),
         (10, "write to some.one@mail.example.com or +1 (555) 555-0100"), (None, "no id")]
# names that operators use for their own columns
EXTRA = ("size", "shard", "kept", "digest", "component_id", "sequence_id")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "s", len(t or ""), *["x"] * len(EXTRA)) for i, t in TEXTS]
    fields = ", ".join(f"{c} string" for c in EXTRA)
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {fields}")


OPERATORS = {
    "packing": packing.packed_documents, "sharding": sharding.assign_shards,
    "exact": exact_dedup.mark_copies, "near": ngram_join.near_duplicates,
    "passages": substring_dedup.repeated_passages, "tokens": token_counts.count_tokens,
    "personal": personal_data.find_personal_data, "fingerprints": fingerprints.compare_versions,
    "bpe": lambda d: byte_bpe.decode_corpus(byte_bpe.encode_corpus(d)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_empty_results(docs, name):
    assert OPERATORS[name](docs.limit(0)).collect() == []


def test_packed_sequences_hold_the_whole_corpus(docs):
    rows = packing.packed_documents(docs).collect()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert [r.length for r in rows if r.doc_id == 1] == [1]
    assert sum(r.doc_id == 5 for r in rows) == 2


def test_shards_are_numbered_without_gaps_and_keep_equal_texts(docs):
    rows = sharding.assign_shards(docs, n_shards=4).collect()
    assert len(rows) == len(TEXTS)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_shards_of_many_documents_hold_near_equal_bytes(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
        F.expr("CASE WHEN id % 3 = 0 THEN 'one text in a third of all rows' "
               "ELSE repeat(cast(id as string), cast(1 + id % 40 as int)) END").alias("text"))
    sizes = [r["size"] for r in sharding.assign_shards(docs, 16).groupBy("shard")
             .agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.03 * min(sizes)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_copies_of_a_text_share_a_shard_of_near_equal_size(spark, folder):
    docs = spark.read.parquet(f"{tables_dir(folder)}/documents.parquet")
    placed = sharding.assign_shards(docs, 16)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang").join(placed, "doc_id")
    assert texts.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    sizes = [r["size"] for r in placed.groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 16 and max(sizes) < 1.15 * min(sizes), sorted(sizes)


def test_equal_texts_keep_the_smallest_id_even_when_hashes_collide(docs):
    for rows in (exact_dedup.mark_copies(docs).collect(),
                 exact_dedup.mark_copies(docs, hash_128=lambda body: F.lit(b"same")).collect()):
        assert len(rows) == len(TEXTS)
        found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
        assert found[1] == (1, 2, True) and found[2] == (1, 2, False)
        assert found[3] == (3, 1, True)
        assert found[4] == (4, 3, True) and found[5] == (4, 3, False)


def test_near_duplicates_link_by_shared_shingles(docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert found[1] == (0, 1) and found[3] == (0, 3)
    assert found[4] == (2, 4) and found[5] == (2, 4)
    assert found[7] == (5997, 6)
    assert found[8][1] == 8 or found[9][1] == found[8][1]


def test_a_shared_passage_is_found_wherever_it_stands(docs):
    rows = substring_dedup.repeated_passages(docs).collect()
    found = {r.doc_id: r for r in rows}
    assert {8, 9} <= found.keys() and found[9].first_doc_id == 8
    text = dict(TEXTS)[9][found[9].start:found[9].end]
    assert text in PASSAGE and len(text) > 0.7 * len(PASSAGE)
    assert not found.keys() & {1, 2, 3, 4, 5, 10, None}
    cut = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert cut[8] == dict(TEXTS)[8] and text not in cut[9]


def test_a_passage_stays_whole_when_bits_of_it_stand_elsewhere(spark):
    draw = random.Random(5)

    def prose(words):
        return " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randint(3, 7))) for _ in range(words))

    passage = prose(52)
    texts = [f"{prose(9)} {passage[i:i + 60]} {prose(9)}" for i in range(0, len(passage), 45)]
    first, copy = len(texts), len(texts) + 1
    texts += [f"{prose(80)} {passage} {prose(80)}", f"{prose(80)} {passage} {prose(80)}"]
    texts.append(texts[copy])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {(r.doc_id, r.first_doc_id): texts[r.doc_id][r.start:r.end]
            for r in substring_dedup.repeated_passages(docs).collect()}
    assert rows.keys() == {(first, first), (copy, first), (copy, copy), (copy + 1, first), (copy + 1, copy)}
    assert rows[copy, first] in passage and len(rows[copy, first]) >= len(passage) - 112
    assert rows[copy + 1, copy] == texts[copy]
    cut = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert cut[first] == texts[first] and cut[copy + 1] == ""
    assert cut[copy] == texts[copy].replace(rows[copy, first], "")


@pytest.mark.parametrize("both", [lambda d: byte_bpe.decode_corpus(byte_bpe.encode_corpus(d)),
                                  byte_bpe.round_trip])
def test_bpe_gives_the_encoders_ids_and_back_every_text(docs, both):
    encode = byte_pairs.encoding(byte_pairs.read_ranks()).encode_ordinary
    rows = both(docs).collect()
    assert (sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded).decode())
                   for r in rows)
            == sorted((i or 0, encode(t or ""), t or "") for i, t in TEXTS))


def test_token_counts_cover_every_row(docs):
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    assert rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[4].n_words == 6 and rows[4].n_tokens >= 6


def test_piece_counts_are_those_of_all_texts(docs):
    encoder = byte_pairs.encoding(byte_pairs.read_ranks())
    expected = Counter(i for _, text in TEXTS for i in encoder.encode_ordinary(text or ""))
    assert token_counts.count_pieces(distinct_words.word_blocks(docs), byte_pairs.read_ranks()) == expected


def test_fingerprints_compare_with_the_next_document(docs):
    rows = fingerprints.compare_versions(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    found = {r.doc_id: r for r in rows}
    texts = {i: t or "" for i, t in TEXTS if i}
    assert found.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for own, following in zip(order, order[1:] + order[:1]):
        half = len(texts[own]) // 2
        assert found[own].edited == texts[own][:len(texts[own]) - half] + texts[following][:half]
    assert found[7].near_next > 0.9 and found[1].fingerprint == found[2].fingerprint


def test_toxicity_separates_held_out_texts(spark):
    # "vile" and "scorn" stand for insults
    def text(i, toxic):
        words = [f"plain{(i * 7 + k * k) % 50}" for k in range(60)]
        return " ".join(words[:30] + (["vile", "scorn", "vile"] if toxic else []) + words[30:])

    rows = [(i, text(i, i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(2, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    for i, body, toxic in rows[300:]:
        assert (scored[i].score >= toxicity.FLAGGED) == bool(toxic)
        if toxic:
            assert body[scored[i].passages[0].start:].startswith("vile")
    assert scored[900].score == scored[901].score < 0.5
    untrained = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.drop_toxic(docs, untrained).count() == docs.count()


def test_personal_data_is_masked(spark, docs):
    # invented credentials
    secrets = [(100 + i, f'set token = "{hashlib.sha1(bytes([i])).hexdigest()}" here') for i in range(20)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(
        docs.select("doc_id", "text").union(spark.createDataFrame(secrets, "doc_id long, text string"))).collect()}
    assert masked[10] == "write to <EMAIL> or <PHONE>" and masked[1] is None
    assert masked[105] == 'set token = "<CREDENTIAL>" here' and masked[6] == LONG


def test_passwords_names_and_addresses_are_masked_whole(spark):
    # invented credentials, persons and addresses
    texts = {
        "set password = correcthorse now": "set password = <CREDENTIAL> now",
        'password: "tr0ub4dor&3!" ok': 'password: "<CREDENTIAL>" ok',
        "my password is Hunter!two today": "my password is <CREDENTIAL> today",
        'secret_key = "wJalrX/K7MDENG+bPxRfi/CYEXAMPLE=" x': 'secret_key = "<CREDENTIAL>" x',
        "Dear John Smith, hello": "Dear <NAME>, hello",
        "ask Dr. Maria Keller about it": "ask <NAME> about it",
        "lives at 12 Baker Street, London NW1 6XE now": "lives at <ADDRESS> now",
        "wohnt Hauptstraße 5, 10115 Berlin seit": "wohnt <ADDRESS> seit",
        "habite 12 rue de la Paix, 75002 Paris": "habite <ADDRESS>",
        **{t: t for t in ("the key point is that", "count = total", "The secret sauce", "note: the end")},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in personal_data.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked == list(texts.values())


def test_stages_take_odd_and_empty_tables(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(4, 0), (6, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), folder).count() == 0
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        kept[name] = sorted(r.doc_id or 0 for r in result.collect())
    everything = sorted(i or 0 for i, _ in TEXTS)
    assert kept["toxicity"] == kept["personal data"] == everything
    assert kept["exact dedup"] == [0, 1, 3, 4, 6, 7, 8, 9, 10]
    assert 7 not in kept["near duplicates"] and {1, 2, 3, 10} <= set(kept["near duplicates"])

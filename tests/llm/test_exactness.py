"""Helpers of the corpus operators against brute force. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import regex

from seaprofile.llm import byte_pairs, distinct_words, fingerprints, ngram_join, packing
from seaprofile.llm import personal_data, toxicity
from seaprofile.llm.shingles import shingle_sets
from seaprofile.llm.token_counts import PieceTrie, piece_scores

SIMILARITY = Fraction(17, 20)


def _text(rng, letters, most):
    return "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))


def test_packed_bins_hold_every_item_once_without_gaps():
    rng = np.random.default_rng(0)
    for sizes in (rng.integers(1, 2048, 900), np.full(50, 813), np.array([2048]), np.array([], int)):
        bins, offsets = packing.pack_sizes(sizes, 2048)
        for b in set(bins.tolist()):
            own = np.argsort(offsets[bins == b])
            ends = np.cumsum(sizes[bins == b][own])
            assert ends[-1] <= 2048
            assert offsets[bins == b][own].tolist() == [0, *ends[:-1].tolist()]


def test_local_search_uses_fewer_bins_than_best_fit():
    # best fit puts 7 + 5 and 6 + 6 first and needs a third bin of 12 for 4 + 4 + 4
    sizes = np.array([4, 4, 4, 5, 5, 7, 7])
    assert packing.pack_sizes(sizes, 12)[0].max() + 1 == 3


def test_documents_are_cut_with_the_short_piece_first():
    assert packing.cut_document(10, 4) == [(0, 2), (2, 4), (6, 4)]
    assert packing.cut_document(8, 4) == [(0, 4), (4, 4)]
    assert packing.cut_document(3, 4) == [(0, 3)]


def test_shingle_sets_are_those_of_the_words():
    rng = random.Random(3)
    docs = [_text(rng, "aAbB  \n\té", 40) for _ in range(600)] + [None, "", " "]
    sets = list(shingle_sets(pa.array(docs), 4))
    expected = []
    for text in docs:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        expected.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    assert [len(s) for s in sets] == [len(e) for e in expected]
    for i, j in itertools.islice(itertools.combinations(range(len(docs)), 2), 20_000):
        assert len(np.intersect1d(sets[i], sets[j])) == len(expected[i] & expected[j])


def test_linked_sets_always_keep_a_common_candidate():
    rng = np.random.default_rng(1)
    linked = 0
    for _ in range(4000):
        n = int(rng.choice([1, 2, 5, 10, 60, 500]))
        a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        b = np.unique(np.concatenate([a[rng.integers(0, n // 6 + 1):],
                                      rng.integers(0, 2**64, rng.integers(0, n // 8 + 1), dtype=np.uint64)]))
        both = len(np.intersect1d(a, b))
        if 100 * both < 85 * (len(a) + len(b) - both):
            continue
        linked += 1
        chosen = [set(s[:ngram_join.n_candidates(len(s), SIMILARITY)].tolist()) for s in (a, b)]
        common = chosen[0] & chosen[1]
        # the worst order: common candidates are the most frequent, so they are left out first
        kept = [sorted(c, key=lambda h: (h in common, h))[:len(c) - ngram_join.n_left_out(len(s), SIMILARITY)]
                for c, s in zip(chosen, (a, b))]
        assert set(kept[0]) & set(kept[1])
    assert linked > 1000


def test_components_inside_a_tile_match_all_pairs():
    rng = np.random.default_rng(2)
    for _ in range(60):
        sets = []
        for size in rng.choice([1, 4, 20, 60], 4):
            base = rng.integers(0, 2**64, size, dtype=np.uint64)
            for _ in range(rng.integers(1, 8)):
                changed = base.copy()
                m = rng.integers(0, size // 12 + 2)
                changed[:m] = rng.integers(0, 2**64, min(m, size), dtype=np.uint64)
                sets.append(np.unique(changed))
        group = list(range(len(sets)))
        for i, j in itertools.combinations(range(len(sets)), 2):
            both = len(np.intersect1d(sets[i], sets[j]))
            if 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                group = [group[i] if g == group[j] else g for g in group]
        got = ngram_join.link_sets(sets, SIMILARITY)
        assert len(set(zip(got, group))) == len(set(got)) == len(set(group))


def test_strict_personal_data_equals_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in found.split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15)

    rng = random.Random(2)
    for letters in ("a.@1-", "12.5 0", "+1 (2)-.a", "4 -0", "é@a.b%1"):
        for _ in range(4000):
            text = _text(rng, letters, 30)
            assert personal_data.base_spans(text) == [
                (k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text)
                if valid(k, m.group())]


def test_maximal_segments_match_their_definition(monkeypatch):
    monkeypatch.setattr(toxicity, "UNLISTED_SCORE", -1.37)

    def expected(scores, offset=0):
        sums = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores))
                for j in range(i + 1, len(scores) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        _, _, i, j = max(sums)
        return expected(scores[:i], offset) + [(offset + i, offset + j - 1)] + expected(scores[j:], offset + j)

    rng = random.Random(1)
    for _ in range(1500):
        scores = [rng.choice([-1.37, -1.37, rng.random() * 4]) for _ in range(rng.randint(0, 12))]
        hits = [(i, s) for i, s in enumerate(scores) if s > 0]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(hits)] == expected(scores)


def test_peeling_recovers_exactly_the_differing_digests():
    rng = np.random.default_rng(1)
    a = [rng.integers(0, 2**64, rng.integers(0, 120), dtype=np.uint64) for _ in range(200)]
    b = [np.concatenate([x[:rng.integers(0, len(x) + 1)],
                         rng.integers(0, 2**64, rng.integers(0, 60), dtype=np.uint64)]) for x in a]
    owner, digests, second = fingerprints.differing(a, b)
    for i, (x, y) in enumerate(zip(a, b)):
        assert set(digests[(owner == i) & ~second].tolist()) == set(x.tolist()) - set(y.tolist())
        assert set(digests[(owner == i) & second].tolist()) == set(y.tolist()) - set(x.tolist())


def test_trie_counts_equal_a_search_per_word():
    scores = piece_scores(byte_pairs.read_ranks())
    trie = PieceTrie(scores)
    rng = random.Random(1)
    for _ in range(800):
        word = "".join(rng.choice([" the", "ing", "a", "t", "é", "on"]) for _ in range(rng.randint(0, 6))).encode()
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[s][0] + scores[word[s:end]], best[s][1] - 1)
                            for s in range(end) if word[s:end] in scores))
        assert trie.count(word) == -best[-1][1]


def test_numbers_and_words_survive_packing():
    rng = np.random.default_rng(0)
    for n, high in itertools.product((0, 1, 7, 1000), (1, 2, 5, 2**32)):
        numbers = rng.integers(0, high, n, dtype=np.uint64).astype(np.uint32)
        assert distinct_words.unsqueezed(distinct_words.squeezed(numbers)).tolist() == numbers.tolist()
    words = ["", "a\n", "é\x00", "漢字"]
    assert distinct_words.unsqueezed_words(distinct_words.squeezed_words(words)) == words


def test_encoder_equals_the_published_tokenizer():
    from tokenizers import Tokenizer

    published = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = byte_pairs.encoding(byte_pairs.read_ranks(), end_of_text=True)
    rng = random.Random(4)
    for _ in range(3000):
        text = _text(rng, ["a", " ", "\n", "'s", "é", "1", "\x1c", "　", "<|endoftext|>", "!", " the"], 12)
        assert encoder.encode(text, allowed_special="all") == published.encode(
            text, add_special_tokens=False).ids
    # white space of a million characters and more, beside words and the end marker
    blank = " " * 3_000_000
    text = f"a{blank}b <|endoftext|>{blank}"
    ids = byte_pairs.text_encoder(byte_pairs.read_ranks())(text).tolist()
    assert ids == published.encode(text, add_special_tokens=False).ids


def test_every_word_alone_gives_the_ids_of_the_text():
    encoder, encode_word = byte_pairs.encoding(byte_pairs.read_ranks()), byte_pairs.word_encoder(byte_pairs.read_ranks())
    rng = random.Random(5)
    for _ in range(3000):
        text = _text(rng, ["a", " ", "\n", "'s", "é", "1", "　", "<|endoftext|>", "!", " the"], 12)
        words = regex.findall(byte_pairs.SPLIT_PATTERN, text)
        assert [i for w in words for i in encode_word(w)] == encoder.encode_ordinary(text)


def test_long_texts_take_linear_time():
    # 100,000 toxic words far apart, and as many addresses beside as many tokens, all made up
    started = time.monotonic()
    assert len(toxicity.maximal_segments([(i * 100, 2.0) for i in range(100_000)])) == 100_000
    assert len(toxicity.maximal_segments([(i * 2, 2.0) for i in range(100_000)])) == 1
    text = " ".join(f"a{i}@example.com token = ab12cd34ef{i}" for i in range(100_000))
    found = personal_data.candidates(text, personal_data.base_spans(text))
    assert len(found) == 100_000 and text[found[7][1]:found[7][2]].startswith("ab12cd34ef")
    assert time.monotonic() - started < 60

"""The language of a text, by parsing it with labelled text of each language.

A text is cut into phrases, each the longest piece from there on that also stands in
the sample of a language, so a text in that language needs few. An automaton of all
pieces of the sample (a suffix automaton) finds where a phrase ends in one pass. Each
phrase costs as many bits as it takes to say where in the sample it stands; the language
that describes the text in the fewest bits wins.

Only letters count: case is ignored, and what lies between two words is one separator.
The most frequent letters of all samples are told apart, rarer ones share a few symbols,
so that scripts with thousands of letters work too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The labelled sample of each language: about so many documents, and letters of each.
SAMPLE_DOCUMENTS = 250
SAMPLE_LETTERS = 250

# Symbols: the separator, a symbol for each frequent letter, then those that rarer letters share.
OWN_SYMBOLS = 47
SHARED_SYMBOLS = 16
N_SYMBOLS = 1 + OWN_SYMBOLS + SHARED_SYMBOLS

# Texts are parsed side by side in stretches of so many symbols, so many stretches at once.
STRETCH = 1024
STRETCHES = 4096

UNDETERMINED = "und"
RESULT_TYPE = "doc_id long, lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """The samples' automata as one table.

    ``moves`` has, for each state and symbol, twice the next state, plus one where a new
    phrase begins. ``starts`` has each language's first state, ``bits`` the cost of its
    phrases, and ``frequent`` the letters with a symbol of their own.
    """

    languages: list[str]
    frequent: str
    moves: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


@lru_cache(maxsize=1)
def shared_symbols() -> np.ndarray:
    """The shared symbol of every letter among all code points, and 0 for the others."""
    letters = np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000)
    return np.where(letters, 1 + OWN_SYMBOLS + np.arange(0x110000) % SHARED_SYMBOLS, 0).astype(np.uint8)


@lru_cache(maxsize=4)
def symbol_table(frequent: str) -> np.ndarray:
    """The symbol of every code point; 0 is the separator."""
    table = shared_symbols().copy()
    for number, letter in enumerate(frequent):
        table[ord(letter)] = 1 + number
    return table


def symbols(text: str, frequent: str) -> np.ndarray:
    """A text's letters as symbols, with one separator before each word and after the last."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    found = symbol_table(frequent)[points]
    found = found[(found > 0) | np.r_[True, found[:-1] > 0]]
    return found if len(found) > 1 else found[:0]


def automaton(sample: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``sample``: for each state and symbol the next state, 0 for none."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for symbol in sample.tolist():
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            known = moves[state][symbol]
            if length[known] == length[state] + 1:
                link[new] = known
            else:  # the shorter pieces that end here get a state of their own
                part = len(moves)
                moves.append(dict(moves[known]))
                link.append(link[known])
                length.append(length[state] + 1)
                link[known] = link[new] = part
                while state >= 0 and moves[state].get(symbol) == known:
                    moves[state][symbol] = part
                    state = link[state]
        last = new
    table = np.zeros((len(moves), N_SYMBOLS), np.int32)
    for state, own in enumerate(moves):
        table[state, list(own)] = list(own.values())
    return table


def learn(samples: dict[str, str]) -> LanguageModel:
    """A model from some text of each language."""
    languages = sorted(samples)
    letters = np.frombuffer("".join(samples.values()).lower().encode("utf-32-le", "surrogatepass"), "<u4")
    found, counts = np.unique(letters, return_counts=True)
    by_count = found[np.lexsort((found, -counts))].tolist()
    frequent = "".join([chr(p) for p in by_count if chr(p).isalpha()][:OWN_SYMBOLS])
    tables, starts, bits, n_states = [], [], [], 0
    for language in languages:
        sample = symbols(samples[language], frequent)
        table = automaton(sample)
        # where a phrase ends, the next one begins with the same symbol; an unknown one stands
        # alone and leads back to the first state, where every symbol begins a phrase
        ended = table == 0
        ended[0] = True
        table = np.where(ended, table[0], table) + n_states
        tables.append(table * 2 + ended)
        starts.append(n_states)
        bits.append(np.log2(len(sample) + 2))
        n_states += len(table)
    return LanguageModel(languages, frequent, np.concatenate(tables or [np.zeros((0, N_SYMBOLS))]).astype(np.int32),
                         np.array(starts, np.int32), np.array(bits))


def count_phrases(texts: list[np.ndarray], model: LanguageModel) -> np.ndarray:
    """Phrases of each text (rows) in each language (columns).

    Every stretch of a text is parsed on its own, which adds a phrase at most for each.
    """
    counts = np.zeros((len(texts), len(model.languages)), np.int64)
    owner = np.repeat(np.arange(len(texts)), [-(-len(t) // STRETCH) for t in texts])
    stretches = [t[at:at + STRETCH] for t in texts for at in range(0, len(t), STRETCH)]
    by_length = np.argsort([-len(s) for s in stretches], kind="stable")
    flat = model.moves.reshape(-1)
    for first in range(0, len(stretches), STRETCHES):
        chosen = by_length[first:first + STRETCHES]
        lengths = np.array([len(stretches[i]) for i in chosen])
        grid = np.zeros((lengths[0], len(chosen)), np.int32)
        for column, i in enumerate(chosen):
            grid[:lengths[column], column] = stretches[i]
        running = np.searchsorted(-lengths, -np.arange(len(grid)), "left")
        state = np.repeat(model.starts[:, None], len(chosen), 1)
        phrases = np.zeros(state.shape, np.int32)
        for row, n in zip(grid, running):
            moved = flat[state[:, :n] * N_SYMBOLS + row[:n]]
            phrases[:, :n] += moved & 1
            state[:, :n] = moved >> 1
        np.add.at(counts, owner[chosen], phrases.T)
    return counts


def _sampled(docs: DataFrame, lang_col: str, text_col: str, id_col: str) -> dict[str, str]:
    """Stretches of text from about SAMPLE_DOCUMENTS documents of each language.

    Which documents, and where in them, follows from a hash of their id.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
                        F.xxhash64(F.col(id_col)).alias("draw")).where("lang IS NOT NULL AND text != ''")
    length = F.greatest(F.char_length("text") - SAMPLE_LETTERS, F.lit(0)) + 1
    start = F.pmod(F.shiftright("draw", 20), length).cast("int") + 1
    # the languages are few, as a model has to hold a sample of each
    share = F.lit(None)
    for row in known.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == row.lang, SAMPLE_DOCUMENTS / row["count"]).otherwise(share)
    chosen = (known.where(F.pmod("draw", F.lit(1 << 20)) < share * (1 << 20))
              .select("lang", "draw", F.substring("text", start, F.lit(SAMPLE_LETTERS)).alias("text")))
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "draw", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: " ".join(own) for lang, own in samples.items()}


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text",
                  id_col: str = "doc_id") -> LanguageModel:
    """Learn every language named in ``lang_col`` from a bounded sample of its documents.

    A sample has about SAMPLE_DOCUMENTS times SAMPLE_LETTERS letters (62,500), whatever
    the size of the corpus; the model takes some 25 MB for each language. Rows with a
    null language or text teach nothing.
    """
    return learn(_sampled(docs, lang_col, text_col, id_col))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per row its language, and how sure that is: 1 if no other language comes near.

    The whole text is parsed. A null text, one without a letter, and any text under a
    model without languages get the language 'und' and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        known = shared.value
        for batch in batches:
            texts = [symbols(text or "", known.frequent) for text in batch[1].to_pylist()]
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            if known.languages:
                costs = count_phrases(texts, known) * known.bits
                best = costs.argmin(axis=1)
                odds = np.exp2(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
                for i, text in enumerate(texts):
                    if len(text):
                        langs[i], scores[i] = known.languages[best[i]], float(1 / odds[i])
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(predict, RESULT_TYPE)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, kept from learning to measure the predictions."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2

"""Finding and masking personal data in whole texts.

Addresses, card and phone numbers follow strict patterns and checks, and are always
reported. Credentials, names of persons and postal addresses have no such form.
Several weak labelers vote on every candidate: regular expressions, word lists and the
context. How reliable each labeler is follows from how they agree over the whole corpus,
by expectation maximisation, and the resulting probabilities train the classifier of
each kind that decides.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.gazetteers import (
    ADDRESS_WORDS,
    GIVEN_NAMES,
    NAME_WORDS,
    STREET_ENDINGS,
    STREETS_AFTER,
    STREETS_BETWEEN,
    STREETS_FIRST,
    TITLES,
)

KINDS = ("email", "ip", "card", "phone", "credential", "address", "name")
BASE_KINDS = KINDS[:4]
LEAST_PROBABILITY = 0.9

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DIGIT = re.compile(r"[0-9]")
# A match starts at the first digit of a run, so later digits need no try.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+")

# Words that announce a credential.
CREDENTIAL_WORDS = frozenset((
    "token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "access_key",
    "secret_key", "auth", "credential", "credentials", "bearer", "passphrase", "passwort", "contraseña"))
# Of these, the ones whose value can be a plain word.
PASSWORD_WORDS = frozenset(("password", "passwd", "pwd", "passphrase", "passwort", "contraseña"))
WORD = re.compile(r"[^\W\d]+")
CONTEXT_CHARS = 40
LINKS = ("is", "was", "ist", "est", "es")

# The whole value after an assignment or a credential word; only a quoted one can hold spaces.
VALUE = r"""(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"'=:]\S*+))"""
ASSIGNED = re.compile(r"[=:][ \t]*+" + VALUE)
ANNOUNCED = re.compile(rf"[ \t]++(?:(?:{'|'.join(LINKS)})[ \t]++)?+" + VALUE)
LEAST_VALUE = 4

CAPITAL = "[A-ZÀ-ÖØ-Þ]"
NAME = re.compile(rf"(?<!\w){CAPITAL}[\w'’-]*+\.?(?: {CAPITAL}[\w'’-]*+(?:\.(?= {CAPITAL}))?)++")
HOUSE = re.compile(r"(?<![\w.,/-])[0-9]{1,5}[A-Za-z]?(?![\w/-])")
STREET_AFTER = re.compile(
    rf",? (?:(?:{CAPITAL}|[0-9])[\w.'’-]* ){{1,4}}?(?:{STREETS_AFTER})\b"
    rf"|,? (?:bis |ter )?(?i:{STREETS_BETWEEN}) (?:[\w'’-]+ ){{0,3}}?(?:[dl]['’])?{CAPITAL}[\w'’-]+")
STREET_BEFORE = re.compile(
    rf"(?<!\w)(?:{CAPITAL}[\w-]*(?: {CAPITAL}[\w-]*)?(?i:{STREET_ENDINGS})"
    rf"|(?:{STREETS_FIRST}) (?:[\w'’-]+ ){{0,3}}?{CAPITAL}[\w'’-]+,?) $")
TOWN_NAME = rf"{CAPITAL}[\w-]+(?: {CAPITAL}[\w-]+)*"
TOWN = re.compile(
    rf"(?:,? [0-9]{{4,5}} {TOWN_NAME}|,? {TOWN_NAME},? [A-Z]{{2}} [0-9]{{5}}(?:-[0-9]{{4}})?"
    rf"|,? {TOWN_NAME},? [A-Z]{{1,2}}[0-9][0-9A-Z]? [0-9][A-Z]{{2}}|, {TOWN_NAME})(?!\w)")


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def find_emails(text: str) -> list[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that text without one costs nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        at = text.find("@", max(free, at + 1))
    return found


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all data with a strict form, by kind, then by start."""
    spans = [("email", *span) for span in find_emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(int((part.lstrip("0") or "0")[:4]) <= 255 for part in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m.group()) <= 15]
    return spans


def values(text: str) -> list[tuple[int, int]]:
    """Whole values that an assignment or a credential word announces."""
    matches = list(ASSIGNED.finditer(text))
    lower = text.replace("\u0130", "I").lower()  # the one letter that grows in lower case
    for word in CREDENTIAL_WORDS:
        at = lower.find(word)
        while at >= 0:
            at += len(word)
            if m := ANNOUNCED.match(text, at):
                matches.append(m)
            at = lower.find(word, at)
    found = []
    for m in matches:
        start, end = m.span(m.lastindex)
        if m.lastindex == 3:
            end = start + len(text[start:end].rstrip(".,;)]}>\"'"))
        if end - start >= LEAST_VALUE:
            found.append((start, end))
    return found


def names(text: str) -> list[tuple[int, int]]:
    """Capitalised words after a title, or from a given name on."""
    found = []
    for m in NAME.finditer(text):
        start = m.start()
        for word in m.group().split(" "):
            titled = word.rstrip(".").lower() in TITLES and start + len(word) < m.end()
            if titled or word in GIVEN_NAMES and start + len(word) < m.end():
                found.append((start, m.end()))
                break
            start += len(word) + 1
    return found


def addresses(text: str) -> list[tuple[int, int]]:
    """House numbers with their street, and the town if it follows."""
    found = []
    for m in HOUSE.finditer(text):
        start, end = m.span()
        if after := STREET_AFTER.match(text, end):
            end = after.end()
        elif before := STREET_BEFORE.search(text[max(0, start - 60):start]):
            start -= len(before.group())
        else:
            continue
        town = TOWN.match(text, end)
        found.append((start, town.end() if town else end))
    return found


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what could be a credential, an address or a name.

    They lie outside the spans found already, but can overlap each other.
    """
    proposals = {("credential", *span) for span in values(text)}
    proposals.update(("name", *span) for span in names(text))
    if DIGIT.search(text):
        proposals.update(("credential", *m.span()) for m in CANDIDATE.finditer(text))
        proposals.update(("address", *span) for span in addresses(text))
    # spans found already, joined where they overlap, so that each proposal meets one of them
    starts, ends = [], []
    for start, end in sorted((start, end) for _, start, end in taken):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    starts.append(len(text) + 1)
    return sorted(p for p in proposals if starts[bisect_right(ends, p[1])] >= p[2])


def votes_and_traits(text: str, kind: str, start: int, end: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """The labelers' votes (1 yes, -1 no, 0 unsure) and the classifier's traits."""
    if kind == "credential":
        return credential_votes(text, start, end)
    value = text[start:end]
    words = WORD.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-3:]
    if kind == "name":
        parts = value.split(" ")
        titled = parts[0].rstrip(".").lower() in TITLES
        votes = (1 if titled or parts[0] in GIVEN_NAMES else -1, 1 if len(parts) <= 4 else -1,
                 1 if titled else 0, 1 if NAME_WORDS.intersection(words) else 0,
                 -1 if any(p.isupper() and len(p) > 2 for p in parts) else 1)
    else:
        votes = (1, 1 if re.search(r"[0-9]{4,5}(?:-[0-9]{4})?$|[0-9]{4,5} \D+$", value) else 0,
                 1 if ADDRESS_WORDS.intersection(words) else 0, -1 if "\n" in value else 1)
    return votes, votes


def credential_votes(text: str, start: int, end: int) -> tuple[tuple[int, ...], tuple[int, ...]]:
    value = text[start:end]
    before = text[max(0, start - CONTEXT_CHARS):start]
    words = WORD.findall(before.lower())
    linked = len(words) > 1 and words[-1] in LINKS
    word = words[-2 if linked else -1] if words else ""
    last_part = word.rsplit("_", 1)[-1]
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    is_hex = not value.lower().strip("0123456789abcdef")
    listed = word in CREDENTIAL_WORDS or last_part in CREDENTIAL_WORDS
    assigned = before.rstrip("\"' ").endswith(("=", ":")) or listed and (linked or word == "bearer")
    quoted = before.endswith(('"', "'")) and text[end:end + 1] in ('"', "'")
    password = assigned and last_part in PASSWORD_WORDS
    prose = not password and (value.isalpha() or " " in value)
    mixed = sum((value.lower() != value, value.upper() != value, changes > 0,
                 not value.replace("_", "").replace("-", "").isalnum())) >= 3
    votes = (
        1 if is_hex and len(value) >= 16 else 0,
        1 if changes >= 4 else -1 if changes == 1 and not password else 0,
        1 if listed else -1,
        1 if assigned else -1,
        1 if quoted else 0,
        1 if password or mixed and " " not in value else -1 if prose else 0,
    )
    traits = (int(is_hex), int(len(value) >= 16), int(len(value) >= 32), min(changes, 6),
              int(listed), int(assigned), int(quoted), int(listed and assigned), int(password),
              int(prose), int(mixed))
    return votes, traits


@dataclass
class SpanClassifier:
    """A logistic model over a candidate's traits, and how reliable each labeler was."""

    weights: np.ndarray
    reliability: list[float]

    def probability(self, traits) -> np.ndarray:
        x = np.atleast_2d(np.asarray(traits, float))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -500, 500)))


def agreement(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each vote pattern being right, and each labeler's reliability.

    Expectation maximisation over independent labelers, each with its own chance of
    every vote for either truth; it starts from the majority. An unsure labeler says nothing.
    """
    truth = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        log_odds = np.log(((n * truth).sum() + 1) / ((n * (1 - truth)).sum() + 1))
        log_odds = np.full(len(n), log_odds)
        reliability = []
        for column in votes.T:
            right = 0.0
            for vote in (-1, 1):
                cast = column == vote
                # one made-up vote for each truth, in favour of the labeler, keeps chances above 0
                yes = ((n * truth)[cast].sum() + (1.5 if vote > 0 else 0.5)) / ((n * truth).sum() + 2.5)
                no = ((n * (1 - truth))[cast].sum() + (1.5 if vote < 0 else 0.5)) / ((n * (1 - truth)).sum() + 2.5)
                log_odds[cast] += np.log(yes / no)
                right += (n[cast] * (truth[cast] if vote > 0 else 1 - truth[cast] if vote < 0 else 0)).sum()
            reliability.append(float(right / max(1.0, n[column != 0].sum())))
        truth = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
    return truth, np.array(reliability)


def fit_classifiers(docs: DataFrame, text_col: str = "text") -> dict[str, SpanClassifier]:
    """One classifier for each kind with candidates, trained on the votes over all documents.

    The driver receives counts per pattern of votes and traits, whose number is fixed.
    """

    def vote(batches):
        for batch in batches:
            rows = [(span[0], *votes_and_traits(text, *span)) for text in batch[0].to_pylist() if text
                    for span in candidates(text, base_spans(text))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()),
                 *(pa.array([list(r[k]) for r in rows], pa.list_(pa.int32())) for k in (1, 2))],
                ["kind", "votes", "traits"])

    rows = (docs.select(F.col(text_col).cast("string"))
            .mapInArrow(vote, "kind string, votes array<int>, traits array<int>")
            .groupBy("kind", "votes", "traits").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("kind", "votes", "traits").collect())
    return {kind: fitted([r for r in rows if r.kind == kind]) for kind in {r.kind for r in rows}}


def fitted(rows: list) -> SpanClassifier:
    n = np.array([float(r.n) for r in rows])
    truth, reliability = agreement(np.array([r.votes for r in rows]), n)
    x = np.array([[*r.traits, 1] for r in rows], float)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        gradient = x.T @ (n * (truth - p)) - 0.01 * weights
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return SpanClassifier(weights, reliability.tolist())


def all_spans(text: str, classifiers: dict[str, SpanClassifier]) -> list[tuple[str, int, int]]:
    """Every span of personal data, by kind, then by start. Base spans come first."""
    spans = base_spans(text)
    open_spans = candidates(text, spans) if classifiers else []
    for kind in KINDS[len(BASE_KINDS):]:
        own = [s for s in open_spans if s[0] == kind]
        if own and kind in classifiers:
            traits = [votes_and_traits(text, *span)[1] for span in own]
            chosen = classifiers[kind].probability(traits) >= LEAST_PROBABILITY
            free = 0
            for span in sorted((s for s, yes in zip(own, chosen) if yes), key=lambda s: (s[1], -s[2])):
                if span[1] >= free:
                    spans.append(span)
                    free = span[2]
    return spans


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row all spans of personal data (kind, start, end), in code points.

    Null and empty texts have none. Spans of one kind never overlap; those of different
    kinds can.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(fit_classifiers(docs, text_col))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches):
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", shipped.value)]
                     for t in batch[1].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(spans, pa.list_(span))],
                                             ["doc_id", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: int, end: int>>")


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; of overlapping spans the first counts."""
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind.upper()}>"]
        free = max(free, end)
    return "".join(parts) + text[free:]


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in its text; null texts stay null."""
    shipped = docs.sparkSession.sparkContext.broadcast(fit_classifiers(docs, text_col))

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([t and masked(t, all_spans(t, shipped.value)) for t in texts], dtype=object)

    return docs.withColumn(text_col, mask(F.col(text_col).cast("string")))

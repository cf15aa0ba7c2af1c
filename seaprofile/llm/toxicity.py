"""Toxic passages and a toxicity score for whole documents.

Every word carries its log-odds of appearing in toxic rather than clean text, with
a Dirichlet prior from both, so that rare words need evidence. A linear scan finds
all maximal-scoring segments of a text. Extreme-value theory says how many segments
as good clean text of that length holds by chance; the evidence beyond chance,
summed over the significant passages, gives the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A model is fitted on a random sample of about so many labelled documents.
MAX_LABELLED = 200_000
# Words and stems that a model lists at most, those with the clearest evidence.
MAX_LISTED = 50_000

STEM_LETTERS = 6
PRIOR_WORDS = 10_000.0
LEAST_Z = 3.0
LEAST_DOCUMENTS = 2
# Repeats of a word in one document count up to this often.
MOST_REPEATS = 3
# What a word without evidence of toxicity adds to a segment.
UNLISTED_SCORE = -0.1
# Passages expected by chance in a clean text of the same length.
SIGNIFICANT = 0.05
FLAGGED = 0.7

WORD = re.compile(r"\w+")


@dataclass
class ToxicityModel:
    """Log-odds of words and of stems, the decay of chance scores, and the calibration."""

    words: dict[str, float]
    stems: dict[str, float]
    decay: float
    slope: float = 0.0
    intercept: float = 0.0

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """(position, log-odds) of the listed words; a word right after itself is skipped."""
        known, stems, letters = self.words, self.stems, STEM_LETTERS
        found = [i for i, w in enumerate(words) if w in known or w[:letters] in stems]
        return [(i, known.get(words[i]) or stems[words[i][:letters]])
                for i in found if not i or words[i - 1] != words[i]]

    def passages(self, words: list[str]) -> tuple[float, list[tuple[int, int, float]]]:
        """Evidence of the text, and (first word, last word, evidence) of significant passages."""
        segments = maximal_segments(self.hits(words))
        if not segments:
            return 0.0, []
        chance = math.log(len(words))
        rated = [(a, b, self.decay * s - chance) for a, b, s in segments]
        significant = [r for r in rated if r[2] > -math.log(SIGNIFICANT)]
        best = max(r[2] for r in rated)
        return max(0.0, sum(r[2] for r in significant) or best), significant

    def score(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.intercept))))


def maximal_segments(hits: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score), disjoint and in order, in linear time.

    ``hits`` are the positively scored positions; each position between them adds
    ``UNLISTED_SCORE``.
    """
    # first, last, sums before and through it, and the last segment before it with a lower first sum
    found: list[tuple[int, int, float, float, int]] = []
    total, previous = 0.0, -1
    for at, score in hits:
        total += UNLISTED_SCORE * (at - previous - 1)
        first, before = at, total
        total += score
        previous = at
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= total:
                break
            # joined with that segment and all after it, this one is better
            first, before, link, joined = found[link][0], found[link][2], found[link][4], link
            del found[joined:]
        found.append((first, at, before, total, link))
    return [(a, b, through - before) for a, b, before, through, _ in found]


def chance_decay(clean_share: np.ndarray, scores: np.ndarray) -> float:
    """The rate at which chance scores thin out: sum(share * exp(rate * score)) = 1."""
    if not len(scores):
        return 1.0
    low, high = 1e-3, 50.0
    for _ in range(100):
        rate = (low + high) / 2
        total = (clean_share * np.exp(np.minimum(rate * scores, 700))).sum()
        total += (1 - clean_share.sum()) * math.exp(rate * UNLISTED_SCORE)
        low, high = (rate, high) if total < 1 else (low, rate)
    return low


def count_words(examples: DataFrame) -> DataFrame:
    """Per word and stem: occurrences in toxic and clean text, and toxic documents."""

    def count(batches):
        for batch in batches:
            toxic, clean, docs = Counter(), Counter(), Counter()
            for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                words = WORD.findall((text or "").lower())
                tokens = Counter(words)
                # stems are marked by a star, which no word holds
                tokens.update(w[:STEM_LETTERS] + "*" for w in words if len(w) >= STEM_LETTERS)
                tokens = {t: min(n, MOST_REPEATS) for t, n in tokens.items()}
                (toxic if label else clean).update(tokens)
                if label:
                    docs.update(tokens.keys())
            tokens = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens, pa.string())]
                + [pa.array([c[t] for t in tokens], pa.int64()) for c in (toxic, clean, docs)],
                ["token", "toxic", "clean", "docs"])

    return (examples.select("text", "toxic")
            .mapInArrow(count, "token string, toxic long, clean long, docs long")
            .groupBy("token").agg(*(F.sum(c).alias(c) for c in ("toxic", "clean", "docs"))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """A model from the documents that ``labels`` marks 1 (toxic) or 0.

    Null labels are left out. Without toxic examples nothing is listed, and every
    text scores the same, below the threshold.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    share = min(1.0, MAX_LABELLED / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.col(id_col).alias("labelled_id"), F.col(label_col).cast("int").alias("toxic"))
    # the sample's size is bounded, so it may travel to where the texts are
    examples = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
                .select("text", "toxic"))
    counts = count_words(examples).persist()
    n = counts.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"),
                   F.coalesce(F.sum("clean"), F.lit(0)).alias("clean")).first()
    prior = PRIOR_WORDS * (F.col("toxic") + F.col("clean")) / float(max(1, n.toxic + n.clean))
    toxic, clean = F.col("toxic") + prior, F.col("clean") + prior
    log_odds = (F.log(toxic / (n.toxic + PRIOR_WORDS - toxic))
                - F.log(clean / (n.clean + PRIOR_WORDS - clean)))
    listed = (counts.where(F.col("docs") >= LEAST_DOCUMENTS)
              .select("token", log_odds.alias("score"), (clean / (n.clean + PRIOR_WORDS)).alias("share"),
                      (log_odds / F.sqrt(1 / toxic + 1 / clean)).alias("z"))
              .where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "token").limit(MAX_LISTED).collect())
    counts.unpersist()
    stems = {r.token[:-1]: r.score for r in listed if r.token.endswith("*")}
    words = {r.token: r.score for r in listed if not r.token.endswith("*")}
    apart = [r for r in listed if r.token.endswith("*") or r.token[:STEM_LETTERS] not in stems]
    model = ToxicityModel(words, stems, chance_decay(
        np.array([r.share for r in apart]), np.array([r.score for r in apart])))
    model.slope, model.intercept = calibrate(examples, model)
    return model


def calibrate(examples: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Slope and intercept of a logistic curve from evidence to the share of toxic examples."""

    def rate(batches):
        for batch in batches:
            evidence = [round(min(100.0, model.passages(WORD.findall((t or "").lower()))[0]) * 4)
                        for t in batch[0].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(evidence, pa.int64()), batch[1]],
                                             ["evidence", "toxic"])

    # at most 401 steps of evidence for each label
    rows = (examples.mapInArrow(rate, "evidence long, toxic int")
            .groupBy("evidence", "toxic").agg(F.count(F.lit(1)).alias("n")).collect())
    x = np.array([r.evidence / 4 for r in rows] + [0.0])
    y = np.array([float(r.toxic > 0) for r in rows] + [0.0])
    n = np.array([float(r.n) for r in rows] + [1.0])
    slope, intercept = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-(slope * x + intercept)))
        w = n * p * (1 - p)
        gradient = np.array([(n * (y - p) * x).sum() - 0.1 * slope, (n * (y - p)).sum() - 0.1 * intercept])
        hessian = np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]])
        step = np.clip(np.linalg.solve(hessian, gradient), -2, 2)
        slope, intercept = slope + step[0], intercept + step[1]
    return max(0.0, float(slope)), float(intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row its score from 0 to 1 and its significant toxic passages.

    A passage has the character offsets of its ends and its evidence. Null and empty
    texts hold no passage and get the score of harmless text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        rater = shipped.value
        for batch in batches:
            scores, passages = [], []
            for text in batch[1].to_pylist():
                lower = (text or "").lower()
                evidence, found = rater.passages(WORD.findall(lower))
                scores.append(rater.score(evidence))
                if found:
                    spans = [m.span() for m in WORD.finditer(lower)]
                    found = [{"start": spans[a][0], "end": spans[b][1], "evidence": e}
                             for a, b, e in found]
                passages.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(scores, pa.float64()), pa.array(passages, pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("evidence", pa.float64())])))],
                ["doc_id", "score", "passages"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        score, "doc_id long, score double, "
               "passages array<struct<start: int, end: int, evidence: double>>")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the third that no model is fitted on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the toxic ones, all columns as they were."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rater = shipped.value
        return pd.Series([rater.score(rater.passages(WORD.findall((t or "").lower()))[0])
                          for t in texts], dtype="float64")

    return docs.where(score(F.col(text_col).cast("string")) < FLAGGED)

"""Near-duplicate groups: documents whose sets of word shingles are alike.

Two documents link when the Jaccard similarity of their sets reaches a threshold.
The join finds every link's component without comparing all pairs:

1. A set stands for all documents that have it, however many they are.
2. Two sets that link must share a rare shingle among its candidates (see
   ``n_candidates``). Sets sharing one are drawn into the same cluster.
3. Clusters are dealt out as tiles of bounded size. Inside a tile, documents are
   ordered by set size, so only those in the band of sizes that can link are
   compared: first by hashed bitmaps, whose bit counts bound the overlap from
   above, then by exact intersection, and only if they are not connected yet.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaprofile.llm.components import connected
from seaprofile.llm.shingles import shingle_sets
from seaprofile.llm.stored import stored

WORDS = 5
SIMILARITY = Fraction(4, 5)

# Shingles that the documents of one tile hold together.
TILE_SHINGLES = 2_000_000

# Places in tiles that are broadcast at most; more are joined to the texts by a shuffle.
BROADCAST_PLACES = 1_000_000

# Candidates are compared by so many bits of their hash. A chance match only costs a comparison.
CANDIDATE_BITS = 48


def n_differing(n: int, similarity: Fraction) -> int:
    """How many shingles of a set of ``n`` a linked set can lack at most."""
    return n - math.ceil(similarity * n)


def n_spare(n: int, similarity: Fraction) -> int:
    """Shingles taken beyond those that a link needs, so that frequent ones can be left out."""
    return min(n - n_differing(n, similarity), 32 + n_differing(n, similarity) // 4) - 1


def n_candidates(n: int, similarity: Fraction) -> int:
    """How many of a set's ``n`` shingles, smallest hashes first, stand for it in the search.

    Of the candidates of two linked sets, at least one more than ``n_spare`` of the
    smaller set are the same. So each document may leave out that many, the most
    frequent ones of all, and a shared one still remains.
    """
    return n_differing(n, similarity) + n_spare(n, similarity) + 1


def n_left_out(n: int, similarity: Fraction) -> int:
    """How many candidates a set of ``n`` leaves out: no more than any set it can link with."""
    return n_spare(math.ceil(similarity * n), similarity)


def shingle_profiles(docs: DataFrame, id_col: str, text_col: str, words: int,
                     similarity: Fraction) -> DataFrame:
    """Per row: the set's size and digest, its candidates, and how many of them to leave out."""

    def profile(batches):
        mask = np.uint64((1 << CANDIDATE_BITS) - 1)
        for batch in batches:
            sizes, set_ids, candidates, left_out = [], [], [], []
            for s in shingle_sets(batch[1], words):
                sizes.append(len(s))
                set_ids.append(xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63))
                chosen = s[:n_candidates(len(s), similarity)] if len(s) else s
                candidates.append((chosen & mask).astype(np.int64))
                left_out.append(n_left_out(len(s), similarity) if len(s) else 0)
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(sizes, pa.int64()), pa.array(set_ids, pa.int64()),
                 pa.array(candidates, pa.list_(pa.int64())), pa.array(left_out, pa.int32())],
                ["doc_id", "n_shingles", "set_id", "candidates", "left_out"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        profile, "doc_id long, n_shingles long, set_id long, candidates array<long>, left_out int")


def candidate_links(profiles: DataFrame) -> DataFrame:
    """Links (a, b) between sets that share a candidate, as stars around the smallest set id."""
    rows = profiles.select("set_id", "left_out", F.explode("candidates").alias("candidate"))
    shared = rows.groupBy("candidate").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # rare candidates first; the last ones of this order are those left out
    kept = (rows.join(shared, "candidate")
            .groupBy("set_id", "left_out")
            .agg(F.array_sort(F.collect_set(F.struct("n", "candidate"))).alias("shared"))
            .where(F.size("shared") > F.col("left_out"))
            .select("set_id", F.explode(F.slice("shared", 1, F.size("shared") - F.col("left_out")))
                    .alias("kept"))
            .select("set_id", F.col("kept.candidate").alias("candidate")))
    kept = stored(kept, "ngram-shared")
    centres = kept.groupBy("candidate").agg(F.min("set_id").alias("a"))
    return (kept.join(centres, "candidate").where("a != set_id")
            .select("a", F.col("set_id").alias("b")).distinct())


def link_sets(sets: list[np.ndarray], similarity: Fraction) -> list[int]:
    """For each set, the position of the first one in its component. Every set has shingles."""
    num, den = similarity.numerator, similarity.denominator
    sizes = np.array([len(s) for s in sets], np.int64)
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    width = max(64, 1 << int(4 * sizes[-1]).bit_length())
    width = min(width, 1 << 14)
    bitmaps = np.zeros((len(sets), width // 8), np.uint8)
    for row, k in enumerate(order.tolist()):
        bits = (sets[k] >> np.uint64(CANDIDATE_BITS)) % np.uint64(width)
        flags = np.zeros(width, np.bool_)
        flags[bits.astype(np.int64)] = True
        bitmaps[row] = np.packbits(flags)
    bitmaps = bitmaps.view(np.uint64)
    component = np.arange(len(sets))
    for x in range(1, len(sets)):
        # the band of smaller sets that are large enough to link
        low = int(np.searchsorted(sizes, -(-num * sizes[x] // den), "left"))
        band = np.arange(low, x)
        band = band[component[band] != component[x]]
        if not len(band):
            continue
        missing = np.bitwise_count(bitmaps[band] & ~bitmaps[x]).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(bitmaps[x] & ~bitmaps[band]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[band] - missing, sizes[x] - extra)
        passed = den * most >= num * (sizes[band] + sizes[x] - most)
        band, most = band[passed], most[passed]
        band = band[np.argsort(-most, kind="stable")]
        mine = sets[order[x]]
        while len(band):
            y, band = int(band[0]), band[1:]
            both = len(np.intersect1d(mine, sets[order[y]], assume_unique=True))
            if den * both >= num * (len(mine) + int(sizes[y]) - both):
                component[component == component[y]] = component[x]
                band = band[component[band] != component[x]]
    first = {}
    for row in np.argsort(order).tolist():
        first.setdefault(int(component[row]), int(order[row]))
    return [first[int(component[row])] for row in np.argsort(order).tolist()]


def tile_links(clusters: DataFrame, docs: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """The true links inside each cluster, as stars.

    A cluster beyond a tile's size is cut into blocks, and every two of its blocks
    meet in one tile. Small clusters share tiles.
    """
    sizes = clusters.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    n_tiles = total // TILE_SHINGLES * 8 + 8 * docs.sparkSession.sparkContext.defaultParallelism
    blocks = F.ceil(F.col("size") * 2 / TILE_SHINGLES)
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))
    tiles = (clusters.join(sizes.select("component", blocks.alias("blocks")), "component")
             .withColumn("own", own)
             .withColumn("other", F.explode(others))
             .where("blocks <= 2 or own != other")
             .select("doc_id", "component",
                     F.when(F.col("blocks") <= 2, 0).otherwise(F.least("own", "other")).alias("x"),
                     F.when(F.col("blocks") <= 2, 0).otherwise(F.greatest("own", "other")).alias("y"))
             .distinct()
             .withColumn("tile", F.when((F.col("x") == 0) & (F.col("y") == 0),
                                        F.pmod(F.xxhash64("component"), F.lit(n_tiles)))
                         .otherwise(F.xxhash64("component", "x", "y"))))
    tiles = stored(tiles.select("tile", "component", "x", "y", "doc_id"), "ngram-tiles")
    if tiles.count() <= BROADCAST_PLACES:
        tiles = F.broadcast(tiles)  # only the texts that a tile needs are moved
    rows = docs.join(tiles, "doc_id").select("tile", "component", "x", "y", "doc_id", "text")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("component", "x", "y", "doc_id")])
        ids = table["doc_id"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        keys = np.stack([table[c].to_numpy() for c in ("component", "x", "y")])
        edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        a, b = [], []
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
            for k, root in enumerate(link_sets(sets[start:end], similarity)):
                if ids[start + k] != ids[start + root]:
                    a.append(ids[start + root])
                    b.append(ids[start + k])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows.groupBy("tile").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """One row per document: its number of shingles and the smallest id of its component.

    A document without words has no shingles and is a component of its own, as is
    a row without an id. Repeated rows give repeated results.
    """
    profiles = stored(shingle_profiles(docs, id_col, text_col, words, similarity), "ngram-profiles")
    named = profiles.where("n_shingles > 0 and doc_id is not null")
    # the document that shows a set's text to the tiles
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"),
                                       F.first("n_shingles").alias("n_shingles"))
    clusters = (connected(candidate_links(named)).join(sets, F.col("node") == F.col("set_id"))
                .select("component", "doc_id", "n_shingles"))
    texts = (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.col(text_col).cast("string").alias("text")))
    components = connected(stored(
        tile_links(stored(clusters, "ngram-clusters"), texts, words, similarity), "ngram-links"))
    groups = (sets.join(components, F.col("doc_id") == F.col("node"), "left")
              .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    return (profiles.select("doc_id", "n_shingles", "set_id")
            .join(groups, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns as they were."""
    others = (near_duplicates(docs, id_col, text_col).where("component_id != doc_id")
              .select(F.col("doc_id").alias(id_col)))
    return docs.join(others, id_col, "left_anti").select(docs.columns)

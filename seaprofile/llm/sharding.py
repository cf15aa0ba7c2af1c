"""Splitting a corpus into shards of near-equal bytes with a k-d tree over its metadata.

Each node of the tree is cut at the weighted median of its widest dimension, until
every leaf holds its share of the bytes. The median is found by counting: the bytes
of a node are summed per interval of the dimension's keys, and the interval that
holds the median is refined until it weighs next to nothing. So each step is one
small aggregation over a narrow table, whatever the number of rows. Copies of one
text are one entry of that table, so they stay together. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.llm.stored import stored

N_SHARDS = 16

# An interval is refined until it holds less than this share of its node's bytes.
CUT_TOLERANCE = 1e-3
INTERVAL_BITS = 12
KEY_BITS = 60
PLACE_BITS = 20

# Rows of a shard that one task numbers.
NUMBERED_ROWS = 50_000

# Copies of one text are parted only if they weigh more than this share of a shard, into
# parts that weigh so much of one.
HEAVY = 0.5
PART = 0.01

DIMENSIONS = ("length_key", "lang_key")
ROW_KEY = "row_key"


@dataclass
class Node:
    """A part of the corpus that becomes ``shards`` shards, the first of them ``first``.

    Once cut, rows go left whose key lies below ``key``, and of those at ``key``
    the ones whose row key lies below ``row``.
    """

    number: int
    first: int
    shards: int
    size: int = 0
    dimension: str = ""
    key: int = 0
    row: int = 0
    search: list = field(default_factory=list)

    def children(self) -> tuple[Node, Node]:
        left = self.shards // 2
        return (Node(2 * self.number, self.first, left),
                Node(2 * self.number + 1, self.first + left, self.shards - left))


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str | None = "lang") -> DataFrame:
    """One narrow row per document; ``size`` is its text's UTF-8 bytes plus one, null having none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lang = F.col(lang_col) if lang_col else F.lit(None)
    return docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                       lang.cast("string").alias("lang"))


def with_parts(rows: DataFrame, n_shards: int) -> DataFrame:
    """Add ``part``, 0 but for copies that weigh too much for one shard; those are dealt out."""
    share = F.lit((rows.agg(F.sum("size")).first()[0] or 0) / n_shards)
    # at most n_shards / HEAVY texts weigh so much
    heavy = (rows.groupBy("text_hash").agg(F.sum("size").alias("weight")).where(F.col("weight") > share * HEAVY)
             .select("text_hash", F.ceil(F.col("weight") / (share * PART)).alias("parts")))
    return (rows.join(F.broadcast(heavy), "text_hash", "left")
            .withColumn("part", F.coalesce(F.pmod(F.xxhash64("doc_id", "lang"), "parts"), F.lit(0))).drop("parts"))


def keyed_texts(rows: DataFrame) -> DataFrame:
    """The table that the tree is built over: one row per text, or per part of a heavy one.

    The dimensions are the text's length, by order of magnitude, and language (the first of
    its copies' by name). Each is an integer key with the value in its high bits and a hash
    of the text below, so that texts of one value can still be parted.
    """
    texts = rows.groupBy("text_hash", "part").agg(
        F.sum("size").alias("size"), F.min("size").alias("length"), F.min("lang").alias("lang"))
    text_hash = F.shiftrightunsigned(F.xxhash64("text_hash", "part"), 64 - KEY_BITS + PLACE_BITS)

    def key(place: Column) -> Column:
        return F.shiftleft(place.cast("long"), KEY_BITS - PLACE_BITS).bitwiseOR(text_hash)

    return texts.select(
        "text_hash", "part", "size", key(F.floor(F.log2(F.col("length").cast("double")) * 2 ** 15)).alias("length_key"),
        key(F.shiftrightunsigned(F.xxhash64("lang"), 64 - PLACE_BITS)).alias("lang_key"),
        F.shiftrightunsigned(F.xxhash64("part", "text_hash"), 64 - KEY_BITS).alias(ROW_KEY))


def leaf(node: Node, cut: dict[int, Node], value) -> Column:
    """``value`` of the leaf that a row falls into, as an expression over its keys."""
    if node.number not in cut:
        return F.lit(value(node))
    node = cut[node.number]
    key = F.col(node.dimension)
    goes_left = (key < node.key) | ((key == node.key) & (F.col(ROW_KEY) < node.row))
    left, right = node.children()
    return F.when(goes_left, leaf(left, cut, value)).otherwise(leaf(right, cut, value))


def widest(rows: DataFrame, nodes: list[Node], number: Column) -> None:
    """Set each node's size and the dimension along which its bytes spread most."""
    place = {d: F.shiftright(d, KEY_BITS - PLACE_BITS) / 2.0 ** PLACE_BITS for d in DIMENSIONS}
    size = F.col("size").cast("double")
    sums = [F.sum(size * place[d]).alias(f"{d}_sum") for d in DIMENSIONS]
    squares = [F.sum(size * place[d] * place[d]).alias(f"{d}_square") for d in DIMENSIONS]
    found = {r["node"]: r for r in rows.groupBy(number.alias("node")).agg(
        F.sum("size").alias("size"), *sums, *squares).collect()}
    for node in nodes:
        node.dimension = DIMENSIONS[0]
        if node.number in found:
            r = found[node.number]
            node.size = r["size"]
            node.dimension = max(DIMENSIONS, key=lambda d: (
                r[f"{d}_square"] / r["size"] - (r[f"{d}_sum"] / r["size"]) ** 2))


def find_medians(rows: DataFrame, nodes: list[Node], number: Column) -> None:
    """Set each node's cut so that the left side's bytes are in proportion to its shards.

    All nodes of a level are searched together. If texts that share a key outweigh the
    tolerance, the search goes on among them.
    """
    for node in nodes:
        # column searched, start and bits of the interval, bytes before it
        node.search = [node.dimension, 0, KEY_BITS, 0] if node.size else []
    while active := [n for n in nodes if n.search]:
        interval = F.lit(None).cast("long")
        for node in active:
            column, start, bits, _ = node.search
            offset = F.col(column) - start
            inside = (number == node.number) & (offset >= 0) & (offset < (1 << bits))
            if column == ROW_KEY:
                inside = inside & (F.col(node.dimension) == node.key)
            interval = F.when(inside, F.shiftright(offset, max(0, bits - INTERVAL_BITS))
                              + (node.number << (INTERVAL_BITS + 1))).otherwise(interval)
        sums: dict[int, list] = {}
        for r in (rows.groupBy(interval.alias("interval"))
                  .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
                  .where("interval is not null").collect()):
            sums.setdefault(r["interval"] >> (INTERVAL_BITS + 1), []).append(
                (r["interval"] & ((2 << INTERVAL_BITS) - 1), r["size"], r["n"]))
        for node in active:
            column, start, bits, before = node.search
            step = max(0, bits - INTERVAL_BITS)
            goal = node.size * (node.shards // 2) / node.shards
            for k, size, n in sorted(sums[node.number]):
                if before + size >= goal:
                    break
                before += size
            at = start + (k << step)
            if n > 1 and size > CUT_TOLERANCE * node.size and step:
                node.search = [column, at, step, before]
                continue
            if n > 1 and size > CUT_TOLERANCE * node.size and column != ROW_KEY:
                node.key, node.search = at, [ROW_KEY, 0, KEY_BITS, before]
                continue
            # cut on the side of the last interval that comes closer
            at += (before + size - goal < goal - before) << step
            if column == ROW_KEY:
                node.row = at
            else:
                node.key = at
            node.search = []


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str | None = "lang") -> DataFrame:
    """One row per document: its size, its shard, and its slot there, gapless from 0.

    Shards hold near-equal bytes, as far as whole texts allow. Equal texts share a shard,
    whatever their other columns say, unless their copies outweigh half of one. Repeated
    rows and null ids are numbered like any others; an empty table gives an empty result.
    """
    documents = with_parts(stored(sized_documents(docs, id_col, text_col, lang_col), "shard-sizes"), n_shards)
    rows = stored(keyed_texts(documents), "shard-texts")
    root = Node(1, 0, n_shards)
    cut: dict[int, Node] = {}
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        number = leaf(root, cut, lambda n: n.number)
        widest(rows, level, number)
        find_medians(rows, level, number)
        cut |= {n.number: n for n in level}
        level = [child for n in level for child in n.children()]
    places = rows.select("text_hash", "part", leaf(root, cut, lambda n: n.first).alias("shard"))
    return number_rows(stored(documents.join(places, ["text_hash", "part"])
                              .select("doc_id", "size", "text_crc32", "shard"), "shard-rows"))


def number_rows(rows: DataFrame) -> DataFrame:
    """Add each row's ``slot`` in its shard.

    Shards are numbered in parts of bounded size, each from the count of rows in
    the parts before it, so no task sees a whole shard.
    """
    n_parts = rows.count() // NUMBERED_ROWS + 1
    parts = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_parts)))
    before = W.partitionBy("shard").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = (parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = W.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return (parts.withColumn("place", F.row_number().over(within) - 1)
            .join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place")).alias("slot")))

"""A Merkle tree over the rows of a table, and proofs that a row belongs to it.

Rows are the leaves of one tree per partition of the table; the roots of those trees
are the leaves of a last one, whose root stands for the whole table. Each node is the
digest of a run of neighbouring ones below it.

Only the nodes of every few levels are written, in blocks that hold the neighbours
under one stored node above. A proof needs the levels between too: they are computed
again from a block, give every node of it its siblings, and are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from seaprofile.llm.stored import stored

# Nodes that become one node of the level above.
FAN_OUT = 2
# Of so many levels one is written; a block holds FAN_OUT ** STORED_EVERY nodes.
STORED_EVERY = 10

PATH_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """The written nodes of all trees, the leaves first, and the digest of the whole table.

    ``trees`` has the root of every partition's tree and its siblings in the last tree.
    ``root`` is null for a table without rows.
    """

    levels: list[DataFrame]
    trees: DataFrame
    root: str | None
    fan_out: int
    stored_every: int


def record_digest(*values: str) -> Column:
    """Digest of a row's columns, each written with its length so that no two rows look alike."""
    parts = []
    for name in values:
        value = F.col(f"`{name}`").cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` from 0, and the tree's ``size``.

    Rows are dealt to tasks in order and counted per task, so a tree that holds most
    of the table is numbered by many tasks.
    """
    keys = ["tree", *(F.col(c).asc_nulls_first() for c in order)]
    dealt = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("row", F.monotonically_increasing_id()), "manifest-order")
    # the upper bits of a row's number are its task's
    task = F.shiftright("row", 33).alias("task")
    spans = (dealt.groupBy("tree", task)
             .agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n")))
    whole = W.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    spans = spans.select("tree", "task", "first_row", F.coalesce(before, F.lit(0)).alias("before"),
                         F.sum("n").over(whole).alias("size"))
    return (dealt.withColumn("task", F.shiftright("row", 33)).join(spans, ["tree", "task"])
            .withColumn("position", F.col("row") - F.col("first_row") + F.col("before"))
            .drop("task", "row", "first_row", "before"))


def _climbed(digests: Column, height: Column, fan_out: int, most: int) -> Column:
    """The levels over neighbouring nodes, these first; a run's last node can lack neighbours."""

    def next_level(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / fan_out).cast("int"))
        return F.array_append(levels, F.transform(runs, lambda run: F.sha2(F.array_join(
            F.slice(below, run * fan_out + 1, F.lit(fan_out)), "").cast("binary"), 256)))

    steps = F.slice(F.array(*[F.lit(i) for i in range(most)]), F.lit(1), height)
    return F.aggregate(steps, F.array(digests), next_level)


def _height(fan_out: int, most: int) -> Column:
    """Levels from a block's nodes to its top: ``most``, or fewer in the uppermost block."""
    return F.aggregate(F.array(*[F.lit(fan_out ** i) for i in range(most)]), F.lit(0),
                       lambda height, nodes: height + (F.col("size") > nodes).cast("int"))


def _grow(nodes: DataFrame, fan_out: int, every: int) -> tuple[list[DataFrame], DataFrame]:
    """The written levels of the trees over ``nodes``, and the trees' roots.

    ``nodes`` name their ``tree``, their ``position`` in it, its ``size`` and their
    ``digest``. Other columns stay with the lowest level.
    """
    width = fan_out ** every
    levels, roots = [], None
    while True:
        own = [c for c in nodes.columns if c not in ("tree", "size")]
        blocks = stored(
            nodes.groupBy("tree", "size", F.floor(F.col("position") / width).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct("position", *[c for c in own if c != "position"])))
                 .alias("nodes")), "manifest-level")
        levels.append(blocks)
        climbed = _climbed(F.col("nodes.digest"), _height(fan_out, every), fan_out, every)
        tops = stored(blocks.withColumn("digest", F.element_at(F.element_at(climbed, -1), 1))
                      .select("tree", F.col("block").alias("position"),
                              F.ceil(F.col("size") / width).alias("size"), "digest"), "manifest-tops")
        done = tops.where("size = 1").select("tree", "digest")
        roots = done if roots is None else roots.unionByName(done)
        nodes = tops.where("size > 1")
        if nodes.isEmpty():
            return levels, roots


def _proved(levels: list[DataFrame], roots: DataFrame, fan_out: int, every: int) -> DataFrame:
    """Every node of the lowest level with its siblings up to the end of its tree's root's ``path``."""
    width = fan_out ** every
    above = roots.select("tree", F.lit(1).cast("long").alias("size"), F.lit(0).cast("long").alias("block"),
                         F.col("digest").alias("subroot"), F.col("path").alias("upper"))

    def siblings(levels: Column, i: Column) -> Column:
        def beside(level: Column, k: Column) -> Column:
            at = F.floor(i / F.pow(F.lit(fan_out), k)).cast("int")
            place = at % fan_out
            return F.struct(
                F.array_join(F.slice(level, at - place + 1, place), "").alias("before"),
                F.array_join(F.slice(level, at + 2, fan_out - 1 - place), "").alias("after"))

        return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)

    for number, blocks in reversed(list(enumerate(levels))):
        height = _height(fan_out, every)
        # the array around the levels holds them once for all nodes of the block
        nodes = F.element_at(F.transform(
            F.array(_climbed(F.col("nodes.digest"), height, fan_out, every)),
            lambda climbed: F.transform("nodes", lambda node, i: F.struct(
                node.alias("node"), siblings(climbed, i).alias("own")))), 1)
        parents = above.withColumnRenamed("size", "upper_size")
        found = (blocks.withColumn("upper_size", F.ceil(F.col("size") / width))
                 .join(parents, ["tree", "upper_size", "block"])
                 .select("tree", "size", "subroot", "upper", F.inline(nodes))
                 .select("tree", "size", "subroot", "node.*", F.concat("own", "upper").alias("path")))
        if number == 0:
            return found
        above = above.unionByName(found.select("tree", "size", F.col("position").alias("block"), "subroot",
                                               F.col("path").alias("upper")))


def build_manifest(rows: DataFrame, partition_col: str, id_col: str, digest_col: str, keep: tuple[str, ...] = (),
                   fan_out: int = FAN_OUT, stored_every: int = STORED_EVERY) -> Manifest:
    """The Merkle trees over ``rows``: one per value of ``partition_col``, leaves in order of ``id_col``.

    ``digest_col`` has the digest of each row, hex text. Columns named in ``keep`` stay
    with the leaves. Trees are ordered by the bytes of their partition's value, null
    first. A repeated id is a leaf for each of its rows, in order of their digests.
    """
    # a leading blank tells the empty value from null and keeps the order
    tree = F.coalesce(F.concat(F.lit(" "), F.col(partition_col).cast("string")), F.lit(""))
    leaves = stored(rows.select(tree.alias("tree"), F.col(id_col).alias("leaf_id"), F.col(digest_col).alias("digest"),
                                F.struct(F.col(id_col).alias("id"), *keep).alias("kept")), "manifest-leaves")
    levels, roots = _grow(_numbered(leaves, ["leaf_id", "digest"]).drop("leaf_id"), fan_out, stored_every)
    subroots = roots.select(F.lit("").alias("tree"), F.col("tree").alias("subtree"), "digest")
    top_levels, top = _grow(_numbered(subroots, ["subtree"]), fan_out, stored_every)
    root = top.first()
    trees = _proved(top_levels, top.withColumn("path", F.array().cast(PATH_TYPE)), fan_out, stored_every)
    return Manifest(levels, stored(trees.select(F.col("subtree").alias("tree"), "digest", "path"), "manifest-trees"),
                    root.digest if root else None, fan_out, stored_every)


def extract_proofs(manifest: Manifest) -> DataFrame:
    """One row per leaf: its id and kept columns, ``leaf``, ``subroot``, ``root`` and its ``path``.

    ``path`` has, level by level up to the root, the digests before and after the leaf's
    own ancestor in its run, joined.
    """
    found = _proved(manifest.levels, manifest.trees, manifest.fan_out, manifest.stored_every)
    return found.select("kept.*", F.col("digest").alias("leaf"), "subroot",
                        F.lit(manifest.root).alias("root"), "path")


def folded_root(digest: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf's digest leads to along its path; any other root disproves the leaf."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda own, step: F.sha2(
        F.concat(step.before, own, step.after).cast("binary"), 256))

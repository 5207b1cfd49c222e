"""Merkle manifest of a table: one hash for all its rows, and for every row a proof that it belongs to them.

The rows of each group are the leaves of a tree, and the groups' roots those of a last one.
Trees are cut into aligned blocks. A task appends the leaves of a block one by one and
keeps the open subtrees, those still without a sibling. Each leaf has a witness, its
siblings so far: when two subtrees join, the witnesses in both get the other's hash.
Blocks are complete subtrees, so their roots are appended to the tree above in the same
way, and what they witness there extends the witnesses of their leaves.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flickwise.llm.tables import few, stored
from flickwise.session import run_dir

# A block has up to 2 ** LEVELS leaves.
LEVELS = 12
SIDES = T.StructType([T.StructField("left", T.StringType()), T.StructField("right", T.StringType())])
PROOF = T.ArrayType(SIDES)


def row_hash(*columns: Column) -> Column:
    """Hash of a row: each value as its length in bytes, ':' and its text; '-' for a null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of a proof."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_hash(proof: Column) -> Column:
    """Hash of a proof's siblings, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def joined(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def witnesses(leaves: list[str], levels: int) -> tuple[str, list[list[str]]]:
    """Root of a subtree of that many levels, and for each level every leaf's sibling, '' where it has none."""
    siblings = [[""] * len(leaves) for _ in range(levels)]
    waiting: list[tuple[int, int, str]] = []  # open subtrees: level, first leaf, hash

    def grow(level: int, first: int, node: str, end: int) -> tuple[int, int, str]:
        _, start, left = waiting.pop()
        siblings[level][start:first] = [node] * (first - start)
        siblings[level][first:end] = [left] * (end - first)
        return level + 1, start, joined(left, node)

    for place, node in enumerate(leaves):
        tree = (0, place, node)
        while waiting and waiting[-1][0] == tree[0]:
            tree = grow(*tree, place + 1)
        waiting.append(tree)
    level, first, node = waiting.pop()
    while level < levels:
        if waiting and waiting[-1][0] == level:
            level, first, node = grow(level, first, node, len(leaves))
        else:
            level, node = level + 1, joined(node)
    return node, siblings


def append_block(block: pa.Table) -> pa.Table:
    """Witnesses of one block's nodes inside it, and its root."""
    block = block.sort_by("place")
    levels = min(LEVELS, (block["leaves"][0].as_py() - 1).bit_length())
    root, siblings = witnesses(block["node"].to_pylist(), levels)
    n = len(block)
    flat = pa.array([s for own in zip(*siblings) for s in own], pa.string())
    is_left = pa.array((np.arange(n)[:, None] >> np.arange(levels) & 1).astype(bool).ravel())
    pairs = pa.StructArray.from_arrays([pc.if_else(is_left, flat, ""), pc.if_else(is_left, "", flat)], ["left", "right"])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * levels, pa.int32()), pairs)
    return block.append_column("proof", proof).append_column("root", pa.array([root] * n))


def placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, from 0, and the tree's number of ``leaves``.

    One sort deals the nodes out over all tasks; a task's first place in a tree follows
    from how many nodes the tasks before it have.
    """
    nodes = stored(nodes.orderBy("tree", *order).withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), folder, "ordered")
    runs = nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                              F.sum("n").over(tree).alias("leaves")), folder, "runs")
    return nodes.join(few(runs), ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def grown(nodes: DataFrame, folder: str) -> DataFrame:
    """Add ``proof`` and ``root`` of the whole tree to nodes with ``tree``, ``place``, ``leaves`` and ``node``."""
    blocks = nodes.withColumn("block", F.shiftright("place", LEVELS))
    schema = T.StructType([*blocks.schema, T.StructField("proof", PROOF), T.StructField("root", T.StringType())])
    blocks = stored(blocks.groupBy("tree", "block").applyInArrow(append_block, schema), folder, "blocks")
    size = 1 << LEVELS
    roots = blocks.where((F.col("leaves") > size) & (F.col("place") % size == 0))
    if roots.isEmpty():
        return blocks.drop("block")
    above = grown(roots.select("tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / size).alias("leaves"),
                               F.col("root").alias("node")), f"{folder}/above")
    above = above.select("tree", F.col("place").alias("block"), F.col("proof").alias("more"), F.col("root").alias("top"))
    return (blocks.join(above, ["tree", "block"], "left")
            .withColumns({"proof": F.concat("proof", F.coalesce("more", F.array().cast(PROOF))),
                          "root": F.coalesce("top", "root")}).drop("block", "more", "top"))


def manifest(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` (of all) and ``proof`` (siblings up to the root) to every row.

    A group's leaves ascend by ``key``, rows with equal keys by their hash; groups
    ascend, null first. In each level two nodes become the hash of both, and the last
    one without a partner the hash of itself; a lone leaf is its own root. Columns of
    these names are replaced. An empty table stays empty. Pass hashes rather than long
    texts, as the rows are sorted.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    nodes = rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("node"), F.struct("*").alias("row"))
    nodes = grown(placed(nodes, ["key", "node"], f"{folder}/leaves").drop("key"), f"{folder}/groups")
    tops = nodes.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("node"))
    tops = grown(placed(tops, ["group"], f"{folder}/tops"), f"{folder}/all")
    tops = tops.select(F.col("group").alias("tree"), F.col("proof").alias("more"), F.col("root").alias("top"))
    added = {"subroot": F.col("root"), "root": F.col("top"), "proof": F.concat("proof", "more")}
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in added]
    return nodes.join(tops, "tree").select(*kept, *[value.alias(name) for name, value in added.items()])


def check_copies(documents: DataFrame, received: str, columns: list[str], group: str = "lang", key: str = "doc_id") -> DataFrame:
    """Does the copy of each row that arrived elsewhere still belong to the manifest of the originals?

    ``received`` is a struct with the copy's values of ``columns``. Returns the key,
    ``leaf``, ``subroot``, ``root`` and ``proof`` of the original, the ``folded_root`` that
    the copy leads to, and ``verified``, whether both roots agree.
    """
    hashes = documents.select(key, group, row_hash(*[F.col(c) for c in columns]).alias("leaf"),
                              row_hash(*[F.col(received)[c] for c in columns]).alias("copy"))
    proven = manifest(hashes, group, key, "leaf").withColumn("folded_root", fold(F.col("copy"), F.col("proof")))
    return proven.select(key, "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

"""A Merkle tree over a dataset, with proofs made for whole blocks of leaves at once.

Every tree joins up to eight neighbouring nodes into one, level by level. Leaves lie
in trees of their own (one per language for documents), and the roots of these in a
tree of trees. A block of neighbouring leaves is one subtree: its task asks for the
few nodes outside it that any of its proofs needs, receives them once, computes the
nodes inside it itself, and expands the proof of each leaf from both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import stored, table

#: A node has up to 2 ** RUN_BITS children, and a block up to 8 ** BLOCK_LEVELS leaves.
RUN_BITS = 3
BLOCK_LEVELS = 4
RUN = 1 << RUN_BITS
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROVED = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_hash(*values: Column) -> Column:
    """Hash of a row: each value as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``pos``, their place within ``tree`` by ``order``, and ``size``, the rows of the tree.

    Rows are sorted by ranges, and each range only needs to know how many rows of a
    tree the ranges before it hold.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The lower 33 bits of this id count the rows of a partition in their order.
    at = stored(ranged.withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_id", 33))
    parts = at.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = parts.select("tree", "_part", (before - F.col("_first")).alias("_base"), F.sum("_n").over(tree).alias("size"))
    return at.join(bases, ["tree", "_part"]).withColumn("pos", F.col("_id") + F.col("_base")).drop("_id", "_part", "_base")


def levels(size: Column) -> Column:
    """How many times ``size`` neighbouring nodes are joined until one is left."""
    return sum((size > RUN**i).cast("int") for i in range(64 // RUN_BITS))


def fold(digests: list[str]) -> list[str]:
    """The next level of a tree."""
    return [digest("".join(digests[i : i + RUN])) for i in range(0, len(digests), RUN)]


def inner_levels(digests: list[str], size: int, block_levels: int) -> list[list[str]]:
    """All levels within a block, its leaves first; trees of ``size`` leaves may end before the block does."""
    found = [digests]
    while len(found) <= block_levels and size > 1:
        found.append(fold(found[-1]))
        size = -(-size // RUN)
    return found


def upper_nodes(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(tree, level, pos, digest)`` of all nodes above and including ``nodes(tree, pos, size, digest)``, and ``(tree, digest)`` of roots."""
    level, at = 0, stored(nodes)
    every, roots = [at.withColumn("level", F.lit(0))], [at.where("size = 1")]
    while not (joined := at.where("size > 1")).isEmpty():
        run = joined.groupBy("tree", F.shiftright("pos", RUN_BITS).alias("pos"), (F.shiftright(F.col("size") - 1, RUN_BITS) + 1).alias("size"))
        children = F.array_sort(F.collect_list(F.struct("pos", "digest")))
        at = stored(run.agg(F.sha2(F.array_join(F.transform(children, lambda c: c["digest"]), ""), 256).alias("digest")))
        level += 1
        every.append(at.withColumn("level", F.lit(level)))
        roots.append(at.where("size = 1"))

    def union(frames: list[DataFrame], *columns: str) -> DataFrame:
        out = frames[0].select(*columns)
        for frame in frames[1:]:
            out = out.union(frame.select(*columns))
        return stored(out)

    return union(every, "tree", "level", "pos", "digest"), union(roots, "tree", "digest")


def missing_nodes(blocks: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """``(of_tree, block, name)``: the nodes that each block must fetch to reach the root.

    ``blocks(of_tree, block, tree, pos, size)`` gives each block's node and the size
    of its level; at every level, the node's neighbours in its run are missing.
    """
    climbing = blocks.where("size > 1").withColumn("level", F.explode(F.sequence(F.lit(0), levels(F.col("size")) - 1)))
    own = climbing.withColumn("own", F.expr(f"shiftright(pos, {RUN_BITS} * level)")).withColumn("last", F.expr(f"shiftright(size - 1, {RUN_BITS} * level)"))
    start = F.col("own") - F.col("own") % RUN
    run = own.withColumn("pos", F.explode(F.sequence(start, F.least(start + RUN - 1, F.col("last"))))).where("pos <> own")
    found = run.select("of_tree", "block", "tree", "level", "pos").join(nodes, ["tree", "level", "pos"])
    return found.groupBy("of_tree", "block").agg(F.collect_list(F.struct("level", "pos", "digest")).alias(name))


def climb(pos: int, size: int, fetched: Iterable) -> list[tuple[str, str]]:
    """Per level above a node, the digests to its left and to its right in its run."""
    by_level: dict[int, list[tuple[int, str]]] = {}
    for node in fetched if fetched is not None else ():
        by_level.setdefault(node["level"], []).append((node["pos"], node["digest"]))
    steps, level = [], 0
    while size > 1:
        run = sorted(by_level.get(level, []))
        steps.append(("".join(d for p, d in run if p < pos), "".join(d for p, d in run if p > pos)))
        pos, size, level = pos >> RUN_BITS, -(-size // RUN), level + 1
    return steps


def prove_block(leaves: pd.DataFrame, outside: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """Proofs of the leaves of one block, each checked against the leaf that was ``given``."""
    leaves, above = leaves.sort_values("pos"), outside.iloc[0]
    inner = inner_levels(leaves["leaf"].tolist(), int(leaves["size"].iloc[0]), block_levels)
    runs = [["".join(level[i : i + RUN]) for i in range(0, len(level), RUN)] for level in inner[:-1]]
    upper = climb(above["pos"], above["level_size"], above["in_tree"]) + climb(above["tree_pos"], above["trees"], above["over_trees"])
    ending = "".join(left + right for left, right in upper)
    rows = []
    for at, (doc_id, leaf, given) in enumerate(zip(leaves["doc_id"], leaves["leaf"], leaves["given"])):
        steps, place = [], at
        for level in runs:
            text, own = level[place // RUN], place % RUN * DIGEST
            steps.append((text[:own], text[own + DIGEST :]))
            place //= RUN
        folded = given
        for left, right in steps + upper:
            folded = digest(left + folded + right)
        proof = digest("".join(left + right for left, right in steps) + ending)
        rows.append((doc_id, leaf, above["subroot"], above["root"], proof, folded, folded == above["root"]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PROVED.split(", ")]).astype({"doc_id": "Int64"})


def prove_leaves(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Rows of ``PROVED`` for ``leaves(tree, doc_id, leaf, given)``, hashes in hexadecimal.

    Trees are ordered bytewise, and leaves within a tree by doc_id, null first,
    then hash. ``folded_root`` is computed from ``given`` and the leaf's proof, so
    it equals the root exactly if ``given`` is the leaf. Repeated rows are leaves
    of their own, and an empty table has no proofs.
    """

    def prove(own: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        return prove_block(own, outside, block_levels)

    leaves = stored(placed(leaves, "doc_id", "leaf").withColumn("block", F.shiftright("pos", RUN_BITS * block_levels)))

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        size = int(rows["size"].iloc[0])
        found = inner_levels(rows["leaf"].tolist(), size, block_levels)[-1]
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "pos": rows["block"].iloc[:1], "size": -(-size // RUN**block_levels), "digest": found})

    hashed = leaves.select("tree", "block", "pos", "size", "leaf").groupBy("tree", "block")
    tops = stored(hashed.applyInPandas(top, "tree string, pos long, size long, digest string"))
    nodes, subroots = upper_nodes(tops)
    trees = stored(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("of_tree"), "digest"), "of_tree"))
    over, roots = upper_nodes(trees.select("tree", "pos", "size", "digest"))
    about = trees.select("of_tree", F.col("digest").alias("subroot"), F.col("pos").alias("tree_pos"), F.col("size").alias("trees"))
    blocks = tops.select(F.col("tree").alias("of_tree"), F.col("pos").alias("block"), "tree", "pos", F.col("size").alias("level_size"))
    root = roots.first()
    blocks = stored(blocks.join(about, "of_tree").withColumn("root", F.lit(root["digest"] if root else None).cast("string")))
    in_tree = missing_nodes(blocks.withColumnRenamed("level_size", "size"), nodes, "in_tree")
    climbing = blocks.select("of_tree", "block", F.lit("").alias("tree"), F.col("tree_pos").alias("pos"), F.col("trees").alias("size"))
    over_trees = missing_nodes(climbing, over, "over_trees")
    outside = blocks.drop("tree").join(in_tree, ["of_tree", "block"], "left").join(over_trees, ["of_tree", "block"], "left")
    own = leaves.select(F.col("tree").alias("of_tree"), "block", "pos", "size", "doc_id", "leaf", "given").groupBy("of_tree", "block")
    return own.cogroup(outside.groupBy("of_tree", "block")).applyInPandas(prove, PROVED)


def tree_of(lang: Column) -> Column:
    """Name of a language's tree; that of null sorts first."""
    return F.coalesce(F.concat(F.lit("="), lang), F.lit(""))


def document_leaves(docs: DataFrame) -> DataFrame:
    """A leaf per document; every third by its id is given with its text in lower case."""
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_hash(*map(F.col, FIELDS))
    given = F.when(altered, row_hash(*[lower if c == "text" else F.col(c) for c in FIELDS])).otherwise(F.col("leaf"))
    return docs.withColumn("leaf", leaf).select(tree_of(F.col("lang")).alias("tree"), "doc_id", "leaf", given.alias("given"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document, tried on texts of which some were changed."""
    return prove_leaves(document_leaves(table(spark, folder, "documents")))

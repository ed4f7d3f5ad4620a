"""A manifest that proves which rows a dataset holds: hash trees over all rows, stored in blocks.

Every part of the dataset (a language, say) has a tree over its rows in key order; each node is the hash of up to eight
nodes below it.  The roots of the parts are the leaves of one more tree, whose root stands for the whole dataset.

A tree is cut into blocks of up to 4,096 leaves, and the block roots are the leaves of the next tier.  Within a block the
nodes lie in van Emde Boas order: the upper half of the levels first, then every subtree below it, each laid out the same
way.  So a way from leaf to root touches few stretches of memory, whatever their size, and `address` finds any node.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ranges import global_row_number
from fleetscope.session import stage

#: Nodes hashed into one, and levels that a block climbs.
FANOUT, CLIMB = 8, 4
BLOCK = FANOUT**CLIMB
#: Stands for the node itself among its siblings in a proof.
SELF = "*"
#: Up to this many parts, their sizes are broadcast.
FEW_PARTS = 50_000
_BLOCK_TYPE = "_tree string, _block long, _of long, nodes binary"


def row_hash(columns: Sequence[Column | str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it; NULL counts as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof: each step's text, with the hash so far in its place, is hashed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def tree_size(levels: int) -> int:
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes numbered ``index`` at ``depth`` lie in a stored tree of so many levels."""
    at = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels -= upper
        below = FANOUT ** (depth - upper)
        at = at + tree_size(upper) + index // below * tree_size(levels)
        index, depth = index % below, depth - upper
    return at


def climb_of(size: int) -> int:
    """Levels above the leaves of a block, in a tree with ``size`` leaves on this tier."""
    climb = 0
    while climb < CLIMB and FANOUT**climb < size:
        climb += 1
    return climb


def build_block(leaves: np.ndarray, climb: int) -> np.ndarray:
    """All nodes above ``leaves`` (rows of 32 bytes), in stored order.  Places without a node stay zero."""
    nodes = np.zeros((tree_size(climb + 1), 32), np.uint8)
    for depth in range(climb, -1, -1):
        nodes[address(climb + 1, depth, np.arange(len(leaves)))] = leaves
        text = leaves.tobytes().hex().encode()
        run = 64 * FANOUT
        leaves = np.frombuffer(b"".join(sha256(text[i: i + run]).digest() for i in range(0, len(text), run)), np.uint8).reshape(-1, 32)
    return nodes


def block_proofs(nodes: np.ndarray, climb: int, size: int) -> list[list[str]]:
    """For each of a block's ``size`` leaves, the steps up to the block's root: its siblings in order, itself as a star."""
    ways: list[list[str]] = [[] for _ in range(size)]
    for level in range(climb):
        width = FANOUT**level
        text = nodes[address(climb + 1, climb - level, np.arange(-(-size // width)))].tobytes().hex()
        for i in range(0, len(text) // 64):
            run = i // FANOUT * FANOUT
            step = text[64 * run: 64 * i] + SELF + text[64 * (i + 1): 64 * (run + FANOUT)]
            for way in ways[i * width: (i + 1) * width]:
                way.append(step)
    return ways


def numbered(rows: DataFrame, order: Sequence[str], part: str | None = None) -> DataFrame:
    """``rows`` with their tree and their place in it.  ``order`` must tell rows apart, but for equal ones; NULL sorts first,
    and rows without a ``part`` have a tree of their own."""
    tree = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")) if part else F.lit("")
    placed = global_row_number(rows.withColumn("_tree", tree), ["_tree", *order], out="_row")
    trees = stage(placed.groupBy("_tree").agg(F.min("_row").alias("_first"), F.count("*").alias("_of")))
    trees = F.broadcast(trees) if trees.count() <= FEW_PARTS else trees
    return placed.join(trees, "_tree").withColumn("_at", F.col("_row") - F.col("_first")).drop("_row", "_first")


def _store(nodes: DataFrame) -> DataFrame:
    """The blocks over one tier of nodes (``_tree``, ``_at``, ``_of``, ``leaf``)."""
    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("_at")
        first, size = table["_at"][0].as_py(), table["_of"][0].as_py()
        leaves = np.frombuffer(bytes.fromhex("".join(table["leaf"].to_pylist())), np.uint8).reshape(-1, 32)
        return pa.table({"_tree": [table["_tree"][0].as_py()], "_block": [first // BLOCK], "_of": [size],
                         "nodes": pa.array([build_block(leaves, climb_of(size)).tobytes()], pa.binary())})

    return nodes.select("_tree", "_at", "_of", "leaf", _block()).groupBy("_tree", "_block").applyInArrow(build, _BLOCK_TYPE)


def _block() -> Column:
    return F.floor(F.col("_at") / BLOCK).cast("long").alias("_block")


def _roots(blocks: DataFrame) -> DataFrame:
    """The block roots as the next tier's nodes."""
    return blocks.select("_tree", F.col("_block").alias("_at"), F.ceil(F.col("_of") / BLOCK).cast("long").alias("_of"),
                         F.lower(F.hex(F.substring("nodes", 1, 32))).alias("leaf"))


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    tiers = [stage(_store(nodes))]
    while not tiers[-1].where(F.col("_of") > BLOCK).isEmpty():
        tiers.append(stage(_store(_roots(tiers[-1]))))
    return tiers


def _proved(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """``members`` (nodes of one tier) with the way from each to the root, its part's root and the root.

    ``blocks`` carry the way that leads on from their own roots.  A task holds one block and its members at a time.
    """
    def prove(own: pa.Table, block: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.append_column("proof", pa.array([], pa.list_(pa.string()))).append_column(
                "subroot", pa.array([], pa.string())).append_column("root", pa.array([], pa.string()))
        above = block.select(["_of", "_block", "nodes", "proof", "subroot", "root"]).to_pylist()[0]
        nodes = np.frombuffer(above["nodes"], np.uint8).reshape(-1, 32)
        first = above["_block"] * BLOCK
        ways = block_proofs(nodes, climb_of(above["_of"]), min(BLOCK, above["_of"] - first))
        proofs = [ways[at - first] + above["proof"] for at in own["_at"].to_pylist()]
        same = lambda value: pa.array([value] * own.num_rows, pa.string())
        return own.append_column("proof", pa.array(proofs, pa.list_(pa.string()))).append_column(
            "subroot", same(above["subroot"])).append_column("root", same(above["root"]))

    members = members.withColumn("_block", _block())
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in members.schema)
    return members.groupBy("_tree", "_block").cogroup(blocks.groupBy("_tree", "_block")).applyInArrow(
        prove, f"{fields}, proof array<string>, subroot string, root string").drop("_block")


def _descend(members: DataFrame, tiers: list[DataFrame], top: DataFrame) -> DataFrame:
    """Lead the ways in ``top`` (``_tree``, ``proof``, ``subroot``, ``root``) down through the tiers to ``members``."""
    blocks = tiers[-1].join(top, "_tree")
    for tier in reversed(tiers[:-1]):
        ways = _proved(tier.select("_tree", F.col("_block").alias("_at")), blocks)
        blocks = tier.join(ways.withColumnRenamed("_at", "_block"), ["_tree", "_block"])
    return _proved(members, blocks)


def prove(rows: DataFrame, order: Sequence[str] = ("doc_id", "leaf"), part: str | None = "lang") -> DataFrame:
    """Hash trees over ``rows``, whose column ``leaf`` holds their hashes: adds ``proof``, ``subroot`` (the root of the row's
    part) and ``root``.

    All other columns stay, but for those with these three names, which are replaced.  Equal rows each have a leaf, in any
    order.  Without rows there is nothing to prove.
    """
    leaves = numbered(rows.drop("proof", "subroot", "root"), order, part)
    tiers = _tiers(leaves)
    parts = numbered(_roots(tiers[-1]).select(F.col("_tree").alias("_part"), "leaf"), ["_part"])
    above = _tiers(parts)
    root = _roots(above[-1]).select("_tree", F.array().cast("array<string>").alias("proof"), F.lit(None).cast("string").alias("subroot"),
                                    F.col("leaf").alias("root"))
    top = _descend(parts, above, root).select(F.col("_part").alias("_tree"), "proof", F.col("leaf").alias("subroot"), "root")
    return _descend(leaves, tiers, stage(top)).drop("_tree", "_at", "_of")

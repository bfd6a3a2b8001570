"""A Merkle manifest of a dataset: one root that vouches for every record, and a proof for each.

Records are leaves of one tree per group, ordered within it; the roots of the
groups, in order, are the leaves of one more tree.  Builders own aligned blocks
of leaves and append every node to the block's log as soon as it is complete,
which is postorder.  A node's place in the log then follows from the sizes of
the subtrees before it, so proofs read siblings by position and no node holds a
link.  Roots of blocks are the leaves of the next round, until one is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..session import store

#: Leaves of a block are two to this power.
BLOCK_HEIGHT = 7
PROOF = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; a null is a dash."""
    text = lambda f: f.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(f)).cast("string"), F.lit(":"), text(f)), F.lit("-"))
                             for f in fields)), 256)


def completion_log(leaves: list[str], height: int) -> list[str]:
    """All nodes of a tree of this height in the order in which they are complete.

    Two neighbours make one node of the next level; at the end of a level, one alone does.
    """
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(height + 1)]

    def add(level: int, digest: str) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if level < height and len(waiting[level]) == 2:
            close(level)

    def close(level: int) -> None:
        run, waiting[level] = "".join(waiting[level]), []
        add(level + 1, sha256(run.encode()).hexdigest())

    for leaf in leaves:
        add(0, leaf)
    for level in range(height):
        if waiting[level]:
            close(level)
    return log


def log_position(level: int, index: np.ndarray, n: int) -> np.ndarray:
    """Where the log of a tree of n leaves holds these nodes of a level.

    Before a node's first leaf, as many nodes are complete as the whole subtrees
    to its left have; its own subtree comes next, and it is the last of that.
    """
    start = index << level
    held = np.minimum(1 << level, n - start)
    size = sum((held + (1 << t) - 1) >> t for t in range(level + 1))
    return 2 * start - np.bitwise_count(start) + size - 1


def tree_height(n: int) -> int:
    return (n - 1).bit_length()


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof from the leaf to the root, left to right, as one text."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), "")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their rank in their tree and its number n of leaves.

    Rows are dealt out by ranges and counted by range, so a large tree is never in one task.
    """
    placed = store(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()), "leaves").withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    parts = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("held"))
             .select("tree", "part", (F.sum("held").over(tree.orderBy("part")) - F.col("held") - F.col("first")).alias("shift"),
                     F.sum("held").over(tree).alias("n")))
    return placed.join(parts, ["tree", "part"]).withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _build(rows: pa.Table) -> pa.Table:
    """The log of one block of leaves; its last digest is the block's root."""
    rows = rows.sort_by("rank")
    n = rows["n"][0].as_py()
    height = min(tree_height(n), BLOCK_HEIGHT)
    log = completion_log(rows["digest"].to_pylist(), height)
    return pa.table({"tree": rows["tree"][:1], "rank": [rows["rank"][0].as_py() >> BLOCK_HEIGHT], "n": [-(-n >> BLOCK_HEIGHT)],
                     "digest": log[-1:], "leaves": [len(rows)], "height": pa.array([height], pa.int32()), "log": [log]})


def _rounds(rows: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """(leaves, block logs) of each round, until every tree is one block."""
    found, most = [], rows.agg(F.max("n")).first()[0] or 1
    while not found or most > 1:
        logs = store(rows.select("tree", "rank", "n", "digest").groupBy("tree", F.shiftright("rank", BLOCK_HEIGHT)).applyInArrow(
            _build, "tree string, rank bigint, n bigint, digest string, leaves bigint, height int, log array<string>"), "tree-logs")
        found.append((rows, logs))
        rows, most = logs.select("tree", "rank", "n", "digest"), -(-most >> BLOCK_HEIGHT)
    return found


@dataclass
class Manifest:
    """The logs of all trees, round by round: those of the groups, and that over their roots."""

    groups: list[tuple[DataFrame, DataFrame]]
    top: list[tuple[DataFrame, DataFrame]]

    def root(self) -> str | None:
        """The digest that stands for the whole dataset; None for an empty one."""
        last = self.top[-1][1].first()
        return last and last["digest"]


def build_manifest(leaves: DataFrame, group: str, order: str) -> Manifest:
    """Build the trees over ``leaves``, which need a column digest besides those named.

    Groups are ordered by their text in UTF-8, null first, and rows within one
    by ``order``, null first, then digest.  Rows alike in these are leaves of
    their own.  An empty table has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = store(leaves.select(tree.alias("tree"), F.col(order).alias("order"), "digest", F.struct("*").alias("row")), "records")
    groups = _rounds(_numbered(rows, ["order", "digest"]))
    return Manifest(groups, _rounds(_numbered(groups[-1][1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"])))


def _prove(rows: pa.Table, block: pa.Table) -> pa.Table:
    """Adds to each leaf of a block what stands beside its path, in the block and then above it."""
    log, n, height, above = (block[c][0].as_py() for c in ("log", "leaves", "height", "above"))
    digests = pa.array([*log, "", *(s["left"] for s in above), *(s["right"] for s in above)])
    rank = rows["rank"].to_numpy() & ((1 << BLOCK_HEIGHT) - 1)
    beside = np.full((2, len(rank), height + len(above)), len(log))
    for level in range(height):
        other = (rank >> level) ^ 1
        there = np.flatnonzero(other << level < n)
        beside[other[there] & 1, there, level] = log_position(level, other[there], n)
    beside[:, :, height:] = len(log) + 1 + np.arange(2 * len(above)).reshape(2, 1, -1)
    left, right = (digests.take(pa.array(side.ravel())) for side in beside)
    ends = np.arange(len(rank) + 1, dtype=np.int32) * (height + len(above))
    proof = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([left, right], ["left", "right"]))
    subroot = pa.array([block["subroot"][0].as_py()] * len(rank), pa.string())
    return rows.append_column("subroot", subroot).append_column("proof", proof)


def _proofs(rounds: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves of the first round with their proofs; above has those of the last round's roots."""
    for rows, logs in reversed(rounds):
        schema = StructType([*rows.schema, StructField("subroot", StringType()), StructField("proof", PROOF)])
        proved = (rows.groupBy("tree", F.shiftright("rank", BLOCK_HEIGHT)).cogroup(logs.join(above, ["tree", "rank"]).groupBy("tree", "rank"))
                  .applyInArrow(_prove, schema))
        above = proved.select("tree", "rank", "subroot", F.col("proof").alias("above"))
    return proved


def inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Every leaf's row (a struct of all its columns), digest, subroot (of its group), root and proof.

    A proof lists, from the leaf to the root, what stands left and right of the
    path at each level; both are empty where a node is alone.  fold_proof leads
    from a leaf along its proof to the root.
    """
    summit = manifest.top[-1][1].select("tree", "rank", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("above"))
    subroots = _proofs(manifest.top, summit).select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("rank"),
                                                    F.col("digest").alias("subroot"), F.col("proof").alias("above"))
    return _proofs(manifest.groups, subroots).select("row", "digest", "subroot", F.lit(manifest.root()).alias("root"), "proof")

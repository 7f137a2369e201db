"""Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it belongs to it.

The rows of each group are the leaves of a tree whose nodes digest up to eight
children each; the roots of the groups are the leaves of the last tree.

Nodes are numbered level by level and worked off in that order (time-forward
processing).  A priority queue keyed by node number holds the digests on their
way to a parent, so a node's children lie at the head of the queue when its
turn comes.  The queue is external: a task keeps only the part that concerns
one block of 4,096 neighbouring nodes, which four levels turn into one node,
and that node's digest travels to the next block through a stored table.  A
billion rows need three such rounds.  A sweep in the reverse order then hands
each node the rest of its proof, from the root down to the rows.
"""

from __future__ import annotations

import hashlib
import heapq
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import in_order, join_by_weight, stored

FAN_OUT = 8
BLOCK = FAN_OUT**4
_NODES = "tree long, size long, position long, digest string"


class Manifest(NamedTuple):
    """``rows``: the given rows with ``subroot`` and ``proof``; ``root``: the digest of all, None without rows."""

    rows: DataFrame
    root: str | None


def record_digest(*values: str | Column) -> Column:
    """Digest of a row's values, each with its length in bytes, so that no two rows give the same input."""

    def part(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


def proof_digest(proof: str) -> Column:
    """Digest of all siblings of a proof, from the row's own run up to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def folded(digest: str | Column, proof: str) -> Column:
    """The root that follows from a row's digest and its proof."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def build(rows: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Trees over the digests in column ``digest``, one per value of ``group``, with leaves in the order of ``order``.

    ``subroot`` is the root of the row's group.  ``proof`` lists, from the leaf
    upwards, the joined digests left and right of its branch in each run.  NULL
    is a group of its own and comes first, as do rows without an order value.
    Rows with equal order values follow their digests; repeated rows are leaves
    of their own.  All other columns stay as they are, whatever their names;
    given columns called subroot or proof are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "proof")]
    packed = stored(
        rows.select(
            F.struct(*kept).alias("row"),
            F.col(group).alias("group"),
            F.col(order).alias("order"),
            F.col(digest).alias("digest"),
            F.monotonically_increasing_id().alias("id"),
        ),
        "leaves",
    )
    placed = in_order(packed, "group", "order", "digest", "id").select("group", "at", "digest", "row")
    groups = stored(placed.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("size")), "groups")
    trees = stored(in_order(groups, "group").withColumnRenamed("at", "tree"), "trees")
    leaves = join_by_weight(placed, trees, ["group"], "size").select(
        "tree", "size", (F.col("at") - F.col("start")).alias("position"), "digest", "row"
    )
    levels = _raised(leaves)
    subroots = _roots(levels).select(
        F.lit(0).cast("long").alias("tree"), F.lit(trees.count()).alias("size"), F.col("tree").alias("position"), "digest"
    )
    top = _raised(subroots)
    root = _roots(top).first()
    nothing = F.array().cast("array<string>")
    whole = _roots(top).select("tree", "digest", nothing.alias("left"), nothing.alias("right"))
    tops = _with_proofs(top, whole).select(F.col("position").alias("tree"), "digest", "left", "right")
    proved = _with_proofs(levels, stored(tops, "subroot-proofs"))
    out = proved.select("row.*", F.col("root").alias("subroot"), F.arrays_zip("left", "right").alias("proof"))
    return Manifest(out, root and root["digest"])


def _raised(leaves: DataFrame) -> list[DataFrame]:
    """The stored leaves, then the nodes that each round makes of whole blocks, until every tree has its root."""
    rounds = [stored(leaves, "nodes")]
    while True:
        unfinished = rounds[-1].where("size > 1")
        if unfinished.isEmpty():
            return rounds
        blocks = unfinished.select("tree", "size", "position", "digest", _block()).groupBy("tree", "block")
        rounds.append(stored(blocks.applyInArrow(_raise_block, _NODES), "nodes"))


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """(tree, digest) of every tree's root."""
    found = [r.where("size = 1").select("tree", "digest") for r in rounds]
    return stored(_union(found), "roots")


def _with_proofs(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``left`` and ``right``, their proofs, and ``root``, their tree's root.

    ``tops`` (tree, digest, left, right) holds each root and how its own proof continues.
    """
    above = None
    for nodes in reversed(rounds):
        single = nodes.where("size = 1").select("tree").join(tops, "tree")
        first = F.lit(0).cast("long")
        suffixes = single.select(F.col("tree").alias("of"), first.alias("part"), F.col("digest").alias("root"), "left", "right")
        if above is not None:
            suffixes = suffixes.union(above.select("tree", "position", "root", "left", "right"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
        blocks = nodes.withColumn("block", _block()).groupBy("tree", "block")
        above = blocks.cogroup(suffixes.groupBy("of", "part")).applyInArrow(
            _prove_block, f"{schema}, root string, left array<string>, right array<string>"
        )
    return above


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.union(frame)
    return first


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).cast("long").alias("block")


def _levels(size: int) -> int:
    """How far a block is raised in a tree of ``size`` nodes: to one node, which may be the tree's root."""
    levels = 0
    while size > 1 and FAN_OUT**levels < BLOCK:
        size, levels = -(-size // FAN_OUT), levels + 1
    return levels


def sweep(digests: list[str], levels: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """All runs (level, position, children) above the nodes of a block in the order of their parents, and the last digest."""
    queue = [(1, i // FAN_OUT, i, digest) for i, digest in enumerate(digests)] if levels else []
    runs, digest = [], digests[0]
    while queue:
        level, position = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, position):
            children.append(heapq.heappop(queue)[3])
        runs.append((level, position, children))
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, (level + 1, position // FAN_OUT, position, digest))
    return runs, digest


def _raise_block(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    size = nodes["size"][0].as_py()
    _, digest = sweep(nodes["digest"].to_pylist(), _levels(size))
    made = {"tree": nodes["tree"][0].as_py(), "size": -(-size // BLOCK), "position": nodes["block"][0].as_py()}
    return pa.Table.from_pylist([made | {"digest": digest}])


def _prove_block(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("position")
    levels = _levels(nodes["size"][0].as_py())
    runs, _ = sweep(nodes["digest"].to_pylist(), levels)
    suffix = above.to_pylist()[0]
    proofs = {(levels, 0): (suffix["left"], suffix["right"])}
    for level, position, children in reversed(runs):
        left, right = proofs.pop((level, position))
        for i in range(len(children)):
            proofs[level - 1, position * FAN_OUT + i] = (
                ["".join(children[:i]), *left],
                ["".join(children[i + 1 :]), *right],
            )
    sides = [proofs[0, i] for i in range(nodes.num_rows)]
    strings = pa.list_(pa.string())
    return (
        nodes.drop_columns(["block"])
        .append_column("root", pa.array([suffix["root"]] * nodes.num_rows))
        .append_column("left", pa.array([s[0] for s in sides], strings))
        .append_column("right", pa.array([s[1] for s in sides], strings))
    )

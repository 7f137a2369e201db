"""Random forests for many groups at once, grown level by level.

Fitting one model per group from the driver costs a series of Spark jobs for
each, however few rows it has.  Here one job per tree level serves all
groups: every task counts its rows by group, tree, node, feature and bin, the
counts are added up, and each node takes its best split.  Only the trees
reach the driver; their number follows the groups, not the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.sinks import write_result

BINS = 32
SEED = 42
# Chances of being drawn at most 0, 1, 2, ... times into a sample with replacement.
_DRAWS = np.cumsum([np.exp(-1) / f for f in (1, 1, 2, 6, 24, 120, 720)])
_COUNTS = "group string, tree int, counts array<double>"
_SPLITS = "group string, tree int, node int, value double, feature int, bin int, left double, right double"


class Trees(NamedTuple):
    """One group's forest: per feature its bin edges; per tree and node (root 1, children 2i and 2i + 1) the split.

    ``feature`` is -1 at leaves; ``value`` is the share of class 1.
    """

    edges: list[np.ndarray]
    feature: np.ndarray
    bin: np.ndarray
    value: np.ndarray

    def binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(self.edges)], axis=1)

    def nodes(self, binned: np.ndarray, levels: int) -> np.ndarray:
        """The node of each row in each tree after ``levels`` levels, or the leaf it ended in before."""
        tree, row = np.arange(len(self.feature)), np.arange(len(binned))[:, None]
        node = np.ones((len(binned), len(tree)), np.int64)
        for _ in range(levels):
            feature = self.feature[tree, node]
            right = binned[row, feature] > self.bin[tree, node]
            node = np.where(feature >= 0, 2 * node + right, node)
        return node


def _draws(keys: np.ndarray, trees: int) -> np.ndarray:
    """How often each row is in each tree's sample, from the row's key alone."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, (x ^ (x >> np.uint64(31))) / 2.0**64)


def _bin_edges(rows: DataFrame) -> dict[str, list[np.ndarray]]:
    """Per group and feature the values that part its rows into up to BINS bins of about even size."""
    values = rows.select("group", F.posexplode("x").alias("feature", "v"))
    at = [i / BINS for i in range(1, BINS)]
    cuts = values.groupBy("group", "feature").agg(F.percentile_approx("v", at, 10_000).alias("cuts"))
    edges: dict[str, dict[int, np.ndarray]] = {}
    for r in cuts.collect():
        edges.setdefault(r["group"], {})[r["feature"]] = np.unique(r["cuts"])
    return {group: [by[f] for f in sorted(by)] for group, by in edges.items()}


def _best_splits(group: str, tree: int, counts: np.ndarray, level: int) -> pd.DataFrame:
    """The split of every node of a level from its counts (node, feature, bin, [rows, rows of class 1])."""
    nodes, features, _, _ = counts.shape
    total = counts[:, 0].sum(axis=1)
    at = np.flatnonzero(total[:, 0])
    left = counts[at].cumsum(axis=2)[:, :, :-1]
    right = total[at][:, None, None] - left

    def purity(side: np.ndarray) -> np.ndarray:
        n, ones = side[..., 0], side[..., 1]
        return (ones**2 + (n - ones) ** 2) / np.maximum(n, 1)

    gain = purity(left) + purity(right) - purity(total[at])[:, None, None]
    # Each node looks at a random part of the features.
    order = np.random.default_rng([SEED, tree, level]).random((nodes, features))[at].argsort(axis=1).argsort(axis=1)
    usable = (left[..., 0] > 0) & (right[..., 0] > 0) & (order < np.ceil(np.sqrt(features)))[:, :, None]
    gain = np.where(usable, gain, 0).reshape(len(at), features * left.shape[2])
    best = gain.argmax(axis=1)
    feature, cut = np.divmod(best, left.shape[2])
    one = np.arange(len(at))
    share = lambda side: side[one, feature, cut, 1] / np.maximum(side[one, feature, cut, 0], 1)
    return pd.DataFrame({
        "group": group, "tree": tree, "node": at + nodes, "value": total[at, 1] / total[at, 0],
        "feature": np.where(gain[one, best] > 1e-12, feature, -1), "bin": cut, "left": share(left), "right": share(right),
    })


def _cells(forest: Trees, part: pd.DataFrame, trees: int, level: int) -> np.ndarray:
    """Drawn rows, and those of class 1, by tree, node of the level, feature and bin."""
    nodes = 2**level
    binned = forest.binned(np.stack(part["x"].to_numpy()))
    node = forest.nodes(binned, level) - nodes
    # A row that ended in a leaf higher up counts no more.
    drawn = np.where(node >= 0, _draws(part["key"].to_numpy(), trees), 0)
    weights = drawn, drawn * part["label"].to_numpy()[:, None]
    cell = np.arange(trees) * nodes + np.maximum(node, 0)
    counts = np.zeros((trees, nodes, binned.shape[1], BINS, 2))
    for f in range(binned.shape[1]):
        at = (cell * BINS + binned[:, f, None]).ravel()
        for i, w in enumerate(weights):
            counts[:, :, f, :, i] = np.bincount(at, w.ravel(), trees * nodes * BINS).reshape(trees, nodes, BINS)
    return counts


def _shared(spark: SparkSession, forests: dict[str, Trees]) -> Broadcast:
    """The forests for all tasks, as plain tuples: workers unpickle them without this package."""
    return spark.sparkContext.broadcast({group: tuple(forest) for group, forest in forests.items()})


def _counter(forests: Broadcast, trees: int, level: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts the rows of a task group by group."""

    def finished(group: str, counts: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"group": group, "tree": range(trees), "counts": list(counts.reshape(trees, -1))})

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, counts = None, None
        for frame in frames:
            for name, part in frame.groupby("group"):
                if group is not None and name != group:
                    yield finished(group, counts)
                cells = _cells(Trees(*forests.value[name]), part, trees, level)
                group, counts = name, cells + counts if name == group else cells
        if group is not None:
            yield finished(group, counts)

    return counted


def _splitter(level: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        counts = np.sum(np.stack(parts["counts"].to_numpy()), axis=0)
        return _best_splits(key[0], int(key[1]), counts.reshape(2**level, -1, BINS, 2), level)

    return split


def grow(rows: DataFrame, trees: int = 50, depth: int = 5) -> dict[str, Trees]:
    """A forest per group, from rows with the columns group, key (a long that differs between rows), label and x.

    ``x`` is an array of as many features in every row, none NULL or NaN;
    ``label`` is 0 or 1.  The result depends on a group's own rows only.
    """
    # Groups lie together, and a large one spreads over many partitions.
    rows = write_result(rows.repartitionByRange("group", "key").sortWithinPartitions("group"), "forest_rows")
    shape = trees, 2 ** (depth + 1)
    forests = {
        group: Trees(edges, np.full(shape, -1), np.zeros(shape, np.int64), np.zeros(shape))
        for group, edges in _bin_edges(rows).items()
    }
    for level in range(depth):
        found = rows.mapInPandas(_counter(_shared(rows.sparkSession, forests), trees, level), _COUNTS)
        for s in found.groupBy("group", "tree").applyInPandas(_splitter(level), _SPLITS).collect():
            forest, at = forests[s["group"]], (s["tree"], s["node"])
            forest.value[at], forest.feature[at], forest.bin[at] = s["value"], s["feature"], s["bin"]
            forest.value[s["tree"], 2 * s["node"]], forest.value[s["tree"], 2 * s["node"] + 1] = s["left"], s["right"]
    return forests


def score(rows: DataFrame, forests: dict[str, Trees], depth: int = 5) -> DataFrame:
    """``rows`` of groups that have a forest, with ``probability`` of class 1: the mean over the group's trees."""
    shared = _shared(rows.sparkSession, forests)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, part in frame.groupby("group"):
                if name in shared.value:
                    forest = Trees(*shared.value[name])
                    node = forest.nodes(forest.binned(np.stack(part["x"].to_numpy())), depth)
                    yield part.assign(probability=forest.value[np.arange(node.shape[1]), node].mean(axis=1))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInPandas(scored, f"{fields}, probability double")

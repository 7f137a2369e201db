"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b, both long).

    The component is its smallest node.  Each pass takes the smallest label
    among a node's neighbours and then the label of that label, so long
    chains halve; every pass is stored, and the loop ends when no label
    changes.  Grouping reduces before the shuffle and the joins have one row
    per node on one side, so a node with very many links may be split.
    """
    links = links.where("a != b").select("a", "b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels"
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        # Two steps at once: the label's own former label is at most as large.
        upper = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        moved = stored(
            lower.join(upper, "component").select("node", "before", F.least("component", "above").alias("component")),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("before != component").isEmpty():
            return labels


def local_components(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """Smallest reachable index for each of ``n`` points under links a-b (and earlier labels)."""
    label = np.arange(n) if label is None else label
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(la, lb)[apart], np.minimum(la, lb)[apart])
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up

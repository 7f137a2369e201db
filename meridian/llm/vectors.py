"""Near-duplicate vectors by product quantisation, without missing a pair.

A coarse quantiser deals the unit vectors into inverted lists; what remains
after its centroid is taken off is stored as one code per subspace.  A query
looks into every list that can hold a neighbour: the vectors of a list lie on
their centroid's side of the plane half way to the query's own centroid, so a
list whose plane is further away than the search radius is left out.
Distances come from tables of the query's products with every centroid and
codeword.  A code misplaces its vector by a known distance, so only pairs
beyond radius plus that error are dropped, and the others get the exact cosine.

The lists of a label are searched in groups of a few thousand vectors, and two
groups meet in one place: a vector is copied once for each group that can hold
a neighbour, and every pair is compared once.

Both quantisers are fitted on a bounded sample; they decide how much is
compared, not what is found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.llm.common import broadcast_if_small, stored, tiled
from meridian.llm.components import connected_components, local_components

SAMPLE_VECTORS = 20_000
LISTS = 32
SUBSPACES = 8
CODEWORDS = 64
GROUP_ROWS = 4096
BLOCK = 512


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def _k_means(x: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    """Centres of a sample; fewer than ``k`` when it has fewer rows."""
    centres = x[np.random.default_rng(0).permutation(len(x))[:k]]
    for _ in range(passes):
        own = _distances(x, centres).argmin(1)
        size = np.bincount(own, minlength=len(centres))
        sums = np.stack([np.bincount(own, column, len(centres)) for column in x.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


class Quantiser:
    """Coarse centroids and residual codewords."""

    def __init__(self, sample: np.ndarray):
        self.centroids = _k_means(sample, LISTS)
        residuals = sample - self.centroids[_distances(sample, self.centroids).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codewords = [_k_means(residuals[:, part], CODEWORDS) for part in self.parts]

    def lists(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """(own list, boolean table of the lists that may hold a vector within ``radius``)."""
        d = _distances(x, self.centroids)
        own = d.argmin(1)
        apart = np.sqrt(_distances(self.centroids, self.centroids))[own]
        to_plane = (d - d[np.arange(len(x)), own][:, None]) / (2 * np.maximum(apart, 1e-12))
        return own, to_plane <= radius + 1e-6

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(list and codes of each vector, the vector that they stand for)."""
        own = _distances(x, self.centroids).argmin(1)
        residuals = x - self.centroids[own]
        codes = [_distances(residuals[:, p], c).argmin(1) for p, c in zip(self.parts, self.codewords)]
        meant = np.concatenate([c[code] for c, code in zip(self.codewords, codes)], axis=1)
        return np.stack([own, *codes]), self.centroids[own] + meant

    def table_distances(self, x: np.ndarray, codes: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Squared distances of coded vectors (rows) of squared ``length`` to unit vectors ``x``, from one table per code."""
        total = (1 - 2 * self.centroids @ x.T).astype(np.float32)[codes[0]]
        for part, words, code in zip(self.parts, self.codewords, codes[1:]):
            total += (-2 * words @ x[:, part].T).astype(np.float32)[code]
        return total + length.astype(np.float32)[:, None]


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(quantiser: Quantiser, radius: float):
    def place(batches):
        """Adds a vector's ``home`` among the groups of its label's lists, and the group of each list it must be compared in."""
        for batch in batches:
            if len(batch):
                own, open_lists = quantiser.lists(_unit(batch["vector"]), radius)
                n_lists = open_lists.shape[1]
                group = np.arange(n_lists) * batch["groups"].to_numpy()[:, None] // n_lists
                meets = [g[is_open] for g, is_open in zip(group, open_lists)]
                yield batch.drop(columns="groups").assign(home=group[np.arange(len(own)), own], meets=meets)

    return place


def _compare(quantiser: Quantiser, radius: float, min_cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector of a tile: copies linked to it here, and the root of its links."""
        rows = rows.sort_values("cell", ignore_index=True)
        ids, weights, unit = rows["id"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["vector"])
        home, meets, chunks = rows["home"].to_numpy(), rows["meets"].to_numpy(), rows["chunk"].to_numpy()
        mixed = bool((rows["other"] != rows["chunk"]).any())
        codes, meant = quantiser.encode(unit)
        length, reach = (meant**2).sum(1), radius + np.linalg.norm(unit - meant, axis=1)
        links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for cell in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(rows["cell"])) + 1):
            # A cell of two groups, or a tile of two chunks, holds the pairs between them; each one's own pairs are elsewhere.
            if home[cell[0]] != meets[cell[0]]:
                left, right = cell[home[cell] < meets[cell]], cell[home[cell] > meets[cell]]
            elif mixed:
                left, right = cell[chunks[cell] == chunks[cell].min()], cell[chunks[cell] == chunks[cell].max()]
            else:
                left = right = cell
            for a in range(0, len(left), BLOCK):
                query = left[a : a + BLOCK]
                for b in range(a if right is left else 0, len(right), BLOCK):
                    part = right[b : b + BLOCK]
                    distance = quantiser.table_distances(unit[query], codes[:, part], length[part])
                    m, q = np.nonzero(distance <= reach[part][:, None] ** 2 + 1e-4)
                    q, m = query[q], part[m]
                    wanted = ((q < m) | (right is not left)) & ((chunks[q] != chunks[m]) | (not mixed))
                    q, m = q[wanted], m[wanted]
                    close = np.einsum("ij,ij->i", unit[q], unit[m]) >= min_cosine
                    q, m = q[close], m[close]
                    np.add.at(links, q, weights[m])
                    np.add.at(links, m, weights[q])
                    label = local_components(len(rows), q, m, label)
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found], "root": ids[label[found]]})

    return compare


def near_duplicate_vectors(
    rows: DataFrame, min_cosine: float, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Per row: id, ``n_links``, ``component_id`` (smallest id reachable by links) and ``kept``.

    Vectors link when their labels are equal and their cosine is at least
    ``min_cosine``.  Rows whose label is NULL or whose vector is NULL, empty,
    zero or not finite throughout link with nothing.  Vectors of a label
    should have one length; others are compared among their own length.
    Equal vectors are compared once and counted as often as they occur.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
    usable = F.col(label).isNotNull() & finite & F.exists(vector, lambda v: v != 0)
    marked = rows.select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"), usable.alias("usable")
    )
    group = ["label", "vector"]
    distinct = stored(
        marked.where("usable").groupBy(*group).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    sizes = stored(distinct.groupBy("label", F.size("vector").alias("size")).count(), "label-sizes")
    answers = []
    for size in [r[0] for r in sizes.select("size").distinct().collect()]:
        answers.append(_links(distinct.where(F.size("vector") == size), sizes.where(F.col("size") == size), min_cosine))
    schema = "id long, links long, root long"
    found = rows.sparkSession.createDataFrame([], schema)
    for one in answers:
        found = found.union(one)
    found = stored(found, "vector-links")
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(parts, F.col("id") == F.col("node"), "left")
        .select(*group, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    linked = marked.where("usable").join(classes, group).select("vec_id", "links", "component")
    alone = marked.where("not coalesce(usable, false)").select("vec_id", F.lit(0).cast("long"), F.col("vec_id").cast("long"))
    return linked.union(alone).select(
        F.col("vec_id").alias(vec_id),
        F.col("links").cast("long").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def _links(distinct: DataFrame, sizes: DataFrame, min_cosine: float) -> DataFrame:
    """(id, links, root) of the vectors that have a neighbour, one row per tile that found one."""
    radius = float(np.sqrt(2 - 2 * min_cosine))
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").toArrow().to_pandas()
    quantiser = Quantiser(_unit(sample["vector"]))
    # A label of up to GROUP_ROWS vectors is one group; a larger one has at most a group per list.
    groups = F.least(F.ceil(F.col("count") / GROUP_ROWS), F.lit(len(quantiser.centroids))).cast("int").alias("groups")
    large = sizes.where(F.col("count") > GROUP_ROWS).select("label", groups)
    given = distinct.join(broadcast_if_small(large), "label", "left").select(
        "id", F.col("label").cast("string").alias("label"), "vector", "copies", F.coalesce("groups", F.lit(1)).alias("groups")
    )
    schema = T.StructType(
        [*given.drop("groups").schema, T.StructField("home", T.IntegerType()), T.StructField("meets", T.ArrayType(T.IntegerType()))]
    )
    placed = given.mapInPandas(_place(quantiser, radius), schema).withColumn("meets", F.array_distinct("meets"))
    placed = stored(placed, "inverted-lists").withColumn("meets", F.explode("meets"))
    cell = F.xxhash64("label", F.least("home", "meets"), F.greatest("home", "meets"))
    tiles = tiled(placed, cell, F.col("id"), GROUP_ROWS, GROUP_ROWS)
    return tiles.groupBy("tile").applyInPandas(_compare(quantiser, radius, min_cosine), "id long, links long, root long")

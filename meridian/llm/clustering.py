"""Exact k-means over integer vectors by a dictionary of subvectors.

Vectors are cut into blocks of neighbouring dimensions.  The dictionary holds
the distinct subvectors of every block, and a vector is stored as the list of
its subvectors' codes, from which it can be restored.  In each round the
distance of every dictionary entry to every centroid is computed once; a
vector's distances are sums of those, looked up by code.  A round sends that
table to the tasks and gets one sum per centroid and dimension back, so no
vector is ever shuffled.

Blocks are as wide as the dictionary's size limit allows.  Components of
scaled embeddings take few distinct values, so blocks of one dimension fit
however many vectors there are.  Should even those exceed the limit, the most
frequent entries form the dictionary, and vectors with other ones keep their
components and are measured directly, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored

WIDTHS = (4, 2, 1)
# Cells of the table of distances: entries times centroids.
TABLE_CELLS = 1 << 20
# Squared distances of vectors with larger components could leave 64 bits.
MAX_COMPONENT = 1 << 26


class Dictionary(NamedTuple):
    """Distinct subvectors: ``entries`` (one row each) sorted by block and key; block b's begin at ``starts[b]``."""

    width: int
    entries: np.ndarray
    keys: np.ndarray
    starts: np.ndarray


def whole_vector(vector: str, dimensions: int, scale: int) -> Column:
    """floor(scale * x) of each component x; NULL for a vector of another size or with a component that is no number.

    A component of 2^26 or more after scaling counts as no number, since its distances would not fit 64-bit integers.
    """
    components = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MAX_COMPONENT))
    return F.when((F.size(vector) == dimensions) & usable, components)


def _keys(subvectors: np.ndarray) -> np.ndarray:
    """One 64-bit number per subvector; equal numbers do not prove equal subvectors."""
    factors = np.int64(0x9E3779B97F4A7C1) ** np.arange(subvectors.shape[1], dtype=np.int64)
    return (subvectors * factors).sum(axis=1)


def build_dictionary(vectors: DataFrame, dimensions: int, max_entries: int) -> Dictionary:
    """The distinct subvectors of the widest blocks that have at most ``max_entries``, else the most frequent ones."""
    for width in WIDTHS:
        firsts = range(0, dimensions, width)
        blocks = F.posexplode(F.array(*[F.slice("vector", f + 1, width) for f in firsts])).alias("block", "entry")
        counted = stored(vectors.select(blocks).groupBy("block", "entry").count(), "subvectors")
        if counted.count() <= max_entries:
            break
    kept = counted.orderBy(F.desc("count"), "block", "entry").limit(max_entries).select("block", "entry").collect()
    block = np.array([r["block"] for r in kept])
    # The last block may be narrower; zeros fill it up and change no distance.
    entries = np.array([r["entry"] + [0] * (width - len(r["entry"])) for r in kept], np.int64)
    keys = _keys(entries)
    order = np.lexsort((keys, block))
    starts = np.searchsorted(block[order], np.arange(len(firsts) + 1))
    return Dictionary(width, entries[order], keys[order], starts)


def _components(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix, filled up with zeros to a multiple of ``width`` columns."""
    matrix = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % width)))


def encode(vectors: DataFrame, words: Dictionary) -> DataFrame:
    """Each vector's id and ``codes``, stored; a vector with a subvector outside the dictionary keeps ``vector`` instead."""
    # A plain tuple, which workers unpickle without this package.
    shared = vectors.sparkSession.sparkContext.broadcast(tuple(words))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, entries, keys, starts = shared.value
        for batch in batches:
            matrix = _components(batch["vector"], width)
            codes = np.zeros((len(matrix), matrix.shape[1] // width), np.int32)
            known = np.ones(len(matrix), bool)
            for b in range(codes.shape[1]):
                part = matrix[:, b * width : (b + 1) * width]
                code = starts[b] + np.searchsorted(keys[starts[b] : starts[b + 1]], _keys(part))
                codes[:, b] = np.minimum(code, len(keys) - 1)
                known &= (code < starts[b + 1]) & (entries[codes[:, b]] == part).all(axis=1)
            as_lists = pa.array(list(codes), pa.list_(pa.int32()))
            known = pa.array(known)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], _where(known, as_lists), _where(pa.compute.invert(known), batch["vector"])],
                ["id", "codes", "vector"],
            )

    return stored(vectors.mapInArrow(encoded, "id long, codes array<int>, vector array<long>"), "encoded-vectors")


def _where(chosen: pa.Array, values: pa.Array) -> pa.Array:
    return pa.compute.if_else(chosen, values, pa.scalar(None, values.type))


class Round(NamedTuple):
    """What the tasks of one round need: the centroids and every dictionary entry's distances to them."""

    width: int
    entries: np.ndarray
    centroids: np.ndarray
    distances: np.ndarray

    def measured(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, components, nearest centroids (the smaller one on a tie) and distances of the coded and the other rows."""
        coded = batch.filter(batch["codes"].is_valid())
        if len(coded):
            codes = _components(coded["codes"], 1)
            total = sum(self.distances[codes[:, b]] for b in range(codes.shape[1]))
            yield coded["id"], self.entries[codes].reshape(len(codes), -1), *_least(total)
        other = batch.filter(batch["vector"].is_valid())
        if len(other):
            matrix = _components(other["vector"], self.width)
            total = np.stack([((matrix - c) ** 2).sum(axis=1) for c in self.centroids], axis=1)
            yield other["id"], matrix, *_least(total)


def _start_round(words: Dictionary, centroids: np.ndarray) -> tuple:
    """The distances of all dictionary entries, worked out once, with what else a :class:`Round` holds."""
    width, entries, _, starts = words
    centroids = np.pad(centroids, ((0, 0), (0, -centroids.shape[1] % width)))
    distances = np.zeros((len(entries), len(centroids)), np.int64)
    for b, (first, end) in enumerate(zip(starts, starts[1:])):
        apart = entries[first:end, None, :] - centroids[:, b * width : (b + 1) * width]
        distances[first:end] = (apart * apart).sum(axis=2)
    return width, entries, centroids, distances


def _least(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(nearest)), nearest]


def _moved(encoded: DataFrame, words: Dictionary, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the rounded-down means of their vectors; those without vectors stay."""
    shared = encoded.sparkSession.sparkContext.broadcast(_start_round(words, centroids))
    k, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One total per task, however many batches it reads.
        count, total = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for batch in batches:
            for _, matrix, nearest, _ in Round(*shared.value).measured(batch):
                count += np.bincount(nearest, minlength=k)
                for c in range(k):
                    total[c] += matrix[nearest == c, :dimensions].sum(axis=0)
        at = np.arange(k * dimensions, dtype=np.int32)
        cells = [at // dimensions, at % dimensions, total.ravel(), count.repeat(dimensions)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["cluster", "at", "total", "n"])

    parts = encoded.mapInArrow(sums, "cluster int, at int, total long, n long").groupBy("cluster", "at")
    moved = centroids.copy()
    for r in parts.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        if r["n"]:
            moved[r["cluster"], r["at"]] = r["total"] // r["n"]
    return moved


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest digests of seed and id, or all if there are fewer."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([r["vector"] for r in drawn], np.int64)


def cluster(
    vectors: DataFrame, k: int, rounds: int, seed: int, table_cells: int = TABLE_CELLS
) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every vector after ``rounds`` rounds, and the centroids.

    ``vectors`` has the columns id (long) and vector (array<long>, all of one
    length, none NULL) and should be stored; other columns are ignored.
    Distances are squared.  Ties go to the smaller cluster, and repeated rows
    are vectors of their own.  A vector with a NULL id takes part, but starts
    no centroid unless there are too few others.  Without vectors the result
    is empty.
    """
    vectors = vectors.select("id", "vector")
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    words = build_dictionary(vectors, centroids.shape[1], max(1, table_cells // k))
    encoded = encode(vectors, words)
    for _ in range(rounds):
        centroids = _moved(encoded, words, centroids)
    shared = encoded.sparkSession.sparkContext.broadcast(_start_round(words, centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, _, nearest, distance in Round(*shared.value).measured(batch):
                columns = [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return encoded.mapInArrow(assigned, "id long, cluster int, distance long"), centroids

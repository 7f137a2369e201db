"""Near-duplicate documents by SimHash, searched in segment-popcount space.

A fingerprint is cut into two-bit segments and mapped to their bit counts.
The Manhattan distance of two count vectors never exceeds the Hamming
distance of the fingerprints, so pairs further apart than the limit there
need no look.  The search lays a grid over the counts: the segments form blocks,
and of two vectors within ``max_bits`` at most ``max_bits`` blocks differ, so
the pair shares the grid cell of some choice of all the other blocks.
Fingerprints that share a cell are then compared exactly.  More blocks make
more, emptier cells; their number follows the number of fingerprints, which
keeps the comparisons per fingerprint bounded and never changes the links.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored, tiled
from meridian.llm.components import connected_components, local_components

SEED = 42
_LOW_BITS = 0x5555555555555555
_SEGMENTS = 32
_ROW_COST = 200  # placing a fingerprint in one more cell, in comparisons


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 when there is no word.

    A-Z are lower-cased, words end at ASCII white space, and a bit is set when
    it is set in more than half of the shingles' XXH64 values.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[: max(0, len(words) - shingle_words)])]
    ends = ends[shingle_words - 1 :] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], SEED) for s, e in zip(starts, ends)), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str, shingle_words: int) -> Column:
    """Column of fingerprints of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(docs[text].cast("binary"))


def _grid_blocks(n: int, max_bits: int) -> int:
    """The number of blocks that makes searching ``n`` fingerprints cheapest."""

    def cost(blocks: int) -> float:
        # Two random segments have equal counts with probability 3/8.
        met = n * 0.375 ** (_SEGMENTS * (blocks - max_bits) / blocks)
        return comb(blocks, max_bits) * (_ROW_COST + met)

    return min(range(max_bits + 2, _SEGMENTS + 1), key=cost)


def _grid_masks(max_bits: int, blocks: int) -> list[int]:
    """For each choice of ``blocks - max_bits`` blocks, their bits of the packed counts (as signed longs)."""
    parts = [sum(3 << int(2 * s) for s in part) for part in np.array_split(np.arange(_SEGMENTS), blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links_in_tile(max_bits: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """A spanning forest of the links between the tile's fingerprints that share a cell."""
        rows = rows.sort_values("cell", kind="stable")
        cell, prints = rows["cell"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
        n, label = len(rows), np.arange(len(rows))
        pending: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, at = 0, np.arange(n)
        for step in range(1, n):
            at = at[: np.searchsorted(at, n - step)]
            at = at[cell[at] == cell[at + step]]
            if not len(at):
                break
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
            near = near[label[near] != label[near + step]]
            pending.append((near, near + step))
            waiting += len(near)
            if waiting > 100_000:
                label = local_components(n, *map(np.concatenate, zip(*pending)), label)
                pending, waiting = [], 0
        if pending:
            label = local_components(n, *map(np.concatenate, zip(*pending)), label)
        signed = prints.view(np.int64)
        linked = label != np.arange(n)
        return pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]}).drop_duplicates()

    return links


def fingerprint_links(
    prints: DataFrame, max_bits: int, cell_rows: int = 8192, tile_rows: int = 2048, blocks: int | None = None
) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per different value in column ``fingerprint``.  A
    chain of returned links joins every such pair, without listing all pairs.
    ``blocks`` sets the grid; by default it follows the number of rows.
    """
    if not 0 <= max_bits <= 30:
        raise ValueError("max_bits must lie between 0 and 30")
    blocks = blocks or _grid_blocks(prints.count(), max_bits)
    if not max_bits < blocks <= _SEGMENTS:
        raise ValueError(f"blocks must lie between max_bits + 1 and {_SEGMENTS}")
    fp = F.col("fingerprint")
    # Bit counts of all 32 segments at once: a half adder puts each in the two bits of its segment.
    even, odd = fp.bitwiseAND(F.lit(_LOW_BITS)), F.shiftrightunsigned(fp, 1).bitwiseAND(F.lit(_LOW_BITS))
    counts = F.shiftleft(even.bitwiseAND(odd), 1).bitwiseOR(even.bitwiseXOR(odd))
    masks = F.posexplode(F.array(*[F.lit(m) for m in _grid_masks(max_bits, blocks)])).alias("choice", "mask")
    placed = prints.select("fingerprint", counts.alias("counts"), masks)
    tiles = tiled(
        placed.select("fingerprint", F.xxhash64("choice", F.col("counts").bitwiseAND(F.col("mask"))).alias("key")),
        F.col("key"),
        fp,
        cell_rows,
        tile_rows,
    )
    found = tiles.select("tile", "cell", "fingerprint").groupBy("tile").applyInPandas(
        _links_in_tile(max_bits), "a long, b long"
    )
    return found.distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, ``fingerprint`` (16 hex digits), ``component_id`` (smallest id reachable by links), ``kept``.

    Two documents link when their fingerprints differ in at most ``max_bits``
    bits.  NULL, empty and blank texts have fingerprint zero and link like any
    other.  Rows that repeat an id are all returned; ``kept`` marks those with
    the component's id.  A NULL id is never a component's id while another
    exists, and such rows are not kept unless their group has only NULL ids.
    """
    marked = stored(
        docs.select(F.col(doc_id).alias("_id"), fingerprints(docs, text, shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    prints = stored(marked.groupBy("fingerprint").agg(F.min("_id").alias("first")), "distinct-fingerprints")
    parts = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = prints.join(parts, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    roots = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(roots, "component").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(
        F.col("_id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )

"""Quality selection by importance resampling.

Two generative models over hashed words and word pairs, one of trusted target
texts and one of all raw texts, give each document the log ratio of its
likelihoods.  Adding Gumbel noise to that weight and keeping the largest
values draws documents without replacement in proportion to the ratio, so the
selection looks like the target without copying only its most typical part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored

BUCKETS = 10_000
RANGES = 4096
SORTED_ROWS = 50_000


def _buckets(text: bytes | None) -> np.ndarray:
    """Bucket of every word and every pair of neighbouring words of a text, repeats included."""
    words = (text or b"").lower().split()
    one = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) >> np.uint64(17)
    return (np.concatenate([one, two]) % np.uint64(BUCKETS)).astype(np.int64)


def log_ratios(docs: DataFrame, target: str, text: str = "text") -> np.ndarray:
    """Log of target over raw probability per bucket.

    ``target`` is a 0/1 or boolean column that marks the trusted rows; counts
    cover every row.  Each task sends one row per bucket.  With no target
    rows all ratios are near zero.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, trusted = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for one, marked in zip(batch["text"], batch["target"]):
                found = np.bincount(_buckets(one), minlength=BUCKETS)
                raw += found
                if marked:
                    trusted += found
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "raw": raw, "trusted": trusted})

    rows = docs.select(F.col(text).cast("binary").alias("text"), F.coalesce(F.col(target).cast("boolean"), F.lit(False)).alias("target"))
    sums = rows.mapInPandas(count, "bucket int, raw long, trusted long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")
    )
    found = sums.toArrow().to_pandas().set_index("bucket").reindex(range(BUCKETS), fill_value=0)
    if not found["trusted"].sum():
        return np.zeros(BUCKETS)
    share = (found + 1) / (found.sum() + BUCKETS)
    return np.log(share["trusted"] / share["raw"]).to_numpy()


def top_fraction(rows: DataFrame, value: str, fraction: float, name: str) -> DataFrame:
    """``rows`` with a flag for the ``fraction`` (rounded down) that has the largest values, ties at the edge included.

    Counts per value range say which range holds the last place; only that
    range is looked at again, until it is small enough to sort.
    """
    inside = rows.select(F.col(value).alias("v"))
    low, high, n = inside.agg(F.min("v"), F.max("v"), F.count("v")).first()
    wanted = int((n or 0) * fraction)
    if not wanted:
        return rows.withColumn(name, F.lit(False))
    while n > SORTED_ROWS and low < high:
        at = F.least(F.floor((F.col("v") - low) / ((high - low) / RANGES)), F.lit(RANGES - 1)).cast("int")
        cell = RANGES
        for cell, size in sorted(inside.groupBy(at.alias("at")).count().collect(), reverse=True):
            if size >= wanted:
                break
            wanted -= size
        inside = inside.where(at == cell)
        low, high, n = inside.agg(F.min("v"), F.max("v"), F.count("v")).first()
    last = high if low == high else inside.orderBy(F.desc("v")).limit(wanted).agg(F.min("v")).first()[0]
    return rows.withColumn(name, F.col(value) >= last)


def resample(
    docs: DataFrame, ratios: np.ndarray, fraction: float, seed: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, ``log_ratio``, ``draw``, ``selected``) per document; the largest ``fraction`` of draws is selected.

    ``log_ratio`` sums the ratios of all words and pairs, and is 0 for NULL
    and empty texts.  ``draw`` adds Gumbel noise fixed by id, text and seed,
    so a repeated run selects the same rows and identical rows share a fate.
    """

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[_buckets(t)].sum()) for t in texts], dtype="float64")

    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    noise = -F.log(-F.log(uniform))
    rows = docs.select(
        F.col(doc_id).alias(doc_id), weigh(F.col(text).cast("binary")).alias("log_ratio"), noise.alias("noise")
    )
    drawn = rows.select(doc_id, "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("draw"))
    return top_fraction(stored(drawn, "draws"), "draw", fraction, "selected")

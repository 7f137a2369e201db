"""Toxicity scores that do not hang on which group a text mentions.

A logistic model over words and word stems.  While it is fitted, identity
terms in the labelled sentences are swapped for one another, and the model
pays for every change of score that a swap makes.  A term that only happens to
be frequent in toxic texts thus gets no weight of its own, and a neutral
mention of a group stays neutral.

The features are counted by Spark over a bounded sample of labelled rows; the
fit itself sees only the selected features of those rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import stored

# Words for groups of people that may stand in for each other in a sentence.
IDENTITY_TERMS = (
    "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees",
    "gays", "lesbians", "blacks", "whites", "asians", "latinos", "arabs", "africans", "europeans", "americans",
    "woman", "man", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "immigrant", "refugee",
    "gay", "lesbian", "straight", "black", "white", "asian", "latino", "arab", "african", "european", "american",
)
SAMPLE_PER_CLASS = 5000
MAX_FEATURES = 5000
STEMS = (4, 5, 6)
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")


class Model(NamedTuple):
    weights: dict[str, float]
    bias: float


def _features(words: set[str]) -> set[str]:
    """Whole words and, marked by a star, the first letters of longer ones."""
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) > n}


def _sample(docs: DataFrame, labels: DataFrame, doc_id: str, text: str, label: str, per_class: int) -> DataFrame:
    """Texts of up to ``per_class`` labelled ids of each class, those whose id hashes lowest."""
    order = F.xxhash64("id")
    ids = labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    parts = [ids.where(F.col("label") == of).orderBy(order, "id").limit(per_class) for of in (0, 1)]
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text is not null")
    # At most 2 * per_class rows, so every task can hold them.
    return rows.join(F.broadcast(parts[0].union(parts[1])), "id").select(F.xxhash64("id", "text").alias("row"), "text", "label")


def _observations(identity: tuple[str, ...]):
    terms = set(identity)

    def observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per feature of a text (``swap`` 0) and per feature that a swap adds or takes away (``swap`` > 0)."""
        for batch in batches:
            for row, text, label in zip(batch["row"], batch["text"], batch["label"]):
                lowered = text.lower()
                found = _features(set(_WORD.findall(lowered)))
                out = [(0, f, 1) for f in found]
                if terms.intersection(found):
                    swap = 0
                    for sentence in _SENTENCE.split(lowered):
                        words = set(_WORD.findall(sentence))
                        for term in sorted(words & terms):
                            # Two others of the list, different from sentence to sentence.
                            at = identity.index(term)
                            for step in (1 + swap % 7, 9 + swap % 11):
                                other = identity[(at + step) % len(identity)]
                                before, after = _features(words), _features(words - {term} | {other})
                                swap += 1
                                out += [(swap, f, 1) for f in after - before] + [(swap, f, -1) for f in before - after]
                frame = pd.DataFrame(out, columns=["swap", "feature", "value"])
                yield frame.assign(row=row, label=label)[["row", "label", "swap", "feature", "value"]]

    return observe


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    identity_terms: tuple[str, ...] = IDENTITY_TERMS,
    swap_penalty: float = 10.0,
    per_class: int = SAMPLE_PER_CLASS,
) -> Model:
    """Fit on the texts of at most ``per_class`` ids of each class in ``labels``.

    Rows without a text or a 0/1 label are left out. Without rows of both
    classes the model gives every text the same score.
    """
    sample = stored(_sample(docs, labels, doc_id, text, label, per_class), "labelled-sample")
    sizes = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return Model({}, 4.0 if bad else -4.0)
    schema = "row long, label int, swap int, feature string, value int"
    seen = stored(sample.mapInPandas(_observations(identity_terms), schema), "features")

    # Features whose share differs most between the classes, in standard deviations.
    in_bad, in_good = F.sum("label"), F.sum(1 - F.col("label"))
    share = (in_bad + in_good) / F.lit(float(bad + good))
    spread = F.sqrt(share * (1 - share) * F.lit(1 / bad + 1 / good)) + F.lit(1e-9)
    distance = F.abs(in_bad / F.lit(float(bad)) - in_good / F.lit(float(good))) / spread
    counts = seen.where("swap = 0").groupBy("feature").agg(distance.alias("distance"), F.count("*").alias("n"))
    chosen = counts.where("n >= 3 and distance >= 4").orderBy(F.desc("distance"), "feature").limit(MAX_FEATURES)
    names = [r["feature"] for r in chosen.select("feature").collect()]
    numbered = seen.sparkSession.createDataFrame(list(zip(names, range(len(names)))), "feature string, column int")
    used = seen.join(F.broadcast(numbered), "feature").select("row", "swap", "column", "value").toArrow().to_pandas()
    return _fit(used, names, sample.select("row", "label").toArrow().to_pandas(), swap_penalty)


def _fit(used: pd.DataFrame, names: list[str], rows: pd.DataFrame, swap_penalty: float, steps: int = 400) -> Model:
    """Logistic regression with equal weight for both classes and a squared penalty on swap changes (Adam)."""
    labels = rows.drop_duplicates("row").set_index("row")["label"]
    texts = used[used["swap"] == 0].drop_duplicates(["row", "column"])
    at, of = labels.index.get_indexer(texts["row"]), texts["column"].to_numpy()
    y = labels.to_numpy(float)
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum()))
    swaps = used[used["swap"] > 0]
    pair = swaps.groupby(["row", "swap"]).ngroup().to_numpy()
    pairs, changed = (pair.max() + 1 if len(pair) else 0), swaps["column"].to_numpy()
    sign = swaps["value"].to_numpy(float)

    n = len(names)
    w = np.zeros(n + 1)  # the last is the bias
    first, second = np.zeros(n + 1), np.zeros(n + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(at, w[of], len(y)) + w[n]
        error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        slope = np.append(np.bincount(of, error[at], n) + 1e-4 * w[:n], error.sum())
        if pairs:
            change = np.bincount(pair, sign * w[changed], pairs)
            slope[:n] += swap_penalty / pairs * np.bincount(changed, sign * change[pair], n)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(names, w[:n].tolist())), float(w[n]))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability (0 to 1) that a text is toxic; NULL and empty texts get the model's base score."""

    @F.pandas_udf("double")
    def toxic(texts: pd.Series) -> pd.Series:
        weights, known = model.weights, {}
        margins = []
        for one in texts:
            met: set[str] = set()
            for word in set(_WORD.findall((one or "").lower())):
                found = known.get(word)
                if found is None:
                    if len(known) > 200_000:
                        known.clear()
                    found = known[word] = tuple(f for f in _features({word}) if f in weights)
                if found:
                    met.update(found)
            margins.append(model.bias + sum(weights[f] for f in sorted(met)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return docs.withColumn(name, toxic(F.col(text)))

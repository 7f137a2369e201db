"""Language of a text from hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector binds its
letters by element-wise product, each rotated by its place, and a text's
vector bundles (sums) the vectors of all its trigrams.  A language's prototype
is the bundle of all its training texts, and a text gets the language whose
prototype has the largest cosine.

Bundling is linear, so prototypes come from trigram counts that Spark sums
over the whole training set; only those sums, bounded by the alphabet and the
number of languages, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import per_worker

UNDETERMINED = "und"
DIMENSIONS = 1024
SEED = 7
# A blank, a to z, and 21 symbols that all other letters share by code point.
SYMBOLS = 48
_BLANK = 0


class Profiles:
    """The symbols of all characters and the vectors of all trigrams."""

    def __init__(self) -> None:
        self.symbols = np.zeros(0x110000, np.uint8)
        for code in range(0x110000):
            char = chr(code)
            if char.isalpha():
                low = ord(char.lower()[0])
                self.symbols[code] = low - 96 if low < 0x80 else 27 + low % 21
        letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
        self.vectors = (first[:, None, None] * second[None, :, None] * letters).reshape(-1, DIMENSIONS)

    def counts(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """(trigram codes, how often); both empty when the text has no letter.  Runs of blanks count once."""
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        line = self.symbols[codes]
        if not line.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        line = np.concatenate([[_BLANK], line, [_BLANK]]).astype(np.int64)
        line = line[np.r_[True, (line[1:] != _BLANK) | (line[:-1] != _BLANK)]]
        tally = np.bincount((line[:-2] * SYMBOLS + line[1:-1]) * SYMBOLS + line[2:])
        met = np.flatnonzero(tally)
        return met, tally[met]

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sum of the trigrams' vectors, each as often as counted."""
        total = np.zeros(DIMENSIONS, np.float32)
        for part in range(0, len(trigrams), 4096):
            vectors = self.vectors[trigrams[part : part + 4096]].astype(np.float32)
            total += counts[part : part + 4096].astype(np.float32) @ vectors
        return total


def _profiles() -> Profiles:
    return per_worker("letter-profiles", Profiles)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, their unit prototypes) from every row whose language is known.

    Each task adds up its rows' trigrams per language before anything moves.
    """

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiles, sums = _profiles(), {}
        for batch in batches:
            for one, of in zip(batch["text"], batch["lang"]):
                trigrams, counts = profiles.counts(one)
                if len(trigrams):
                    row = sums.setdefault(of, np.zeros(SYMBOLS**3, np.int64))
                    row[trigrams] += counts
        for of, row in sums.items():
            met = np.flatnonzero(row)
            yield pd.DataFrame({"lang": of, "trigram": met, "n": row[met]})

    known = docs.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    sums = known.mapInPandas(tally, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n"))
    profiles, found = _profiles(), sums.toArrow().to_pandas()
    names, rows = [], []
    for name, part in sorted(found.groupby("lang"), key=lambda x: x[0]):
        vector = profiles.bundle(part["trigram"].to_numpy(), part["n"].to_numpy())
        names.append(name)
        rows.append(vector / max(np.linalg.norm(vector), 1e-9))
    return names, np.array(rows, np.float32).reshape(len(rows), DIMENSIONS)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1).

    NULL, empty and letterless texts, and all texts if no language was
    learned, are ``und`` with score 0.  Ties go to the name that sorts first.
    """
    names, prototypes = model

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        profiles, out = _profiles(), []
        for one in texts:
            trigrams, counts = profiles.counts(one)
            if not len(trigrams) or not names:
                out.append((UNDETERMINED, 0.0))
                continue
            vector = profiles.bundle(trigrams, counts)
            cosines = prototypes @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(np.argmax(cosines))
            out.append((names[best], float(np.clip(cosines[best], 0.0, 1.0))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"), predict(F.col(text)).alias("found"))
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns], "found.lang_pred", "found.score")

"""Values of the model and report jobs against plain recomputations on the small tables."""

import numpy as np
import pandas as pd
import pytest

from meridian.operators import evaluation
from meridian.sources.tables import read_table


def auc(label, score):
    ranks = pd.Series(score).rank().to_numpy()
    ones = np.asarray(label) == 1
    n = ones.sum()
    return (ranks[ones].sum() - n * (n + 1) / 2) / (n * (len(ranks) - n))


def f1(label, said):
    label, said = np.asarray(label) == 1, np.asarray(said) == 1
    return 2 * (label & said).sum() / (label.sum() + said.sum())


@pytest.mark.parametrize("buckets", [1, 7])
def test_roc_curve_keeps_only_bends(spark, buckets):
    """Neighbouring thresholds fall into different buckets; ties, long straight stretches and a one-class model."""
    rng = np.random.default_rng(5)
    score = np.round(rng.random(400), 2)
    label = (rng.random(400) < np.where(score > 0.5, 1.0, 0.3)).astype(int)
    rows = [("m", float(s), int(y)) for s, y in zip(score, label)] + [("one", 0.5, 1), ("one", 0.4, 1)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", buckets)
    try:
        found = evaluation.roc_curve(spark.createDataFrame(rows, "k string, probability double, actual_value int"), ["k"]).orderBy("point").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    points = [(None, 0, 0)]
    for t in sorted(set(score), reverse=True):
        points.append((t, int(((score >= t) & (label == 0)).sum()), int(((score >= t) & (label == 1)).sum())))
    kept = [
        p for i, p in enumerate(points) if i in (0, len(points) - 1)
        or (p[1] - points[i - 1][1]) * (points[i + 1][2] - p[2]) != (p[2] - points[i - 1][2]) * (points[i + 1][1] - p[1])
    ]
    n1 = label.sum()
    want = [("m", i, t, fp / (400 - n1), tp / n1) for i, (t, fp, tp) in enumerate(kept)]
    assert [tuple(r) for r in found] == [(k, i, t, pytest.approx(x), pytest.approx(y)) for k, i, t, x, y in want]


def same(a, b):
    return a == pytest.approx(b) if isinstance(b, float) else a == b

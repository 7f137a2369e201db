"""Running totals in key order agree with a plain cumulative sum, whatever the bucketing."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from meridian.operators.ordering import running_totals


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot key holding most rows, a few small keys, a single-value key and repeated scores.
    for key, n in (("hot", 3000), ("a", 40), ("b", 5), ("single", 1)):
        for i in range(n):
            rows.append((key, float(rng.choice([0.1, 0.2, 0.2, 0.35]) if key == "b" else rng.random()), rng.randint(0, 3)))
    return rows


@pytest.mark.parametrize("buckets", [1, 7, 1024])
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_match_cumsum(spark, buckets, descending):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v double, c int").groupBy("k", "v").sum("c").withColumnRenamed("sum(c)", "c")
    got = running_totals(df.repartition(5), ["k"], "v", ["c"], descending=descending, buckets=buckets).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "v", "c"]).groupby(["k", "v"], as_index=False)["c"].sum()
    pdf = pdf.sort_values(["k", "v"], ascending=[True, not descending])
    pdf["want"] = pdf.groupby("k")["c"].cumsum()
    merged = got.merge(pdf, on=["k", "v"])
    assert len(merged) == len(pdf) == len(got)
    assert (merged["cum_c"] == merged["want"]).all()


def test_exact_percentiles_match_numpy(spark):
    import numpy as np

    from meridian.operators.ordering import exact_percentiles

    rows = _rows()
    rows += [("a", None, 1), ("nan", float("nan"), 1), ("nulls", None, 1)]
    df = spark.createDataFrame(rows, "k string, v double, c int").repartition(6)
    probs = (0.0, 0.2, 0.33, 0.5, 0.85, 0.99, 1.0)
    got = {r.k: r.percentiles for r in exact_percentiles(df, ["k"], "v", probs, buckets=16).collect()}
    # Keys without a usable value have no row.
    assert set(got) == {"hot", "a", "b", "single"}
    for key, values in got.items():
        sample = [v for k, v, _ in rows if k == key and v is not None]
        want = np.percentile(sample, [100 * p for p in probs])
        assert values == pytest.approx(list(want), rel=1e-12, abs=1e-15)


def test_buckets_stay_balanced_beside_an_extreme_value(spark):
    from meridian.operators.ordering import range_buckets

    rows = [("k", float(i), 1) for i in range(4000)] + [("k", 1e12, 1), ("k", float("inf"), 1)]
    df = spark.createDataFrame(rows, "k string, v double, c int").repartition(5)
    sizes = [r["count"] for r in range_buckets(df, ["k", "v"], 8).groupBy("_b").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / 8
    got = {r.v: r.cum_c for r in running_totals(df, ["k"], "v", ["c"], buckets=8).collect()}
    assert got == {v: i + 1 for i, (_, v, _) in enumerate(rows)}

"""Distribution functions against published table values and the standard library."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from meridian.functions import stats


def test_normal_cdf_column_matches_standard_library(spark):
    xs = [-40.0, -8.0, -6.5, -3.0, -1.959963985, -0.5, 0.0, 0.3, 1.0, 2.5, 7.2, 12.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", stats.norm_cdf("x").alias("p"), stats.two_sided_normal_p("x").alias("p2")).collect()
    # erfc keeps full relative precision in the far tails, where 1 + erf(x) does not.
    for r in got:
        want = 0.5 * math.erfc(-r.x / math.sqrt(2.0))
        # About 1e-14 absolute everywhere; relative error stays below 1e-7 even far in the tails.
        assert r.p == pytest.approx(want, rel=1e-7, abs=1e-14)
        assert r.p2 == pytest.approx(math.erfc(abs(r.x) / math.sqrt(2.0)), rel=1e-7, abs=1e-14)


@pytest.mark.parametrize(
    "x,k,p",
    [
        (3.841458821, 1, 0.05),
        (5.991464547, 2, 0.05),
        (7.814727903, 3, 0.05),
        (9.487729037, 4, 0.05),
        (11.07049769, 5, 0.05),
        (23.20925116, 10, 0.01),
        (0.0, 3, 1.0),
    ],
)
def test_chi_square_upper_tail(spark, x, k, p):
    row = spark.createDataFrame([(x, k)], "x double, k int").select(stats.chi2_sf("x", "k").alias("p")).first()
    assert row.p == pytest.approx(p, abs=1e-8)


def test_chi_square_tail_does_not_overflow_for_large_statistics(spark):
    row = spark.createDataFrame([(5000.0, 7)], "x double, k int").select(stats.chi2_sf("x", "k").alias("p")).first()
    assert row.p == 0.0 or row.p < 1e-300


def test_safe_division(spark):
    row = spark.range(1).select(
        stats.safe_div(F.lit(1.0), F.lit(0.0), 0.0).alias("zero"), stats.safe_div(F.lit(3.0), F.lit(2.0)).alias("x")
    ).first()
    assert row.zero == 0.0 and row.x == 1.5

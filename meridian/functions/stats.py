"""Distribution functions as Spark Column expressions.

Spark has no ``erf``; the normal CDF here is Hart's double-precision
rational approximation (as published by G. West, "Better approximations to
cumulative normal functions", 2005), accurate to about 1e-14.  Everything
stays inside the JVM and whole-stage code generation.

Apply these functions to *named* columns (``withColumn`` first): a Column
expression that is reused several times is copied into the tree each time.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart (1968) coefficients for Phi(-|x|), |x| < 7.07 (numerator, then denominator),
# highest power first.
_HART_NUM = (
    3.52624965998911e-02,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_HART_DEN = (
    8.83883476483184e-02,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_SQRT_2PI = 2.506628274631


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def _seq1(n: Column) -> Column:
    """1..n as an array, empty when n < 1 (``sequence(1, 0)`` would count down)."""
    n = n.cast("int")
    return F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))


def _horner(coeffs, x: Column) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_lower_tail_abs(x) -> Column:
    """Phi(-|x|): the normal tail beyond |x|."""
    a = F.abs(_col(x))
    expo = F.exp(-(a * a) / 2.0)
    near = expo * _horner(_HART_NUM, a) / _horner(_HART_DEN, a)
    cf = a + F.lit(0.65)
    for k in (4.0, 3.0, 2.0, 1.0):
        cf = a + F.lit(k) / cf
    far = expo / cf / _SQRT_2PI
    return F.when(a > 37, F.lit(0.0)).when(a < 7.07106781186547, near).otherwise(far)


def norm_cdf(x) -> Column:
    """Standard normal CDF Phi(x)."""
    x = _col(x)
    tail = norm_lower_tail_abs(x)
    return F.when(x > 0, F.lit(1.0) - tail).otherwise(tail)


def two_sided_normal_p(z) -> Column:
    """2 * Phi(-|z|), the two-sided normal p-value."""
    return F.lit(2.0) * norm_lower_tail_abs(z)


def chi2_sf_1df(x) -> Column:
    """Upper tail of chi-square with one degree of freedom."""
    return F.lit(2.0) * norm_lower_tail_abs(F.sqrt(F.greatest(_col(x), F.lit(0.0))))


def chi2_sf(x, dof) -> Column:
    """Upper tail of chi-square with an integer number of degrees of freedom.

    Closed finite series (Abramowitz and Stegun 26.4.4 and 26.4.5), summed
    with ``aggregate`` in log space so large statistics do not overflow.
    ``dof`` may vary per row; it must be a column of positive integers.
    """
    x = F.greatest(_col(x), F.lit(0.0))
    k = _col(dof)
    half = x / 2.0
    # Even degrees of freedom: exp(-x/2) * sum_{i=0}^{k/2-1} (x/2)^i / i!
    even = F.aggregate(
        _seq1(F.floor(k / 2) - 1),
        F.struct(F.lit(0.0).alias("lt"), F.exp(-half).alias("s")),
        lambda acc, i: F.struct(
            (acc["lt"] + F.log(half) - F.log(i.cast("double"))).alias("lt"),
            (acc["s"] + F.exp(acc["lt"] + F.log(half) - F.log(i.cast("double")) - half)).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    # Odd: 2*Phi(-sqrt x) + sqrt(2/pi) exp(-x/2) sum_{r=1}^{(k-1)/2} x^(r-1/2) / (1*3*...*(2r-1))
    odd_terms = F.aggregate(
        _seq1(F.floor((k - 1) / 2)),
        F.struct(F.lit(0.0).alias("lt"), F.lit(0.0).alias("s")),
        lambda acc, r: F.struct(
            F.when(r == 1, F.log(x) / 2.0)
            .otherwise(acc["lt"] + F.log(x) - F.log((2 * r - 1).cast("double")))
            .alias("lt"),
            (
                acc["s"]
                + F.exp(
                    F.when(r == 1, F.log(x) / 2.0).otherwise(
                        acc["lt"] + F.log(x) - F.log((2 * r - 1).cast("double"))
                    )
                    - half
                )
            ).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    odd = chi2_sf_1df(x) + F.lit(math.sqrt(2.0 / math.pi)) * F.when(k >= 3, odd_terms).otherwise(F.lit(0.0))
    result = F.when(x <= 0, F.lit(1.0)).when(k % 2 == 0, even).otherwise(odd)
    return F.least(F.greatest(result, F.lit(0.0)), F.lit(1.0))


def approx_norm_cdf(x) -> Column:
    """The simple closed-form normal CDF .5*(1+sign(x)*sqrt(1-exp(-2x^2/pi))).

    Kept for the business-impact and segment tests, whose published p-values
    are defined with it.
    """
    x = _col(x)
    return F.lit(0.5) * (F.lit(1.0) + F.signum(x) * F.sqrt(F.lit(1.0) - F.exp(F.lit(-2.0) * x * x / math.pi)))


def approx_t_two_sided_p(t, dof) -> Column:
    """Two-sided p from the approximate t CDF: x = t*sqrt(df/(df+t^2)) when df <= 30."""
    t = _col(t)
    dof = _col(dof)
    x = F.when(dof <= 30, t * F.sqrt(dof / (dof + t * t))).otherwise(t)
    return F.lit(2.0) * (F.lit(1.0) - approx_norm_cdf(F.abs(x)))


def kolmogorov_sf(lam) -> Column:
    """Limiting Kolmogorov distribution: P(K > lam) = 2 sum (-1)^(k-1) exp(-2 k^2 lam^2)."""
    lam = _col(lam)
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.when(k % 2 == 1, F.lit(2.0)).otherwise(F.lit(-2.0)) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    return F.when(lam <= 0.0, F.lit(1.0)).otherwise(F.least(F.greatest(series, F.lit(0.0)), F.lit(1.0)))


def z_quantile(q: float) -> float:
    """Normal quantile of a parameter, evaluated once on the driver."""
    return NormalDist().inv_cdf(q)


def safe_div(num, den, default=None) -> Column:
    """num/den, or ``default`` (NULL when None) when den is 0 or NULL."""
    num, den = _col(num), _col(den)
    fallback = F.lit(default) if default is not None else F.lit(None).cast("double")
    return F.when(den.isNull() | (den == 0), fallback).otherwise(num / den)

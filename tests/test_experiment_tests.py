"""Two-arm tests on small hand-built customer rows, checked against direct formulas."""

from __future__ import annotations

import math
import statistics

import pytest
from meridian.operators import experiments

SCHEMA = "experiment_id string, experiment_group string, converted boolean, revenue double"


def _customers(spark):
    rows = []
    # e1: arm names in odd case and with spaces; a NULL outcome counts as not converted; a third arm is ignored.
    rows += [("e1", " Control", True, 10.0)] * 30 + [("e1", "control ", False, 4.0)] * 70 + [("e1", "CONTROL", None, None)] * 5
    rows += [("e1", "treatment", True, 12.0)] * 45 + [("e1", "Treatment", False, 5.0)] * 60
    rows += [("e1", "holdout", True, 100.0)] * 9
    # e2: no successes at all (a zero margin).
    rows += [("e2", "control", False, 1.0)] * 4 + [("e2", "treatment", False, 1.0)] * 3
    # e3: only one arm, so no readout.
    rows += [("e3", "control", True, 1.0)] * 3
    return spark.createDataFrame(rows, SCHEMA)


def _phi(x):
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def test_readout_matches_textbook_formulas(spark):
    got = {r.experiment_id: r for r in experiments.readout(_customers(spark)).collect()}
    assert set(got) == {"e1", "e2"}
    r = got["e1"]
    nc, sc, nt, st = 105, 30, 105, 45
    assert (r.n_control, r.n_treatment) == (nc, nt)
    pc, pt = sc / nc, st / nt
    a, b, c, d = sc, nc - sc, st, nt - st
    n = a + b + c + d
    chi2 = n * max(0.0, abs(a * d - b * c) - n / 2) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
    assert r.chi2 == pytest.approx(chi2, rel=1e-12)
    assert r.chi_p == pytest.approx(2 * _phi(-math.sqrt(chi2)), rel=1e-9)
    pool = (sc + st) / (nc + nt)
    z = (pt - pc) / math.sqrt(pool * (1 - pool) * (1 / nc + 1 / nt))
    assert r.z == pytest.approx(z, rel=1e-12)
    assert r.z_p == pytest.approx(2 * _phi(-abs(z)), rel=1e-9)
    se = math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt)
    assert r.ci_low == pytest.approx(pt - pc - 1.959963984540054 * se, rel=1e-9)
    assert r.ci_high == pytest.approx(pt - pc + 1.959963984540054 * se, rel=1e-9)
    assert r.relative_lift == pytest.approx((pt - pc) / pc)
    assert r.power == pytest.approx(_phi(abs(pt - pc) * math.sqrt(((nc + nt) / 2) / 2) - 1.959963984540054), rel=1e-9)
    zero = got["e2"]
    assert (zero.chi2, zero.chi_p, zero.z, zero.relative_lift) == (0.0, 1.0, 0.0, 0.0)

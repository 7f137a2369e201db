"""Daily-series windows, smoothing and cash-flow arithmetic against plain Python loops."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from meridian.operators import finance, timeseries


def _series(spark, values_by_key):
    rows = []
    start = dt.date(2026, 8, 3)
    for key, values in values_by_key.items():
        rows += [(key, start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    daily = spark.createDataFrame(rows, "experiment_id string, day date, value double")
    return timeseries.index_series(daily, "experiment_id")


def _values():
    rng = random.Random(5)
    jump = [100 + rng.gauss(0, 3) for _ in range(33)] + [200 + rng.gauss(0, 3) for _ in range(7)]
    spikes = [50 + rng.gauss(0, 1) for _ in range(30)]
    spikes[12] = 120.0
    short = [float(v) for v in range(14)]  # the shortest series analysed
    return {"jump": jump, "spikes": spikes, "short": short, "too_short": [1.0] * 13}


def test_change_points_match_loop(spark):
    values = _values()
    got = {(r.experiment_id, r.day) for r in timeseries.change_points(_series(spark, values)).collect()}
    want = set()
    start = dt.date(2026, 8, 3)
    for key, v in values.items():
        n = len(v)
        if n < 14:
            continue
        w, sd = min(7, n // 4), statistics.pstdev(v)
        for i in range(w, n - w):
            delta = statistics.mean(v[i : i + w]) - statistics.mean(v[i - w : i])
            if abs(delta) > 2 * sd:
                want.add((key, start + dt.timedelta(days=i)))
    assert got == want
    assert any(k == "jump" for k, _ in got)


def test_anomalies_match_loop(spark):
    values = _values()
    got = {(r.experiment_id, r.day): r for r in timeseries.anomalies(_series(spark, values)).collect()}
    want = {}
    start = dt.date(2026, 8, 3)
    for key, v in values.items():
        n = len(v)
        if n < 14:
            continue
        w = min(7, n // 3)
        for i in range(n):
            win = v[max(0, i - w) : i + w + 1]
            m, sd = statistics.mean(win), statistics.pstdev(win)
            if sd > 0 and abs(v[i] - m) / sd > 2.5:
                want[(key, start + dt.timedelta(days=i))] = m
    assert set(got) == set(want)
    for k, m in want.items():
        assert got[k].expected == pytest.approx(m, rel=1e-12)
    assert ("spikes", start + dt.timedelta(days=12)) in got


def test_exp_smoothing_is_the_recurrence(spark):
    values = _values()
    got = {(r.experiment_id, r.idx): r.smoothed for r in timeseries.exp_smoothing(_series(spark, values)).collect()}
    for key, v in values.items():
        if len(v) < 14:
            assert not any(k == key for k, _ in got)
            continue
        s = v[0]
        for i, y in enumerate(v):
            s = y if i == 0 else 0.3 * y + 0.7 * s
            assert got[(key, i)] == pytest.approx(s, rel=1e-12)


FLOWS = "experiment_id string, day int, net double"


def _irr_loop(flows):
    last = max(d for d, _ in flows)

    def npv(r):
        # NPV times (1+r)^last: same sign, and no underflow near r = -1.
        return sum(f * (1 + r) ** (last - d) for d, f in flows)

    lo, hi = -0.99, 1.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if (npv(mid) > 0) == (npv(lo) > 0):
            lo = mid
        else:
            hi = mid
    return 100 * min(max((1 + lo) ** 365 - 1, -99.0), 1000.0)


def test_npv_and_irr_match_loops(spark):
    cases = {
        "pays": [(0, -1000.0)] + [(d, 4.0) for d in range(1, 365)],
        "loses": [(0, -1000.0)] + [(d, 1.0) for d in range(1, 365)],
        "only_costs": [(0, -10.0), (30, -10.0)],
    }
    rows = [(k, d, f) for k, fl in cases.items() for d, f in fl]
    flows = spark.createDataFrame(rows, FLOWS)
    npv = {r.experiment_id: r.npv for r in finance.npv(flows).collect()}
    irr = {r.experiment_id: r.irr_pct for r in finance.irr(flows).collect()}
    for k, fl in cases.items():
        assert npv[k] == pytest.approx(sum(f / 1.08 ** (d / 365) for d, f in fl), rel=1e-12)
    assert irr["pays"] == pytest.approx(_irr_loop(cases["pays"]), rel=1e-6)
    assert irr["loses"] == pytest.approx(_irr_loop(cases["loses"]), rel=1e-6)
    assert irr["loses"] < 0 < irr["pays"]
    assert irr["only_costs"] == 0.0
    assert math.isfinite(irr["pays"])


COSTS = ("cost_id long, experiment_id string, category string, description string, currency string, amount double, "
         "allocation_percentage double, is_recurring boolean, frequency_days int")
STREAMS = ("stream_id long, experiment_id string, stream_name string, baseline_revenue double, uplift_revenue double, ci_low double, "
           "ci_high double, time_to_realize_days int, revenue_duration_days int, attribution_model string, currency string")


def test_roi_interval_exact_without_uncertainty_and_centred_with_it(spark):
    costs = spark.createDataFrame(
        [(1, "fixed", "infra", "setup", "USD", 10000.0, 0.5, False, None), (2, "wide", "infra", "setup", "USD", 10000.0, 1.0, False, None)],
        COSTS,
    )
    streams = spark.createDataFrame(
        [
            (1, "fixed", "a", 0.0, 6000.0, 6000.0, 6000.0, 0, 365, "direct", "USD"),
            (2, "fixed", "b", 0.0, 1500.0, 1500.0, 1500.0, 0, 365, "direct", "USD"),
            (3, "wide", "c", 0.0, 20000.0, 12000.0, 28000.0, 0, 365, "direct", "USD"),
        ],
        STREAMS,
    )
    got = {r.experiment_id: r for r in finance.roi_interval(costs, streams).collect()}
    # No uncertainty: every draw is the uplift, so both ends equal the plain ROI.
    assert got["fixed"].roi_p025 == pytest.approx(100 * (7500 - 5000) / 5000)
    assert got["fixed"].roi_p975 == pytest.approx(100 * (7500 - 5000) / 5000)
    # Normal(20000, 4000): the 95% range of ROI is about 100*(20000 -/+ 1.96*4000 - 10000)/10000.
    wide = got["wide"]
    assert wide.roi_p025 == pytest.approx(100 * (20000 - 1.96 * 4000 - 10000) / 10000, abs=8.0)
    assert wide.roi_p975 == pytest.approx(100 * (20000 + 1.96 * 4000 - 10000) / 10000, abs=8.0)
    # Draws are seeded by key, so a rerun gives the same interval.
    again = {r.experiment_id: r for r in finance.roi_interval(costs, streams).collect()}
    assert (again["wide"].roi_p025, again["wide"].roi_p975) == (wide.roi_p025, wide.roi_p975)

"""ROC and PR points and the daily stopping looks against plain Python loops."""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from meridian.operators import evaluation
from meridian.plans import experiments as experiment_jobs

SCORED = "model_version string, probability double, actual_value int"


def _scored_rows():
    rng = random.Random(31)
    rows = []
    for model, n in (("m1", 400), ("m2", 60)):
        for _ in range(n):
            y = int(rng.random() < 0.35)
            rows.append((model, round(rng.betavariate(3 if y else 2, 2 if y else 3), 1), y))  # coarse scores: many ties
    rows += [("one_class", 0.4, 1), ("one_class", 0.7, 1)]
    return rows


def _points(rows, model):
    scored = [(p, y) for m, p, y in rows if m == model]
    pos = sum(y for _, y in scored)
    neg = len(scored) - pos
    out = []
    for t in sorted({p for p, _ in scored}, reverse=True):
        tp = sum(1 for p, y in scored if p >= t and y == 1)
        fp = sum(1 for p, y in scored if p >= t and y == 0)
        out.append((t, tp, fp))
    return pos, neg, out


def test_roc_curve_matches_loop(spark):
    rows = _scored_rows()
    got = evaluation.roc_curve(spark.createDataFrame(rows, SCORED), ["model_version"]).collect()
    assert {r.model_version for r in got} == {"m1", "m2"}
    for model in ("m1", "m2"):
        pos, neg, pts = _points(rows, model)
        full = [(None, 0, 0)] + pts
        kept = []
        for i, (t, tp, fp) in enumerate(full):
            if 0 < i < len(full) - 1:
                (_, ptp, pfp), (_, ntp, nfp) = full[i - 1], full[i + 1]
                if (fp - pfp) * (ntp - tp) - (tp - ptp) * (nfp - fp) == 0:
                    continue
            kept.append((t, fp / neg, tp / pos))
        mine = sorted((r.point, r.threshold, r.fpr, r.tpr) for r in got if r.model_version == model)
        assert [m[0] for m in mine] == list(range(len(kept)))
        for (_, t, f, r), (wt, wf, wr) in zip(mine, kept):
            assert t == wt and f == pytest.approx(wf) and r == pytest.approx(wr)


def test_pr_curve_matches_loop(spark):
    rows = _scored_rows()
    got = evaluation.pr_curve(spark.createDataFrame(rows, SCORED), ["model_version"]).collect()
    for model in ("m1", "m2", "one_class"):
        pos, _, pts = _points(rows, model)
        want = []
        for t, tp, fp in pts:
            want.append((t, tp / (tp + fp), tp / pos))
            if tp == pos:
                break
        want.append((None, 1.0, 0.0))
        mine = sorted((r.point, r.threshold, r.precision, r.recall) for r in got if r.model_version == model)
        assert [m[0] for m in mine] == list(range(len(want)))
        for (_, t, p, r), (wt, wp, wr) in zip(mine, want):
            assert t == wt and p == pytest.approx(wp) and r == pytest.approx(wr)


def _phi(x):
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _decision(nc, nt, sc, st, days, cap=10_000):
    pc = sc / nc if nc else 0.0
    pt = st / nt if nt else 0.0
    lift = pt - pc
    a, b, c, d = sc, nc - sc, st, nt - st
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    chi2 = n * max(0.0, abs(a * d - b * c) - n / 2) ** 2 / margins if margins > 0 else 0.0
    p = 2 * _phi(-math.sqrt(chi2)) if chi2 > 0 else 1.0
    power = _phi(abs(lift) * math.sqrt((nc + nt) / 2 / 2) - 1.959963984540054)
    ci_high = lift + 1.959963984540054 * math.sqrt(pc * (1 - pc) / nc + pt * (1 - pt) / nt) if nc and nt else None
    small, large = min(nc, nt), max(nc, nt)
    significant = p < 0.025
    adequate = small >= 100 and days >= 7
    if (lift < -0.05 and significant) or (ci_high is not None and ci_high < -0.05):
        decision = "harmful_effect"
    elif significant and adequate:
        decision = "significance_reached"
    elif days >= 28:
        decision = "maximum_duration"
    elif large >= cap:
        decision = "maximum_sample_size"
    elif adequate and (power < 0.2 or abs(lift) < 0.01 or max(0, cap - large) < 0.1 * cap):
        decision = "futility_detected"
    elif small > 0.8 * cap and power < 0.3:
        decision = "insufficient_power"
    else:
        decision = "continue"
    return p, power, decision


def test_daily_stopping_looks_match_loop(spark, odd_dir):
    got = {(r.experiment_id, r.look_date): r for r in experiment_jobs.daily_stopping_looks(spark, odd_dir).collect()}
    cust = pd.read_parquet(f"{odd_dir}/customer_outcomes.parquet")
    cust["arm"] = cust["experiment_group"].str.strip().str.lower()
    cust = cust[cust["arm"].isin(["control", "treatment"])]
    exps = pd.read_parquet(f"{odd_dir}/experiments.parquet").set_index("experiment_id")
    want = {}
    for exp_id, rows in cust.groupby("experiment_id"):
        if exp_id not in exps.index:
            continue
        start = exps.loc[exp_id, "start_date"]
        start = start.tz_localize("UTC") if start.tzinfo is None else start.tz_convert("UTC")
        observed = rows["observed_at"].dt.tz_convert("UTC") if rows["observed_at"].dt.tz else rows["observed_at"].dt.tz_localize("UTC")
        day = start.date()
        last = observed.max().date()
        while day <= last:
            end = pd.Timestamp(day + dt.timedelta(days=1), tz="UTC")
            seen = rows[observed < end]
            won = seen["converted"].eq(True)  # a missing outcome is no success
            nc, nt = int((seen["arm"] == "control").sum()), int((seen["arm"] == "treatment").sum())
            sc = int(((seen["arm"] == "control") & won).sum())
            st = int(((seen["arm"] == "treatment") & won).sum())
            days = int((end - start).total_seconds() // 86400)
            want[(exp_id, day)] = (nc, nt, days, *_decision(nc, nt, sc, st, days))
            day += dt.timedelta(days=1)
    assert set(got) == set(want)
    for key, (nc, nt, days, p, power, decision) in want.items():
        r = got[key]
        assert (r.n_control, r.n_treatment, r.days, r.decision) == (nc, nt, days, decision), key
        assert r.p_value == pytest.approx(p, abs=1e-9) and r.power == pytest.approx(power, abs=1e-9)

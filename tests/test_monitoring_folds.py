"""Trigger cooldown and AUC against plain Python folds over hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from meridian.operators import evaluation, triggers

FIRINGS = "model_id string, instance_id string, ts timestamp, trigger_type string, severity string, rule_order int"


def _fold(firings, hours=6):
    rank = triggers.SEVERITY_RANK
    out = []
    by_model = {}
    for f in sorted(firings, key=lambda f: (f[0], f[2], f[5], f[1])):
        by_model.setdefault(f[0], []).append(f)
    for model, fs in by_model.items():
        last, active = None, 0
        for f in fs:
            r = rank[f[4]]
            if (last is None or f[2] >= last + dt.timedelta(hours=hours)) and r > active:
                out.append((model, f[2], f[3]))
                last, active = f[2], r
    return sorted(out)


def test_cooldown_matches_sequential_fold(spark):
    rng = random.Random(17)
    kinds = [(0, "accuracy_drop", "high"), (1, "error_rate_spike", "critical"), (2, "performance_degradation", "medium"),
             (5, "latency_spike", "medium")]
    base = dt.datetime(2026, 9, 1)
    firings = []
    for model in ("m1", "m2", "m3"):
        for _ in range(60):
            order, kind, sev = rng.choice(kinds)
            ts = base + dt.timedelta(minutes=rng.randint(0, 60 * 72))
            firings.append((model, f"pod-{rng.randint(1, 3)}", ts, kind, sev, order))
    # Two rules firing at the same instant: rule order decides.
    firings.append(("m4", "pod-1", base, "latency_spike", "medium", 5))
    firings.append(("m4", "pod-1", base, "accuracy_drop", "high", 0))
    df = spark.createDataFrame(firings, FIRINGS)
    got = sorted((r.model_id, r.ts, r.trigger_type) for r in triggers.trigger_cooldown(df).collect())
    assert got == _fold(firings)


def test_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(23)
    rows = []
    for model, n in (("hot", 1500), ("small", 30)):
        for i in range(n):
            y = rng.random() < 0.3
            p = round(min(1.0, max(0.0, rng.gauss(0.6 if y else 0.4, 0.2))), 2)  # rounding makes ties
            rows.append((model, p, int(y)))
    rows.append(("small", None, 1))  # no score: left out
    rows.append(("one_class", 0.5, 1))
    df = spark.createDataFrame(rows, "model_version string, probability double, actual_value int")
    got = {r.model_version: r.auc for r in evaluation.roc_auc(df, ["model_version"]).collect()}
    assert got["one_class"] is None  # a row without an AUC
    for model in ("hot", "small"):
        pos = [p for m, p, y in rows if m == model and y == 1 and p is not None]
        neg = [p for m, p, y in rows if m == model and y == 0 and p is not None]
        wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
        assert got[model] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)

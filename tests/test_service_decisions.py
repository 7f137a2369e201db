"""Retraining queue, resource peaks, rollout, sample ratio and drift methods on rows worked out by hand or by loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from meridian.operators import experiments, finance, monitoring, releases, triggers, users

BASE = dt.datetime(2026, 9, 1)


def _at(hours: float) -> dt.datetime:
    return BASE + dt.timedelta(hours=hours)


def test_finished_retrains_reopen_the_queue(spark):
    rng = random.Random(5)
    kinds = [(0, "accuracy_drop", "high"), (1, "error_rate_spike", "critical"), (5, "latency_spike", "medium")]
    firings, events = [], []
    for model in ("hot", "b", "c"):
        for _ in range(400 if model == "hot" else 25):
            order, kind, severity = rng.choice(kinds)
            firings.append((model, "pod", _at(rng.randint(0, 400)), kind, severity, order))
        for n in range(30):
            events.append((n, model, rng.choice(["requested", "completed", "failed"]), "", _at(rng.randint(0, 400))))
    got = triggers.accepted_retraining(
        spark.createDataFrame(firings, "model_id string, instance_id string, ts timestamp, trigger_type string, severity string, rule_order int"),
        spark.createDataFrame(events, "event_id long, model_id string, action string, reason string, ts timestamp"),
    ).collect()
    steps = [(m, ts, order, kind, triggers.SEVERITY_RANK[sev]) for m, _, ts, kind, sev, order in firings]
    steps += [(m, ts, 99, "manual", 2) for _, m, action, _, ts in events if action == "requested"]
    steps += [(m, ts, -1, None, 0) for _, m, action, _, ts in events if action == "completed"]
    last, active, expected = {}, {}, []
    for m, ts, _, kind, rank in sorted(steps, key=lambda s: s[:3]):
        if kind is None:
            active[m] = 0
        elif rank > active.get(m, 0) and (m not in last or ts - last[m] >= dt.timedelta(hours=6)):
            last[m], active[m] = ts, rank
            expected.append((m, ts, kind, rank))
    assert sorted((r.model_id, r.ts, r.trigger_type, r.priority) for r in got) == sorted(expected)
    assert len(expected) > 15


def test_peaks_match_a_minute_by_minute_count(spark):
    rng = random.Random(9)
    events, holds = [], []
    for a in range(60):
        start, length, amount = rng.randint(0, 60 * 70), rng.randint(1, 60 * 30), rng.choice([0.1, 2.5, 3.0])
        events.append((2 * a, a, "allocate", "gpu", amount, BASE + dt.timedelta(minutes=start)))
        released = a % 5 != 0
        if released:
            events.append((2 * a + 1, a, "release", "gpu", amount, BASE + dt.timedelta(minutes=start + length)))
        holds.append((start, start + length if released else 10**9, amount))
    events += events[:10]
    events.append((999, 777, "release", "gpu", 5.0, BASE))
    events.append((1000, 778, "allocate", "tape", 5.0, BASE))
    df = spark.createDataFrame(events, "event_id long, allocation_id long, action string, resource_type string, amount double, ts timestamp")
    as_of = dt.datetime(2026, 9, 4, 12, tzinfo=dt.timezone.utc)
    got = {r.day: (r.peak, r.hours_over) for r in monitoring.resource_peaks(df, as_of).collect()}
    expected = {}
    for minute in range(84 * 60):
        held = [h[2] for h in holds if h[0] <= minute < h[1]]
        if held:
            day = (BASE + dt.timedelta(minutes=minute)).date()
            peak, over = expected.get(day, (0.0, 0))
            total = round(sum(held), 6)
            expected[day] = (max(peak, total), over + (total > 10.0))
    assert set(got) == set(expected)
    for day, (peak, over) in expected.items():
        assert got[day] == pytest.approx((peak, over / 60))


def test_sample_ratio_counts_each_user_once_per_arm(spark):
    rows = [("e", "control", f"u{i}") for i in range(30)] + [("e", "treatment", f"v{i} ") for i in range(10)]
    rows += [("e", "treatment", "v1"), ("e", "unknown", "x"), ("single", "control", "u1")]
    requests = spark.createDataFrame(rows + rows, "experiment_id string, arm string, user_id string")
    variants = spark.createDataFrame(
        [("e", "control", 0.5), ("e", "treatment", 0.5), ("e", "idle", 0.0), ("single", "control", 1.0)],
        "experiment_id string, name string, traffic_allocation double",
    )
    got = {r.arm: r for r in users.sample_ratio_check(requests, variants).collect()}
    assert {a: r.users for a, r in got.items()} == {"control": 30, "treatment": 10}
    assert got["control"].chi2 == pytest.approx(10.0)
    assert got["control"].p_value == pytest.approx(0.0015654, abs=1e-6)


def test_rollout_takes_the_first_reason_that_holds(spark):
    winners = {"keep": "control", "none": "treatment_z", "bad": "treatment", "slow": "treatment", "good": "treatment", "few": "treatment"}
    ids = list(winners)
    exps = spark.createDataFrame(
        [(i, "completed", '{"min_sample_size": %d}' % (50 if i == "few" else 2)) for i in ids] + [("open", "running", None)],
        "experiment_id string, status string, config string",
    )
    people = spark.createDataFrame(
        [(i, arm, False) for i in ids for arm in ("control", " Treatment") for _ in range(3)],
        "experiment_id string, experiment_group string, converted boolean",
    )
    won = spark.createDataFrame([(i, w, 0.6) for i, w in winners.items()], "experiment_id string, winner string, confidence double")
    models = {"keep": "m:1", "bad": "m:2", "slow": "m:3", "good": "m:1", "few": "m:1"}
    variants = spark.createDataFrame(
        [(n, i, winners[i], v, 1) for n, (i, v) in enumerate(models.items())],
        "group_id long, experiment_id string, name string, model_version string, ord int",
    )
    runs = spark.createDataFrame(
        [("r1", "m", 1, 0.9, BASE), ("r2", "m", 2, 0.1, BASE), ("r0", "m", 2, 0.9, _at(-1)), ("r3", "m", 3, 0.9, BASE)],
        "run_id string, model_name string, version int, q double, created_at timestamp",
    ).selectExpr("*", "q accuracy", "q f1_score", "q precision", "q recall")
    canary = spark.createDataFrame([("m:1", True), ("m:2", True), ("m:3", False)], "model_version string, passed boolean")
    out = {r.experiment_id: r for r in releases.experiment_rollout(exps, people, won, variants, runs, canary).collect()}
    assert {i: r.decision for i, r in out.items()} == {
        "keep": "keep_control", "none": "no_model", "bad": "rejected", "slow": "failed_canary", "good": "promote_to_staging",
        "few": "insufficient_data",
    }
    assert out["keep"].model_version == "m:1" and out["few"].winner is None and out["few"].model_version is None


def test_revenue_interval_leaves_out_streams_beyond_the_horizon(spark):
    streams = spark.createDataFrame(
        [("a", 365.0, 0.0, 40.0, 0, 365, "linear"), ("a", 1.0, 0.0, 900.0, 365, 30, "linear"), ("late", 1.0, 0.0, 900.0, 400, 30, "linear")],
        "experiment_id string, uplift_revenue double, ci_low double, ci_high double, time_to_realize_days int, "
        "revenue_duration_days int, attribution_model string",
    )
    got = {r.experiment_id: tuple(r)[1:] for r in finance.revenue_interval(streams).collect()}
    assert got["a"] == pytest.approx((365.0, 365 - 19.6, 365 + 19.6))
    assert got["late"] == (0.0, 0.0, 0.0)


def test_advice_is_the_last_look(spark, small_dir):
    people, exps = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("customer_outcomes", "experiments"))
    last = {}
    for r in experiments.daily_stopping_looks(people, exps).collect():
        if r.experiment_id not in last or r.look_date > last[r.experiment_id].look_date:
            last[r.experiment_id] = r
    expected = {(k, r.look_date, r.decision) for k, r in last.items() if r.n_control and r.n_treatment}
    got = experiments.stopping_advice(people, exps).collect()
    assert {(r.experiment_id, r.look_date, r.decision) for r in got} == expected
    assert all(r.stop == (r.decision != "continue") for r in got)

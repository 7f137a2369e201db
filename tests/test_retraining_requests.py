"""Accepted retraining requests and window totals against plain loops over random rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meridian.operators import labels, ordering, releases, triggers

START = datetime(2026, 8, 3, tzinfo=timezone.utc)
KINDS = [(kind, severity) for *_, kind, severity in triggers.RULES]


def accepted_by_a_loop(firings, events):
    rows = [(m, ts, order, kind, triggers.SEVERITY_RANK[severity]) for m, _, ts, kind, severity, order in firings]
    rows += [(m, ts, len(KINDS), "manual", 2) if action == "requested" else (m, ts, -1, "", 0) for m, action, ts in events if action != "failed"]
    out, state = set(), {}
    for model, ts, _, kind, rank in sorted(rows):
        last, active = state.get(model, (None, 0))
        if not rank:
            state[model] = last, 0
        elif rank > active and (last is None or ts - last >= timedelta(hours=6)):
            state[model] = ts, rank
            out.add((model, ts, kind, rank))
    return out


@pytest.mark.parametrize("hours, finished", [(200, 6), (30, 12), (300, 0)])
def test_accepted_requests_equal_a_loop(spark, hours, finished):
    """One model has nearly all triggers; in one case its retrains follow each other within the cooldown."""
    rng = random.Random(hours)

    def at():
        return START + timedelta(minutes=rng.randrange(0, hours * 60, 10))

    firings = []
    for i in range(600):
        order = rng.choice([0, 2, 2, 3, 5, 5, 5, 1])
        firings.append(("hot" if i % 20 else f"m{i % 3}", f"i{i % 7}", at(), *KINDS[order], order))
    events = [("hot", "completed", at()) for _ in range(finished)] + [("m0", "completed", at()), ("never", "completed", at())]
    events += [("hot", action, at()) for action in ("requested", "failed") * 3] + [("new", "requested", at())]
    found = triggers.accepted_retraining(
        spark.createDataFrame(firings, "model_id string, instance_id string, ts timestamp, trigger_type string, severity string, rule_order int"),
        spark.createDataFrame(events, "model_id string, action string, ts timestamp"),
    )
    rows = [(r.model_id, r.ts.astimezone(timezone.utc), r.trigger_type, r.priority) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == accepted_by_a_loop(firings, events)


def test_queue_counts_labelled_rows_in_each_window(spark):
    day = [START + timedelta(days=d) for d in range(60)]
    accepted = [("m", day[40], "data_drift", "high", 3), ("m", day[45], "latency_spike", "medium", 2), ("other", day[5], "manual", "medium", 2)]
    labelled = [("m", day[d], 1) for d in range(60)] + [("m", day[20], None), ("m", day[10] - timedelta(microseconds=1), 0)]
    found = triggers.retraining_queue(
        spark.createDataFrame(accepted, "model_id string, ts timestamp, trigger_type string, severity string, priority int"),
        spark.createDataFrame(labelled, "model_version string, ts timestamp, actual_value int"),
    )
    rows = {(r.model_id, r.ts.astimezone(timezone.utc)): (r.training_rows, r.options) for r in found.collect()}
    assert rows == {("m", day[40]): (31, ["drift_adaptation"]), ("m", day[45]): (31, []), ("other", day[5]): (0, [])}


@pytest.mark.parametrize("step", [None, 1, 7, 1000])
def test_window_totals_equal_a_loop(spark, step):
    rng = random.Random(2)
    rows = [(rng.choice(["hot", "hot", "hot", "cold", None]), rng.randrange(50), rng.choice([1, 2, None])) for _ in range(300)]
    windows = [(k, i, i + rng.randrange(-1, 40)) for k in ("hot", "cold", "absent") for i in range(0, 50, 7)] * 2
    found = ordering.window_totals(
        spark.createDataFrame(rows, "k string, at long, v long"), spark.createDataFrame(windows, "k string, a long, b long"),
        ["k"], "at", "a", "b", ["v"], step,
    )
    want = [(k, a, b, sum(v or 0 for key, at, v in rows if key == k and a <= at <= b)) for k, a, b in windows]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_queue_sorts_only_rows_near_the_ends_of_windows(spark, monkeypatch):
    accepted = [("m", START + timedelta(days=40), "data_drift", "high", 3)]
    # A request every minute for 50 days, all of one model.
    labelled = spark.range(50 * 1440).select(
        F.lit("m").alias("model_version"), (F.lit(START) + F.make_dt_interval(mins=F.col("id"))).alias("ts"), F.lit(1).alias("actual_value")
    )
    sorted_rows, buckets = [], ordering.range_buckets
    monkeypatch.setattr(ordering, "range_buckets", lambda df, *more: sorted_rows.append(df.count()) or buckets(df, *more))
    found = triggers.retraining_queue(
        spark.createDataFrame(accepted, "model_id string, ts timestamp, trigger_type string, severity string, priority int"), labelled
    )
    assert [r["training_rows"] for r in found.collect()] == [30 * 1440 + 1]
    assert sorted_rows[0] <= 50 * 24 + 2 * 60 + 2


def test_look_backs_need_few_shuffles(spark):
    metrics = ", ".join(f"{rule[0]} double" for rule in triggers.RULES)
    fired = triggers.retraining_triggers(spark.createDataFrame([], f"model_id string, instance_id string, ts timestamp, {metrics}"))
    plan = fired._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("Exchange hashpartitioning") <= 8


def test_look_back_means_with_many_instances_in_a_minute(spark):
    """Windows begin and end inside minutes and cross midnight; metrics may be missing."""
    rng = random.Random(4)
    rows = {}
    for _ in range(900):
        ts = START + timedelta(hours=rng.choice([20, 23, 25]), minutes=rng.randrange(4), microseconds=rng.choice([0, 1, 10**7, rng.randrange(6 * 10**7)]))
        rows[f"i{rng.randrange(40)}", ts] = [rng.choice([None, rng.random()]) for _ in range(6)]
    metrics = sorted({rule[0] for rule in triggers.RULES})
    schema = "model_id string, instance_id string, ts timestamp, " + ", ".join(f"{m} double" for m in metrics)
    found = triggers.retraining_triggers(spark.createDataFrame([("m", *key, *v) for key, v in rows.items()], schema)).collect()
    want = {}
    for (instance, ts), values in rows.items():
        def recent(hours):
            return [v for (_, t), v in rows.items() if ts - timedelta(hours=hours) < t <= ts]

        for metric, test, limit, hours, least, kind, _ in triggers.RULES:
            value, near = values[metrics.index(metric)], recent(hours)
            known = [v[metrics.index(metric)] for v in near if v[metrics.index(metric)] is not None]
            if value is None or len(near) < 3 or len(recent(24)) < least:
                continue
            mean = sum(known) / len(known)
            if (mean - value if test == "drop" else value) > limit:
                want[instance, ts, kind] = mean
    got = {(r.instance_id, r.ts.astimezone(timezone.utc), r.trigger_type): r.baseline for r in found}
    assert want and got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)


def test_canary_compares_within_the_served_window(spark):
    day = [START + timedelta(days=d) for d in range(10)]
    requests = [("a:b:2", 200, 5.0, day[2]), ("a:b:2", 200, 7.0, day[4]), ("a:b:1", 200, 5.0, day[0]), ("x", 200, None, day[1]), ("a:b:2", 500, 1.0, day[9])]
    labelled = [("a:b:1", day[d], 1, int(d in (2, 3))) for d in range(10)] + [("a:b:2", day[3], 1, 1)]
    runs = [("a:b", 1, "Production"), ("a:b", 0, "Production"), ("a:b", 2, "Staging")]
    found = releases.canary_check(
        spark.createDataFrame(requests, "model_version string, status_code int, latency_ms double, ts timestamp"),
        spark.createDataFrame(labelled, "model_version string, ts timestamp, prediction int, actual_value int"),
        spark.createDataFrame(runs, "model_name string, version int, stage string"),
    )
    rows = {r.model_version: (r.production_version, r.accuracy, r.production_accuracy, r.passed) for r in found.collect()}
    assert rows == {"a:b:2": ("a:b:1", 1.0, pytest.approx(2 / 3), True), "a:b:1": ("a:b:1", 0.2, 0.0, True), "x": (None, None, None, False)}


def test_retraining_effect_is_judged_between_retrainings(spark):
    day = [START + timedelta(days=d) for d in range(40)]
    events = [(1, "m", "completed", day[10]), (2, "m", "completed", day[13]), (3, "m", "failed", day[11]), (4, "new", "completed", day[5])]
    # Wrong before the first retraining, right after it, and one row at its very time.
    rows = [("m", day[10] + timedelta(hours=h), 1, int(h >= 0)) for h in range(-100, 100)]
    found = labels.retraining_effect(
        spark.createDataFrame(events, "event_id long, model_id string, action string, ts timestamp"),
        spark.createDataFrame(rows + [("m", day[9], None, 1)], "model_version string, ts timestamp, prediction int, actual_value int"),
    )
    got = {r.event_id: (r.rows_before, r.rows_after, r.change, r.p_value and round(r.p_value, 3), r.effect) for r in found.collect()}
    assert got == {1: (100, 72, 1.0, 0.0, "improved"), 2: (72, 28, 0.0, 1.0, "unclear"), 4: (0, 0, None, None, "unclear")}

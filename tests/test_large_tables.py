"""Work per task and passes over the input stay bounded, however many rows there are."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meridian.operators import history, triggers

START = datetime(2026, 9, 1, tzinfo=timezone.utc)


def _counted(df, column):
    """``df`` and a counter of how often its rows are computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    kind = df.schema[column].dataType
    return df.withColumn(column, F.udf(count, kind).asNondeterministic()(column)), seen


def test_snapshots_of_a_task_are_bounded(spark, monkeypatch):
    # Made-up snapshots: one a minute, every tenth with a high error rate.
    rows = [("m", "pod", START + timedelta(minutes=i), 0.9, 0.5 if i % 10 == 0 else 0.01, 0.9, 0.0, 0.0, 10.0) for i in range(200)]
    metrics = "accuracy double, error_rate double, f1_score double, data_drift_score double, concept_drift_score double, latency_p95 double"
    snapshots = spark.createDataFrame(rows, f"model_id string, instance_id string, ts timestamp, {metrics}")
    monkeypatch.setattr(triggers, "TASK_ROWS", 5, raising=False)
    fired = triggers.retraining_triggers(snapshots)
    assert fired.rdd.getNumPartitions() >= 40
    assert sorted(r["ts"].minute + 60 * r["ts"].hour for r in fired.collect()) == list(range(30, 200, 10))


@pytest.mark.parametrize("limit, spread", [(10_000, 0), (50, 1)])
def test_only_frequent_users_are_spread_over_tasks(spark, monkeypatch, limit, spread):
    # Made-up requests, one an hour: every second one of a busy user, the others of ten users or of none.
    users = ["busy" if i % 2 else None if i % 20 == 0 else f" u{i % 20}" for i in range(200)]
    rows = [(i, START + timedelta(hours=i), START + timedelta(hours=i), u, 200, 0.5) for i, u in enumerate(users)]
    requests = spark.createDataFrame(
        rows * 2, "request_id long, ts timestamp, logged_at timestamp, user_id string, status_code int, probability double"
    )
    blank = {c: F.lit(None).cast("string") for c in ("experiment_id", "model_version", "arm")}
    numbers = {c: F.lit(1.0) for c in ("prediction", "loan_amount", "income", "credit_score", "debt_to_income", "employment_years")}
    told = [(i, i, float(i % 3 == 0), START + timedelta(hours=i, minutes=30)) for i in range(200)]
    feedback = spark.createDataFrame(told, "feedback_id long, request_id long, actual_value double, received_at timestamp")
    calls, buckets = [], history.range_buckets
    monkeypatch.setattr(history, "USER_REQUESTS", limit, raising=False)
    monkeypatch.setattr(history, "range_buckets", lambda *given: calls.append(given) or buckets(*given))
    found = history.training_set(requests.withColumns(blank | numbers), feedback).collect()
    assert len(calls) == spread
    earlier = {i: [j for j in range(i) if users[j] == users[i]] for i in range(200)}
    assert {r["request_id"]: (r["prior_requests"], r["known_outcomes"], r["known_defaults"]) for r in found} == {
        i: (len(e), len(e), sum(j % 3 == 0 for j in e)) for i, e in earlier.items()
    }


def test_history_reads_requests_once(spark):
    # Made-up requests of 40 users, five each, with a label for every second one.
    rows = [(i, START + timedelta(hours=i), START + timedelta(hours=i), f"u{i % 40}", 200, 0.5) for i in range(200)]
    requests = spark.createDataFrame(
        rows, "request_id long, ts timestamp, logged_at timestamp, user_id string, status_code int, probability double"
    )
    blank = {c: F.lit(None).cast("string") for c in ("experiment_id", "model_version", "arm")}
    numbers = {c: F.lit(1.0) for c in ("prediction", "loan_amount", "income", "credit_score", "debt_to_income", "employment_years")}
    requests, seen = _counted(requests.withColumns(blank | numbers), "probability")
    told = [(i, i, float(i % 4 == 0), START + timedelta(hours=i, minutes=30)) for i in range(0, 200, 2)]
    feedback = spark.createDataFrame(told, "feedback_id long, request_id long, actual_value double, received_at timestamp")
    found = {r["request_id"]: r for r in history.training_set(requests, feedback).collect()}
    assert {i: (r["prior_requests"], r["known_outcomes"], r["known_defaults"]) for i, r in found.items()} == {
        i: (i // 40, i // 40, i // 40 * (i % 4 == 0)) for i in range(0, 200, 2)
    }
    assert seen.value == 200

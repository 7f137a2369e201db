"""Arm comparison, recalibration, overlaps and approval audits against plain loops over small rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import variance

import pytest

from meridian.operators import loans, scores, users
from meridian.plans import labels, releases
from meridian.plans.monitoring import labelled_predictions

START = datetime(2026, 9, 1, tzinfo=timezone.utc)


def _area(rows):
    """AUC and its DeLong variance from all pairs of a default and a repaid row."""
    bad, good = ([p for p, y in rows if y == k] for k in (1, 0))
    wins = [[(b > g) + 0.5 * (b == g) for g in good] for b in bad]
    below = [sum(w) / len(good) for w in wins]
    above = [sum(w[i] for w in wins) / len(bad) for i in range(len(good))]
    return sum(below) / len(bad), variance(below) / len(bad) + variance(above) / len(good)


def _usable(rows):
    return [r for r in rows if r.actual_value in (0, 1) and r.probability is not None and not math.isnan(r.probability)]


def _check_arms(rows, found):
    groups = defaultdict(list)
    for r in _usable(rows):
        groups[r.experiment_id, r.arm].append((r.probability, r.actual_value))
    areas = {k: _area(v) for k, v in groups.items() if min(sum(y for _, y in v), sum(1 - y for _, y in v)) > 1}
    expected = {k for k in areas if k[1] != "control" and (k[0], "control") in areas}
    assert {(r.experiment_id, r.arm) for r in found} == expected and len(found) == len(expected)
    for r in found:
        (auc, own), (control, other) = areas[r.experiment_id, r.arm], areas[r.experiment_id, "control"]
        error = math.sqrt(own + other)
        assert r.labelled == len(groups[r.experiment_id, r.arm])
        assert (r.auc, r.control_auc, r.difference, r.std_error) == pytest.approx((auc, control, auc - control, error), abs=1e-9)
        p = math.erfc(abs(auc - control) / error / math.sqrt(2)) if error > 1e-12 else None
        assert r.p_value == (p if p is None else pytest.approx(p, abs=1e-6))
        assert r.verdict == ("undecided" if p is None or p >= 0.05 else "better" if auc > control else "worse")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_challengers_equal_all_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _check_arms(labelled_predictions(spark, data_dir).collect(), labels.champion_challenger(spark, data_dir).collect())


def test_challengers_with_ties_and_perfect_scores(spark):
    rows = [("e", "control", p, y) for p, y in ((0.1, 0), (0.2, 1), (0.2, 0), (0.7, 0), (0.9, 1), (0.3, 1), (0.3, 0)) * 20]
    rows += [("e", "sharp", 0.8 + i / 1000, 1) for i in range(30)] + [("e", "sharp", i / 1000, 0) for i in range(30)]
    rows += [("e", "flat", 0.5, i % 2) for i in range(9)] + [("e", "few", 0.5, y) for y in (0, 0, 1)]
    # Both arms of "f" have a third of the repaid rows below every default, so nothing varies.
    rows += [("f", arm, p, y) for arm in ("control", "b") for p, y in ((0.5, 1), (0.5, 1), (0.5, 0), (0.5, 0), (0.5, 0))]
    rows += [("e", "sharp", float("nan"), 0), ("e", "sharp", None, 1), ("e", "sharp", 0.1, None), ("alone", "b", 0.1, 1)]
    df = spark.createDataFrame(rows, "experiment_id string, arm string, probability double, actual_value int")
    found = scores.champion_challenger(df).collect()
    _check_arms(df.collect(), found)
    assert {(r.experiment_id, r.arm): r.verdict for r in found} == {("e", "sharp"): "better", ("e", "flat"): "worse", ("f", "b"): "undecided"}


def _isotonic(rows):
    """Best rising fit at every row by its max-min formula."""
    at = defaultdict(lambda: [0, 0])
    for p, y in rows:
        at[p][0] += y
        at[p][1] += 1
    values = sorted(at)

    def mean(i, j):
        return sum(at[v][0] for v in values[i : j + 1]) / sum(at[v][1] for v in values[i : j + 1])

    n = len(values)
    return {values[k]: max(min(mean(i, j) for j in range(k, n)) for i in range(k + 1)) for k in range(n)}


def _check_steps(rows, steps):
    fit = _isotonic(rows)
    steps = sorted(steps, key=lambda s: s.low)
    assert all(a.high < b.low and a.calibrated < b.calibrated for a, b in zip(steps, steps[1:]))
    assert sum(s.labelled for s in steps) == len(rows)
    for s in steps:
        inside = [p for p, _ in rows if s.low <= p <= s.high]
        assert (len(inside), min(inside), max(inside)) == (s.labelled, s.low, s.high)
        assert s.mean_probability == pytest.approx(sum(inside) / len(inside))
        assert all(fit[p] == pytest.approx(s.calibrated) for p in inside)


def test_calibration_is_the_best_rising_fit(spark):
    rng = random.Random(5)
    rows = [("hot", round(p, 2), int(rng.random() < p * p)) for p in (rng.random() for _ in range(1500))]
    rows += [("falling", i / 40, int(i < 20)) for i in range(40)] + [("one", 0.4, 1)]
    odd = [("hot", None, 1), ("hot", float("nan"), 0), ("hot", 0.5, None), ("unlabelled", 0.5, None)]
    df = spark.createDataFrame(rows + odd, "model_version string, probability double, actual_value int")
    found = scores.calibration(df).collect()
    for version in ("hot", "falling", "one"):
        _check_steps([(p, y) for v, p, y in rows if v == version], [r for r in found if r.model_version == version])
    assert {r.model_version for r in found} == {"hot", "falling", "one"}
    assert scores.calibration(df.where("false")).isEmpty()


def test_calibration_table_of_stored_predictions(spark, small_dir):
    rows, steps = defaultdict(list), defaultdict(list)
    for r in _usable(labelled_predictions(spark, small_dir).collect()):
        rows[r.model_version].append((r.probability, r.actual_value))
    for s in labels.recalibrate_scores(spark, small_dir).collect():
        steps[s.model_version].append(s)
    assert rows.keys() == steps.keys()
    for version, own in rows.items():
        ordered = sorted(steps[version], key=lambda s: s.low)
        assert all(a.high < b.low and a.calibrated < b.calibrated for a, b in zip(ordered, ordered[1:]))
        assert sum(s.labelled * s.calibrated for s in ordered) == pytest.approx(sum(y for _, y in own))


def test_overlap_finds_arms_that_depend_on_each_other(spark):
    rows = []
    for u in range(400):
        arm = "control" if u % 2 else "treatment"
        rows += [("a", f"u{u}", arm, 0), ("b", f" u{u} ", arm, 0), ("c", f"u{u}", "control" if u % 4 < 2 else "treatment", 0)]
        rows += [("a", f"u{u}", "later", 5), ("one", f"u{u}", "control", 0)]
    rows += [("apart", "nobody else", "control", 0)]
    df = spark.createDataFrame([(e, u, a, START + timedelta(hours=h)) for e, u, a, h in rows], "experiment_id string, user_id string, arm string, ts timestamp")
    found = {(r.experiment_a, r.experiment_b): r for r in users.experiment_overlap(df.unionByName(df)).collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c"), ("a", "one"), ("b", "one"), ("c", "one")}
    tied, free, single = found["a", "b"], found["a", "c"], found["a", "one"]
    assert (tied.users, tied.chi2, tied.cramers_v) == (400, pytest.approx(400), pytest.approx(1)) and tied.p_value < 1e-9
    assert (free.chi2, free.p_value, free.cramers_v) == (pytest.approx(0), pytest.approx(1), pytest.approx(0))
    assert (single.chi2, single.p_value, single.cramers_v) == (0, 1, 0)


def test_entangled_pairs_pass_the_corrected_level(spark, small_dir):
    pairs = releases.experiment_overlap(spark, small_dir).collect()
    assert pairs and all(r.entangled == (r.p_value < 0.05 / len(pairs)) for r in pairs)


def test_approval_audit_by_hand(spark):
    rows = [("ca", True, 0)] * 6 + [(" CA ", False, 0)] * 2 + [("Ca", True, 1), ("ca", False, 1)]
    rows += [("NY", True, 0), ("NY", False, 1), ("NY", False, 0)] + [("TX", True, 1)]
    df = spark.createDataFrame(rows, "addr_state string, approved boolean, label int")
    found = {r.value: r[2:] for r in loans.approval_audit(df, ("addr_state",)).collect()}
    assert found == {
        "CA": (10, pytest.approx(0.7), 1.0, 0.25, 0.5, False),
        "NY": (3, pytest.approx(1 / 3), pytest.approx(1 / 2.1), 0.5, 0.0, True),
        "TX": (1, 1.0, pytest.approx(1 / 0.7), None, 1.0, False),
    }
    none = loans.approval_audit(df.withColumn("approved", df.label > 5), ("addr_state",)).collect()
    assert all(r.impact_ratio is None and r.flagged is False for r in none)

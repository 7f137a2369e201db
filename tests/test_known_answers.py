"""Hand-worked answers: two-arm tests, stopping rules, sample sizes, arms, drift, ROI and a classification report."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from meridian.operators import evaluation, experiments, finance
from meridian.operators.assignment import md5_parity_arm

COUNTS = "experiment_id string, n_control long, n_treatment long, s_control long, s_treatment long"


def _customers(spark, cases):
    """Customer rows reproducing (control successes/size, treatment successes/size) per experiment."""
    rows = []
    for exp, (sc, nc, st, nt) in cases.items():
        rows += [(exp, "control", True)] * sc + [(exp, "control", False)] * (nc - sc)
        rows += [(exp, "treatment", True)] * st + [(exp, "treatment", False)] * (nt - st)
    return spark.createDataFrame(rows, "experiment_id string, experiment_group string, converted boolean")


def test_two_arm_tests(spark):
    cases = {"a": (45, 500, 65, 500), "b": (50, 400, 55, 400), "c": (80, 400, 55, 400)}
    want = {
        "a": (3.687436, 0.054824, 2.021337, 0.043245, 0.001294, 0.078706),
        "b": (0.175403, 0.675354, 0.523514, 0.600617, -0.034290, 0.059290),
        "c": (5.132832, 0.023477, -2.359974, 0.018276, -0.114225, -0.010775),
    }
    got = {r.experiment_id: r for r in experiments.readout(_customers(spark, cases)).collect()}
    for exp, (chi2, p, z, pz, lo, hi) in want.items():
        r = got[exp]
        assert (r.chi2, r.chi_p, r.z, r.z_p, r.ci_low, r.ci_high) == pytest.approx((chi2, p, z, pz, lo, hi), abs=1e-6)


def test_stopping_rules(spark):
    cases = [
        ((80, 400, 120, 400), 10, 0.001451, 0.292619, "significance_reached"),
        ((50, 500, 51, 500), 15, 1.0, 0.026906, "futility_detected"),
        ((100, 400, 60, 400), 14, 0.000567, 0.292619, "harmful_effect"),
        ((25, 200, 32, 200), 3, 0.390773, 0.053703, "continue"),
        ((180, 1500, 195, 1500), 30, 0.439597, 0.045888, "maximum_duration"),
    ]
    rows = [(str(i), c[1], c[3], c[0], c[2]) for i, (c, *_rest) in enumerate(cases)]
    counts = spark.createDataFrame(rows, COUNTS)
    stats = experiments.with_power(experiments.with_wald_interval(experiments.with_yates_chi2(experiments.with_rates(counts))))
    days = F.element_at(F.array(*[F.lit(c[1]) for c in cases]), F.col("experiment_id").cast("int") + 1)
    out = stats.withColumn("days", days).withColumn("decision", experiments.stopping_decision(cap=2000))
    got = {int(r.experiment_id): r for r in out.collect()}
    for i, (_, _, p, power, decision) in enumerate(cases):
        assert got[i].chi_p == pytest.approx(p, abs=1e-6)
        assert got[i].power == pytest.approx(power, abs=1e-6)
        assert got[i].decision == decision


def test_sample_sizes(spark):
    # Control conversion of exactly .10, .15 and .08.
    cases = {"p10": (10, 100, 0, 1), "p15": (15, 100, 0, 1), "p08": (8, 100, 0, 1)}
    customers = _customers(spark, cases)
    config = json.dumps({"daily_traffic": 1000})
    catalogue = spark.createDataFrame([(e, config) for e in cases], "experiment_id string, config string")
    got = {(r.experiment_id, r.effect): r.n_per_group for r in experiments.sample_size(customers, catalogue).collect()}
    assert got[("p10", 0.20)] == 1918
    assert got[("p10", 0.05)] == 28878
    assert got[("p15", 0.20)] == 1200
    assert got[("p08", 0.50)] == 438


def test_md5_parity_arms(spark):
    ids = ["user1", "user2", "user3", "user4", "user5", "test_user_123"]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string")
    got = {r.user_id: r.arm for r in df.select("user_id", md5_parity_arm(F.col("user_id")).alias("arm")).collect()}
    assert got == {"user1": "treatment", **{i: "control" for i in ids[1:]}}


COSTS = ("cost_id long, experiment_id string, category string, description string, currency string, amount double, "
         "allocation_percentage double, is_recurring boolean, frequency_days int")
STREAMS = ("stream_id long, experiment_id string, stream_name string, baseline_revenue double, uplift_revenue double, ci_low double, "
           "ci_high double, time_to_realize_days int, revenue_duration_days int, attribution_model string, currency string")


def test_roi_portfolio_case(spark):
    costs = spark.createDataFrame(
        [
            (1, "x", "infra", "setup", "USD", 25000.0, 1.0, False, None),
            (2, "x", "people", "build", "USD", 15000.0, 1.0, False, None),
            (3, "x", "tools", "licence", "USD", 8000.0, 0.3, False, None),
            (4, "x", "infra", "hosting", "USD", 2000.0, 0.5, True, 30),
            (5, "x", "ops", "support", "USD", 500.0, 1.0, True, 30),
        ],
        COSTS,
    )
    streams = spark.createDataFrame(
        [
            (1, "x", "conversion", 0.0, 18000.0, 12000.0, 24000.0, 7, 365, "direct", "USD"),
            (2, "x", "retention", 0.0, 25000.0, 15000.0, 35000.0, 30, 365, "time_decay", "USD"),
            (3, "x", "upsell", 0.0, 8000.0, 4000.0, 12000.0, 60, 365, "direct", "USD"),
        ],
        STREAMS,
    )
    totals = finance.roi_totals(costs, streams).first()
    assert totals.cost == pytest.approx(60408.02, abs=0.01)
    assert totals.revenue == pytest.approx(45101.41, abs=0.01)
    assert finance.npv(finance.cash_flows(costs, streams)).first().npv == pytest.approx(-15787.41, abs=0.01)
    paybacks = finance.payback(costs, streams)
    assert paybacks.first().payback_days == -1
    assert finance.investment_grade(finance.roi_totals(costs, streams), paybacks).first().grade == "do_not_invest"


def test_classification_report_case(spark):
    rows = [(0, 0)] * 130 + [(0, 1)] * 10 + [(1, 0)] * 34 + [(1, 1)] * 26
    df = spark.createDataFrame([("m", a, p) for a, p in rows], "model_version string, actual_value int, prediction int")
    report = {r["class"]: r for r in evaluation.classification_report(evaluation.confusion_matrix(df, ["model_version"]), ["model_version"]).collect()}
    assert report["accuracy"].f1 == pytest.approx(0.78)
    assert report["weighted avg"].precision == pytest.approx(0.7715447154471545, rel=1e-12)
    assert report["weighted avg"].f1 == pytest.approx(0.7611842105263159, rel=1e-12)


def test_chi_square_report_adds_cramers_v(spark):
    got = experiments.chi_square_test(_customers(spark, {"a": (45, 500, 65, 500), "z": (0, 10, 0, 12)})).collect()
    by_id = {r.experiment_id: r for r in got}
    assert by_id["a"].cramers_v == pytest.approx(0.060724, abs=1e-6)
    assert not by_id["a"].significant
    z = by_id["z"]
    assert (z.chi2, z.chi_p, z.cramers_v, z.ci_low, z.ci_high) == (0.0, 1.0, 0.0, 0.0, 0.0)

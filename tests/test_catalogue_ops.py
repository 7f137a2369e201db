"""Model choice, segment ranking and feature descriptions on hand-built rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest

from meridian.operators import gates, monitoring

RUNS = "run_id string, model_name string, version int, stage string"


def test_latest_model_prefers_stage_then_version(spark):
    runs = spark.createDataFrame(
        [
            ("r1", "a", 1, "Production"), ("r2", "a", 5, "Staging"), ("r3", "a", 3, "Production"),
            ("r4", "b", 2, "Staging"), ("r5", "b", 9, "None"), ("r6", "b", 4, "Archived"),
            ("r7", "c", 7, "None"), ("r8", "d", 1, "Archived"),
        ],
        RUNS,
    )
    got = {r.model_name: (r.version, r.run_id) for r in gates.latest_model(runs).collect()}
    assert got == {"a": (3, "r3"), "b": (2, "r4"), "c": (7, "r7")}


def _half_up(x: float, places: int) -> str:
    q = Decimal(1).scaleb(-places)
    return str(Decimal(x).quantize(q, rounding=ROUND_HALF_UP))


def test_feature_descriptions(spark):
    rows = [
        (1, 25000.0, 75000.0, 700.0, 0.25, 5.25),
        (2, 1234.5, 0.0, None, 0.3, 0.0),  # no income: ratio reads N/A
        (3, None, None, 650.5, None, None),  # missing features give missing strings
        (4, 999999.5, -10.0, 300.0, 1.0, 40.0),
    ]
    df = spark.createDataFrame(
        rows, "request_id long, loan_amount double, income double, credit_score double, debt_to_income double, employment_years double"
    )
    got = {r.request_id: r for r in monitoring.describe_features(df).collect()}
    for rid, amount, income, score, ratio, years in rows:
        r = got[rid]
        money = lambda v: None if v is None else "$" + f"{int(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP)):,}"
        assert r.loan_amount == money(amount)
        assert r.annual_income == money(income)
        assert r.credit_score == (None if score is None else _half_up(score, 0))
        assert r.debt_to_income_ratio == (None if ratio is None else _half_up(ratio * 100, 1) + "%")
        assert r.employment_years == (None if years is None else _half_up(years, 1) + " years")
        if income is None:
            assert r.loan_to_income_ratio is None
        elif income <= 0:
            assert r.loan_to_income_ratio == "N/A"
        else:
            assert r.loan_to_income_ratio == _half_up(amount / income * 100, 1) + "%"


def test_profile_missing_counts_nulls_and_nan(spark, odd_dir):
    import math

    import pyarrow.parquet as pq

    from meridian.plans import loans

    got = {r.column_name: r for r in loans.profile_missing(spark, odd_dir).collect()}
    table = pq.read_table(f"{odd_dir}/loan_applications.parquet").to_pydict()
    schema = spark.read.parquet(f"{odd_dir}/loan_applications.parquet").schema
    rows = len(next(iter(table.values())))
    total = 0
    for field in schema.fields:
        values = table[field.name]
        nulls = sum(1 for v in values if v is None or (isinstance(v, float) and math.isnan(v)))
        total += nulls
        r = got[field.name]
        assert (r.data_type, r.null_count, r.rows, r.columns) == (field.dataType.simpleString(), nulls, rows, len(schema.fields))
        assert r.null_pct == 100.0 * nulls / rows
    assert set(got) == {f.name for f in schema.fields}
    assert next(iter(got.values())).null_cell_pct == 100.0 * total / (rows * len(schema.fields))


def test_risk_scores_edges(spark):
    rows = [
        (1, 20000.0, 80000.0, 700.0, 0.3, 4.0, 0.2),
        (2, 5000.0, 0.0, 700.0, 0.3, 4.0, 0.2),  # no income
        (3, 20000.0, 80000.0, None, 0.3, 4.0, 0.2),  # a missing score must not read as the cap
    ]
    df = spark.createDataFrame(
        rows,
        "request_id long, loan_amount double, income double, credit_score double, debt_to_income double, "
        "employment_years double, probability double",
    )
    got = {r.request_id: r for r in monitoring.risk_scores(df).collect()}
    a = got[1]
    assert a.interpretable == pytest.approx(min(100.0, 100 * (0.3 * 0.25 + 0.4 * 1.5 + 0.2 * 0.3 + 0.1 / 5)))
    assert a.blended == pytest.approx(min(100.0, 70 * 0.2 + 150 / 8.5 + 20 * 0.3))
    assert a.ratio_weighted == pytest.approx(min(100.0, 30 * 0.25 + 40 * 1.5 + 30 * 0.3))
    assert a.amount_weighted == 100.0
    assert got[2].ratio_weighted == 100.0 and got[2].interpretable == 100.0
    c = got[3]
    assert (c.interpretable, c.blended, c.ratio_weighted) == (None, None, None)

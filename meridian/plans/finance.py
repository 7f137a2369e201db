"""ROI jobs over experiment cost lines and revenue streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import finance
from meridian.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "experiment_costs"), read_table(spark, data_dir, "revenue_streams")


def roi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.roi_totals(*_inputs(spark, data_dir))


def revenue_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-year revenue per experiment with a 95 percent interval."""
    return finance.revenue_interval(read_table(spark, data_dir, "revenue_streams"))


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.cash_flows(*_inputs(spark, data_dir))


def npv(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.npv(cash_flows(spark, data_dir))


def irr(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.irr(cash_flows(spark, data_dir))


def payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.payback(*_inputs(spark, data_dir))


def projections(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.projections(*_inputs(spark, data_dir))


def roi_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.roi_risk(*_inputs(spark, data_dir))


def roi_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.roi_interval(*_inputs(spark, data_dir))


def roi_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.roi_sensitivity(roi_totals(spark, data_dir))


def investment_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return finance.investment_grade(roi_totals(spark, data_dir), payback(spark, data_dir))


def roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One investment report row per experiment: totals, NPV, IRR, payback, risk, interval and grade."""
    costs, streams = _inputs(spark, data_dir)
    totals = finance.roi_totals(costs, streams)
    flows = finance.cash_flows(costs, streams)
    pay = finance.payback(costs, streams)
    grade = finance.investment_grade(totals, pay).select("experiment_id", "grade")
    out = (
        totals.join(finance.npv(flows), "experiment_id", "left")
        .join(finance.irr(flows), "experiment_id", "left")
        .join(pay, "experiment_id", "left")
        .join(finance.roi_risk(costs, streams), "experiment_id", "left")
        .join(finance.roi_interval(costs, streams), "experiment_id", "left")
        .join(grade, "experiment_id", "left")
    )
    return out.withColumn("payback_months", F.when(F.col("payback_days") >= 0, F.col("payback_days") / 30.44))


# Reference SQL (DuckDB) for the ROI jobs.

_A = "amount * allocation_percentage"

ROI_TOTALS_SQL = f"""
WITH k AS (SELECT experiment_id FROM experiment_costs UNION SELECT experiment_id FROM revenue_streams),
c AS (SELECT experiment_id, sum(CASE WHEN NOT is_recurring THEN {_A}
             WHEN frequency_days > 0 AND floor(365 / frequency_days) >= 1 THEN
               (SELECT sum({_A} * pow(1.03, i / 365.0)) FROM range(0, floor(365 / frequency_days)::INT) t(i))
             ELSE 0 END) AS cost FROM experiment_costs GROUP BY 1),
r AS (SELECT experiment_id, sum(CASE WHEN least(revenue_duration_days, 365 - time_to_realize_days) > 0 THEN
             uplift_revenue / greatest(1, revenue_duration_days) * least(revenue_duration_days, 365 - time_to_realize_days)
             * CASE WHEN attribution_model = 'time_decay' THEN exp(-0.1 * time_to_realize_days / 30.0) ELSE 1 END
             ELSE 0 END) AS revenue FROM revenue_streams GROUP BY 1)
SELECT experiment_id, coalesce(cost, 0) AS cost, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) - coalesce(cost, 0) AS net,
       CASE WHEN coalesce(cost, 0) = 0 THEN 0 ELSE 100 * (coalesce(revenue, 0) - cost) / cost END AS roi_pct
FROM k LEFT JOIN c USING (experiment_id) LEFT JOIN r USING (experiment_id)
"""

CASH_FLOWS_SQL = f"""
WITH d AS (SELECT range AS day FROM range(0, 365)),
f AS (
  SELECT experiment_id, 0 AS day, 0.0 AS inflow, {_A} AS outflow FROM experiment_costs WHERE NOT is_recurring
  UNION ALL
  SELECT c.experiment_id, d.day, 0.0, {_A} FROM experiment_costs c, d
  WHERE c.is_recurring AND c.frequency_days > 0 AND d.day % c.frequency_days = 0
  UNION ALL
  SELECT s.experiment_id, d.day, s.uplift_revenue / s.revenue_duration_days, 0.0 FROM revenue_streams s, d
  WHERE s.revenue_duration_days > 0 AND d.day >= s.time_to_realize_days
    AND d.day < s.time_to_realize_days + s.revenue_duration_days)
SELECT experiment_id, day::INT AS day, sum(inflow) AS inflow, sum(outflow) AS outflow, sum(inflow) - sum(outflow) AS net
FROM f GROUP BY 1, 2
"""

NPV_SQL = f"""
SELECT experiment_id, sum(net / pow(1.08, day / 365.0)) AS npv FROM ({CASH_FLOWS_SQL}) GROUP BY 1
"""

PAYBACK_SQL = f"""
WITH k AS (SELECT experiment_id FROM experiment_costs UNION SELECT experiment_id FROM revenue_streams),
d AS (SELECT range AS day FROM range(1, 3650)),
f AS (
  SELECT experiment_id, 0 AS day, 0.0 AS inflow, {_A} AS outflow FROM experiment_costs WHERE NOT is_recurring
  UNION ALL SELECT experiment_id, 1, 0.0, 0.0 FROM k
  UNION ALL
  SELECT c.experiment_id, d.day, 0.0, {_A} FROM experiment_costs c, d
  WHERE c.is_recurring AND c.frequency_days > 0 AND d.day % c.frequency_days = 0
  UNION ALL
  SELECT s.experiment_id, d.day, s.uplift_revenue / s.revenue_duration_days, 0.0 FROM revenue_streams s, d
  WHERE s.revenue_duration_days > 0 AND d.day >= s.time_to_realize_days
    AND d.day < s.time_to_realize_days + s.revenue_duration_days),
g AS (SELECT experiment_id, day, sum(inflow) AS i, sum(outflow) AS o FROM f GROUP BY 1, 2),
c AS (SELECT *, sum(i) OVER w AS cr, sum(o) OVER w AS cc FROM g
      WINDOW w AS (PARTITION BY experiment_id ORDER BY day ROWS UNBOUNDED PRECEDING)),
p AS (SELECT experiment_id, min(day) AS pd FROM c WHERE day >= 1 AND cr >= cc GROUP BY 1)
SELECT experiment_id, coalesce(pd, -1)::INT AS payback_days,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' + to_days(coalesce(pd, 3650)::INT) AS break_even
FROM k LEFT JOIN p USING (experiment_id)
"""

ROI_RISK_SQL = f"""
WITH k AS (SELECT experiment_id FROM experiment_costs UNION SELECT experiment_id FROM revenue_streams),
c AS (SELECT experiment_id, sum({_A}) AS cost FROM experiment_costs GROUP BY 1),
s AS (SELECT experiment_id, sum(ci_low) AS lo, sum(ci_high) AS hi, sum(uplift_revenue) AS up,
             sqrt(avg(CASE WHEN uplift_revenue <> 0 THEN pow((ci_high - ci_low) / (4 * uplift_revenue), 2) END)) AS vol
      FROM revenue_streams GROUP BY 1),
j AS (SELECT experiment_id, coalesce(cost, 0) AS cost, coalesce(lo, 0) AS lo, coalesce(hi, 0) AS hi,
             coalesce(up, 0) AS up, vol FROM k LEFT JOIN c USING (experiment_id) LEFT JOIN s USING (experiment_id))
SELECT experiment_id,
       CASE WHEN cost <> 0 THEN greatest(0, cost - lo) END AS value_at_risk,
       CASE WHEN cost <> 0 AND vol > 0 THEN ((up - cost) / cost - 0.02) / vol END AS sharpe,
       CASE WHEN cost <> 0 THEN 100 * (lo - cost) / cost END AS roi_low,
       CASE WHEN cost <> 0 THEN 100 * (hi - cost) / cost END AS roi_high
FROM j
"""

ROI_SENSITIVITY_SQL = f"""
WITH t AS ({ROI_TOTALS_SQL}),
s(scenario, cf, rf) AS (VALUES ('cost_up_10', 1.1, 1.0), ('cost_up_25', 1.25, 1.0), ('revenue_down_10', 1.0, 0.9),
                               ('revenue_down_25', 1.0, 0.75), ('optimistic', 0.9, 1.2), ('pessimistic', 1.2, 0.8))
SELECT experiment_id, scenario, revenue * rf - cost * cf AS net,
       CASE WHEN cost * cf <> 0 THEN 100 * (revenue * rf - cost * cf) / (cost * cf) ELSE 0 END AS roi_pct,
       CASE WHEN cost * cf <> 0 THEN 100 * (revenue * rf - cost * cf) / (cost * cf) ELSE 0 END - roi_pct AS roi_change
FROM t, s
"""

PROJECTIONS_SQL = f"""
WITH k AS (SELECT experiment_id FROM experiment_costs UNION SELECT experiment_id FROM revenue_streams),
m AS (SELECT range AS month FROM range(1, 13)),
c AS (SELECT k.experiment_id, m.month,
             coalesce((SELECT sum(CASE WHEN NOT is_recurring AND m.month = 1 THEN {_A}
                                       WHEN is_recurring AND frequency_days > 0 THEN {_A} * 30.0 / frequency_days
                                       ELSE 0 END)
                       FROM experiment_costs x WHERE x.experiment_id = k.experiment_id), 0) AS cost,
             coalesce((SELECT sum(uplift_revenue / revenue_duration_days
                                  * greatest(0, least(30, revenue_duration_days
                                       - 30 * (m.month - (ceil(time_to_realize_days / 30.0) + 1)))))
                       FROM revenue_streams s WHERE s.experiment_id = k.experiment_id AND revenue_duration_days > 0
                         AND m.month >= ceil(time_to_realize_days / 30.0) + 1), 0) AS revenue
      FROM k, m)
SELECT experiment_id, month::INT AS month, cost, revenue, sum(cost) OVER w AS cumulative_cost,
       sum(revenue) OVER w AS cumulative_revenue,
       CASE WHEN sum(cost) OVER w <> 0 THEN 100 * (sum(revenue) OVER w - sum(cost) OVER w) / sum(cost) OVER w ELSE 0 END
         AS roi_pct
FROM c WINDOW w AS (PARTITION BY experiment_id ORDER BY month ROWS UNBOUNDED PRECEDING)
"""

INVESTMENT_GRADE_SQL = f"""
SELECT t.experiment_id, t.roi_pct, p.payback_days,
       CASE WHEN roi_pct > 100 AND payback_days BETWEEN 0 AND 364 THEN 'strong_buy'
            WHEN roi_pct > 50 AND payback_days BETWEEN 0 AND 729 THEN 'buy'
            WHEN roi_pct > 20 AND payback_days BETWEEN 0 AND 1094 THEN 'consider'
            WHEN roi_pct > 0 THEN 'marginal' ELSE 'do_not_invest' END AS grade
FROM ({ROI_TOTALS_SQL}) t JOIN ({PAYBACK_SQL}) p USING (experiment_id)
"""

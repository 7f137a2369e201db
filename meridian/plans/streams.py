"""Streaming jobs, each run over the tables read as streams until the available input is processed."""

from meridian.streaming.feedback import stream_feedback
from meridian.streaming.rates import stream_rates
from meridian.streaming.scoring import stream_scoring
from meridian.streaming.triggers import stream_triggers
from meridian.sources.tables import NAN_SAFE_DUCKDB

__all__ = ["stream_feedback", "stream_rates", "stream_scoring", "stream_triggers"]


# Reference SQL (DuckDB): what each stream's final result equals over the whole tables.

STREAM_SCORING_SQL = NAN_SAFE_DUCKDB + """
WITH v AS (
  SELECT *, coalesce(loan_amount > 0 AND income >= 0 AND credit_score BETWEEN 300 AND 850 AND debt_to_income BETWEEN 0 AND 1
                     AND employment_years BETWEEN 0 AND 40 AND NOT isnan(loan_amount) AND NOT isnan(income)
                     AND NOT isnan(credit_score) AND NOT isnan(debt_to_income) AND NOT isnan(employment_years), false) AS valid
  FROM (SELECT * EXCLUDE (risk_score) FROM prediction_requests)),
s AS (SELECT *, CASE WHEN valid THEN least(100, 100 * (0.3 * CASE WHEN income <= 0 THEN 10 ELSE loan_amount / income END
                     + 0.4 * (850 - credit_score) / 100 + 0.2 * debt_to_income + 0.1 / (employment_years + 1))) END AS risk_score
      FROM v)
SELECT request_id, logged_at, valid, risk_score,
       CASE WHEN risk_score < 30 THEN 'LOW' WHEN risk_score < 60 THEN 'MEDIUM' WHEN risk_score IS NOT NULL THEN 'HIGH' END
         AS risk_level
FROM s
"""

STREAM_RATES_SQL = NAN_SAFE_DUCKDB + """
WITH s AS (SELECT * FROM prediction_requests WHERE status_code = 200)
SELECT 'pred_1m' AS kind, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, NULL::INT AS band, count(*) AS rows,
       count(*) / 60.0 AS rate
FROM s GROUP BY 2
UNION ALL
SELECT 'risk_5m', time_bucket(INTERVAL 5 MINUTE, ts),
       CASE WHEN risk_score IS NULL OR isnan(risk_score) THEN -1 ELSE least(floor(risk_score / 10) * 10, 90)::INT END,
       count(*), count(*) / 300.0
FROM s GROUP BY 2, 3
"""

STREAM_FEEDBACK_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) AS rn
                          FROM prediction_requests WHERE status_code = 200) WHERE rn = 1),
m AS (SELECT p.request_id, f.actual_value, f.received_at, f.feedback_id FROM p JOIN label_feedback f
      ON f.request_id = p.request_id AND f.received_at >= p.ts AND f.received_at <= p.ts + INTERVAL 30 DAYS)
SELECT request_id, arg_max_null(actual_value, (received_at, feedback_id)) AS actual_value, count(*) AS feedback_rows
FROM m GROUP BY 1
"""

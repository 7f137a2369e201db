"""Jobs over labels that arrive late: their delay, what they say about scores and retraining, and the data to retrain on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import history, labels, scores
from meridian.plans.monitoring import labelled_predictions
from meridian.sources.sinks import write_result
from meridian.sources.tables import NAN_SAFE_DUCKDB, read_table


def label_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.label_delay_curve(labelled_predictions(spark, data_dir), read_table(spark, data_dir, "label_feedback"))


def retraining_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.retraining_effect(read_table(spark, data_dir, "retraining_events"), labelled_predictions(spark, data_dir))


def champion_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each challenger arm's scores rank defaults better than the control's."""
    return scores.champion_challenger(labelled_predictions(spark, data_dir))


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calibration table of every model version: the default rate observed in each range of its probabilities."""
    return write_result(scores.calibration(labelled_predictions(spark, data_dir)), "calibration")


def history_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled requests with their features and what was known about the user when they were scored."""
    rows = history.training_set(read_table(spark, data_dir, "prediction_requests"), read_table(spark, data_dir, "label_feedback"))
    return write_result(rows, "history_training_set")


# Reference SQL (DuckDB).

LABEL_DELAY_CURVE_SQL = """
WITH served AS (SELECT request_id, arg_min(model_version, (ts, logged_at)) AS model_version, min(ts) AS ts
                FROM prediction_requests WHERE status_code = 200 GROUP BY 1),
arrival AS (SELECT request_id, min(received_at) AS label FROM label_feedback WHERE actual_value IS NOT NULL GROUP BY 1),
waits AS (SELECT model_version, label IS NOT NULL AS labelled,
                 greatest(0, floor((epoch_us(coalesce(label, (SELECT max(received_at) FROM label_feedback))) - epoch_us(ts)) / 86400e6))::INT AS day
          FROM served LEFT JOIN arrival USING (request_id)),
days AS (SELECT model_version, day, count(*) FILTER (labelled) AS arrived, count(*) AS ended FROM waits GROUP BY 1, 2),
risk AS (SELECT *, sum(ended) OVER (PARTITION BY model_version ORDER BY day DESC)::BIGINT AS waiting FROM days)
SELECT model_version, day, waiting, arrived,
       1 - product(1 - arrived / waiting) OVER (PARTITION BY model_version ORDER BY day) AS share_labelled
FROM risk WHERE arrived > 0
"""

RETRAINING_EFFECT_SQL = """
WITH served AS (SELECT request_id, arg_min_null(model_version, (ts, logged_at)) AS model_id, min(ts) AS ts,
                       arg_min_null(prediction, (ts, logged_at)) AS prediction
                FROM prediction_requests WHERE status_code = 200 GROUP BY 1),
label AS (SELECT request_id, arg_max_null(actual_value, (received_at, feedback_id)) AS actual_value FROM label_feedback GROUP BY 1),
judged AS (SELECT model_id, ts, (prediction = actual_value)::INT AS hit FROM served JOIN label USING (request_id)
           WHERE prediction IS NOT NULL AND actual_value IS NOT NULL),
done AS (SELECT event_id, model_id, ts,
                (SELECT max(o.ts) FROM retraining_events o WHERE o.model_id = e.model_id AND o.action = 'completed' AND o.ts < e.ts) AS last,
                (SELECT min(o.ts) FROM retraining_events o WHERE o.model_id = e.model_id AND o.action = 'completed' AND o.ts > e.ts) AS next
         FROM retraining_events e WHERE action = 'completed'),
sides AS (
  SELECT d.event_id, d.model_id, d.ts, count(*) FILTER (j.ts < d.ts) AS rows_before, count(*) FILTER (j.ts >= d.ts) AS rows_after,
         avg(hit) FILTER (j.ts < d.ts) AS accuracy_before, avg(hit) FILTER (j.ts >= d.ts) AS accuracy_after
  FROM done d LEFT JOIN judged j ON j.model_id = d.model_id AND j.ts >= d.ts - INTERVAL 7 DAYS AND j.ts < d.ts + INTERVAL 7 DAYS
       AND j.ts >= coalesce(d.last, d.ts - INTERVAL 7 DAYS) AND j.ts < coalesce(d.next, d.ts + INTERVAL 7 DAYS)
  GROUP BY 1, 2, 3)
SELECT event_id, model_id, ts, rows_before, rows_after, accuracy_before, accuracy_after, accuracy_after - accuracy_before AS change
FROM sides
"""

HISTORY_TRAINING_SET_SQL = f"""{NAN_SAFE_DUCKDB}
WITH served AS (
  SELECT * REPLACE (trim(user_id, ' ') AS user_id) FROM prediction_requests WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) = 1),
label AS (SELECT request_id, arg_max_null(actual_value, (received_at, feedback_id)) AS label FROM label_feedback GROUP BY 1),
labelled AS (SELECT s.*, l.label FROM served s JOIN label l USING (request_id) WHERE l.label IN (0, 1)),
prior AS (SELECT l.request_id, l.ts AS scored_at, p.request_id AS earlier, p.ts, p.probability
          FROM labelled l JOIN served p ON p.user_id = l.user_id AND p.ts < l.ts),
known AS (SELECT p.request_id, p.earlier, arg_max_null(f.actual_value, (f.received_at, f.feedback_id)) AS outcome
          FROM prior p JOIN label_feedback f ON f.request_id = p.earlier AND f.received_at < p.scored_at GROUP BY 1, 2),
asked AS (SELECT request_id, count(*) AS n, (epoch_us(any_value(scored_at)) - epoch_us(max(ts))) / 86400e6 AS days,
                 avg(probability) FILTER (NOT isnan(probability)) AS probability FROM prior GROUP BY 1),
told AS (SELECT request_id, count(outcome) AS n, count(*) FILTER (outcome = 1) AS defaults FROM known GROUP BY 1)
SELECT l.request_id, l.user_id, l.ts, l.loan_amount, l.income, l.credit_score, l.debt_to_income, l.employment_years,
       coalesce(a.n, 0) AS prior_requests, a.days AS days_since_last, a.probability AS prior_probability,
       coalesce(t.n, 0) AS known_outcomes, coalesce(t.defaults, 0) AS known_defaults, l.label
FROM labelled l LEFT JOIN asked a USING (request_id) LEFT JOIN told t USING (request_id)
"""

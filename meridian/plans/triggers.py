"""Retraining trigger jobs over model snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meridian.operators import triggers
from meridian.plans.monitoring import labelled_predictions
from meridian.sources.sinks import append_log, write_result
from meridian.sources.tables import NAN_SAFE_DUCKDB, read_table


def _firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every firing, stored once for the passes over it."""
    return write_result(triggers.retraining_triggers(read_table(spark, data_dir, "model_snapshots")), "trigger_firings")


def retraining_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    out = triggers.retraining_triggers(read_table(spark, data_dir, "model_snapshots"))
    return out.select("model_id", "instance_id", "ts", "trigger_type", "severity", "value", "baseline")


def trigger_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return triggers.trigger_cooldown(_firings(spark, data_dir))


def retraining_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted retraining requests, appended to the retraining log."""
    accepted = triggers.accepted_retraining(_firings(spark, data_dir), read_table(spark, data_dir, "retraining_events"))
    queue = triggers.retraining_queue(write_result(accepted, "accepted_triggers"), labelled_predictions(spark, data_dir))
    result = write_result(queue, "retraining_queue")
    append_log(result, "retraining_log")
    return result


# Reference SQL (DuckDB) for the trigger jobs.

RETRAINING_TRIGGERS_SQL = NAN_SAFE_DUCKDB + """
WITH s AS (
  SELECT model_id, instance_id, ts, CASE WHEN isnan(accuracy) THEN NULL ELSE accuracy END AS accuracy, CASE WHEN isnan(error_rate) THEN NULL ELSE error_rate END AS error_rate,
         CASE WHEN isnan(f1_score) THEN NULL ELSE f1_score END AS f1_score, CASE WHEN isnan(data_drift_score) THEN NULL ELSE data_drift_score END AS data_drift_score,
         CASE WHEN isnan(concept_drift_score) THEN NULL ELSE concept_drift_score END AS concept_drift_score, CASE WHEN isnan(latency_p95) THEN NULL ELSE latency_p95 END AS latency_p95
  FROM (SELECT DISTINCT ON (model_id, instance_id, ts) * FROM model_snapshots)),
w AS (
  SELECT *,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n24,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 21599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n6,
    avg(accuracy) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 21599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_acc,
    avg(concept_drift_score) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 21599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_cd,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 7199999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n2,
    avg(error_rate) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 7199999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_err,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 14399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n4,
    avg(f1_score) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 14399999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_f1,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 10799999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n3,
    avg(data_drift_score) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 10799999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_dd,
    count(*) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS n1,
    avg(latency_p95) OVER (PARTITION BY model_id ORDER BY ts RANGE BETWEEN INTERVAL 3599999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS m_lat
  FROM s)
SELECT model_id, instance_id, ts, 'accuracy_drop' AS trigger_type, 'high' AS severity, accuracy AS value, m_acc AS baseline
FROM w WHERE accuracy IS NOT NULL AND n24 >= 50 AND n6 >= 3 AND m_acc - accuracy > 0.03
UNION ALL SELECT model_id, instance_id, ts, 'error_rate_spike', 'critical', error_rate, m_err
FROM w WHERE error_rate IS NOT NULL AND n24 >= 30 AND n2 >= 3 AND error_rate > 0.05
UNION ALL SELECT model_id, instance_id, ts, 'performance_degradation', 'medium', f1_score, m_f1
FROM w WHERE f1_score IS NOT NULL AND n24 >= 40 AND n4 >= 3 AND m_f1 - f1_score > 0.02
UNION ALL SELECT model_id, instance_id, ts, 'data_drift', 'high', data_drift_score, m_dd
FROM w WHERE data_drift_score IS NOT NULL AND n24 >= 25 AND n3 >= 3 AND data_drift_score > 0.15
UNION ALL SELECT model_id, instance_id, ts, 'concept_drift', 'high', concept_drift_score, m_cd
FROM w WHERE concept_drift_score IS NOT NULL AND n24 >= 30 AND n6 >= 3 AND concept_drift_score > 0.20
UNION ALL SELECT model_id, instance_id, ts, 'latency_spike', 'medium', latency_p95, m_lat
FROM w WHERE latency_p95 IS NOT NULL AND n24 >= 20 AND n1 >= 3 AND latency_p95 > 1000
"""

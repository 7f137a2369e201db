"""Monitoring jobs over the prediction log, label feedback, model snapshots,
the run registry, the lifecycle log and the resource log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import catalog, evaluation, gates, monitoring, predictions
from meridian.sources.sinks import append_log, write_report, write_result
from meridian.sources.tables import NAN_SAFE_DUCKDB, REQUEST_FEATURES, read_table, served_requests
from meridian.streaming import merge


def _merged_state(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "prediction_requests")
    fb = read_table(spark, data_dir, "label_feedback")
    return predictions.fold(predictions.prediction_state(req), predictions.label_state(fb))


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per served request with its first prediction and latest label."""
    return predictions.merged_view(_merged_state(spark, data_dir))


def _labelled_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_predictions(spark, data_dir).where(F.col("actual_value").isNotNull())


def merge_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts served predictions and label feedback into the merged table; rejects unmatched feedback.

    The upsert runs as a file stream with a checkpoint, so a stopped run
    resumes from the last input it processed and a rerun over the same inputs
    leaves the same table.
    """
    state = merge.latest_state(spark, merge.merge_stream(spark, data_dir))
    merged = write_result(predictions.merged_view(state), "merged_predictions")
    rejects = predictions.unmatched_feedback(merged, read_table(spark, data_dir, "label_feedback"))
    write_result(rejects, "merged_predictions_rejects")
    return merged


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.label_coverage(labelled_predictions(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(_labelled_only(spark, data_dir), ["model_version"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.classification_report(confusion_matrix(spark, data_dir), ["model_version"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_auc(_labelled_only(spark, data_dir), ["model_version"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.roc_curve(_labelled_only(spark, data_dir), ["model_version"])


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.pr_curve(_labelled_only(spark, data_dir), ["model_version"])


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.score_histogram(_labelled_only(spark, data_dir), ["model_version"])


def model_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality on the newest labelled predictions per model; logs metrics and retraining triggers."""
    result = write_result(
        monitoring.recent_performance(labelled_predictions(spark, data_dir)), "model_health_check"
    )
    append_log(result, "performance_log")
    append_log(result.where("retrain"), "retraining_trigger_log")
    return result


def traffic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.traffic_counts(read_table(spark, data_dir, "prediction_requests"))


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    req = read_table(spark, data_dir, "prediction_requests")
    return monitoring.metric_histograms(req.where(F.col("status_code") == 200))


def _served_first(spark: SparkSession, data_dir: str) -> DataFrame:
    # Only the columns the label needs ride through the de-duplication, so the scan reads only those.
    return served_requests(read_table(spark, data_dir, "prediction_requests"), ["experiment_id", "risk_score"])


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served requests per experiment and arm with predicted default rate and mean probability, against control."""
    served = served_requests(read_table(spark, data_dir, "prediction_requests"), ["experiment_id", "arm", "prediction", "probability"])
    return monitoring.arm_summary(served)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four serving risk scores of every served request."""
    served = served_requests(read_table(spark, data_dir, "prediction_requests"), [*REQUEST_FEATURES, "probability"])
    return monitoring.risk_scores(served)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display strings of every served request's features."""
    served = served_requests(read_table(spark, data_dir, "prediction_requests"), list(REQUEST_FEATURES))
    return monitoring.describe_features(served)


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest registered version per model in its most preferred stage."""
    return gates.latest_model(read_table(spark, data_dir, "model_versions"))


def quantile_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.quantile_label(_served_first(spark, data_dir))


def snapshot_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the last thirty days, written over the retained history table."""
    snaps = read_table(spark, data_dir, "model_snapshots")
    kept = monitoring.snapshot_retention(snaps).select(
        "model_id", "instance_id", "ts", "accuracy", "f1_score", "error_rate", "sample_count"
    )
    return write_result(kept.distinct(), "snapshot_history")


def rollback_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.rollback_check(read_table(spark, data_dir, "prediction_requests"))


def resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.resource_usage(read_table(spark, data_dir, "resource_events"))


def resource_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.resource_peaks(read_table(spark, data_dir, "resource_events"))


def promotion_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return gates.promotion_checks(read_table(spark, data_dir, "model_versions"))


def model_release_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per run against the quality thresholds and its production run; written as a report."""
    result = gates.model_release_gate(read_table(spark, data_dir, "model_versions"))
    write_report(result, "model_release_gate")
    return result


def lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return gates.lifecycle_audit(read_table(spark, data_dir, "experiment_transitions"))


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.list_experiments(
        read_table(spark, data_dir, "experiments"), read_table(spark, data_dir, "prediction_requests")
    )


def experiment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.experiment_groups(
        read_table(spark, data_dir, "experiments"), read_table(spark, data_dir, "experiment_variants")
    )


# Reference SQL (DuckDB, tables registered as views) stating what the jobs return.

MERGED_PREDICTIONS_SQL = """
WITH served AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) AS rn
    FROM prediction_requests WHERE status_code = 200) WHERE rn = 1),
lab AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at DESC, feedback_id DESC) AS rn
    FROM label_feedback) WHERE rn = 1)
SELECT s.request_id, s.ts, s.experiment_id, s.model_version, s.arm, s.prediction, s.probability,
       l.actual_value, l.received_at AS labelled_at
FROM served s LEFT JOIN lab l USING (request_id)
"""

LABEL_COVERAGE_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL})
SELECT model_version, count(*) AS predictions, count(actual_value) AS labelled,
       count(*) - count(actual_value) AS unlabelled, count(actual_value) / count(*) AS label_rate
FROM m GROUP BY ROLLUP (model_version)
"""

CONFUSION_MATRIX_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL}),
l AS (SELECT * FROM m WHERE actual_value IS NOT NULL),
c AS (SELECT model_version, actual_value AS actual, prediction AS predicted, count(*) AS n FROM l GROUP BY ALL),
g AS (SELECT DISTINCT model_version, a.actual, p.predicted FROM l,
      (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT g.model_version, g.actual, g.predicted, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c USING (model_version, actual, predicted)
UNION ALL
SELECT model_version, actual, predicted, n FROM c WHERE NOT (actual IN (0, 1) AND predicted IN (0, 1))
"""

ROC_AUC_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL}),
l AS (SELECT model_version, actual_value, probability FROM m
      WHERE actual_value IN (0, 1) AND probability IS NOT NULL),
r AS (SELECT *, rank() OVER (PARTITION BY model_version ORDER BY probability) AS lo,
             count(*) OVER (PARTITION BY model_version, probability) AS ties FROM l),
s AS (SELECT model_version, count_if(actual_value = 1) AS positives, count_if(actual_value = 0) AS negatives,
             sum(CASE WHEN actual_value = 1 THEN lo + (ties - 1) / 2.0 END) AS rank_sum FROM r GROUP BY 1)
SELECT model_version, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM s
"""

SCORE_HISTOGRAM_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL})
SELECT model_version, actual_value AS actual, least(floor(probability * 30), 29)::INT AS bin, count(*) AS count
FROM m WHERE actual_value IS NOT NULL AND probability IS NOT NULL GROUP BY ALL
"""

TRAFFIC_COUNTS_SQL = """
SELECT CASE grouping(endpoint, status_code, arm, model_version, prediction)
         WHEN 0 THEN 'detail' WHEN 27 THEN 'arm' ELSE 'total' END AS level,
       endpoint, status_code, arm, model_version, prediction, count(*) AS requests
FROM prediction_requests
GROUP BY GROUPING SETS ((endpoint, status_code, arm, model_version, prediction), (arm), ())
"""

QUANTILE_LABEL_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) AS rn
    FROM prediction_requests WHERE status_code = 200) WHERE rn = 1),
q AS (SELECT experiment_id, quantile_cont(risk_score, 0.85) AS p85 FROM s GROUP BY 1)
SELECT request_id, experiment_id, p85, risk_score > p85 AS high_risk FROM s LEFT JOIN q USING (experiment_id)
"""

PROMOTION_CHECKS_SQL = """
SELECT run_id, basic, f1_gate, strict, basic AND f1_gate AND strict AS passed FROM (
  SELECT run_id,
         coalesce(accuracy >= 0.70 AND auc >= 0.60, false) AS basic,
         coalesce(f1_score >= 0.65, false) AS f1_gate,
         coalesce(accuracy >= 0.8 AND precision IS NOT NULL AND recall IS NOT NULL, false) AS strict
  FROM model_versions)
"""

LIFECYCLE_AUDIT_SQL = """
WITH edges(from_state, to_state) AS (VALUES
  ('created','scheduled'), ('created','cancelled'), ('scheduled','queued'), ('scheduled','cancelled'),
  ('queued','running'), ('queued','cancelled'), ('running','paused'), ('running','completing'),
  ('running','failed'), ('paused','running'), ('paused','cancelled'), ('completing','completed'),
  ('completing','failed'), ('completed','archived'), ('failed','scheduled'), ('failed','cancelled'),
  ('cancelled','scheduled')),
t AS (SELECT x.*, e.from_state IS NOT NULL AS allowed FROM experiment_transitions x
      LEFT JOIN edges e ON x.from_state = e.from_state AND x.to_state = e.to_state),
cur AS (SELECT experiment_id, arg_max(to_state, (ts, transition_id)) AS current_state FROM t WHERE allowed GROUP BY 1)
SELECT transition_id, experiment_id, allowed, current_state FROM t LEFT JOIN cur USING (experiment_id)
"""

EXPERIMENT_GROUPS_SQL = """
SELECT v.group_id, v.experiment_id, e.name AS experiment_name, e.status, v.name AS group_name, v.model_version,
       v.traffic_allocation, sum(v.traffic_allocation) OVER (PARTITION BY v.experiment_id) AS allocation_total,
       sum(v.traffic_allocation) OVER (PARTITION BY v.experiment_id) = 1.00 AS allocation_ok
FROM experiment_variants v JOIN experiments e USING (experiment_id)
"""

LIST_EXPERIMENTS_SQL = """
WITH e AS (SELECT * FROM experiments ORDER BY created_at, experiment_id LIMIT 100),
p AS (SELECT experiment_id, count(DISTINCT request_id) AS n FROM prediction_requests WHERE status_code = 200 GROUP BY 1)
SELECT experiment_id, name, status, created_at, coalesce(n, 0) AS predictions,
       greatest(0, ((epoch_us(coalesce(end_date, TIMESTAMPTZ '2026-11-01 00:00:00+00')) - epoch_us(start_date))
                    // 86400000000)::INT) AS days_running
FROM e LEFT JOIN p USING (experiment_id)
"""

ROLLBACK_CHECK_SQL = """
WITH h AS (
  SELECT model_version, time_bucket(INTERVAL 1 HOUR, ts) AS hour,
         count_if(status_code >= 500) / count(*) AS error_rate, quantile_cont(latency_ms, 0.99) AS p99_latency
  FROM prediction_requests GROUP BY ALL),
b AS (SELECT *, CASE WHEN error_rate > 0.03 THEN 'error_rate' WHEN p99_latency > 800 THEN 'latency' END AS reason FROM h)
SELECT model_version, arg_min(hour, hour) AS hour, arg_min(reason, hour) AS reason,
       arg_min(error_rate, hour) AS error_rate, arg_min(p99_latency, hour) AS p99_latency
FROM b WHERE reason IS NOT NULL GROUP BY 1
"""

MODEL_HEALTH_CHECK_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL}),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY ts DESC, request_id DESC) AS rn
      FROM m WHERE actual_value IS NOT NULL) WHERE rn <= 1000),
c AS (SELECT model_version, count(*) AS n, count_if(actual_value = prediction) AS ok,
             count_if(actual_value = 1 AND prediction = 1) AS tp, count_if(actual_value <> 1 AND prediction = 1) AS fp,
             count_if(actual_value = 1 AND prediction <> 1) AS fn FROM r GROUP BY 1),
s AS (SELECT model_version, n, ok / n AS accuracy,
             CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c WHERE n >= 10),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM s)
SELECT model_version, n AS sample_count, accuracy, precision, recall, f1,
       CASE WHEN f1 > 0.7 THEN 'good' WHEN f1 > 0.5 THEN 'warning' ELSE 'bad' END AS status, f1 < 0.65 AS retrain
FROM f
"""

METRIC_HISTOGRAMS_SQL = NAN_SAFE_DUCKDB + """
WITH v AS (
  SELECT 'latency_ms' AS metric, latency_ms / 1000.0 AS v FROM prediction_requests WHERE status_code = 200
  UNION ALL SELECT 'probability', probability FROM prediction_requests WHERE status_code = 200
  UNION ALL SELECT 'risk_score', risk_score FROM prediction_requests WHERE status_code = 200),
b(metric, le) AS (
  SELECT 'latency_ms', unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, 'inf'::DOUBLE])
  UNION ALL SELECT 'probability', unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 'inf'::DOUBLE])
  UNION ALL SELECT 'risk_score', unnest([10.0, 20, 30, 40, 50, 60, 70, 80, 90, 100, 'inf'::DOUBLE])),
t AS (SELECT metric, sum(v) AS s, count(v) AS n FROM v WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1)
SELECT b.metric, b.le, (SELECT count(*) FROM v WHERE v.metric = b.metric AND v.v <= b.le AND NOT isnan(v.v)) AS cumulative,
       t.s AS sum, coalesce(t.n, 0) AS count
FROM b LEFT JOIN t USING (metric)
"""

RESOURCE_USAGE_SQL = """
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM resource_events),
a AS (SELECT allocation_id, arg_min(resource_type, ts) AS resource_type, arg_min(amount, ts) AS amount, min(ts) AS alloc_at
      FROM ev WHERE action = 'allocate' GROUP BY 1),
h AS (SELECT a.*, (SELECT min(r.ts) FROM ev r WHERE r.action = 'release' AND r.allocation_id = a.allocation_id
                   AND r.ts >= a.alloc_at) AS released FROM a),
cap(resource_type, capacity) AS (VALUES ('compute', 100.0), ('storage', 1000.0), ('memory', 500.0), ('gpu', 10.0),
                                        ('network', 1000.0)),
u AS (SELECT resource_type,
             sum(CASE WHEN alloc_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
                       AND (released IS NULL OR released > TIMESTAMPTZ '2026-11-01 00:00:00+00') THEN amount ELSE 0 END) AS used,
             avg(CASE WHEN released IS NOT NULL THEN (epoch_us(released) - epoch_us(alloc_at)) / 3.6e9 END) AS mean_hold_hours
      FROM h GROUP BY 1),
t AS (SELECT DISTINCT resource_type FROM ev)
SELECT t.resource_type, coalesce(used, 0) AS used, capacity - coalesce(used, 0) AS available,
       100 * coalesce(used, 0) / capacity AS pct,
       CASE WHEN 100 * coalesce(used, 0) / capacity > 95 THEN 'critical'
            WHEN 100 * coalesce(used, 0) / capacity > 90 THEN 'warning'
            WHEN 100 * coalesce(used, 0) / capacity < 10 THEN 'idle' ELSE 'normal' END AS level,
       mean_hold_hours
FROM t LEFT JOIN u USING (resource_type) LEFT JOIN cap USING (resource_type)
"""

SNAPSHOT_RETENTION_SQL = """
SELECT DISTINCT model_id, instance_id, ts, accuracy, f1_score, error_rate, sample_count FROM model_snapshots
WHERE ts > TIMESTAMPTZ '2026-10-02 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-11-01 00:00:00+00'
"""

LATEST_MODEL_SQL = """
SELECT model_name, version, run_id, stage FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name
      ORDER BY CASE stage WHEN 'Production' THEN 1 WHEN 'Staging' THEN 2 ELSE 3 END, version DESC, run_id DESC) AS rn
  FROM model_versions WHERE stage IN ('Production', 'Staging', 'None'))
WHERE rn = 1
"""

MODEL_RELEASE_GATE_SQL = """
WITH m AS (
  SELECT *, coalesce(accuracy, 0) AS a0, coalesce(f1_score, 0) AS f0, coalesce(precision, 0) AS p0, coalesce(recall, 0) AS r0
  FROM model_versions),
v AS (
  SELECT *, (a0 < 0.75 OR f0 < 0.70 OR p0 < 0.65 OR r0 < 0.65) AS below,
         (a0 >= 0.85)::INT + (f0 >= 0.80)::INT + (p0 >= 0.75)::INT + (r0 >= 0.75)::INT AS excellent,
         (a0 >= 0.80)::INT + (f0 >= 0.75)::INT + (p0 >= 0.70)::INT + (r0 >= 0.70)::INT AS target
  FROM m),
prod AS (
  SELECT model_name, run_id AS prod_run, accuracy AS pa, f1_score AS pf FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC, run_id DESC) AS rn
    FROM model_versions WHERE stage = 'Production') WHERE rn = 1),
j AS (SELECT v.*, prod.prod_run, prod.pa, prod.pf, prod.prod_run IS NOT NULL AND v.run_id <> prod.prod_run AS cmp
      FROM v LEFT JOIN prod USING (model_name))
SELECT run_id, model_name, version,
       CASE WHEN below THEN 'rejected' WHEN excellent >= 2 THEN 'production' WHEN target >= 3 THEN 'staging'
            ELSE 'deploy_with_monitoring' END AS verdict,
       CASE WHEN cmp THEN accuracy - pa END AS accuracy_delta,
       CASE WHEN cmp THEN f1_score - pf END AS f1_delta,
       CASE WHEN cmp AND pa <> 0 THEN 100 * (accuracy - pa) / pa END AS accuracy_change_pct,
       CASE WHEN cmp THEN coalesce(100 * (accuracy - pa) / nullif(pa, 0) < -5, false)
                          OR coalesce(100 * (f1_score - pf) / nullif(pf, 0) < -5, false) END AS degraded
FROM j
"""

ARM_SUMMARY_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) AS rn
    FROM prediction_requests WHERE status_code = 200) WHERE rn = 1),
g AS (SELECT experiment_id, arm, count(*) AS requests, count_if(prediction = 1) AS predicted_defaults,
             avg(probability) AS mean_probability, count_if(prediction = 1) / count(*) AS default_rate
      FROM s GROUP BY ALL),
c AS (SELECT experiment_id, default_rate AS cr, mean_probability AS cp FROM g WHERE arm = 'control')
SELECT g.experiment_id, arm, requests, predicted_defaults, default_rate, mean_probability, default_rate - cr AS lift,
       CASE WHEN cr IS NULL THEN NULL WHEN cr = 0 THEN 0 ELSE (default_rate - cr) / cr END AS relative_lift,
       mean_probability - cp AS probability_diff
FROM g LEFT JOIN c USING (experiment_id)
"""

RISK_SCORES_SQL = """
WITH s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY ts, logged_at) AS rn
    FROM prediction_requests WHERE status_code = 200) WHERE rn = 1),
r AS (
  SELECT request_id,
    100 * (0.3 * CASE WHEN income <= 0 THEN 10 ELSE loan_amount / income END + 0.4 * (850 - credit_score) / 100
           + 0.2 * debt_to_income + 0.1 / (employment_years + 1)) AS a,
    70 * probability + (850 - credit_score) / 8.5 + 20 * debt_to_income AS b,
    CASE WHEN income <> 0 THEN 30 * loan_amount / income + 40 * (850 - credit_score) / 100 + 30 * debt_to_income
         WHEN income = 0 AND credit_score IS NOT NULL AND debt_to_income IS NOT NULL AND loan_amount > 0 THEN 100 END AS c,
    2 * (0.3 * loan_amount + 0.7 * debt_to_income) AS d
  FROM s)
SELECT request_id, CASE WHEN a IS NOT NULL THEN least(a, 100) END AS interpretable, CASE WHEN b IS NOT NULL THEN least(b, 100) END AS blended,
       CASE WHEN c IS NOT NULL THEN least(c, 100) END AS ratio_weighted, CASE WHEN d IS NOT NULL THEN least(d, 100) END AS amount_weighted
FROM r
"""

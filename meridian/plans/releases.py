"""Jobs that decide on models in service and on the users behind their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import releases, users
from meridian.plans.experiments import winner_combined
from meridian.plans.monitoring import MERGED_PREDICTIONS_SQL, labelled_predictions
from meridian.sources.sinks import append_log, write_result
from meridian.sources.tables import NAN_SAFE_DUCKDB, read_table


def canary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency and accuracy of every served version against its model's production version."""
    return releases.canary_check(
        read_table(spark, data_dir, "prediction_requests"),
        labelled_predictions(spark, data_dir),
        read_table(spark, data_dir, "model_versions"),
    )


def accuracy_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a served version's accuracy calls for a rollback."""
    return releases.accuracy_rollback(labelled_predictions(spark, data_dir), read_table(spark, data_dir, "model_versions"))


def experiment_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision on every completed experiment, appended to the promotion log."""
    decisions = releases.experiment_rollout(
        read_table(spark, data_dir, "experiments"),
        read_table(spark, data_dir, "customer_outcomes"),
        winner_combined(spark, data_dir),
        read_table(spark, data_dir, "experiment_variants"),
        read_table(spark, data_dir, "model_versions"),
        canary_check(spark, data_dir),
    )
    result = write_result(decisions, "experiment_rollout")
    append_log(result, "promotion_log")
    return result


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether users reached the arms of each experiment in the configured proportions."""
    return users.sample_ratio_check(
        read_table(spark, data_dir, "prediction_requests"), read_table(spark, data_dir, "experiment_variants")
    )


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention of users by the week of their first request."""
    return users.user_cohorts(read_table(spark, data_dir, "prediction_requests"))


def experiment_overlap(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pairs of experiments that share users; entangled if their arms depend on each other (Bonferroni over all pairs)."""
    pairs = write_result(users.experiment_overlap(read_table(spark, data_dir, "prediction_requests")), "experiment_overlap")
    return pairs.withColumn("entangled", F.col("p_value") < alpha / max(pairs.count(), 1))


# Reference SQL (DuckDB).

CANARY_CHECK_SQL = NAN_SAFE_DUCKDB + f"""
WITH m AS ({MERGED_PREDICTIONS_SQL}),
hits AS (SELECT model_version, ts, (prediction = actual_value)::INT::DOUBLE AS hit FROM m
         WHERE prediction IS NOT NULL AND actual_value IS NOT NULL),
prod AS (SELECT model_name, model_name || ':' || max(version) AS production_version
         FROM model_versions WHERE stage = 'Production' GROUP BY model_name),
s AS (SELECT model_version, count(*) AS requests,
             avg(latency_ms) FILTER (NOT isnan(latency_ms)) AS mean_latency_ms,
             max(latency_ms) FILTER (NOT isnan(latency_ms)) AS max_latency_ms, min(ts) AS lo, max(ts) AS hi
      FROM prediction_requests WHERE status_code = 200 GROUP BY model_version),
r AS (SELECT s.*, production_version,
             (SELECT avg(hit) FROM hits h WHERE h.model_version = s.model_version) AS accuracy,
             (SELECT avg(hit) FROM hits h WHERE h.model_version = p.production_version AND h.ts BETWEEN s.lo AND s.hi)
               AS production_accuracy
      FROM s LEFT JOIN prod p ON p.model_name = regexp_extract(s.model_version, '^(.*):', 1))
SELECT model_version, production_version, requests, mean_latency_ms, max_latency_ms, accuracy, production_accuracy,
       production_accuracy - accuracy AS accuracy_drop,
       coalesce(mean_latency_ms < 1000 AND production_accuracy - accuracy < 0.02, false) AS passed
FROM r
"""

ACCURACY_ROLLBACK_SQL = f"""
WITH m AS ({MERGED_PREDICTIONS_SQL}),
d AS (SELECT model_version, CAST(ts AS DATE) AS day, count(*) AS labelled, avg((prediction = actual_value)::INT) AS accuracy
      FROM m WHERE prediction IS NOT NULL AND actual_value IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
r AS (SELECT DISTINCT ON (model_name, version) model_name || ':' || version AS model_version, accuracy AS expected_accuracy
      FROM model_versions ORDER BY model_name, version, created_at DESC, run_id DESC)
SELECT model_version, day, labelled, accuracy, expected_accuracy, expected_accuracy - accuracy AS accuracy_drop,
       coalesce(expected_accuracy - accuracy > 0.02, false) AS rollback
FROM d JOIN r USING (model_version)
"""

USER_COHORTS_SQL = """
WITH s AS (SELECT DISTINCT trim(user_id, ' ') AS u, CAST(date_trunc('week', ts) AS DATE) AS week FROM prediction_requests),
c AS (SELECT u, min(week) AS cohort_week FROM s GROUP BY u),
w AS (SELECT unnest(generate_series(min(week)::TIMESTAMP, max(week)::TIMESTAMP, INTERVAL 7 DAYS))::DATE AS week FROM s),
n AS (SELECT cohort_week, count(*) AS users FROM c GROUP BY cohort_week),
a AS (SELECT cohort_week, week, count(*) AS active FROM s JOIN c USING (u) GROUP BY ALL)
SELECT n.cohort_week, ((w.week - n.cohort_week) // 7)::INT AS week_offset, users, coalesce(active, 0) AS active,
       coalesce(active, 0) / users AS retention
FROM n JOIN w ON w.week >= n.cohort_week LEFT JOIN a ON a.cohort_week = n.cohort_week AND a.week = w.week
"""

EXPERIMENT_OVERLAP_SQL = """
WITH dealt AS (SELECT experiment_id, trim(user_id, ' ') AS user_id, min((ts, arm)) AS first FROM prediction_requests GROUP BY 1, 2),
arms AS (SELECT experiment_id, user_id, struct_extract(first, 2) AS arm FROM dealt),
shared AS (SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, a.arm AS arm_a, b.arm AS arm_b
           FROM arms a JOIN arms b ON a.user_id = b.user_id AND a.experiment_id < b.experiment_id),
cells AS (SELECT experiment_a, experiment_b, arm_a, arm_b, count(*) AS n FROM shared GROUP BY ALL),
a AS (SELECT experiment_a, experiment_b, arm_a, count(*) AS na FROM shared GROUP BY ALL),
b AS (SELECT experiment_a, experiment_b, arm_b, count(*) AS nb FROM shared GROUP BY ALL),
n AS (SELECT experiment_a, experiment_b, count(*) AS users, least(count(DISTINCT arm_a), count(DISTINCT arm_b)) - 1 AS free
      FROM shared GROUP BY ALL),
tests AS (SELECT experiment_a, experiment_b, users, free, sum((coalesce(c.n, 0) - na * nb / users) ** 2 / (na * nb / users)) AS chi2
          FROM a JOIN b USING (experiment_a, experiment_b) JOIN n USING (experiment_a, experiment_b)
          LEFT JOIN cells c USING (experiment_a, experiment_b, arm_a, arm_b) GROUP BY ALL)
SELECT experiment_a, experiment_b, users, chi2, CASE WHEN free > 0 THEN sqrt(chi2 / (users * free)) ELSE 0 END AS cramers_v FROM tests
"""

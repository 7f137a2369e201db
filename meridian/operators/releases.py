"""Checks on models in service: canary, daily accuracy and the rollout of winning variants.

The large tables are reduced to one row per model version (or version and
day) by grouped aggregates; every decision is column arithmetic on those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.experiments import arm_counts
from meridian.operators.gates import quality_verdict
from meridian.operators.ordering import window_totals
from meridian.sources.tables import nan_to_null, utc_date

DEFAULT_MIN_ROWS = 1000


def _correct(labelled: DataFrame) -> DataFrame:
    """(model_version, ts, hit): predictions that can be judged, 1.0 where they were right."""
    judged = labelled.where(F.col("prediction").isNotNull() & F.col("actual_value").isNotNull())
    return judged.select("model_version", "ts", (F.col("prediction") == F.col("actual_value")).cast("double").alias("hit"))


def registered_runs(runs: DataFrame) -> DataFrame:
    """One run per ``name:version``: the newest, then the one with the largest run id."""
    key = F.concat_ws(":", "model_name", F.col("version").cast("string")).alias("model_version")
    newest = Window.partitionBy("model_version").orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    return runs.select(key, *runs.columns).withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn")


def canary_check(
    requests: DataFrame, labelled: DataFrame, runs: DataFrame, max_latency_ms: float = 1000.0, max_drop: float = 0.02
) -> DataFrame:
    """Latency per served version, and its accuracy against its model's production version in the same window."""
    served = requests.where(F.col("status_code") == 200).groupBy("model_version").agg(
        F.count("*").alias("requests"),
        F.avg(nan_to_null("latency_ms")).alias("mean_latency_ms"),
        F.max(nan_to_null("latency_ms")).alias("max_latency_ms"),
        F.min("ts").alias("_from"),
        F.max("ts").alias("_to"),
    )
    production = (
        runs.where(F.col("stage") == "Production")
        .groupBy("model_name")
        .agg(F.max("version").alias("_v"))
        .select("model_name", F.concat_ws(":", "model_name", F.col("_v").cast("string")).alias("production_version"))
    )
    served = served.withColumn("model_name", F.regexp_extract("model_version", r"(?s)^(.*):", 1)).join(
        production, "model_name", "left"
    )
    hits = _correct(labelled)
    own = hits.groupBy("model_version").agg(F.avg("hit").alias("accuracy"))
    windows = served.where("production_version is not null").select(
        "model_version", "production_version", F.unix_micros("_from").alias("_from"), F.unix_micros("_to").alias("_to")
    )
    judged = hits.select(
        F.col("model_version").alias("production_version"), F.unix_micros("ts").alias("us"), "hit", F.lit(1.0).alias("rows")
    )
    in_window = window_totals(judged, windows, ["production_version"], "us", "_from", "_to", ["hit", "rows"])
    against = in_window.where("rows > 0").select("model_version", (F.col("hit") / F.col("rows")).alias("production_accuracy"))
    out = served.join(own, "model_version", "left").join(against, "model_version", "left")
    drop = F.col("production_accuracy") - F.col("accuracy")
    passed = (F.col("mean_latency_ms") < max_latency_ms) & (drop < max_drop)
    return out.select(
        "model_version",
        "production_version",
        "requests",
        "mean_latency_ms",
        "max_latency_ms",
        "accuracy",
        "production_accuracy",
        drop.alias("accuracy_drop"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def accuracy_rollback(labelled: DataFrame, runs: DataFrame, min_rows: int = 10, max_drop: float = 0.02) -> DataFrame:
    """Days on which a served version fell short of its registered accuracy.

    A version registered without an accuracy is listed but never rolled back.
    """
    daily = (
        _correct(labelled)
        .groupBy("model_version", utc_date("ts").alias("day"))
        .agg(F.count("*").alias("labelled"), F.avg("hit").alias("accuracy"))
        .where(F.col("labelled") >= min_rows)
    )
    expected = registered_runs(runs).select("model_version", F.col("accuracy").alias("expected_accuracy"))
    drop = F.col("expected_accuracy") - F.col("accuracy")
    return daily.join(expected, "model_version").select(
        "model_version",
        "day",
        "labelled",
        "accuracy",
        "expected_accuracy",
        drop.alias("accuracy_drop"),
        F.coalesce(drop > max_drop, F.lit(False)).alias("rollback"),
    )


def experiment_rollout(
    experiments: DataFrame, customers: DataFrame, winners: DataFrame, variants: DataFrame, runs: DataFrame, canary: DataFrame
) -> DataFrame:
    """One decision per completed experiment: which variant won and whether its model may go to staging.

    ``winners`` holds (experiment_id, winner, confidence) and ``canary`` the
    result of :func:`canary_check`.
    """
    asked = F.get_json_object("config", "$.min_sample_size").try_cast("double")
    done = experiments.where(F.col("status") == "completed").select(
        "experiment_id", F.when(asked >= 1, asked).otherwise(F.lit(float(DEFAULT_MIN_ROWS))).alias("_needed")
    )
    sizes = arm_counts(customers).select("experiment_id", F.least("n_control", "n_treatment").alias("_smaller"))
    first = Window.partitionBy("experiment_id", "name").orderBy("ord", "group_id")
    served_by = (
        variants.withColumn("_rn", F.row_number().over(first))
        .where("_rn = 1")
        .select("experiment_id", F.col("name").alias("winner"), "model_version")
    )
    graded = registered_runs(runs).select("model_version", quality_verdict().alias("_verdict"))
    checks = canary.select("model_version", F.col("passed").alias("_passed"))
    rows = (
        done.join(sizes, "experiment_id", "left")
        .join(winners.select("experiment_id", "winner", "confidence"), "experiment_id", "left")
        .withColumn("_enough", F.coalesce(F.col("_smaller") >= F.col("_needed"), F.lit(False)))
        .withColumn("winner", F.when(F.col("_enough"), F.col("winner")))
        .withColumn("confidence", F.when(F.col("_enough"), F.col("confidence")))
        .join(served_by, ["experiment_id", "winner"], "left")
        .join(graded, "model_version", "left")
        .join(checks, "model_version", "left")
    )
    decision = (
        F.when(~F.col("_enough"), "insufficient_data")
        .when(F.col("winner") == "control", "keep_control")
        .when(F.col("_verdict").isNull(), "no_model")
        .when(F.col("_verdict") == "rejected", "rejected")
        .when(~F.coalesce(F.col("_passed"), F.lit(False)), "failed_canary")
        .otherwise("promote_to_staging")
    )
    return rows.select("experiment_id", "winner", "confidence", "model_version", decision.alias("decision"))

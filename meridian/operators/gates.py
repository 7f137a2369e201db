"""Release gates over registered model runs and the experiment lifecycle log.

The run registry and the transition log are small catalogues; the gates are
column predicates and a self-join on the model name, the audit an equi-join
to the edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Minimum, target and excellent levels per metric.
QUALITY_THRESHOLDS = {
    "accuracy": (0.75, 0.80, 0.85),
    "f1_score": (0.70, 0.75, 0.80),
    "precision": (0.65, 0.70, 0.75),
    "recall": (0.65, 0.70, 0.75),
}


def promotion_checks(runs: DataFrame) -> DataFrame:
    """The three preset checks per run; a NULL metric fails its check."""
    basic = F.coalesce((F.col("accuracy") >= 0.70) & (F.col("auc") >= 0.60), F.lit(False))
    f1_gate = F.coalesce(F.col("f1_score") >= 0.65, F.lit(False))
    strict = F.coalesce(
        (F.col("accuracy") >= 0.8) & F.col("precision").isNotNull() & F.col("recall").isNotNull(), F.lit(False)
    )
    out = runs.select("run_id", basic.alias("basic"), f1_gate.alias("f1_gate"), strict.alias("strict"))
    return out.withColumn("passed", F.col("basic") & F.col("f1_gate") & F.col("strict"))


def quality_verdict(thresholds: dict | None = None):
    """rejected / production / staging / deploy_with_monitoring from the metric levels (NULL as 0)."""
    thresholds = thresholds or QUALITY_THRESHOLDS
    below = F.lit(False)
    excellent = F.lit(0)
    target = F.lit(0)
    for metric, (lo, mid, hi) in thresholds.items():
        v = F.coalesce(F.col(metric), F.lit(0.0))
        below = below | (v < lo)
        excellent = excellent + (v >= hi).cast("int")
        target = target + (v >= mid).cast("int")
    return (
        F.when(below, "rejected").when(excellent >= 2, "production").when(target >= 3, "staging").otherwise(
            "deploy_with_monitoring"
        )
    )


STAGE_PREFERENCE = ("Production", "Staging", "None")


def latest_model(runs: DataFrame) -> DataFrame:
    """Per model name, the newest version in the most preferred stage present (Production, Staging, None).

    Archived runs are never chosen; a model with only archived runs has no row.
    """
    pref = F.array_position(F.array(*[F.lit(x) for x in STAGE_PREFERENCE]), F.col("stage"))
    w = Window.partitionBy("model_name").orderBy(pref, F.col("version").desc(), F.col("run_id").desc())
    ranked = runs.where(pref > 0).withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).select("model_name", "version", "run_id", "stage")


def model_release_gate(runs: DataFrame, degraded_pct: float = -5.0) -> DataFrame:
    """Verdict per run, and the change against its model's production run."""
    w = Window.partitionBy("model_name").orderBy(F.col("version").desc(), F.col("run_id").desc())
    prod = (
        runs.where(F.col("stage") == "Production")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(
            "model_name",
            F.col("run_id").alias("_prod_run"),
            F.col("accuracy").alias("_pa"),
            F.col("f1_score").alias("_pf"),
        )
    )
    out = runs.withColumn("verdict", quality_verdict()).join(prod, "model_name", "left")
    compare = F.col("_prod_run").isNotNull() & (F.col("run_id") != F.col("_prod_run"))
    acc_delta = F.col("accuracy") - F.col("_pa")
    f1_delta = F.col("f1_score") - F.col("_pf")
    acc_pct = F.when(F.col("_pa") != 0, 100.0 * acc_delta / F.col("_pa"))
    f1_pct = F.when(F.col("_pf") != 0, 100.0 * f1_delta / F.col("_pf"))
    degraded = F.coalesce(acc_pct < degraded_pct, F.lit(False)) | F.coalesce(f1_pct < degraded_pct, F.lit(False))
    return out.select(
        "run_id",
        "model_name",
        "version",
        "verdict",
        F.when(compare, acc_delta).alias("accuracy_delta"),
        F.when(compare, f1_delta).alias("f1_delta"),
        F.when(compare, acc_pct).alias("accuracy_change_pct"),
        F.when(compare, degraded).alias("degraded"),
    )


# Allowed lifecycle edges (from_state, to_state).
LIFECYCLE_EDGES = (
    ("created", "scheduled"),
    ("created", "cancelled"),
    ("scheduled", "queued"),
    ("scheduled", "cancelled"),
    ("queued", "running"),
    ("queued", "cancelled"),
    ("running", "paused"),
    ("running", "completing"),
    ("running", "failed"),
    ("paused", "running"),
    ("paused", "cancelled"),
    ("completing", "completed"),
    ("completing", "failed"),
    ("completed", "archived"),
    ("failed", "scheduled"),
    ("failed", "cancelled"),
    ("cancelled", "scheduled"),
)


def lifecycle_audit(transitions: DataFrame) -> DataFrame:
    """Per transition: allowed by the edge table, and its experiment's current state."""
    edges = transitions.sparkSession.createDataFrame(
        [(a, b, True) for a, b in LIFECYCLE_EDGES], "from_state string, to_state string, allowed boolean"
    )
    checked = transitions.join(F.broadcast(edges), ["from_state", "to_state"], "left").withColumn(
        "allowed", F.coalesce(F.col("allowed"), F.lit(False))
    )
    current = (
        checked.where("allowed")
        .groupBy("experiment_id")
        .agg(F.max_by("to_state", F.struct("ts", "transition_id")).alias("current_state"))
    )
    return checked.join(current, "experiment_id", "left").select(
        "transition_id", "experiment_id", "allowed", "current_state"
    )

"""The merged prediction table: first prediction per request, latest label.

The merge is an upsert expressed as a grouped aggregate: the prediction
side keeps the minimum (ts, logged_at, ...) struct per request id and the
label side the maximum (received_at, feedback_id, ...) struct.  Both are
associative, commutative and idempotent, so folding new input into an
existing merged table, or folding the same input twice, gives the same
table; a stopped run can simply be run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREDICTION_FIELDS = ("experiment_id", "model_version", "arm", "prediction", "probability")
MERGED_COLUMNS = (
    "request_id", "ts", "experiment_id", "model_version", "arm", "prediction", "probability", "actual_value", "labelled_at",
)


def prediction_state(requests: DataFrame) -> DataFrame:
    """Served request rows as (request_id, p): p orders by (ts, logged_at) first."""
    p = F.struct("ts", "logged_at", *PREDICTION_FIELDS).alias("p")
    return requests.where(F.col("status_code") == 200).select("request_id", p)


def label_state(feedback: DataFrame) -> DataFrame:
    """Feedback rows as (request_id, f): f orders by (received_at, feedback_id) first."""
    f = F.struct("received_at", "feedback_id", "actual_value").alias("f")
    return feedback.select("request_id", f)


def fold(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """State table (request_id, p, f) of served predictions and labels."""
    p = predictions.select("request_id", "p", F.lit(None).cast(labels.schema["f"].dataType).alias("f"))
    f = labels.select("request_id", F.lit(None).cast(predictions.schema["p"].dataType).alias("p"), "f")
    return fold_states(p.unionByName(f))


def fold_states(states: DataFrame) -> DataFrame:
    """One row per request from any number of (request_id, p, f) rows."""
    # min and max skip NULL structs, so each side keeps its own winner.
    return states.groupBy("request_id").agg(F.min("p").alias("p"), F.max("f").alias("f"))


def merged_view(state: DataFrame) -> DataFrame:
    """The merged table from the state: served requests only, with their latest label."""
    return state.where(F.col("p").isNotNull()).select(
        "request_id",
        "p.ts",
        *[f"p.{c}" for c in PREDICTION_FIELDS],
        F.col("f.actual_value").alias("actual_value"),
        F.col("f.received_at").alias("labelled_at"),
    )


def unmatched_feedback(merged: DataFrame, feedback: DataFrame) -> DataFrame:
    """Feedback rows whose request id has no row in the merged table."""
    return feedback.join(merged.select("request_id"), "request_id", "left_anti")

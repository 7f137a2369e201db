"""Restartable merge of served predictions and label feedback.

Both tables are read as file streams, and each micro-batch folds its own
prediction and label rows into a keyed table.  The stream checkpoint makes a
stopped job resume from the last input it processed.  The table compacts
itself as batches arrive, so reading it costs what its live rows cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import predictions
from meridian.streaming.runtime import read_stream, run_available, stream_root
from meridian.streaming.state_log import StateLog

_PREDICTION = "experiment_id: string, model_version: string, arm: string, prediction: int, probability: double"


def merged_log(spark: SparkSession, root: str) -> StateLog:
    """(request_id, p, f): each request's first served prediction and latest label."""
    p = f"ts: timestamp, logged_at: timestamp, {_PREDICTION}"
    f = "received_at: timestamp, feedback_id: long, actual_value: int"
    schema = f"request_id long, p struct<{p}>, f struct<{f}>"
    return StateLog(spark, f"{root}/state", schema, predictions.fold_states)


def merge_stream(spark: SparkSession, data_dir: str) -> str:
    """Runs the merge over all available input and returns its root folder."""
    root = stream_root(spark, "merged_predictions", data_dir)
    preds = predictions.prediction_state(read_stream(spark, data_dir, "prediction_requests"))
    labels = predictions.label_state(read_stream(spark, data_dir, "label_feedback"))
    p_type, f_type = preds.schema["p"].dataType, labels.schema["f"].dataType
    rows = preds.select("request_id", "p", F.lit(None).cast(f_type).alias("f")).unionByName(
        labels.select("request_id", F.lit(None).cast(p_type).alias("p"), "f")
    )
    run_available(rows.writeStream.foreachBatch(lambda b, i: merged_log(spark, root).append(b, i)), root, "merge")
    return root


def latest_state(spark: SparkSession, root: str) -> DataFrame:
    """One (request_id, p, f) row per request over all batches."""
    return merged_log(spark, root).read()

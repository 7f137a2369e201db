"""Streaming label feedback: join arriving labels to predictions within a delay bound.

Requests and feedback are read as one stream.  A watermark would drop rows
of files that arrive after newer ones, so nothing expires here: two keyed
tables keep each request's first served prediction and its feedback.  Every
micro-batch adds its rows to them, joins the requests it touched with all
that is known of those, and updates their live labels.  A prediction may
thus arrive after its label, or turn out not to be the first one, and the
result is the same for any split of the input over files, batches and runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.sources.sinks import write_result
from meridian.streaming.runtime import read_stream, run_available, stream_root
from meridian.streaming.state_log import StateLog

DELAY_DAYS = 30

_FIRST = "request_id long, p struct<ts: timestamp, logged_at: timestamp>"
_FEEDBACK = "request_id long, f struct<received_at: timestamp, feedback_id: long, actual_value: int>, copies long"
_LABELS = "request_id long, state struct<batch: long, feedback_rows: long, actual_value: int>"


def first_predictions(spark: SparkSession, root: str) -> StateLog:
    """(request_id, p) with the times of each request's first served prediction."""
    return StateLog(spark, f"{root}/first_predictions", _FIRST, lambda r: r.groupBy("request_id").agg(F.min("p").alias("p")))


def known_feedback(spark: SparkSession, root: str) -> StateLog:
    """(request_id, f, copies): every feedback row, repeated ones counted."""

    def fold(rows: DataFrame) -> DataFrame:
        return rows.groupBy("request_id", "f").agg(F.sum("copies").alias("copies"))

    return StateLog(spark, f"{root}/feedback", _FEEDBACK, fold)


def label_log(spark: SparkSession, root: str) -> StateLog:
    """(request_id, state): each request's labels as of the last micro-batch that touched it."""
    return StateLog(spark, f"{root}/live_labels", _LABELS, lambda r: r.groupBy("request_id").agg(F.max("state").alias("state")))


def live_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per request with matching feedback: the latest label and how many feedback rows match."""
    labels = label_log(spark, root).read().where(F.col("state.feedback_rows") > 0)
    return labels.select("request_id", "state.actual_value", "state.feedback_rows")


def _in_time(delay_days: int) -> Column:
    """Whether feedback ``f`` came no earlier than prediction ``p`` and within the delay bound."""
    received = F.col("f.received_at")
    return (received >= F.col("p.ts")) & (received <= F.col("p.ts") + F.make_dt_interval(F.lit(delay_days)))


def update_labels(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, delay_days: int) -> None:
    """Adds a micro-batch of (request_id, p, f) rows, each with p or f, to the tables below ``root``."""
    first, feedback = first_predictions(spark, root), known_feedback(spark, root)
    new = first.append(batch.where("p is not null").select("request_id", "p"), batch_id).select("request_id")
    counted = batch.where("f is not null").select("request_id", "f", F.lit(1).cast("long").alias("copies"))
    touched = new.union(feedback.append(counted, batch_id).select("request_id")).distinct()
    matching = (
        feedback.read()
        .join(touched, "request_id", "left_semi")
        .join(first.read(), "request_id")
        .where(_in_time(delay_days))
        .groupBy("request_id")
        .agg(F.sum("copies").alias("feedback_rows"), F.max("f").alias("f"))
    )
    # A request without a match is written too: an earlier prediction may have moved its bound.
    state = F.struct(
        F.lit(batch_id).cast("long").alias("batch"),
        F.coalesce("feedback_rows", F.lit(0)).alias("feedback_rows"),
        F.col("f.actual_value").alias("actual_value"),
    )
    label_log(spark, root).append(touched.join(matching, "request_id", "left").select("request_id", state.alias("state")), batch_id)


def late_feedback(spark: SparkSession, root: str, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Feedback rows, once each, that match no prediction within the bound: work for the batch merge."""
    rows = known_feedback(spark, root).read().join(first_predictions(spark, root).read(), "request_id", "left")
    return rows.where(~F.coalesce(_in_time(delay_days), F.lit(False))).select("request_id", "f.*")


def stream_feedback(spark: SparkSession, data_dir: str, delay_days: int = DELAY_DAYS) -> DataFrame:
    """Runs the join over all input that has arrived and returns the live labels."""
    root = stream_root(spark, "stream_feedback", data_dir)
    served = read_stream(spark, data_dir, "prediction_requests").where(F.col("status_code") == 200)
    labels = read_stream(spark, data_dir, "label_feedback")
    p, f = F.struct("ts", "logged_at"), F.struct("received_at", "feedback_id", "actual_value")
    p_type, f_type = served.select(p.alias("p")).schema["p"].dataType, labels.select(f.alias("f")).schema["f"].dataType
    rows = served.select("request_id", p.alias("p"), F.lit(None).cast(f_type).alias("f")).unionByName(
        labels.select("request_id", F.lit(None).cast(p_type).alias("p"), f.alias("f"))
    )
    process = rows.writeStream.foreachBatch(lambda batch, i: update_labels(spark, root, batch, i, delay_days))
    run_available(process, root, "labels")
    write_result(late_feedback(spark, root, delay_days), "late_feedback")
    return live_labels(spark, root)

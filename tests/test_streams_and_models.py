"""Streams equal their batch forms; models clear a quality floor and survive a save/load round trip."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meridian.operators import triggers
from meridian.plans.streams import stream_scoring, stream_triggers
from meridian.session import child_names, output_path
from meridian.sources.tables import content_digest, read_table
from meridian.streaming.scoring import SCORED_COLUMNS, score_requests


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_scoring_equals_batch_scoring(spark, small_dir):
    stream = stream_scoring(spark, small_dir)
    batch = score_requests(read_table(spark, small_dir, "prediction_requests"))
    cols = list(SCORED_COLUMNS)
    assert _rows(stream, cols) == _rows(batch, cols)


def test_stream_triggers_equal_batch_without_late_rows(spark, small_dir, tmp_path):
    # A copy of the snapshots in event-time order, so no row arrives late.
    folder = str(tmp_path / "ordered")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(small_dir, "model_snapshots.parquet"))
    pq.write_table(table.sort_by([("ts", "ascending"), ("instance_id", "ascending")]), os.path.join(folder, "model_snapshots.parquet"))
    stream = stream_triggers(spark, folder)
    batch = triggers.trigger_cooldown(triggers.retraining_triggers(read_table(spark, folder, "model_snapshots")))
    cols = ["model_id", "ts", "trigger_type", "severity"]
    assert _rows(stream, cols) == _rows(batch, cols)
    assert len(_rows(batch, cols)) > 0


def test_content_digest_sees_every_change_but_not_the_order(spark):
    def digest(*rows):
        return content_digest(spark.createDataFrame(rows, "a long, b long"))

    rows = [(1, None), (2, 3), (2, 3)]
    assert digest(*rows) == digest(*rows[::-1])
    assert len({digest(*rows), digest((None, 1), *rows[1:]), digest(*rows[:2]), digest(*rows[:2], (2, 4)), digest()}) == 5


def test_merge_resumes_from_the_last_processed_input(spark, small_dir, tmp_path):
    from meridian.operators import predictions
    from meridian.streaming import merge

    # Each table as a folder of files; the second half of each arrives after a stop.
    requests = pq.read_table(os.path.join(small_dir, "prediction_requests.parquet"))
    feedback = pq.read_table(os.path.join(small_dir, "label_feedback.parquet"))
    data = tmp_path / "tables"
    for name, table in (("prediction_requests", requests), ("label_feedback", feedback)):
        os.makedirs(data / f"{name}.parquet")
        half = table.num_rows // 2
        pq.write_table(table.slice(0, half), str(data / f"{name}.parquet" / "part-0.parquet"))
    root = merge.merge_stream(spark, str(data))
    first = predictions.merged_view(merge.latest_state(spark, root)).count()
    for name, table in (("prediction_requests", requests), ("label_feedback", feedback)):
        half = table.num_rows // 2
        pq.write_table(table.slice(half), str(data / f"{name}.parquet" / "part-1.parquet"))
    root = merge.merge_stream(spark, str(data))
    assert len(child_names(spark, f"{root}/state/valid")) >= 2
    resumed = predictions.merged_view(merge.latest_state(spark, root))
    whole = predictions.merged_view(
        predictions.fold(
            predictions.prediction_state(read_table(spark, small_dir, "prediction_requests")),
            predictions.label_state(read_table(spark, small_dir, "label_feedback")),
        )
    )
    cols = list(predictions.MERGED_COLUMNS)
    assert first < resumed.count()
    assert _rows(resumed, cols) == _rows(whole, cols)
    # A third run with no new input leaves the table as it is.
    again = predictions.merged_view(merge.latest_state(spark, merge.merge_stream(spark, str(data))))
    assert _rows(again, cols) == _rows(whole, cols)


def test_stream_feedback_keeps_live_labels_and_hands_late_feedback_on(spark, small_dir, tmp_path):
    from meridian.plans.streams import stream_feedback
    from meridian.streaming.feedback import late_feedback, live_labels
    from meridian.streaming.runtime import stream_root

    # A fresh copy of the two tables, so the stream starts without a checkpoint.
    folder = tmp_path / "tables"
    os.makedirs(folder)
    for name in ("prediction_requests", "label_feedback"):
        pq.write_table(pq.read_table(os.path.join(small_dir, f"{name}.parquet")), str(folder / f"{name}.parquet"))
    small_dir = str(folder)
    result = stream_feedback(spark, small_dir)
    root = stream_root(spark, "stream_feedback", small_dir)
    first = read_table(spark, small_dir, "prediction_requests").where("status_code = 200")
    first = first.groupBy("request_id").agg(F.min("ts").alias("ts"))
    feedback = read_table(spark, small_dir, "label_feedback")
    paired = feedback.join(first, "request_id").where("received_at between ts and ts + interval 30 days")
    # The live table holds, per request, the latest label among its matching feedback.
    want = paired.groupBy("request_id").agg(F.max(F.struct("received_at", "feedback_id", "actual_value")).alias("f"))
    assert _rows(live_labels(spark, root), ["request_id", "actual_value"]) == _rows(
        want.select("request_id", "f.actual_value"), ["request_id", "actual_value"]
    )
    # Every feedback row either matches or is handed to the batch merge, never both.
    late = late_feedback(spark, root).select("feedback_id")
    paired = paired.select("feedback_id").distinct()
    assert late.join(paired, "feedback_id").count() == 0
    assert late.count() + paired.count() == feedback.select("feedback_id").distinct().count()
    assert result.count() > 0


def _two_part_table(folder, table, source_dir, sort_by=None):
    """Writes a table as a folder holding its first half; returns a function that adds the second half."""
    data = pq.read_table(os.path.join(source_dir, f"{table}.parquet"))
    if sort_by:
        data = data.sort_by([(c, "ascending") for c in sort_by])
    target = folder / f"{table}.parquet"
    os.makedirs(target)
    half = data.num_rows // 2
    pq.write_table(data.slice(0, half), str(target / "part-0.parquet"))
    return lambda: pq.write_table(data.slice(half), str(target / "part-1.parquet"))


def test_stream_scoring_restarts_without_loss_or_repeats(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    add_rest = _two_part_table(folder, "prediction_requests", small_dir)
    first = stream_scoring(spark, str(folder)).count()
    add_rest()
    again = stream_scoring(spark, str(folder))
    batch = score_requests(read_table(spark, small_dir, "prediction_requests"))
    cols = list(SCORED_COLUMNS)
    assert 0 < first < again.count()
    assert _rows(again, cols) == _rows(batch, cols)


def test_stream_triggers_carry_state_across_runs(spark, small_dir, tmp_path):
    folder = tmp_path / "tables"
    add_rest = _two_part_table(folder, "model_snapshots", small_dir, sort_by=["ts", "instance_id"])
    stream_triggers(spark, str(folder))
    add_rest()
    stream = stream_triggers(spark, str(folder))
    batch = triggers.trigger_cooldown(triggers.retraining_triggers(read_table(spark, small_dir, "model_snapshots")))
    cols = ["model_id", "ts", "trigger_type", "severity"]
    assert _rows(stream, cols) == _rows(batch, cols)


def test_stream_rates_count_every_row_across_runs(spark, small_dir, tmp_path):
    from meridian.plans.streams import stream_rates
    from meridian.streaming.rates import final_rates, partial_counts

    folder = tmp_path / "tables"
    add_rest = _two_part_table(folder, "prediction_requests", small_dir)
    stream_rates(spark, str(folder))
    add_rest()
    stream = stream_rates(spark, str(folder))
    batch = final_rates(partial_counts(read_table(spark, small_dir, "prediction_requests")))
    cols = ["kind", "window_start", "band", "rows", "rate"]
    assert _rows(stream, cols) == _rows(batch, cols)

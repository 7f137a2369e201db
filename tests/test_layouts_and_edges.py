"""Results must not depend on how a table is cut into files, nor break at the edges of a formula."""

import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meridian.operators import evaluation, finance
from meridian.streaming.feedback import late_feedback, live_labels, stream_feedback, update_labels
from meridian.streaming.state_log import StateLog


@pytest.mark.parametrize("arrivals", [[4], [2, 2], [1, 0, 3]])
def test_feedback_stream_is_complete_for_any_file_layout(spark, small_dir, tmp_path, arrivals):
    """Shuffled rows in four files, all at once or over several runs of the stream."""
    whole = {tuple(r) for r in stream_feedback(spark, small_dir).collect()}
    tables = {}
    for name in ("prediction_requests", "label_feedback"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.orderBy(F.rand(3)).repartition(4).write.parquet(f"{tmp_path}/shuffled/{name}")
        tables[name] = sorted(Path(tmp_path, "shuffled", name).glob("*.parquet"))
        Path(tmp_path, "tables", f"{name}.parquet").mkdir(parents=True)
    for n in arrivals:
        for name, files in tables.items():
            for file in files[:n]:
                shutil.copyfile(file, tmp_path / "tables" / f"{name}.parquet" / file.name)
            del files[:n]
        found = stream_feedback(spark, str(tmp_path / "tables"))
    assert whole and {tuple(r) for r in found.collect()} == whole


def test_labels_follow_an_earlier_prediction_that_arrives_last(spark, tmp_path):
    """The first prediction decides the bound, whatever the order in which the rows arrive."""

    def batch(i, rows):
        schema = ("request_id long, p struct<ts: timestamp, logged_at: timestamp>, "
                  "f struct<received_at: timestamp, feedback_id: long, actual_value: int>")
        update_labels(spark, str(tmp_path), spark.createDataFrame(rows, schema), i, 30)
        return {tuple(r) for r in live_labels(spark, str(tmp_path)).collect()}

    day = [datetime(2026, 8, 1, tzinfo=timezone.utc) + timedelta(days=d) for d in range(70)]
    label = (1, None, (day[45], 7, 1))
    assert batch(0, [label, label, (2, None, (day[1], 8, 0))]) == set()
    assert batch(1, [(1, (day[20], day[20]), None)]) == {(1, 1, 2)}
    assert batch(2, [(1, None, (day[50], 9, None))]) == {(1, None, 3)}
    assert batch(2, [(1, None, (day[50], 9, None))]) == {(1, None, 3)}  # The batch is repeated after a failure.
    assert batch(3, [(1, (day[10], day[10]), None)]) == set()
    assert {r["feedback_id"] for r in late_feedback(spark, str(tmp_path)).collect()} == {7, 8, 9}


def test_state_log_stays_compact_over_many_batches(spark, tmp_path):
    def fold(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    log = StateLog(spark, str(tmp_path / "log"), "k long, n long", fold)
    assert log.read().count() == 0
    ones = F.lit(1).cast("long").alias("n")
    log.append(spark.range(1000).select(F.col("id").alias("k"), ones), 0)
    for i in range(1, 13):
        log.append(spark.range(i % 3 * 20, i % 3 * 20 + 20).select(F.col("id").alias("k"), ones), i)
        sizes = [r.rows for r in log.runs()]
        assert sum(sizes) < 2 * 1000 and all(a > 2 * b for a, b in zip(sizes, sizes[1:]))
    # Repeating the last batch counts nothing twice.
    log.append(spark.range(0, 20).select(F.col("id").alias("k"), ones), 12)
    found = {r["k"]: r["n"] for r in log.read().collect()}
    assert found == {k: 5 if k < 60 else 1 for k in range(1000)}


def test_rate_of_return_without_a_root_is_null(spark):
    # Costs first and last: the value never changes sign in the search range.
    flows = [("e", 0, -100.0), ("e", 1, 1.0), ("e", 2, -100.0)]
    rows = spark.createDataFrame(flows, "experiment_id string, day int, net double")
    assert finance.irr(rows).first()["irr_pct"] is None


def test_auc_of_a_single_class_is_null(spark):
    rows = spark.createDataFrame([("m", 0.4, 1), ("m", 0.6, 1)], "model_version string, probability double, actual_value int")
    found = evaluation.roc_auc(rows, ["model_version"]).first()
    assert (found["positives"], found["negatives"], found["auc"]) == (2, 0, None)

"""Streaming request scoring: validate each arriving request, score its risk, log it.

The work per row is stateless column arithmetic, so the stream needs no
watermark; rows are appended to the scored log and invalid ones also to a
quarantine, per micro-batch and idempotently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.streaming.runtime import batch_writer, read_output, read_stream, run_available, stream_root


def request_valid() -> Column:
    """Serving input rules: amount > 0, income >= 0, score 300-850, ratio 0-1, 0-40 years, all present."""
    cols = ("loan_amount", "income", "credit_score", "debt_to_income", "employment_years")
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    rules = (
        (F.col("loan_amount") > 0)
        & (F.col("income") >= 0)
        & F.col("credit_score").between(300, 850)
        & F.col("debt_to_income").between(0, 1)
        & F.col("employment_years").between(0, 40)
    )
    return present & F.coalesce(rules, F.lit(False))


def request_risk_score() -> Column:
    """min(100, 100*(.3*LTI + .4*(850-score)/100 + .2*ratio + .1/(years+1))); LTI is 10 without income."""
    lti = F.when(F.col("income") <= 0, F.lit(10.0)).otherwise(F.col("loan_amount") / F.col("income"))
    raw = 100 * (
        0.3 * lti + 0.4 * (850 - F.col("credit_score")) / 100 + 0.2 * F.col("debt_to_income") + 0.1 / (F.col("employment_years") + 1)
    )
    return F.least(F.lit(100.0), raw)


def score_requests(rows: DataFrame) -> DataFrame:
    """request_id, logged_at, valid, risk_score and risk_level (NULL score and level when invalid)."""
    v = rows.withColumn("valid", request_valid())
    score = F.when(F.col("valid"), request_risk_score())
    v = v.withColumn("risk_score", score)
    level = F.when(F.col("risk_score") < 30, "LOW").when(F.col("risk_score") < 60, "MEDIUM").when(
        F.col("risk_score").isNotNull(), "HIGH"
    )
    return v.withColumn("risk_level", level)


SCORED_COLUMNS = ("request_id", "logged_at", "valid", "risk_score", "risk_level")


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the request stream; returns the scored log (one row per input row)."""
    root = stream_root(spark, "stream_scoring", data_dir)
    source = score_requests(read_stream(spark, data_dir, "prediction_requests"))
    writer = batch_writer(
        root,
        ("scored", lambda b: b.select(*SCORED_COLUMNS)),
        ("quarantine", lambda b: b.where(~F.col("valid"))),
    )
    run_available(source.writeStream.foreachBatch(writer), root)
    return read_output(spark, root, "scored").select(*SCORED_COLUMNS)

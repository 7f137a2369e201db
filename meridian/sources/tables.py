"""Readers for the service's tables and the row cleaning every job shares.

Readers only declare the scan; Catalyst prunes columns and pushes filters
into the Parquet reader.  The cleaning helpers encode the business keys:

* a *served request* is a ``status_code = 200`` row; repeated request ids
  (retries and later re-scores) keep the row with the smallest ``ts`` and
  then ``logged_at``;
* the *label* of a request is its feedback row with the latest
  ``received_at`` (ties to the larger ``feedback_id``), even when that label
  is NULL;
* an *arm* of a customer is ``experiment_group`` trimmed and lower-cased.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REQUEST_FEATURES = ("loan_amount", "income", "credit_score", "debt_to_income", "employment_years")

# Reference instant of the bundled data: 2026-11-01 00:00 UTC.
DEFAULT_AS_OF = datetime(2026, 11, 1, tzinfo=timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def content_digest(df: DataFrame) -> str:
    """Row count and sum of row hashes: the same for the same rows in any order, and different once a row changes."""
    # The hash passes over NULLs, so their places are hashed as well.
    nulls = F.array(*[F.col(c).isNull() for c in df.columns])
    row_hash = F.xxhash64(F.lit(df.schema.simpleString()), nulls, *df.columns)
    rows, total = df.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
    return f"{rows}:{total}"


def ts_literal(value: datetime) -> Column:
    """A timestamp literal that does not depend on the session time zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = ts if isinstance(ts, Column) else F.col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end`` (truncated toward zero)."""
    start = start if isinstance(start, Column) else F.col(start)
    end = end if isinstance(end, Column) else F.col(end)
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / F.lit(86_400_000_000)).cast("long").cast("int")


def served_requests(requests: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per served ``request_id``: the row with the smallest (ts, logged_at).

    A grouped ``min`` over a struct whose leading fields are (ts, logged_at)
    picks that row; the remaining fields break exact ties deterministically.
    Partial aggregation runs before the shuffle on ``request_id``.
    """
    cols = list(columns) if columns is not None else [c for c in requests.columns if c != "request_id"]
    rest = [c for c in cols if c not in ("request_id", "ts", "logged_at")]
    packed = F.struct(F.col("ts"), F.col("logged_at"), *[F.col(c) for c in rest]).alias("r")
    first = (
        requests.where(F.col("status_code") == 200)
        .select("request_id", packed)
        .groupBy("request_id")
        .agg(F.min("r").alias("r"))
    )
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in ("ts", "logged_at", *rest)])


def latest_feedback(feedback: DataFrame) -> DataFrame:
    """Latest feedback row per request id: (request_id, actual_value, labelled_at, feedback_id)."""
    packed = F.struct("received_at", "feedback_id", "actual_value").alias("f")
    return (
        feedback.select("request_id", packed)
        .groupBy("request_id")
        .agg(F.max("f").alias("f"))
        .select(
            "request_id",
            F.col("f.actual_value").alias("actual_value"),
            F.col("f.received_at").alias("labelled_at"),
            F.col("f.feedback_id").alias("feedback_id"),
        )
    )


def labelled_predictions(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """Served predictions with their latest label (NULL when none or when NULL).

    Columns: request_id, ts, experiment_id, model_version, arm, prediction,
    probability, actual_value, labelled_at.
    """
    served = served_requests(
        requests, ["ts", "logged_at", "experiment_id", "model_version", "arm", "prediction", "probability"]
    )
    labels = latest_feedback(feedback).drop("feedback_id")
    return served.join(labels, "request_id", "left").select(
        "request_id",
        "ts",
        "experiment_id",
        "model_version",
        "arm",
        "prediction",
        "probability",
        "actual_value",
        "labelled_at",
    )


def normalized_arm(col: str = "experiment_group") -> Column:
    return F.lower(F.trim(F.col(col)))


def customer_arms(customers: DataFrame) -> DataFrame:
    """Customer rows restricted to the control and treatment arms, with ``arm``."""
    return customers.withColumn("arm", normalized_arm()).where(F.col("arm").isin("control", "treatment"))


def nan_to_null(col: str) -> Column:
    """A double column with NaN turned into NULL."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Prefix for reference SQL run in DuckDB over these Parquet files: the files'
# min/max statistics leave NaN out, and DuckDB's statistics propagation would
# then fold isnan() to false and keep NaN values that the SQL means to drop.
NAN_SAFE_DUCKDB = "SET disabled_optimizers = 'statistics_propagation';\n"

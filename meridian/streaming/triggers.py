"""Streaming retraining triggers over the model snapshot stream.

Each micro-batch appends its de-duplicated snapshots to a snapshot log and
advances an evaluation horizon to six hours behind the largest snapshot time
seen.  Snapshots between the previous and the new horizon are evaluated
with the batch rules over the log (their 24-hour look-back is complete, as
later arrivals that old are dropped), and the cooldown continues from the
per-model state the previous batch saved.  When the available input is
processed, the rows beyond the horizon are evaluated as a tail, so the
final result equals the batch computation whenever no row arrives more
than six hours behind the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import triggers
from meridian.session import path_exists
from meridian.streaming.runtime import read_stream, run_available, stream_root

LATENESS_US = 6 * triggers.HOUR_US
ACCEPTED_SCHEMA = "model_id string, ts timestamp, trigger_type string, severity string"
ACCEPTED_COLUMNS = ("model_id", "ts", "trigger_type", "severity")
STATE_SCHEMA = "model_id string, _last_us bigint, _active int, max_us bigint, upto_us bigint"


def _evaluate(spark: SparkSession, root: str, lo_us: int | None, hi_us: int | None, state: DataFrame | None):
    """Accepted triggers among snapshots with lo < ts <= hi, continuing the cooldown from ``state``."""
    log = spark.read.parquet(f"{root}/snapshots").drop("batch")

    def at(us: int):
        return F.timestamp_micros(F.lit(us))

    # Compared with literals, so that Parquet skips the files and row groups outside the look-back.
    context = log
    if lo_us is not None:
        context = context.where(F.col("ts") > at(lo_us - triggers.DAY_US))
    if hi_us is not None:
        context = context.where(F.col("ts") <= at(hi_us))
    fired = triggers.retraining_triggers(context)
    if lo_us is not None:
        fired = fired.where(F.col("ts") > at(lo_us))
    return triggers.trigger_cooldown(fired, initial_state=state)


def _previous(spark: SparkSession, root: str, batch_id: int):
    path = f"{root}/state/batch={batch_id - 1}"
    if batch_id == 0 or not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def stream_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    root = stream_root(spark, "stream_triggers", data_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = _previous(spark, root, batch_id)
        prev_row = prev.agg(F.max("max_us"), F.max("upto_us")).first() if prev is not None else None
        prev_max = prev_row[0] if prev_row else None
        prev_upto = prev_row[1] if prev_row else None
        rows = triggers.clean_snapshots(batch)
        if prev_upto is not None:
            rows = rows.where(F.unix_micros("ts") > prev_upto)
        rows.write.mode("overwrite").parquet(f"{root}/snapshots/batch={batch_id}")
        batch_max = rows.agg(F.max(F.unix_micros("ts"))).first()[0]
        new_max = max(v for v in (prev_max, batch_max) if v is not None) if (prev_max or batch_max) else None
        new_upto = new_max - LATENESS_US if new_max is not None else None
        cooldown = prev.select("model_id", "_last_us", "_active").where(F.col("model_id").isNotNull()) if prev is not None else None
        if new_upto is not None and (prev_upto is None or new_upto > prev_upto):
            accepted = _evaluate(spark, root, prev_upto, new_upto, cooldown)
        else:
            accepted = spark.createDataFrame([], "model_id string, ts timestamp, trigger_type string, severity string, priority int, data_window_days int")
        accepted.write.mode("overwrite").parquet(f"{root}/accepted/batch={batch_id}")
        accepted = spark.read.schema(accepted.schema).parquet(f"{root}/accepted/batch={batch_id}")
        state = triggers.cooldown_state(accepted, cooldown)
        marker = spark.createDataFrame([(None, None, None, new_max, new_upto)], STATE_SCHEMA)
        state.select("model_id", "_last_us", "_active", F.lit(new_max).cast("long").alias("max_us"), F.lit(new_upto).cast("long").alias("upto_us")).unionByName(
            marker
        ).write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    source = read_stream(spark, data_dir, "model_snapshots")
    run_available(source.writeStream.foreachBatch(process), root)
    if not path_exists(spark, f"{root}/state"):
        return spark.createDataFrame([], ACCEPTED_SCHEMA)
    states = spark.read.parquet(f"{root}/state")
    last = states.agg(F.max("batch")).first()[0]
    final = states.where(F.col("batch") == last)
    upto = final.agg(F.max("upto_us")).first()[0]
    cooldown = final.select("model_id", "_last_us", "_active").where(F.col("model_id").isNotNull())
    done = spark.read.parquet(f"{root}/accepted").where(F.col("batch") <= last).drop("batch")
    if upto is None:
        return done.select(*ACCEPTED_COLUMNS)
    # The tail beyond the last horizon, rewritten on every run.
    _evaluate(spark, root, upto, None, cooldown).write.mode("overwrite").parquet(f"{root}/tail")
    tail = spark.read.parquet(f"{root}/tail")
    return done.select(*ACCEPTED_COLUMNS).unionByName(tail.select(*ACCEPTED_COLUMNS))

"""Streaming prediction rates per tumbling event-time window.

Every served row counts, however late it arrives, so no window is ever
closed by a watermark.  Each micro-batch is reduced to partial counts per
(kind, window, band) and appended; the final rates sum the partials, a
reduction over rows already aggregated per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.streaming.runtime import batch_writer, read_output, read_stream, run_available, stream_root

PARTIAL_SCHEMA = "kind string, window_start timestamp, band int, rows bigint"


def risk_band():
    r = F.col("risk_score")
    return F.when(r.isNull() | F.isnan(r), F.lit(-1)).otherwise(F.least(F.floor(r / 10) * 10, F.lit(90))).cast("int")


def partial_counts(batch: DataFrame) -> DataFrame:
    served = batch.where(F.col("status_code") == 200)
    per_minute = served.groupBy(F.window("ts", "1 minute").start.alias("window_start")).agg(F.count("*").alias("rows"))
    per_band = served.groupBy(F.window("ts", "5 minutes").start.alias("window_start"), risk_band().alias("band")).agg(
        F.count("*").alias("rows")
    )
    return per_minute.select(F.lit("pred_1m").alias("kind"), "window_start", F.lit(None).cast("int").alias("band"), "rows").unionByName(
        per_band.select(F.lit("risk_5m").alias("kind"), "window_start", "band", "rows")
    )


def final_rates(partials: DataFrame) -> DataFrame:
    g = partials.groupBy("kind", "window_start", "band").agg(F.sum("rows").alias("rows"))
    seconds = F.when(F.col("kind") == "pred_1m", F.lit(60.0)).otherwise(F.lit(300.0))
    return g.select("kind", "window_start", "band", F.col("rows").cast("long"), (F.col("rows") / seconds).alias("rate"))


def stream_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    root = stream_root(spark, "stream_rates", data_dir)
    source = read_stream(spark, data_dir, "prediction_requests")
    run_available(source.writeStream.foreachBatch(batch_writer(root, ("partials", partial_counts))), root)
    return final_rates(read_output(spark, root, "partials", PARTIAL_SCHEMA))

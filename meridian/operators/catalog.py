"""Experiment catalogue views: filtered listings and group allocations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.sources.tables import DEFAULT_AS_OF, ts_literal, whole_days_between


def list_experiments(
    experiments: DataFrame,
    requests: DataFrame,
    status: str | None = None,
    owner: str | None = None,
    team: str | None = None,
    limit: int = 100,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Filtered experiments in creation order with served prediction counts and days running."""
    e = experiments
    for col, value in (("status", status), ("owner", owner), ("team", team)):
        if value is not None:
            e = e.where(F.col(col) == value)
    e = e.orderBy("created_at", "experiment_id").limit(limit)
    served = (
        requests.where(F.col("status_code") == 200)
        .select("experiment_id", "request_id")
        .distinct()
        .groupBy("experiment_id")
        .agg(F.count("*").alias("predictions"))
    )
    end = F.coalesce(F.col("end_date"), ts_literal(as_of))
    return e.join(served, "experiment_id", "left").select(
        "experiment_id",
        "name",
        "status",
        "created_at",
        F.coalesce(F.col("predictions"), F.lit(0)).cast("long").alias("predictions"),
        F.greatest(whole_days_between(F.col("start_date"), end), F.lit(0)).alias("days_running"),
    )


def experiment_groups(experiments: DataFrame, variants: DataFrame) -> DataFrame:
    """Groups with their experiment, allocation and whether the experiment's allocations sum to one."""
    total = Window.partitionBy("experiment_id")
    g = variants.select(
        "group_id", "experiment_id", F.col("name").alias("group_name"), "model_version", "traffic_allocation", "ord"
    ).withColumn("allocation_total", F.sum("traffic_allocation").over(total))
    e = experiments.select("experiment_id", F.col("name").alias("experiment_name"), "status")
    out = g.join(e, "experiment_id")
    return out.orderBy("experiment_id", "ord").select(
        "group_id",
        "experiment_id",
        "experiment_name",
        "status",
        "group_name",
        "model_version",
        "traffic_allocation",
        F.col("allocation_total").cast("decimal(13,2)").alias("allocation_total"),
        (F.col("allocation_total") == F.lit(1)).alias("allocation_ok"),
    )

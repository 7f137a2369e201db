"""Sticky arm assignment from hashes, and checks that assignment stayed sticky.

Assignment is a pure function of the ids, so it needs no state and gives
the same answer on every executor, partitioning and rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def md5_parity_arm(user_id: Column) -> Column:
    """'control' when the last hex digit of MD5(user_id) is even, else 'treatment'."""
    last = F.conv(F.substring(F.md5(user_id), 32, 1), 16, 10).cast("int")
    return F.when(last % 2 == 0, F.lit("control")).otherwise(F.lit("treatment"))


def hash_bucket(key: Column, buckets: int = 100) -> Column:
    """(first 16 hex digits of MD5(key), unsigned) mod ``buckets``."""
    unsigned = F.conv(F.substring(F.md5(key), 1, 16), 16, 10).cast("decimal(20,0)")
    return (unsigned % F.lit(buckets)).cast("int")


def assign_arm(requests: DataFrame) -> DataFrame:
    """One row per distinct user id (as stored) with its MD5-parity arm."""
    users = requests.select("user_id").distinct()
    return users.select("user_id", md5_parity_arm(F.col("user_id")).alias("arm"))


def bucket_map(variants: DataFrame, buckets: int = 100) -> DataFrame:
    """(experiment_id, bucket, group_name): each group takes 100*allocation buckets in ``ord`` order.

    The table has at most ``buckets`` rows per experiment, so it is a
    size-bounded broadcast side whatever the traffic.
    """
    w = Window.partitionBy("experiment_id").orderBy("ord", "group_id")
    width = (F.col("traffic_allocation") * buckets).cast("int")
    ranges = (
        variants.select("experiment_id", "group_id", "ord", F.col("name").alias("group_name"), width.alias("width"))
        .withColumn("hi", F.sum("width").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("lo", F.col("hi") - F.col("width"))
        .where((F.col("width") > 0) & (F.col("lo") < buckets))
    )
    return ranges.select(
        "experiment_id",
        "group_name",
        F.explode(F.sequence(F.col("lo"), F.least(F.col("hi"), F.lit(buckets)) - 1)).alias("bucket"),
    )


def assign_bucket(requests: DataFrame, variants: DataFrame, buckets: int = 100) -> DataFrame:
    """Group of every (experiment, user) by hash bucket and the configured allocations."""
    pairs = requests.select("experiment_id", "user_id").distinct()
    pairs = pairs.withColumn(
        "bucket", hash_bucket(F.concat(F.col("experiment_id"), F.lit(":"), F.col("user_id")), buckets)
    )
    groups = bucket_map(variants, buckets)
    return pairs.join(F.broadcast(groups), ["experiment_id", "bucket"], "left").select(
        "experiment_id", "user_id", "bucket", "group_name"
    )


def arm_consistency(requests: DataFrame) -> DataFrame:
    """(experiment, user) pairs logged under two or more arms."""
    return (
        requests.groupBy("experiment_id", "user_id")
        .agg(
            F.count_distinct("arm").alias("arms"),
            F.count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
        )
        .where(F.col("arms") >= 2)
    )

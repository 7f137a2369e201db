"""Running totals and exact percentiles in a global order without putting a whole key in one task.

ROC and PR curves, the AUC, the KS statistic and exact percentiles all need
cumulative counts in value order.  A window partitioned by the key alone
would sort every distinct value of a hot model or feature in one task, and
Spark's exact ``percentile`` aggregate keeps every distinct value of a
group in one buffer.  Instead Spark's range partitioning cuts the rows, in
order of key and value, into buckets of about equal row counts, however the
values are spread.  Bucket totals are tiny, so their offsets come from a
small window, and the running sums inside each bucket are spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.sources.sinks import write_result


def range_buckets(df: DataFrame, columns: list[str], buckets: int | None = None) -> DataFrame:
    """``df`` with ``_b``, the number of its bucket in the order of ``columns``.

    Spark samples the rows to set the bounds, so the result is stored: a
    bucket number must not change when a task is repeated.
    """
    ranged = df.repartitionByRange(*([buckets] if buckets else []), *columns)
    return write_result(ranged.withColumn("_b", F.spark_partition_id()), "range_buckets")


def running_totals(
    df: DataFrame,
    keys: list[str],
    order: str,
    values: list[str],
    descending: bool = False,
    buckets: int | None = None,
    prefix: str = "cum_",
    totals: bool = False,
) -> DataFrame:
    """Adds ``cum_<v>``: the sum of ``v`` over rows of the same key up to and including this one.

    ``df`` must hold at most one row per (keys, order), e.g. counts per
    distinct value.  Rows are ordered by ``order`` ascending, or descending.
    With ``totals``, ``total_<v>`` (the key's sum of ``v``) is added too.
    ``buckets`` is the number of range buckets over all keys together, by
    default that of the session's shuffles.
    """
    sign = -1.0 if descending else 1.0
    ranged = df.withColumn("_o", F.col(order).cast("double") * F.lit(sign))
    tagged = range_buckets(ranged, [*keys, "_o"], buckets)
    sums = tagged.groupBy(*keys, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = [F.sum(f"_t_{v}").over(Window.partitionBy(*keys)).alias(f"total_{v}") for v in values] if totals else []
    offsets = sums.select(
        *keys, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values], *whole
    )
    inside = Window.partitionBy(*keys, "_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(offsets, [*keys, "_b"])
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(inside))
    return out.drop("_o", "_b", *[f"_off_{v}" for v in values])


def totals_up_to(
    rows: DataFrame, points: DataFrame, keys: list[str], order: str, values: list[str], buckets: int | None = None
) -> DataFrame:
    """The distinct ``points`` (keys, order) with ``cum_<v>``: the sum of ``v`` over rows of the key up to and including the point.

    The total of any stretch of a key's rows is then the difference of two
    points, so many overlapping windows cost two points each instead of a
    join of every row with every window.  Rows are first summed per distinct
    ``order``; NULL values count as 0, and so does a key without rows.
    """
    summed = rows.groupBy(*keys, order).agg(*[F.sum(v).alias(v) for v in values], F.lit(0).alias("_point"))
    marks = points.select(*keys, order, *[F.lit(None).alias(v) for v in values], F.lit(1).alias("_point"))
    both = (
        summed.unionByName(marks)
        .groupBy(*keys, order)
        .agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in values], F.max("_point").alias("_point"))
    )
    totals = running_totals(both, keys, order, values, buckets=buckets)
    return totals.where("_point = 1").select(*keys, order, *[f"cum_{v}" for v in values])


def _summed_between(rows: DataFrame, points: DataFrame, keys: list[str], order: str, step: int) -> DataFrame:
    """``rows`` with ``order`` raised to the end of its step of ``step``, unless the key has a point in that step."""
    number = F.floor(F.col(order) / step)
    steps = points.select(*keys, number.alias("_step"), F.lit(True).alias("_exact")).distinct()
    placed = rows.withColumn("_step", number).join(steps, [*keys, "_step"], "left")
    return placed.withColumn(order, F.when(F.col("_exact"), F.col(order)).otherwise((F.col("_step") + 1) * step - 1)).drop("_step", "_exact")


def window_totals(
    rows: DataFrame, windows: DataFrame, keys: list[str], order: str, start: str, end: str, values: list[str], step: int | None = None
) -> DataFrame:
    """``windows`` with the sums of ``values`` over the key's rows whose whole number ``order`` lies in [start, end].

    Where windows are few beside the rows, ``step`` saves sorting most rows:
    those of a step of ``order`` in which no window of the key begins or ends
    are first summed into one.
    """
    before, upto = F.col(start) - 1, F.col(end)
    points = windows.select(*keys, F.explode(F.array(before, upto)).alias(order)).distinct()
    if step:
        rows = _summed_between(rows, points, keys, order, step)
    sums = totals_up_to(rows, points, keys, order, values)
    at_start = sums.select(*keys, F.col(order).alias("_w_before"), *[F.col(f"cum_{v}").alias(f"_before_{v}") for v in values])
    at_end = sums.select(*keys, F.col(order).alias("_w_upto"), *[F.col(f"cum_{v}").alias(f"_upto_{v}") for v in values])
    joined = (
        windows.withColumns({"_w_before": before, "_w_upto": upto})
        .join(at_start, [*keys, "_w_before"])
        .join(at_end, [*keys, "_w_upto"])
    )
    return joined.select(*windows.columns, *[(F.col(f"_upto_{v}") - F.col(f"_before_{v}")).alias(v) for v in values])


def exact_percentiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs,
    buckets: int | None = None,
    name: str = "percentiles",
) -> DataFrame:
    """(keys..., ``name``): per key, the exact percentiles of ``value`` at ``probs``, in that order.

    Percentiles interpolate linearly between order statistics as NumPy and
    Spark's ``percentile`` do: position ``(n-1)*p`` between the values at
    ranks floor and ceil.  NULL and NaN values are left out; a key with no
    values has no row.  The work is a count per (key, value), bucketed
    running totals, and one grouped aggregate that keeps, for each
    position, the distinct value whose rank range covers it; partial
    aggregation reduces that to one row per key and task before the
    shuffle, so no task holds all values of a key.
    """
    v = F.col(value).cast("double")
    counts = (
        df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys, v.alias("_v")).agg(F.count("*").alias("_c"))
    )
    ranked = running_totals(counts, keys, "_v", ["_c"], buckets=buckets, totals=True)
    n, last = F.col("total__c"), F.col("cum__c")
    first = last - F.col("_c")
    picks = []
    for k, p in enumerate(probs):
        pos = (n - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covered = (first <= rank) & (rank < last)
            picks.append(F.max(F.when(covered, F.col("_v"))).alias(f"_{side}{k}"))
    at = ranked.groupBy(*keys).agg(F.max("total__c").alias("_n"), *picks)
    values = []
    for k, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.col(f"_lo{k}"), F.col(f"_hi{k}")
        values.append(F.when(hi == lo, lo).otherwise(lo + (pos - F.floor(pos)) * (hi - lo)))
    return at.select(*keys, F.array(*values).alias(name))

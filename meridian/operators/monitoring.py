"""Monitoring over the prediction log: label coverage, live quality, traffic
counters, histograms, rollback limits and the resource allocation log.

Everything is a grouped aggregate (partial aggregation before the shuffle)
over the log, or a window over rows already reduced to a bounded size.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.stats import safe_div
from meridian.operators.evaluation import binary_metrics
from meridian.operators.ordering import exact_percentiles
from meridian.sources.tables import DEFAULT_AS_OF, ts_literal


def label_coverage(labelled: DataFrame, by: str = "model_version") -> DataFrame:
    """Predictions, labelled and unlabelled counts per key, plus a grand-total row with a NULL key."""
    out = labelled.rollup(by).agg(
        F.count("*").alias("predictions"), F.count("actual_value").alias("labelled")
    )
    return out.select(
        by,
        "predictions",
        "labelled",
        (F.col("predictions") - F.col("labelled")).alias("unlabelled"),
        safe_div(F.col("labelled").cast("double"), "predictions", 0.0).alias("label_rate"),
    )


def recent_performance(
    labelled: DataFrame,
    by: str = "model_version",
    newest: int = 1000,
    min_rows: int = 10,
    retrain_below: float = 0.65,
) -> DataFrame:
    """Quality per key on its newest labelled predictions, with status and a retraining flag.

    ``row_number() <= newest`` becomes a window group limit: each map task
    keeps only its newest rows per key before the shuffle, so a hot model
    ships at most ``newest`` rows per task.
    """
    rows = labelled.where(F.col("actual_value").isNotNull())
    w = Window.partitionBy(by).orderBy(F.col("ts").desc(), F.col("request_id").desc())
    recent = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= newest)
    m = binary_metrics(recent, [by]).where(F.col("sample_count") >= min_rows)
    status = F.when(F.col("f1") > 0.7, "good").when(F.col("f1") > 0.5, "warning").otherwise("bad")
    return m.select(
        by, "sample_count", "accuracy", "precision", "recall", "f1",
        status.alias("status"), (F.col("f1") < retrain_below).alias("retrain"),
    )


def traffic_counts(requests: DataFrame) -> DataFrame:
    """Request counters by endpoint, status, arm, model version and class, with arm and grand totals."""
    detail = ["endpoint", "status_code", "arm", "model_version", "prediction"]
    g = requests.groupingSets([detail, ["arm"], []], *detail).agg(
        F.count("*").alias("requests"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 27, "arm").otherwise("total")
    return g.select(level.alias("level"), *detail, "requests")


LATENCY_BOUNDS_SECONDS = (0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
PROBABILITY_BOUNDS = tuple(round(0.1 * i, 1) for i in range(1, 11))
RISK_BOUNDS = tuple(float(10 * i) for i in range(1, 11))


def metric_histograms(served: DataFrame) -> DataFrame:
    """Cumulative ``<=`` bucket counts with sum and count for latency (s), probability and risk score."""
    specs = (
        ("latency_ms", F.col("latency_ms") / 1000.0, LATENCY_BOUNDS_SECONDS),
        ("probability", F.col("probability"), PROBABILITY_BOUNDS),
        ("risk_score", F.col("risk_score"), RISK_BOUNDS),
    )
    spark = served.sparkSession
    inf = float("inf")
    bounds = spark.createDataFrame(
        [(name, float(b)) for name, _, bs in specs for b in (*bs, inf)], "metric string, le double"
    )
    values = served.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), v.cast("double").alias("v")) for n, v, _ in specs])).alias("m")
    ).select("m.metric", "m.v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    # Each value lands in its smallest bound; the bound table has a few rows per metric.
    bucket = F.lit(inf)
    for name, _, bs in specs:
        b = F.lit(inf)
        for le in reversed(bs):
            b = F.when(F.col("v") <= le, F.lit(float(le))).otherwise(b)
        bucket = F.when(F.col("metric") == name, b).otherwise(bucket)
    counts = values.groupBy("metric", bucket.alias("le")).agg(F.count("*").alias("n"), F.sum("v").alias("s"))
    totals = counts.groupBy("metric").agg(F.sum("s").alias("sum"), F.sum("n").alias("count"))
    w = Window.partitionBy("metric").orderBy("le").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = bounds.join(counts, ["metric", "le"], "left").join(totals, "metric", "left")
    return grid.select(
        "metric",
        "le",
        F.coalesce(F.sum("n").over(w), F.lit(0)).cast("long").alias("cumulative"),
        "sum",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def arm_summary(served: DataFrame, by: str = "experiment_id", control: str = "control") -> DataFrame:
    """Per key and logged arm: requests, predicted defaults, their rate and the mean probability, against control.

    ``lift`` and ``probability_diff`` are the arm minus the control arm;
    ``relative_lift`` is lift over the control rate, 0 when that rate is 0.
    Keys without a control arm get NULL comparisons.
    """
    g = served.groupBy(by, "arm").agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("prediction") == 1).alias("predicted_defaults"),
        F.avg("probability").alias("mean_probability"),
    ).withColumn("default_rate", safe_div(F.col("predicted_defaults").cast("double"), "requests", 0.0))
    # One row per key.
    base = g.where(F.col("arm") == control).select(by, F.col("default_rate").alias("_cr"), F.col("mean_probability").alias("_cp"))
    out = g.join(base, by, "left")
    lift = F.col("default_rate") - F.col("_cr")
    return out.select(
        by,
        "arm",
        "requests",
        "predicted_defaults",
        "default_rate",
        "mean_probability",
        lift.alias("lift"),
        F.when(F.col("_cr").isNotNull(), safe_div(lift, "_cr", 0.0)).alias("relative_lift"),
        (F.col("mean_probability") - F.col("_cp")).alias("probability_diff"),
    )


def quantile_label(served: DataFrame, by: str = "experiment_id", q: float = 0.85) -> DataFrame:
    """high_risk when risk_score is strictly above its key's q-quantile (linear interpolation)."""
    cuts = exact_percentiles(served, [by], "risk_score", [q]).select(by, F.col("percentiles")[0].alias("p85"))
    # One row per experiment: a bounded side.
    out = served.join(F.broadcast(cuts), by, "left")
    return out.select("request_id", by, "p85", (F.col("risk_score") > F.col("p85")).alias("high_risk"))


def snapshot_retention(snapshots: DataFrame, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Distinct snapshots with as_of - days < ts <= as_of."""
    lo, hi = ts_literal(as_of - timedelta(days=days)), ts_literal(as_of)
    return snapshots.where((F.col("ts") > lo) & (F.col("ts") <= hi)).distinct()


def rollback_check(
    requests: DataFrame,
    by: str = "model_version",
    max_error_rate: float = 0.03,
    max_p99_ms: float = 800.0,
) -> DataFrame:
    """First hourly window per key whose error rate or p99 latency breached its limit."""
    timed = requests.withColumn("hour", F.window("ts", "1 hour").start)
    rates = timed.groupBy(by, "hour").agg((F.count_if(F.col("status_code") >= 500) / F.count("*")).alias("error_rate"))
    # One group per key and hour: their number grows with the time span, so no broadcast is forced.
    p99 = exact_percentiles(timed, [by, "hour"], "latency_ms", [0.99]).select(
        by, "hour", F.col("percentiles")[0].alias("p99_latency")
    )
    hourly = rates.join(p99, [by, "hour"], "left")
    reason = F.when(F.col("error_rate") > max_error_rate, "error_rate").when(
        F.col("p99_latency") > max_p99_ms, "latency"
    )
    breaches = hourly.withColumn("reason", reason).where(F.col("reason").isNotNull())
    first = breaches.groupBy(by).agg(
        F.min_by(F.struct("hour", "reason", "error_rate", "p99_latency"), F.col("hour")).alias("b")
    )
    return first.select(by, "b.hour", "b.reason", "b.error_rate", "b.p99_latency")


RESOURCE_CAPACITY = {"compute": 100.0, "storage": 1000.0, "memory": 500.0, "gpu": 10.0, "network": 1000.0}


def resource_holds(events: DataFrame) -> DataFrame:
    """(allocation_id, allocated_at, resource_type, amount, released_at): each allocation's first hold.

    The release that ends a hold is the first one at or after the
    allocation; NULL while it is still held.  Repeated events change nothing.
    """
    alloc = events.where(F.col("action") == "allocate").groupBy("allocation_id").agg(
        F.min(F.struct("ts", "event_id", "resource_type", "amount")).alias("a")
    ).select("allocation_id", F.col("a.ts").alias("allocated_at"), "a.resource_type", "a.amount")
    rel = events.where(F.col("action") == "release").select("allocation_id", F.col("ts").alias("released_at"))
    return (
        alloc.join(rel, "allocation_id", "left")
        .withColumn("released_at", F.when(F.col("released_at") >= F.col("allocated_at"), F.col("released_at")))
        .groupBy("allocation_id", "allocated_at", "resource_type", "amount")
        .agg(F.min("released_at").alias("released_at"))
    )


HOUR_US = 3_600_000_000


def resource_peaks(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, capacity: dict | None = None) -> DataFrame:
    """Per resource type and UTC day: the most held at one moment, and the hours spent above capacity.

    Every hold adds its amount when it starts and takes it away when it
    ends.  The running sum of those changes is taken inside each hour, on top
    of the sum of all earlier hours, so no task holds more than one hour of a
    type.  Sums are decimal: a full resource must not seem overfull by a
    rounding error.
    """
    capacity = capacity or RESOURCE_CAPACITY
    caps = events.sparkSession.createDataFrame(list(capacity.items()), "resource_type string, capacity double")
    end = F.least(F.coalesce(F.col("released_at"), ts_literal(as_of)), ts_literal(as_of))
    held = (
        resource_holds(events)
        .join(F.broadcast(caps), "resource_type", "left_semi")
        .select("resource_type", F.col("amount").cast("decimal(27,9)").alias("amount"),
                F.unix_micros("allocated_at").alias("start"), F.unix_micros(end).alias("end"))
        .where(F.col("start") < F.col("end"))
    )
    changes = held.select(
        "resource_type",
        F.explode(F.array(
            F.struct(F.col("start").alias("us"), F.col("amount").alias("delta"), F.lit(1).alias("holds")),
            F.struct(F.col("end").alias("us"), (-F.col("amount")).alias("delta"), F.lit(-1).alias("holds")),
        )).alias("c"),
    ).select("resource_type", "c.us", "c.delta", "c.holds")
    # Each hour starts with a point of its own, so that what is carried over counts there too.
    span = held.groupBy("resource_type").agg(F.min("start").alias("lo"), F.max("end").alias("hi"))
    hours = F.sequence(F.floor(F.col("lo") / HOUR_US), F.floor(F.col("hi") / HOUR_US))
    starts = span.select("resource_type", F.explode(hours).alias("_h")).select(
        "resource_type", (F.col("_h") * HOUR_US).alias("us"), F.lit(0).cast("decimal(27,9)").alias("delta"), F.lit(0).alias("holds")
    )
    points = (
        changes.unionByName(starts)
        .groupBy("resource_type", F.floor(F.col("us") / HOUR_US).alias("hour"), "us")
        .agg(F.sum("delta").cast("decimal(30,9)").alias("delta"), F.sum("holds").alias("holds"))
    )
    before = Window.partitionBy("resource_type").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy("resource_type", "hour").agg(F.sum("delta").alias("_d"), F.sum("holds").alias("_n")).select(
        "resource_type", "hour",
        F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_d0"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
    )
    inside = Window.partitionBy("resource_type", "hour").orderBy("us")
    level = (
        points.join(carried, ["resource_type", "hour"])
        .withColumn("amount", (F.col("_d0") + F.sum("delta").over(inside)).cast("double"))
        .withColumn("n", F.col("_n0") + F.sum("holds").over(inside))
        .withColumn("until", F.coalesce(F.lead("us").over(inside), (F.col("hour") + 1) * HOUR_US))
        .where(F.col("n") > 0)
        .join(F.broadcast(caps), "resource_type")
    )
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day")
    over = F.when(F.col("amount") > F.col("capacity"), F.col("until") - F.col("us")).otherwise(0)
    out = level.groupBy("resource_type", "capacity", day).agg(F.max("amount").alias("peak"), F.sum(over).alias("_over"))
    return out.select(
        "resource_type", "day", "peak", safe_div(100.0 * F.col("peak"), "capacity").alias("peak_pct"),
        (F.col("_over") / float(HOUR_US)).alias("hours_over"),
    )


def resource_usage(events: DataFrame, as_of: datetime = DEFAULT_AS_OF, capacity: dict | None = None) -> DataFrame:
    """Used, available and utilisation per resource type, held allocations at ``as_of``, hold times."""
    capacity = capacity or RESOURCE_CAPACITY
    ev = events.dropDuplicates(["event_id"])
    held = resource_holds(ev)
    at = ts_literal(as_of)
    holding = (F.col("allocated_at") <= at) & (F.col("released_at").isNull() | (F.col("released_at") > at))
    hours = (F.unix_micros("released_at") - F.unix_micros("allocated_at")) / 3.6e9
    usage = held.groupBy("resource_type").agg(
        F.sum(F.when(holding, F.col("amount")).otherwise(0.0)).alias("used"),
        F.avg(F.when(F.col("released_at").isNotNull(), hours)).alias("mean_hold_hours"),
    )
    types = ev.select("resource_type").distinct()
    caps = events.sparkSession.createDataFrame(list(capacity.items()), "resource_type string, capacity double")
    out = types.join(usage, "resource_type", "left").join(F.broadcast(caps), "resource_type", "left")
    out = out.withColumn("used", F.coalesce(F.col("used"), F.lit(0.0))).withColumn(
        "pct", safe_div(100.0 * F.col("used"), "capacity")
    )
    level = (
        F.when(F.col("pct") > 95, "critical").when(F.col("pct") > 90, "warning").when(F.col("pct") < 10, "idle").otherwise("normal")
    )
    return out.select(
        "resource_type",
        "used",
        (F.col("capacity") - F.col("used")).alias("available"),
        "pct",
        level.alias("level"),
        "mean_hold_hours",
    )


def _capped(score: Column, cap: float = 100.0) -> Column:
    """min(score, cap), NULL when the score is NULL (``least`` alone would return the cap)."""
    return F.when(score.isNotNull(), F.least(score, F.lit(cap)))


def risk_scores(served: DataFrame) -> DataFrame:
    """The four risk scores the serving endpoints report, each capped at 100.

    interpretable: 100*(.3*LTI + .4*(850-score)/100 + .2*ratio + .1/(years+1)), LTI = loan/income or 10 without income;
    blended: 70*probability + (850-score)/8.5 + 20*ratio;
    ratio_weighted: 30*loan/income + 40*(850-score)/100 + 30*ratio, the cap when income is 0 and the loan positive;
    amount_weighted: 2*(.3*loan + .7*ratio).
    """
    loan, income, score = F.col("loan_amount"), F.col("income"), F.col("credit_score")
    ratio, years = F.col("debt_to_income"), F.col("employment_years")
    lti = F.when(income <= 0, F.lit(10.0)).otherwise(loan / income)
    interpretable = 100 * (0.3 * lti + 0.4 * (850 - score) / 100 + 0.2 * ratio + 0.1 / (years + 1))
    blended = 70 * F.col("probability") + (850 - score) / 8.5 + 20 * ratio
    tail = 40 * (850 - score) / 100 + 30 * ratio
    ratio_weighted = F.when(income != 0, 30 * loan / income + tail).when(
        (income == 0) & tail.isNotNull(), F.when(loan > 0, F.lit(100.0))
    )
    amount_weighted = 2 * (0.3 * loan + 0.7 * ratio)
    return served.select(
        "request_id",
        _capped(interpretable).alias("interpretable"),
        _capped(blended).alias("blended"),
        _capped(ratio_weighted).alias("ratio_weighted"),
        _capped(amount_weighted).alias("amount_weighted"),
    )


def _shown(fmt: str, value: Column) -> Column:
    """``value`` formatted with ``fmt``; NULL stays NULL."""
    return F.when(value.isNotNull(), F.format_string(fmt, value))


def describe_features(requests: DataFrame) -> DataFrame:
    """Display strings of each request's features: money with thousands separators, ratios as percentages.

    Numbers are rounded half up.  A missing feature gives a missing string;
    the loan-to-income ratio reads N/A when income is not positive.
    """
    amount, income = F.col("loan_amount"), F.col("income")
    return requests.select(
        "request_id",
        _shown("$%,.0f", amount).alias("loan_amount"),
        _shown("$%,.0f", income).alias("annual_income"),
        _shown("%.0f", F.col("credit_score")).alias("credit_score"),
        _shown("%.1f%%", F.col("debt_to_income") * 100).alias("debt_to_income_ratio"),
        _shown("%.1f years", F.col("employment_years")).alias("employment_years"),
        F.when(income > 0, _shown("%.1f%%", amount / income * 100))
        .when(income.isNotNull(), F.lit("N/A"))
        .alias("loan_to_income_ratio"),
    )

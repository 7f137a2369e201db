"""Return on investment of experiments from their cost lines and revenue streams.

The inputs hold one row per cost line or revenue stream.  Day-level flows
are produced by exploding a bounded ``sequence`` per row (at most one
horizon of days), so every step is a per-row expansion followed by a
grouped sum; the only per-experiment ordered work (running sums, IRR) runs
over at most a horizon of rows per experiment.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.sources.tables import DEFAULT_AS_OF, ts_literal

HORIZON_DAYS = 365
PAYBACK_DAYS = 3650
INFLATION = 1.03
DISCOUNT_RATE = 0.08
DECAY_PER_MONTH = 0.1


def _allocated() -> Column:
    return F.col("amount") * F.col("allocation_percentage")


def _freq_ok() -> Column:
    return F.col("frequency_days").isNotNull() & (F.col("frequency_days") > 0)


def experiment_keys(costs: DataFrame, streams: DataFrame) -> DataFrame:
    return costs.select("experiment_id").union(streams.select("experiment_id")).distinct()


def total_cost(costs: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One-off lines once; recurring lines every ``frequency_days`` with 3% yearly inflation."""
    a = _allocated()
    k = F.floor(F.lit(horizon) / F.col("frequency_days"))
    recurring = F.aggregate(
        F.sequence(F.lit(0), (k - 1).cast("int")),
        F.lit(0.0),
        lambda acc, i: acc + a * F.pow(F.lit(INFLATION), i / F.lit(365.0)),
    )
    line = F.when(~F.col("is_recurring"), a).when(_freq_ok() & (k >= 1), recurring).otherwise(F.lit(0.0))
    return costs.groupBy("experiment_id").agg(F.sum(line).alias("cost"))


def total_revenue(streams: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Uplift per day over the days realised within the horizon, decayed for time-decay attribution."""
    delay, dur = F.col("time_to_realize_days"), F.col("revenue_duration_days")
    days = F.least(dur, F.lit(horizon) - delay)
    per_day = F.col("uplift_revenue") / F.greatest(F.lit(1), dur)
    decay = F.when(F.col("attribution_model") == "time_decay", F.exp(-DECAY_PER_MONTH * delay / 30.0)).otherwise(1.0)
    value = F.when(days > 0, per_day * days * decay).otherwise(F.lit(0.0))
    return streams.groupBy("experiment_id").agg(F.sum(value).alias("revenue"))


def revenue_interval(streams: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Revenue within the horizon and its 95 percent interval; each stream's bounds span four deviations."""
    counts = F.least("revenue_duration_days", F.lit(horizon) - F.col("time_to_realize_days")) > 0
    variance = F.when(counts, F.pow((F.col("ci_high") - F.col("ci_low")) / 4.0, 2)).otherwise(0.0)
    spread = streams.groupBy("experiment_id").agg(F.sqrt(F.sum(variance)).alias("_sd"))
    return total_revenue(streams, horizon).join(spread, "experiment_id").select(
        "experiment_id",
        "revenue",
        (F.col("revenue") - 1.96 * F.col("_sd")).alias("revenue_low"),
        (F.col("revenue") + 1.96 * F.col("_sd")).alias("revenue_high"),
    )


def roi_totals(costs: DataFrame, streams: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    out = (
        experiment_keys(costs, streams)
        .join(total_cost(costs, horizon), "experiment_id", "left")
        .join(total_revenue(streams, horizon), "experiment_id", "left")
        .select(
            "experiment_id",
            F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    net = F.col("revenue") - F.col("cost")
    return out.select(
        "experiment_id", "cost", "revenue", net.alias("net"),
        F.when(F.col("cost") != 0, 100.0 * net / F.col("cost")).otherwise(F.lit(0.0)).alias("roi_pct"),
    )


def _flows(costs: DataFrame, streams: DataFrame, first_day: int, last_day: int, one_off_day: int | None) -> DataFrame:
    """(experiment_id, day, inflow, outflow) rows for days in [first_day, last_day], no inflation or decay."""
    a = _allocated()
    start = F.lit(first_day)
    # Recurring: every multiple of the frequency inside the range.
    first_mult = (F.ceil(start / F.col("frequency_days")) * F.col("frequency_days")).cast("int")
    rec = costs.where(F.col("is_recurring") & _freq_ok()).where(first_mult <= last_day).select(
        "experiment_id",
        F.explode(F.sequence(first_mult, F.lit(last_day), F.col("frequency_days"))).alias("day"),
        F.lit(0.0).alias("inflow"),
        a.alias("outflow"),
    )
    parts = [rec]
    if one_off_day is not None:
        parts.append(
            costs.where(~F.col("is_recurring")).select(
                "experiment_id", F.lit(one_off_day).alias("day"), F.lit(0.0).alias("inflow"), a.alias("outflow")
            )
        )
    delay, dur = F.col("time_to_realize_days"), F.col("revenue_duration_days")
    lo = F.greatest(delay, start)
    hi = F.least(delay + dur - 1, F.lit(last_day))
    inflows = streams.where((dur > 0) & (lo <= hi)).select(
        "experiment_id",
        F.explode(F.sequence(lo, hi)).alias("day"),
        (F.col("uplift_revenue") / dur).alias("inflow"),
        F.lit(0.0).alias("outflow"),
    )
    parts.append(inflows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cash_flows(costs: DataFrame, streams: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily inflow, outflow and net per experiment for days 0..horizon-1 with any flow."""
    flows = _flows(costs, streams, 0, horizon - 1, one_off_day=0)
    g = flows.groupBy("experiment_id", "day").agg(F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow"))
    return g.select("experiment_id", F.col("day").cast("int"), "inflow", "outflow", (F.col("inflow") - F.col("outflow")).alias("net"))


def npv(flows: DataFrame, rate: float = DISCOUNT_RATE) -> DataFrame:
    return flows.groupBy("experiment_id").agg(
        F.sum(F.col("net") / F.pow(F.lit(1.0 + rate), F.col("day") / 365.0)).alias("npv")
    )


def irr(flows: DataFrame, lo: float = -0.99, hi: float = 1.0, iterations: int = 80) -> DataFrame:
    """Annualised IRR per experiment by bisection of the daily rate on (lo, hi).

    The flows of one experiment are at most a horizon of days, so they are
    gathered into one array per experiment.  The sign test uses the NPV
    multiplied by (1+r)^max_day, a polynomial that neither overflows nor
    changes sign.
    """
    g = flows.groupBy("experiment_id").agg(
        F.collect_list(F.struct("day", "net")).alias("f"),
        F.max("day").alias("maxd"),
        F.count_if(F.col("net") > 0).alias("npos"),
        F.count_if(F.col("net") < 0).alias("nneg"),
    )

    def scaled_npv(r: Column) -> Column:
        return F.aggregate(
            "f", F.lit(0.0), lambda acc, x: acc + x["net"] * F.pow(1.0 + r, (F.col("maxd") - x["day"]).cast("double"))
        )

    g = g.withColumn("_slo", F.signum(scaled_npv(F.lit(lo)))).withColumn("_shi", F.signum(scaled_npv(F.lit(hi))))
    state = F.struct(F.lit(lo).alias("a"), F.lit(hi).alias("b"))

    def step(acc, _):
        mid = (acc["a"] + acc["b"]) / 2.0
        same = F.signum(scaled_npv(mid)) == F.col("_slo")
        return F.struct(F.when(same, mid).otherwise(acc["a"]).alias("a"), F.when(same, acc["b"]).otherwise(mid).alias("b"))

    root = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), state, step, lambda acc: (acc["a"] + acc["b"]) / 2.0)
    g = g.withColumn("_r", F.when((F.col("_slo") * F.col("_shi")) < 0, root))
    # Without a bracketed root the rate is unknown; greatest() alone would return its lower bound.
    annual = F.when(
        F.col("_r").isNotNull(), F.least(F.greatest(F.pow(1.0 + F.col("_r"), 365.0) - 1.0, F.lit(-99.0)), F.lit(1000.0))
    )
    pct = F.when((F.col("npos") == 0) | (F.col("nneg") == 0), F.lit(0.0)).otherwise(100.0 * annual)
    return g.select("experiment_id", pct.alias("irr_pct"))


def payback(costs: DataFrame, streams: DataFrame, max_days: int = PAYBACK_DAYS, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """First day in 1..max_days-1 with cumulative revenue covering cumulative cost, else -1."""
    keys = experiment_keys(costs, streams)
    flows = _flows(costs, streams, 1, max_days - 1, one_off_day=0)
    # Day 1 is always a candidate: nothing may have happened yet.
    start = keys.select("experiment_id", F.lit(1).alias("day"), F.lit(0.0).alias("inflow"), F.lit(0.0).alias("outflow"))
    daily = flows.unionByName(start).groupBy("experiment_id", "day").agg(
        F.sum("inflow").alias("inflow"), F.sum("outflow").alias("outflow")
    )
    # At most max_days rows per experiment.
    w = Window.partitionBy("experiment_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.withColumn("cr", F.sum("inflow").over(w)).withColumn("cc", F.sum("outflow").over(w))
    first = cum.where((F.col("day") >= 1) & (F.col("cr") >= F.col("cc"))).groupBy("experiment_id").agg(
        F.min("day").alias("payback_days")
    )
    out = keys.join(first, "experiment_id", "left").withColumn(
        "payback_days", F.coalesce(F.col("payback_days"), F.lit(-1)).cast("int")
    )
    shift = F.when(F.col("payback_days") >= 0, F.col("payback_days")).otherwise(F.lit(max_days))
    return out.select("experiment_id", "payback_days", (ts_literal(as_of) + F.make_dt_interval(shift)).alias("break_even"))


def projections(costs: DataFrame, streams: DataFrame, months: int = 12) -> DataFrame:
    """Monthly cost and revenue (30-day months) with running totals and ROI."""
    keys = experiment_keys(costs, streams)
    grid = keys.select("experiment_id", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month"))
    a = _allocated()
    one_off = costs.where(~F.col("is_recurring")).groupBy("experiment_id").agg(F.sum(a).alias("_once"))
    monthly = costs.where(F.col("is_recurring") & _freq_ok()).groupBy("experiment_id").agg(
        F.sum(a * 30.0 / F.col("frequency_days")).alias("_rec")
    )
    first = (F.ceil(F.col("time_to_realize_days") / 30.0) + 1).cast("int")
    dur = F.col("revenue_duration_days")
    rev = (
        streams.where(dur > 0)
        .select("experiment_id", first.alias("m0"), dur.alias("dur"), (F.col("uplift_revenue") / dur).alias("pd"))
        .where(F.col("m0") <= months)
        .select("experiment_id", "dur", "pd", "m0", F.explode(F.sequence(F.greatest(F.col("m0"), F.lit(1)), F.lit(months))).alias("month"))
    )
    paid = F.least(F.lit(30), F.col("dur") - 30 * (F.col("month") - F.col("m0")))
    rev = rev.where(paid > 0).groupBy("experiment_id", "month").agg(F.sum(F.col("pd") * paid).alias("revenue"))
    out = (
        grid.join(one_off, "experiment_id", "left")
        .join(monthly, "experiment_id", "left")
        .join(rev, ["experiment_id", "month"], "left")
    )
    cost = F.coalesce(F.col("_rec"), F.lit(0.0)) + F.when(F.col("month") == 1, F.coalesce(F.col("_once"), F.lit(0.0))).otherwise(0.0)
    out = out.select("experiment_id", F.col("month").cast("int"), cost.alias("cost"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    # Twelve rows per experiment.
    w = Window.partitionBy("experiment_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("cumulative_cost", F.sum("cost").over(w)).withColumn("cumulative_revenue", F.sum("revenue").over(w))
    roi = F.when(
        F.col("cumulative_cost") != 0,
        100.0 * (F.col("cumulative_revenue") - F.col("cumulative_cost")) / F.col("cumulative_cost"),
    ).otherwise(F.lit(0.0))
    return out.withColumn("roi_pct", roi)


def _simple_cost(costs: DataFrame) -> DataFrame:
    return costs.groupBy("experiment_id").agg(F.sum(_allocated()).alias("cost"))


def roi_risk(costs: DataFrame, streams: DataFrame, risk_free: float = 0.02) -> DataFrame:
    """Value at risk, Sharpe-style ratio and ROI at the summed interval ends."""
    s = streams.groupBy("experiment_id").agg(
        F.sum("ci_low").alias("lo"),
        F.sum("ci_high").alias("hi"),
        F.sum("uplift_revenue").alias("up"),
        F.avg(
            F.when(
                F.col("uplift_revenue") != 0,
                F.pow((F.col("ci_high") - F.col("ci_low")) / (4.0 * F.col("uplift_revenue")), 2),
            )
        ).alias("ms"),
    )
    out = experiment_keys(costs, streams).join(_simple_cost(costs), "experiment_id", "left").join(s, "experiment_id", "left")
    out = out.select(
        "experiment_id",
        F.coalesce("cost", F.lit(0.0)).alias("cost"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("lo", "hi", "up")],
        F.sqrt("ms").alias("vol"),
    )
    ok = F.col("cost") != 0
    ret = (F.col("up") - F.col("cost")) / F.col("cost")
    return out.select(
        "experiment_id",
        F.when(ok, F.greatest(F.lit(0.0), F.col("cost") - F.col("lo"))).alias("value_at_risk"),
        F.when(ok & (F.col("vol") > 0), (ret - risk_free) / F.col("vol")).alias("sharpe"),
        F.when(ok, 100.0 * (F.col("lo") - F.col("cost")) / F.col("cost")).alias("roi_low"),
        F.when(ok, 100.0 * (F.col("hi") - F.col("cost")) / F.col("cost")).alias("roi_high"),
    )


def _uniform(seed: int, *cols: Column) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of the seed and the columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def roi_interval(costs: DataFrame, streams: DataFrame, draws: int = 1000, seed: int = 42) -> DataFrame:
    """2.5th and 97.5th percentiles of simulated ROI, each stream drawn as max(0, Normal(uplift, width/4)).

    Normal draws come from Box-Muller over hashes of (seed, stream, draw), so
    the result does not depend on partitioning or reruns.
    """
    d = F.col("draw")
    u1 = _uniform(seed, F.col("stream_id"), d, F.lit(1))
    u2 = _uniform(seed, F.col("stream_id"), d, F.lit(2))
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    sampled = streams.select(
        "experiment_id", "stream_id", "uplift_revenue", ((F.col("ci_high") - F.col("ci_low")) / 4.0).alias("sd"),
        F.explode(F.sequence(F.lit(0), F.lit(draws - 1))).alias("draw"),
    ).select("experiment_id", "draw", F.greatest(F.lit(0.0), F.col("uplift_revenue") + F.col("sd") * z).alias("v"))
    totals = sampled.groupBy("experiment_id", "draw").agg(F.sum("v").alias("rev"))
    cost = _simple_cost(costs).where(F.col("cost") != 0)
    roi = totals.join(cost, "experiment_id").select(
        "experiment_id", (100.0 * (F.col("rev") - F.col("cost")) / F.col("cost")).alias("roi")
    )
    # Exactly ``draws`` values per experiment, so Spark's in-buffer percentile is bounded.
    return roi.groupBy("experiment_id").agg(
        F.percentile("roi", F.lit(0.025)).alias("roi_p025"), F.percentile("roi", F.lit(0.975)).alias("roi_p975")
    )


SCENARIOS = (
    ("cost_up_10", 1.1, 1.0),
    ("cost_up_25", 1.25, 1.0),
    ("revenue_down_10", 1.0, 0.9),
    ("revenue_down_25", 1.0, 0.75),
    ("optimistic", 0.9, 1.2),
    ("pessimistic", 1.2, 0.8),
)


def roi_sensitivity(totals: DataFrame) -> DataFrame:
    """ROI and net benefit under each (cost factor, revenue factor) scenario."""
    spark = totals.sparkSession
    sc = spark.createDataFrame(list(SCENARIOS), "scenario string, cf double, rf double")
    # Six scenario rows.
    out = totals.crossJoin(F.broadcast(sc))
    c = F.col("cost") * F.col("cf")
    net = F.col("revenue") * F.col("rf") - c
    roi = F.when(c != 0, 100.0 * net / c).otherwise(F.lit(0.0))
    return out.select("experiment_id", "scenario", net.alias("net"), roi.alias("roi_pct"), (roi - F.col("roi_pct")).alias("roi_change"))


def investment_grade(totals: DataFrame, paybacks: DataFrame) -> DataFrame:
    """strong_buy / buy / consider / marginal / do_not_invest from ROI and payback (-1 never passes)."""
    out = totals.select("experiment_id", "roi_pct").join(paybacks.select("experiment_id", "payback_days"), "experiment_id")
    p = F.col("payback_days")

    def pays(limit: int) -> Column:
        return (p >= 0) & (p < limit)

    roi = F.col("roi_pct")
    grade = (
        F.when((roi > 100) & pays(365), "strong_buy")
        .when((roi > 50) & pays(730), "buy")
        .when((roi > 20) & pays(1095), "consider")
        .when(roi > 0, "marginal")
        .otherwise("do_not_invest")
    )
    return out.select("experiment_id", "roi_pct", "payback_days", grade.alias("grade"))

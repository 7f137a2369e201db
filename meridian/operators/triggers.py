"""Retraining triggers from model snapshots, and the per-model cooldown.

Threshold rules compare each snapshot with the mean of its model's recent
snapshots.  A busy model may hold most of the snapshots, so neither its
look-back sums nor the order of its triggers are worked out in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.ordering import totals_up_to, window_totals
from meridian.session import task_count
from meridian.sources.sinks import write_result

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
COOLDOWN_HOURS = 6
DATA_WINDOW_DAYS = 30
# Each snapshot is sorted as seven rows of about 250 bytes, twice.
TASK_ROWS = 50_000
SEVERITY_RANK = {"low": 1, "medium": 2, "high": 3, "critical": 4}

# Rules in evaluation order: (metric, test, threshold, lookback hours, minimum rows in 24 h, type, severity).
# 'drop' fires when the look-back mean minus the value exceeds the threshold; 'gt' when the value does.
RULES = (
    ("accuracy", "drop", 0.03, 6, 50, "accuracy_drop", "high"),
    ("error_rate", "gt", 0.05, 2, 30, "error_rate_spike", "critical"),
    ("f1_score", "drop", 0.02, 4, 40, "performance_degradation", "medium"),
    ("data_drift_score", "gt", 0.15, 3, 25, "data_drift", "high"),
    ("concept_drift_score", "gt", 0.20, 6, 30, "concept_drift", "high"),
    ("latency_p95", "gt", 1000.0, 1, 20, "latency_spike", "medium"),
)


def clean_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (model_id, instance_id, ts), NaN metrics as NULL; ts as an instant (UTC wall clock if stored without zone)."""
    metrics = sorted({r[0] for r in RULES})
    rows = snapshots.withColumn("ts", F.col("ts").cast("timestamp")).dropDuplicates(["model_id", "instance_id", "ts"])
    for m in metrics:
        rows = rows.withColumn(m, F.when(F.isnan(F.col(m)), F.lit(None).cast("double")).otherwise(F.col(m)))
    return rows.select("model_id", "instance_id", "ts", *metrics)


def _with_recent_means(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` with _n24, and for each rule its look-back's row count _n<i> and mean _m<i>.

    A look-back of whole hours that ends within minute m begins within an
    earlier minute at the same second.  It is summed from three parts: the
    whole minutes in between, from one total per model and minute; the rows
    of minute m up to its end; and the rows after its begin in the first
    minute.  For the last part, each time's sums are sent on by every
    look-back's hours to the minute that needs them.  So a window sorts
    either one model's minutes of two days or what one model has for a single
    minute, however many instances report.  The rows are spread over
    ``tasks`` tasks.
    """
    spans = {f"_{i}": (metric, hours) for i, (metric, _, _, hours, *_) in enumerate(RULES)}
    metrics = sorted({metric for metric, _ in spans.values()})
    parts = [F.count("*").alias("n")]
    for m in metrics:
        parts += [F.count(m).alias(f"c_{m}"), F.coalesce(F.sum(m), F.lit(0.0)).alias(f"s_{m}")]
    names = ["n", *[f"{side}_{m}" for m in metrics for side in "cs"]]
    minute = F.floor(F.col("at") / MINUTE_US).alias("minute")
    times = rows.groupBy("model_id", "ts").agg(*parts).withColumn("at", F.unix_micros("ts"))

    # For every span: its sums over the whole minutes before a row's own.
    days = F.explode(F.array(F.floor(F.col("minute") / 1440), F.floor(F.col("minute") / 1440) + 1))
    minutes = times.groupBy("model_id", minute).agg(*[F.sum(c).alias(c) for c in names])
    ordered = Window.partitionBy("model_id", "day").orderBy("minute")
    inner = {h: ordered.rangeBetween(1 - 60 * h, -1) for h in {24, *[h for _, h in spans.values()]}}

    def whole(column: str, hours: int):
        return F.coalesce(F.sum(column).over(inner[hours]), F.lit(0))

    def rows_up_to(minutes_back: int):
        return F.coalesce(F.max("so_far").over(ordered.rangeBetween(Window.unboundedPreceding, -minutes_back)), F.lit(0))

    # A day is the longest span and needs row counts only: the difference of two running counts.
    so_far = F.sum("n").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    sums = {"_n24": rows_up_to(1) - rows_up_to(24 * 60)}
    for key, (metric, hours) in spans.items():
        sums |= {f"_n{key}": whole("n", hours), f"_c{key}": whole(f"c_{metric}", hours), f"_s{key}": whole(f"s_{metric}", hours)}
    between = (
        minutes.withColumn("day", days)
        .withColumn("so_far", so_far)
        .select("model_id", "minute", "day", *[v.alias(k) for k, v in sums.items()])
        .where(F.col("day") == F.floor(F.col("minute") / 1440))
        .drop("day")
    )

    # The edge where spans begin: earlier times, sent on by the span's hours, as far as they lie after a row.
    def needed(column: str, metric: str):
        return F.when(F.col("hours").isin([h for m, h in spans.values() if m == metric]), F.col(column))

    sent = times.withColumn("hours", F.explode(F.array(*[F.lit(h) for h in sorted(inner)]))).select(
        "model_id", (F.col("at") + F.col("hours") * HOUR_US).alias("at"), "hours", "n",
        *[needed(f"c_{m}", m).alias(f"c_{m}") for m in metrics],
        *[needed(f"s_{m}", m).alias(m) for m in metrics],
    )
    own = rows.select("model_id", "instance_id", F.unix_micros("ts").alias("at"), *metrics)
    both = own.unionByName(sent, allowMissingColumns=True).withColumn("minute", minute).repartition(tasks, "model_id", "minute")
    same_minute = Window.partitionBy("model_id", "minute")
    after = same_minute.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1)
    upto = same_minute.orderBy("at").rangeBetween(Window.unboundedPreceding, 0)

    def begin(column: str, hours: int):
        return F.coalesce(F.sum(F.when(F.col("hours") == hours, F.col(column))).over(after), F.lit(0))

    begins, ends = {"_n24": begin("n", 24)}, {"_n24": F.count("*").over(upto)}
    for key, (metric, hours) in spans.items():
        begins |= {f"_n{key}": begin("n", hours), f"_c{key}": begin(f"c_{metric}", hours), f"_s{key}": begin(metric, hours)}
        ends |= {
            f"_n{key}": F.count("*").over(upto),
            f"_c{key}": F.count(metric).over(upto),
            f"_s{key}": F.coalesce(F.sum(metric).over(upto), F.lit(0)),
        }
    edges = both.select(*own.columns, "minute", "hours", *[v.alias(f"b{k}") for k, v in begins.items()]).where("hours is null")
    # The edge where they end: only the rows themselves are left to sort.
    edges = edges.select(*own.columns, "minute", *[(F.col(f"b{k}") + v).alias(f"e{k}") for k, v in ends.items()])
    joined = edges.join(between.repartition(tasks, "model_id", "minute"), ["model_id", "minute"])
    total = {name: F.col(name) + F.col(f"e{name}") for name in sums}
    out = [total["_n24"].alias("_n24")]
    for i, key in enumerate(spans):
        mean = F.try_divide(total[f"_s{key}"], total[f"_c{key}"])
        out += [total[f"_n{key}"].alias(f"_n{i}"), mean.alias(f"_m{i}")]
    return joined.select("model_id", "instance_id", F.timestamp_micros("at").alias("ts"), *metrics, *out)


def retraining_triggers(snapshots: DataFrame) -> DataFrame:
    """Every (snapshot, rule) that fires, with the value and the look-back mean."""
    tasks = task_count(snapshots.sparkSession, snapshots.count(), TASK_ROWS)
    # Dealt by time, repeated rows and the instances of one time meet without another shuffle.
    recent = _with_recent_means(clean_snapshots(snapshots.repartition(tasks, "model_id", "ts")), tasks)
    fired = []
    for order, (metric, test, thr, _, min24, kind, severity) in enumerate(RULES):
        value, mean = F.col(metric), F.col(f"_m{order}")
        hit = (mean - value > thr) if test == "drop" else (value > thr)
        ok = value.isNotNull() & (F.col("_n24") >= min24) & (F.col(f"_n{order}") >= 3) & hit
        firing = F.struct(
            F.lit(order).alias("rule_order"),
            F.lit(kind).alias("trigger_type"),
            F.lit(severity).alias("severity"),
            value.alias("value"),
            mean.alias("baseline"),
        )
        fired.append(F.when(ok, firing))
    out = recent.select("model_id", "instance_id", "ts", F.explode(F.array_compact(F.array(*fired))).alias("t"))
    return out.select("model_id", "instance_id", "ts", "t.trigger_type", "t.severity", "t.value", "t.baseline", "t.rule_order")


def severity_rank(col: str = "severity"):
    rank = F.lit(None).cast("int")
    for name, r in SEVERITY_RANK.items():
        rank = F.when(F.col(col) == name, F.lit(r)).otherwise(rank)
    return rank


def _accepted(firings: DataFrame, keys: list[str], cooldown_hours: int, initial_state: DataFrame | None = None) -> DataFrame:
    """Accepted firings per key: outranking the active trigger, none accepted in the previous cooldown.

    Accepted triggers stay active and must strictly outrank each other, so a
    key accepts at most one trigger per severity rank; the fold over the
    ordered firings is therefore at most four rounds of "first eligible
    firing after the last accepted one", each a join with a one-row-per-key
    state and a grouped ``min_by`` that reduces before its shuffle.
    ``firings`` has _us and _rank; ``initial_state`` (keys, _last_us, _active)
    continues the fold from earlier firings.
    """
    order = F.struct("_us", "rule_order", "instance_id")
    eligible = (F.col("_us") >= F.col("_last_us") + cooldown_hours * HOUR_US) & (F.col("_rank") > F.col("_active"))
    accepted = []
    state = None
    for round_no in range(len(SEVERITY_RANK)):
        if round_no:
            cand = firings.join(state, keys).where(eligible)
        elif initial_state is None:
            cand = firings
        else:
            cand = firings.join(initial_state, keys, "left").where(F.col("_last_us").isNull() | eligible)
        picked = cand.groupBy(*keys).agg(F.min_by(F.struct("ts", "_us", "trigger_type", "severity", "_rank"), order).alias("a"))
        accepted.append(picked.select(*keys, "a.*"))
        state = accepted[-1].select(*keys, F.col("_us").alias("_last_us"), F.col("_rank").alias("_active"))
    return reduce(DataFrame.unionByName, accepted)


def trigger_cooldown(firings: DataFrame, cooldown_hours: int = COOLDOWN_HOURS, initial_state: DataFrame | None = None) -> DataFrame:
    """Accepted firings per model; ``initial_state`` (model_id, _last_us, _active) continues from earlier ones."""
    ranked = firings.withColumn("_rank", severity_rank()).withColumn("_us", F.unix_micros("ts"))
    return _accepted(ranked, ["model_id"], cooldown_hours, initial_state).select(
        "model_id", "ts", "trigger_type", "severity", F.col("_rank").alias("priority"), F.lit(DATA_WINDOW_DAYS).alias("data_window_days")
    )


# Retraining options that a kind of trigger asks for.
RETRAINING_OPTIONS = {
    "data_drift": ["drift_adaptation"],
    "concept_drift": ["concept_drift_handling", "feature_selection_refresh"],
    "performance_degradation": ["hyperparameter_tuning", "model_architecture_search"],
}


def accepted_retraining(firings: DataFrame, events: DataFrame) -> DataFrame:
    """(model_id, ts, trigger_type, severity, priority): triggers accepted between finished retrains.

    Automatic firings and requests by hand are taken in time order.  A
    finished retrain clears the model's active trigger, but not its cooldown.

    Finished retrains cut a model's triggers into stretches, and all
    stretches are worked through at once: a stretch starts without an active
    trigger, and all it needs from those before it is when the last trigger
    was accepted.  It is first taken to be long ago.  Where the stretches
    before it say otherwise, the stretch is worked through again, until
    nothing changes; each pass settles at least one more stretch per model,
    and more than two or three are needed only where retrains follow each
    other within the cooldown.
    """
    by_hand = events.where(F.col("action") == "requested").select(
        "model_id", F.col("ts").cast("timestamp").alias("ts"), F.lit("manual").alias("trigger_type"),
        F.lit("medium").alias("severity"), F.lit(len(RULES)).alias("rule_order"),
    )
    all_rows = firings.select("model_id", "ts", "trigger_type", "severity", "rule_order").unionByName(by_hand)
    # Of several triggers of one time and rank only the first can be accepted, however many instances report them.
    first = (
        all_rows.groupBy("model_id", "ts", severity_rank().alias("_rank"))
        .agg(F.min(F.struct("rule_order", "trigger_type", "severity")).alias("t"))
        .select("model_id", "ts", F.unix_micros("ts").alias("_us"), "_rank", "t.*", F.lit("").alias("instance_id"))
    )
    finished = events.where(F.col("action") == "completed").select(
        "model_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("_us"), F.lit(1).alias("finished")
    )
    # A retrain that finishes at the time of a trigger comes before it.
    stretches = totals_up_to(finished, first.select("model_id", "_us").distinct(), ["model_id"], "_us", ["finished"])
    cut = write_result(first.join(stretches, ["model_id", "_us"]).withColumnRenamed("cum_finished", "stretch"), "trigger_stretches")
    keys = ["model_id", "stretch"]
    cooldown = COOLDOWN_HOURS * HOUR_US
    before = Window.partitionBy("model_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    assumed, starts = F.lit(None).cast("long"), None
    while True:
        accepted = write_result(_accepted(cut, keys, COOLDOWN_HOURS, starts), "accepted_triggers")
        # At most four rows per stretch are left here.
        ends = accepted.groupBy(*keys).agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"))
        known = cut.select(*keys).distinct().join(ends, keys, "left")
        if starts is not None:
            known = known.join(starts.select(*keys, F.col("_last_us").alias("_assumed")), keys, "left")
            assumed = F.col("_assumed")
        found = known.select(*keys, "_first", assumed.alias("_assumed"), F.max("_last").over(before).alias("_last_us"))
        found = write_result(found, "stretch_starts")
        # A later start changes nothing if the first trigger was accepted after its cooldown anyway.
        harmless = (F.col("_assumed").isNull() | (F.col("_assumed") <= F.col("_last_us"))) & (
            F.col("_first").isNull() | (F.col("_first") >= F.col("_last_us") + cooldown)
        )
        same = F.col("_assumed").eqNullSafe(F.col("_last_us"))
        if found.where(~(same | F.coalesce(harmless, F.lit(False)))).isEmpty():
            return accepted.select("model_id", "ts", "trigger_type", "severity", F.col("_rank").alias("priority"))
        starts = found.where("_last_us is not null").select(*keys, "_last_us", F.lit(0).alias("_active"))


def retraining_queue(accepted: DataFrame, labelled: DataFrame, window_days: int = DATA_WINDOW_DAYS) -> DataFrame:
    """Accepted triggers as retraining requests: training window, labelled rows in it, and options."""
    queue = accepted.withColumn("window_start", F.col("ts") - F.make_dt_interval(F.lit(window_days)))
    windows = queue.withColumns({"_from": F.unix_micros("window_start"), "_to": F.unix_micros("ts")})
    rows = labelled.where(F.col("actual_value").isNotNull()).select(
        F.col("model_version").alias("model_id"), F.unix_micros("ts").alias("us"), F.lit(1).alias("training_rows")
    )
    options = F.array().cast("array<string>")
    for kind, names in RETRAINING_OPTIONS.items():
        options = F.when(F.col("trigger_type") == kind, F.array(*[F.lit(n) for n in names])).otherwise(options)
    return window_totals(rows, windows, ["model_id"], "us", "_from", "_to", ["training_rows"], HOUR_US).select(
        "model_id", "ts", "trigger_type", "severity", "priority", "window_start",
        F.col("training_rows").cast("long").alias("training_rows"), options.alias("options"),
    )


def cooldown_state(accepted: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """(model_id, _last_us, _active) after ``accepted``: both grow with every accepted trigger."""
    s = accepted.select("model_id", F.unix_micros("ts").alias("_last_us"), F.col("priority").cast("int").alias("_active"))
    if previous is not None:
        s = s.unionByName(previous.select("model_id", "_last_us", F.col("_active").cast("int")))
    return s.groupBy("model_id").agg(F.max("_last_us").alias("_last_us"), F.max("_active").alias("_active"))

"""Patterns in daily series: trend, seasonality, change points, cycles,
anomalies, exponential smoothing and forecasts.

A series is a long table (key, day, value).  Raw rows are reduced to one
row per key and day first, so every later window or per-series array holds
at most one row per calendar day of a key, however many rows the day had.
Windows and lags count rows, not calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.sources.tables import utc_date

MIN_POINTS = 14
ALPHA = 0.3


def daily_request_series(requests: DataFrame, by: str = "experiment_id", min_points: int = MIN_POINTS) -> DataFrame:
    """(key, day, value, idx, n): distinct served request ids per key and UTC day."""
    served = requests.where(F.col("status_code") == 200).select(by, utc_date("ts").alias("day"), "request_id")
    daily = served.groupBy(by, "day").agg(F.count_distinct("request_id").cast("double").alias("value"))
    return index_series(daily, by, min_points)


def index_series(daily: DataFrame, by: str, min_points: int = MIN_POINTS) -> DataFrame:
    w = Window.partitionBy(by).orderBy("day")
    out = daily.withColumn("idx", F.row_number().over(w) - 1).withColumn("n", F.count("*").over(Window.partitionBy(by)))
    return out.where(F.col("n") >= min_points)


def trend(series: DataFrame, by: str = "experiment_id") -> DataFrame:
    """Least squares of value on whole days since the first point, with R², slope interval and direction."""
    first = F.min("day").over(Window.partitionBy(by))
    s = series.withColumn("x", F.datediff("day", first).cast("double"))
    g = s.groupBy(by).agg(
        F.count("*").alias("points"),
        F.regr_sxx("value", "x").alias("sxx"),
        F.regr_syy("value", "x").alias("syy"),
        F.regr_sxy("value", "x").alias("sxy"),
        F.avg("x").alias("mx"),
        F.avg("value").alias("my"),
        F.stddev_pop("value").alias("sd"),
    )
    slope = F.col("sxy") / F.col("sxx")
    g = g.withColumn("slope", slope).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    g = g.withColumn("r2", F.when(F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).otherwise(0.0))
    sse = F.greatest(F.col("syy") - F.col("slope") * F.col("sxy"), F.lit(0.0))
    se = F.sqrt(sse / (F.col("points") - 2) / F.col("sxx"))
    direction = (
        F.when(F.col("my") != 0, F.when(F.col("sd") / F.col("my") > 0.5, "volatile"))
    )
    base = F.when(F.abs(F.col("slope")) < 0.001, "stable").when(F.col("slope") > 0, "increasing").otherwise("decreasing")
    return g.select(
        by,
        "points",
        "slope",
        "intercept",
        "r2",
        (F.col("slope") - 1.96 * se).alias("slope_low"),
        (F.col("slope") + 1.96 * se).alias("slope_high"),
        F.coalesce(direction, base).alias("direction"),
    )


# Seasonal periods and the calendar key each is measured on.
def _period_keys() -> tuple[tuple[int, Column], ...]:
    return (
        (7, F.weekday("day")),
        (30, F.dayofmonth("day")),
        (90, F.dayofyear("day") % 90),
        (365, F.dayofyear("day")),
    )


def _key_profile(keyed: DataFrame, group: list[str]) -> DataFrame:
    """Per group: variance of key means, peak and trough keys (ties to the smaller key), amplitude."""
    return keyed.groupBy(*group).agg(
        F.var_pop("m").alias("var_means"),
        F.count("*").alias("keys"),
        F.max_by("key", F.struct(F.col("m"), -F.col("key"))).alias("peak_key"),
        F.min_by("key", F.struct(F.col("m"), F.col("key"))).alias("trough_key"),
        (F.max("m") - F.min("m")).alias("amplitude"),
    )


def season_means(series: DataFrame, by: str = "experiment_id") -> DataFrame:
    """(key, period, season key, m): mean value per calendar key of every period that the series spans twice."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), k.cast("int").alias("key")) for p, k in _period_keys()])
    exploded = series.select(by, "value", "n", F.explode(periods).alias("p")).select(by, "value", "n", "p.period", "p.key")
    return exploded.where(F.col("n") >= 2 * F.col("period")).groupBy(by, "period", "key").agg(F.avg("value").alias("m"))


def season_extremes(series: DataFrame, by: str = "experiment_id", top: int = 2) -> DataFrame:
    """The ``top`` busiest and quietest keys of every season that :func:`seasonal_patterns` finds."""
    found = seasonal_patterns(series, by).select(by, "period")
    means = season_means(series, by).join(found, [by, "period"], "left_semi")
    # At most 366 keys per series and period.
    season = Window.partitionBy(by, "period")
    ranks = F.array(
        F.struct(F.lit("peak").alias("kind"), F.row_number().over(season.orderBy(F.col("m").desc(), "key")).alias("rank")),
        F.struct(F.lit("trough").alias("kind"), F.row_number().over(season.orderBy("m", "key")).alias("rank")),
    )
    rows = means.withColumn("_ranks", ranks).select(by, "period", "key", "m", F.inline("_ranks"))
    return rows.where(F.col("rank") <= top).select(
        by, "period", "kind", "rank", F.col("key").alias("season_key"), F.col("m").alias("mean_requests")
    )


def seasonal_patterns(series: DataFrame, by: str = "experiment_id", min_strength: float = 0.3) -> DataFrame:
    """Weekly, monthly, quarterly and yearly seasonality kept above ``min_strength``."""
    prof = _key_profile(season_means(series, by), [by, "period"]).where(F.col("keys") >= 3)
    total = series.groupBy(by).agg(F.var_pop("value").alias("var_values"))
    out = prof.join(total, by).withColumn(
        "strength", F.when(F.col("var_values") > 0, F.col("var_means") / F.col("var_values")).otherwise(0.0)
    )
    return out.where(F.col("strength") > min_strength).select(
        by, F.col("period").cast("int"), "strength", F.col("peak_key").cast("int"), F.col("trough_key").cast("int"), "amplitude"
    )


def seasonality_profile(series: DataFrame, by: str = "experiment_id", threshold: float = 0.3) -> DataFrame:
    """Weekly (every weekday, absent ones as 0) and monthly profiles with strength, peak, trough, amplitude."""
    total = series.groupBy(by).agg(F.var_pop("value").alias("var_values"), F.max("n").alias("n"))
    spark = series.sparkSession
    weekdays = spark.range(7).select(F.col("id").cast("int").alias("key"))
    wk = series.groupBy(by, F.weekday("day").alias("key")).agg(F.avg("value").alias("m"))
    # Seven weekday keys per series.
    wk = series.select(by).distinct().crossJoin(F.broadcast(weekdays)).join(wk, [by, "key"], "left").select(
        by, "key", F.coalesce("m", F.lit(0.0)).alias("m"), F.lit("weekly").alias("kind")
    )
    mo = series.groupBy(by, F.dayofmonth("day").alias("key")).agg(F.avg("value").alias("m")).withColumn("kind", F.lit("monthly"))
    prof = _key_profile(wk.unionByName(mo), [by, "kind"]).join(total, by)
    eligible = F.when(F.col("kind") == "weekly", F.col("n") >= 14).otherwise((F.col("n") >= 60) & (F.col("keys") >= 10))
    strength = F.when(F.col("var_values") > 0, F.col("var_means") / F.col("var_values")).otherwise(0.0)
    return prof.where(eligible).select(
        by,
        "kind",
        strength.alias("strength"),
        (strength >= threshold).alias("seasonal"),
        F.col("peak_key").cast("int"),
        F.col("trough_key").cast("int"),
        "amplitude",
    )


def change_points(series: DataFrame, by: str = "experiment_id") -> DataFrame:
    """Rows i in [w, n-w) where the mean of the next w rows departs from the previous w by over 2 std."""
    w_size = F.least(F.lit(7), F.floor(F.col("n") / 4)).cast("int")
    order = Window.partitionBy(by).orderBy("idx")
    s = series.withColumn("w", w_size).withColumn("sd", F.stddev_pop("value").over(Window.partitionBy(by)))
    after = F.lit(None).cast("double")
    before = F.lit(None).cast("double")
    # Frames are static, so each possible width (3..7 for 14+ points) gets its own frame.
    for k in range(3, 8):
        after = F.when(F.col("w") == k, F.avg("value").over(order.rowsBetween(0, k - 1))).otherwise(after)
        before = F.when(F.col("w") == k, F.avg("value").over(order.rowsBetween(-k, -1))).otherwise(before)
    s = s.withColumn("delta", after - before)
    inside = (F.col("idx") >= F.col("w")) & (F.col("idx") < F.col("n") - F.col("w"))
    flagged = s.where(inside & (F.abs(F.col("delta")) > 2 * F.col("sd")))
    return flagged.select(
        by, "day", "delta", F.least(F.lit(1.0), F.abs(F.col("delta")) / (3 * F.col("sd"))).alias("strength")
    )


def autocorrelation(series: DataFrame, by: str = "experiment_id", min_points: int = 20, min_abs: float = 0.3) -> DataFrame:
    """Lags k in 1..min(n div 3, 30)-1 whose Pearson correlation of the overlap exceeds ``min_abs``."""
    s = series.where(F.col("n") >= min_points)
    max_lag = F.least(F.floor(F.col("n") / 3), F.lit(30)).cast("int") - 1
    lagged = s.where(max_lag >= 1).select(
        by, "idx", "n", F.col("value").alias("a"), F.explode(F.sequence(F.lit(1), max_lag)).alias("lag")
    )
    later = s.select(by, (F.col("idx")).alias("j"), F.col("value").alias("b"))
    pairs = lagged.join(later, (lagged[by] == later[by]) & (later["j"] == lagged["idx"] + lagged["lag"])).select(
        lagged[by], "lag", "a", "b"
    )
    g = pairs.groupBy(by, "lag").agg(
        F.covar_pop("a", "b").alias("cov"), F.stddev_pop("a").alias("sa"), F.stddev_pop("b").alias("sb")
    )
    r = F.col("cov") / (F.col("sa") * F.col("sb"))
    return g.where((F.col("sa") > 0) & (F.col("sb") > 0)).select(by, F.col("lag").cast("int"), r.alias("r")).where(
        F.abs(F.col("r")) > min_abs
    )


def anomalies(series: DataFrame, by: str = "experiment_id", z_limit: float = 2.5) -> DataFrame:
    """Days whose value is over ``z_limit`` window deviations from a centred moving window, with the rate."""
    w_size = F.least(F.lit(7), F.floor(F.col("n") / 3)).cast("int")
    order = Window.partitionBy(by).orderBy("idx")
    s = series.withColumn("w", w_size)
    mean = F.lit(None).cast("double")
    sd = F.lit(None).cast("double")
    for k in range(4, 8):
        frame = order.rowsBetween(-k, k)
        mean = F.when(F.col("w") == k, F.avg("value").over(frame)).otherwise(mean)
        sd = F.when(F.col("w") == k, F.stddev_pop("value").over(frame)).otherwise(sd)
    s = s.withColumn("expected", mean).withColumn("_sd", sd)
    s = s.withColumn("z", F.when(F.col("_sd") > 0, (F.col("value") - F.col("expected")) / F.col("_sd")))
    s = s.withColumn("_flag", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False)))
    s = s.withColumn("anomaly_pct", 100.0 * F.sum(F.col("_flag").cast("int")).over(Window.partitionBy(by)) / F.col("n"))
    return s.where("_flag").select(by, "day", F.col("value").alias("actual"), "expected", "z", "anomaly_pct")


def exp_smoothing(series: DataFrame, by: str = "experiment_id", alpha: float = ALPHA) -> DataFrame:
    """s0 = y0, s_i = alpha*y_i + (1-alpha)*s_(i-1), over rows in day order.

    A series has one row per day, so its values fit in one array; the
    recurrence is a fold over that array.
    """
    arr = series.groupBy(by).agg(F.sort_array(F.collect_list(F.struct("idx", "day", "value"))).alias("pts"))
    smoothed = F.aggregate(
        "pts",
        F.array().cast("array<double>"),
        lambda acc, p: F.concat(
            acc,
            F.array(
                F.when(F.size(acc) == 0, p["value"]).otherwise(
                    F.lit(alpha) * p["value"] + F.lit(1 - alpha) * F.element_at(acc, -1)
                )
            ),
        ),
    )
    out = arr.select(by, "pts", smoothed.alias("s")).select(by, F.posexplode("pts").alias("i", "p"), "s")
    return out.select(by, "p.idx", "p.day", F.col("p.value").alias("value"), F.col("s")[F.col("i")].alias("smoothed"))


def _forecast_inputs(series: DataFrame, by: str) -> DataFrame:
    """Per series: last smoothed value, slope b of the last 7 rows, error e, s at n-8 and the last 7 actuals."""
    sm = exp_smoothing(series, by).join(series.select(by, "idx", "n"), [by, "idx"])
    order = Window.partitionBy(by).orderBy("idx")
    sm = sm.withColumn("prev_s", F.lag("smoothed").over(order)).withColumn("k", F.col("idx") - (F.col("n") - 7))
    last7 = F.col("k") >= 0
    g = sm.groupBy(by).agg(
        F.max("n").alias("n"),
        F.max_by("smoothed", "idx").alias("s_last"),
        F.max_by("day", "idx").alias("last_day"),
        F.regr_slope(F.when(last7, F.col("value")), F.when(last7, F.col("k").cast("double"))).alias("b"),
        F.max(F.when(F.col("idx") == F.col("n") - 8, F.col("smoothed"))).alias("s_back"),
        F.collect_list(F.when(last7, F.struct("k", "value"))).alias("tail"),
    )
    err = sm.join(g.select(by, "b"), by).where(F.col("idx") >= 7).groupBy(by).agg(
        F.avg(F.abs(F.col("value") - F.col("prev_s") - F.col("b"))).alias("e")
    )
    return g.join(err, by, "left")


def forecast(series: DataFrame, by: str = "experiment_id", horizon: int = 30) -> DataFrame:
    """s_last + b*h for h = 1..horizon days after the last day, with a band of 1.96*e*sqrt(h)."""
    f = _forecast_inputs(series, by).select(by, "s_last", "b", "e", "last_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    value = F.col("s_last") + F.col("b") * F.col("h")
    band = 1.96 * F.col("e") * F.sqrt(F.col("h").cast("double"))
    return f.select(
        by, F.col("h").cast("int"), F.date_add("last_day", F.col("h")).alias("day"), value.alias("value"),
        (value - band).alias("low"), (value + band).alias("high"),
    )


def forecast_accuracy(series: DataFrame, by: str = "experiment_id") -> DataFrame:
    """Back-test: predict row n-8+k as s_(n-8) + b*k for k = 1..7; accuracy from MAE over the mean."""
    f = _forecast_inputs(series, by).select(by, "s_back", "b", F.explode("tail").alias("t"))
    # Row n-8+k has k' = k - 1 in the tail numbering.
    pred = F.col("s_back") + F.col("b") * (F.col("t.k") + 1)
    g = f.groupBy(by).agg(F.avg(F.abs(F.col("t.value") - pred)).alias("mae"), F.avg("t.value").alias("m"))
    acc = F.when(F.col("m") <= 0, F.lit(0.5)).otherwise(F.greatest(F.lit(0.0), 1 - F.col("mae") / F.col("m")))
    return g.select(by, "mae", acc.alias("accuracy"))

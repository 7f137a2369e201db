"""A/B test operators: arm counts, two-arm tests, power, sizing and stopping.

Every operator answers for all experiments at once.  The only large shuffle
is the per-experiment aggregate in :func:`arm_counts` (partial aggregation
runs before it, so a hot experiment costs one row per map task); every test
after it is column arithmetic on one row per experiment.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.distributions import t_quantile_udf, t_two_sided_p_udf
from meridian.functions.stats import chi2_sf_1df, norm_cdf, safe_div, two_sided_normal_p, z_quantile
from meridian.sources.tables import DEFAULT_AS_OF, customer_arms, ts_literal, utc_date, whole_days_between

Z975 = z_quantile(0.975)
Z80 = z_quantile(0.80)


def arm_counts(customers: DataFrame, by=("experiment_id",), success: str = "converted") -> DataFrame:
    """Per key: rows and successes in each arm (a NULL outcome is no success)."""
    rows = customer_arms(customers)
    won = F.coalesce(F.col(success), F.lit(False))
    ctl = F.col("arm") == "control"
    trt = F.col("arm") == "treatment"
    return rows.groupBy(*by).agg(
        F.count_if(ctl).alias("n_control"),
        F.count_if(trt).alias("n_treatment"),
        F.count_if(ctl & won).alias("s_control"),
        F.count_if(trt & won).alias("s_treatment"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds pc, pt, lift and relative_lift to per-key arm counts."""
    return (
        counts.withColumn("pc", safe_div(F.col("s_control").cast("double"), "n_control", 0.0))
        .withColumn("pt", safe_div(F.col("s_treatment").cast("double"), "n_treatment", 0.0))
        .withColumn("lift", F.col("pt") - F.col("pc"))
        .withColumn("relative_lift", safe_div("lift", "pc", 0.0))
    )


def with_yates_chi2(df: DataFrame) -> DataFrame:
    """2x2 chi-square with Yates' correction (chi2, chi_p); a zero margin gives 0 and 1."""
    a = F.col("s_control").cast("double")
    b = (F.col("n_control") - F.col("s_control")).cast("double")
    c = F.col("s_treatment").cast("double")
    d = (F.col("n_treatment") - F.col("s_treatment")).cast("double")
    n = a + b + c + d
    margins = (a + b) * (c + d) * (a + c) * (b + d)
    stat = n * F.pow(F.greatest(F.abs(a * d - b * c) - n / 2.0, F.lit(0.0)), 2) / margins
    return df.withColumn("chi2", F.when(margins > 0, stat).otherwise(F.lit(0.0))).withColumn(
        "chi_p", F.when(F.col("chi2") > 0, chi2_sf_1df("chi2")).otherwise(F.lit(1.0))
    )


def with_pooled_z(df: DataFrame) -> DataFrame:
    """Pooled two-proportion z (0 when its standard error is 0) and its two-sided p."""
    n = (F.col("n_control") + F.col("n_treatment")).cast("double")
    pooled = F.try_divide(F.col("s_control") + F.col("s_treatment"), n)
    se = F.sqrt(
        pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "n_control") + F.try_divide(F.lit(1.0), "n_treatment"))
    )
    return (
        df.withColumn("_se_pooled", se)
        .withColumn("z", F.when(F.col("_se_pooled") > 0, F.col("lift") / F.col("_se_pooled")).otherwise(F.lit(0.0)))
        .withColumn("z_p", two_sided_normal_p("z"))
        .drop("_se_pooled")
    )


def with_wald_interval(df: DataFrame, z: float = Z975) -> DataFrame:
    """Unpooled Wald interval for pt - pc (ci_low, ci_high)."""
    se = F.sqrt(
        F.try_divide(F.col("pc") * (1 - F.col("pc")), "n_control")
        + F.try_divide(F.col("pt") * (1 - F.col("pt")), "n_treatment")
    )
    return (
        df.withColumn("_se_wald", se)
        .withColumn("ci_low", F.col("lift") - F.lit(z) * F.col("_se_wald"))
        .withColumn("ci_high", F.col("lift") + F.lit(z) * F.col("_se_wald"))
        .drop("_se_wald")
    )


def with_power(df: DataFrame, effect: str = "lift", z_alpha: float = Z975) -> DataFrame:
    """power = Phi(|effect| * sqrt(mean(nc, nt) / 2) - z(1 - alpha/2))."""
    n_avg = (F.col("n_control") + F.col("n_treatment")) / 2.0
    return df.withColumn("_pw_arg", F.abs(F.col(effect)) * F.sqrt(n_avg / 2.0) - F.lit(z_alpha)).withColumn(
        "power", norm_cdf("_pw_arg")
    ).drop("_pw_arg")


def readout(customers: DataFrame, by=("experiment_id",)) -> DataFrame:
    """Conversion readout per key: chi-square (Yates), pooled z, Wald interval and power."""
    counts = arm_counts(customers, by).where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    out = with_power(with_wald_interval(with_pooled_z(with_yates_chi2(with_rates(counts)))))
    return out.select(
        *by,
        "n_control",
        "n_treatment",
        "pc",
        "pt",
        "lift",
        "relative_lift",
        "chi2",
        "chi_p",
        "z",
        "z_p",
        "ci_low",
        "ci_high",
        "power",
    )


def chi_square_test(customers: DataFrame, by=("experiment_id",), alpha: float = 0.05) -> DataFrame:
    """2x2 chi-square (Yates) per key with Cramér's V = sqrt(chi2 / N) and the Wald interval of the lift.

    A zero margin gives statistic 0, p 1, V 0 and, since both rates are then
    equal and 0 or 1, the interval (0, 0).
    """
    counts = arm_counts(customers, by).where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    out = with_wald_interval(with_yates_chi2(with_rates(counts)))
    n = (F.col("n_control") + F.col("n_treatment")).cast("double")
    return out.select(
        *by,
        "n_control",
        "n_treatment",
        "chi2",
        "chi_p",
        (F.col("chi_p") < alpha).alias("significant"),
        F.sqrt(F.col("chi2") / n).alias("cramers_v"),
        "ci_low",
        "ci_high",
    )


def bonferroni(tests: DataFrame, p: str = "chi_p", alpha: float = 0.05, comparisons: int = 2) -> DataFrame:
    """Judges ``p`` against alpha / comparisons; p-values and intervals are left as they are."""
    corrected = alpha / comparisons
    return (
        tests.withColumn("corrected_alpha", F.lit(corrected))
        .withColumn("significant", F.col(p) < F.lit(corrected))
        .withColumn("confidence_level", F.lit(1.0 - corrected))
    )


def welch_t_test(customers: DataFrame, value: str = "revenue", by=("experiment_id",)) -> DataFrame:
    """Welch's t test of ``value`` between treatment and control, per key.

    Moments come from one grouped aggregate; the Student t tail and quantile
    run as pandas UDFs on the one-row-per-key result.
    """
    rows = customer_arms(customers).where(F.col(value).isNotNull())
    v = F.col(value).cast("double")
    ctl, trt = F.col("arm") == "control", F.col("arm") == "treatment"
    m = rows.groupBy(*by).agg(
        F.count_if(ctl).alias("n_control"),
        F.count_if(trt).alias("n_treatment"),
        F.avg(F.when(ctl, v)).alias("mc"),
        F.avg(F.when(trt, v)).alias("mt"),
        F.var_samp(F.when(ctl, v)).alias("vc"),
        F.var_samp(F.when(trt, v)).alias("vt"),
    ).where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    ok = (F.col("n_control") >= 2) & (F.col("n_treatment") >= 2)
    m = (
        m.withColumn("diff", F.col("mt") - F.col("mc"))
        .withColumn("qc", F.col("vc") / F.col("n_control"))
        .withColumn("qt", F.col("vt") / F.col("n_treatment"))
        .withColumn("se", F.when(ok, F.sqrt(F.col("qc") + F.col("qt"))))
        .withColumn("valid", ok & (F.col("se") > 0))
        .withColumn("t", F.when(F.col("valid"), F.col("diff") / F.col("se")))
        .withColumn(
            "df",
            F.when(
                F.col("valid"),
                F.pow(F.col("qc") + F.col("qt"), 2)
                / (
                    F.pow(F.col("qc"), 2) / (F.col("n_control") - 1)
                    + F.pow(F.col("qt"), 2) / (F.col("n_treatment") - 1)
                ),
            ),
        )
        .withColumn(
            "pooled_sd",
            F.sqrt(
                ((F.col("n_control") - 1) * F.col("vc") + (F.col("n_treatment") - 1) * F.col("vt"))
                / (F.col("n_control") + F.col("n_treatment") - 2)
            ),
        )
    )
    m = (
        m.withColumn("p_value", F.when(F.col("valid"), t_two_sided_p_udf("t", "df")))
        .withColumn("tq", F.when(F.col("valid"), t_quantile_udf(0.975)("df")))
        .withColumn("ci_low", F.when(F.col("valid"), F.col("diff") - F.col("tq") * F.col("se")))
        .withColumn("ci_high", F.when(F.col("valid"), F.col("diff") + F.col("tq") * F.col("se")))
        .withColumn(
            "cohens_d", F.when(F.col("valid") & (F.col("pooled_sd") > 0), F.col("diff") / F.col("pooled_sd"))
        )
    )
    return m.select(
        *by,
        "n_control",
        "n_treatment",
        "diff",
        "t",
        F.when(F.col("valid"), F.col("df")).alias("df"),
        "p_value",
        "ci_low",
        "ci_high",
        "cohens_d",
    )


SIZE_CLASSES = ((100, "small"), (500, "medium"), (2000, "large"), (10000, "very_large"))
DEFAULT_EFFECTS = (0.05, 0.10, 0.20, 0.50)


def sample_size(
    customers: DataFrame,
    experiments: DataFrame,
    effects=DEFAULT_EFFECTS,
    alpha: float = 0.05,
    power: float = 0.80,
) -> DataFrame:
    """Customers needed per arm for each relative effect, from the measured control rate.

    ``n_per_group`` follows the Cohen's h formula without the factor of two
    (a per-arm figure that reaches about 51% power); ``n_per_group_corrected``
    doubles it.  The effect grid is a literal table of a few rows.
    """
    za, zb = z_quantile(1 - alpha / 2), z_quantile(power)
    spark = customers.sparkSession
    grid = spark.createDataFrame([(float(e),) for e in effects], "effect double")
    base = (
        arm_counts(customers)
        .where(F.col("n_control") > 0)
        .select("experiment_id", (F.col("s_control") / F.col("n_control")).alias("baseline_rate"))
    )
    traffic = experiments.select(
        "experiment_id",
        F.get_json_object("config", "$.daily_traffic").try_cast("double").alias("daily_traffic"),
    )
    out = (
        base.crossJoin(F.broadcast(grid))
        .withColumn("p2", F.least(F.lit(0.99), F.greatest(F.lit(0.01), F.col("baseline_rate") * (1 + F.col("effect")))))
        .withColumn("h", 2 * F.asin(F.sqrt("p2")) - 2 * F.asin(F.sqrt("baseline_rate")))
        .withColumn(
            "n_per_group",
            F.when(F.col("h") == 0, F.lit(1000)).otherwise(F.ceil(F.pow((za + zb) / F.col("h"), 2))).cast("long"),
        )
        .withColumn("n_per_group_corrected", 2 * F.col("n_per_group"))
    )
    size_class = F.lit("huge")
    for limit, name in reversed(SIZE_CLASSES):
        size_class = F.when(F.col("n_per_group") < limit, F.lit(name)).otherwise(size_class)
    out = out.withColumn("size_class", size_class).join(traffic, "experiment_id", "left")
    days = F.when(
        F.col("daily_traffic") > 0,
        F.greatest(F.lit(1), F.floor(2 * F.col("n_per_group") / F.col("daily_traffic"))),
    ).cast("long")
    return out.select(
        "experiment_id",
        "effect",
        "baseline_rate",
        "n_per_group",
        "n_per_group_corrected",
        "size_class",
        days.alias("days"),
    )


def futility_outlook(customers: DataFrame, experiments: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Futility grade from power and the date of the next look."""
    r = readout(customers).select("experiment_id", "power", (F.col("n_control") + F.col("n_treatment")).alias("total"))
    e = experiments.select("experiment_id", "start_date")
    as_of_col = ts_literal(as_of)
    out = r.join(e, "experiment_id").withColumn("age_days", whole_days_between(F.col("start_date"), as_of_col))
    step = F.when(F.col("age_days") < 7, 2).when(F.col("age_days") < 14, 3).otherwise(7)
    step = F.when(F.col("total") < 100, F.least(step, F.lit(3))).otherwise(step)
    return out.select(
        "experiment_id",
        "power",
        F.when(F.col("power") < 0.3, "high").when(F.col("power") < 0.6, "moderate").otherwise("low").alias("futility"),
        "age_days",
        (as_of_col + F.make_dt_interval(step)).alias("next_look"),
    )


def heuristic_stopping(customers: DataFrame) -> DataFrame:
    """The serving-side rule: stop at .9 when pt > 1.1*pc and N > 200, at .7 when N > 2000."""
    r = with_rates(arm_counts(customers)).withColumn("total", F.col("n_control") + F.col("n_treatment"))
    lifted = (F.col("pt") > 1.1 * F.col("pc")) & (F.col("total") > 200)
    return r.select(
        "experiment_id",
        "total",
        F.when(lifted | (F.col("total") > 2000), "stop").otherwise("continue").alias("decision"),
        F.when(lifted, 0.9).when(F.col("total") > 2000, 0.7).otherwise(0.5).alias("confidence"),
    )


def stopping_decision(
    cap: int = 10_000,
    significance: float = 0.025,
    harm: float = -0.05,
    min_arm: int = 100,
    min_days: int = 7,
    max_days: int = 28,
    futility_power: float = 0.2,
    min_effect: float = 0.01,
):
    """The ordered early-stopping rules as one Column over a look's statistics.

    Expects n_control, n_treatment, lift, chi_p, power, ci_high and days.
    """
    small = F.least("n_control", "n_treatment")
    large = F.greatest("n_control", "n_treatment")
    significant = F.col("chi_p") < significance
    adequate = (small >= min_arm) & (F.col("days") >= min_days)
    remaining = F.greatest(F.lit(0), F.lit(cap) - large)
    return (
        F.when(((F.col("lift") < harm) & significant) | (F.col("ci_high") < harm), "harmful_effect")
        .when(significant & adequate, "significance_reached")
        .when(F.col("days") >= max_days, "maximum_duration")
        .when(large >= cap, "maximum_sample_size")
        .when(
            adequate
            & (
                (F.col("power") < futility_power)
                | (F.abs(F.col("lift")) < min_effect)
                | (remaining < 0.1 * cap)
            ),
            "futility_detected",
        )
        .when((small > 0.8 * cap) & (F.col("power") < 0.3), "insufficient_power")
        .otherwise("continue")
    )


def _looks(customers: DataFrame, experiments: DataFrame, cap: int) -> DataFrame:
    """Cumulative arm counts, rates, tests and the decision at every daily look of every experiment.

    Rows are counted per (experiment, day, arm) first, so the windows run
    over a day spine whose size is bounded by the calendar, not the data.
    Rows observed before the start day count from the first look.
    """
    e = experiments.select("experiment_id", "start_date", utc_date("start_date").alias("start_day"))
    rows = customer_arms(customers).join(e, "experiment_id")
    won = F.coalesce(F.col("converted"), F.lit(False))
    day = F.greatest(utc_date("observed_at"), F.col("start_day"))
    daily = rows.groupBy("experiment_id", day.alias("look_date")).agg(
        F.count_if(F.col("arm") == "control").alias("dn_c"),
        F.count_if(F.col("arm") == "treatment").alias("dn_t"),
        F.count_if((F.col("arm") == "control") & won).alias("ds_c"),
        F.count_if((F.col("arm") == "treatment") & won).alias("ds_t"),
    )
    span = rows.groupBy("experiment_id").agg(F.max(utc_date("observed_at")).alias("last_day"))
    spine = (
        e.join(span, "experiment_id")
        .where(F.col("last_day") >= F.col("start_day"))
        .select(
            "experiment_id",
            "start_date",
            F.explode(F.sequence("start_day", "last_day")).alias("look_date"),
        )
    )
    w = spine.join(daily, ["experiment_id", "look_date"], "left").fillna(0, ["dn_c", "dn_t", "ds_c", "ds_t"])
    run = Window.partitionBy("experiment_id").orderBy("look_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    look_end = F.timestamp_micros(F.unix_date(F.date_add("look_date", 1)).cast("long") * F.lit(86_400_000_000))
    looks = (
        w.withColumn("n_control", F.sum("dn_c").over(run))
        .withColumn("n_treatment", F.sum("dn_t").over(run))
        .withColumn("s_control", F.sum("ds_c").over(run))
        .withColumn("s_treatment", F.sum("ds_t").over(run))
        .withColumn("days", whole_days_between(F.col("start_date"), look_end))
    )
    looks = with_power(with_wald_interval(with_yates_chi2(with_rates(looks))))
    return looks.withColumn("decision", stopping_decision(cap=cap))


def stopping_advice(customers: DataFrame, experiments: DataFrame, cap: int = 10_000) -> DataFrame:
    """The decision at each experiment's latest look, with its confidence and Cohen's h."""
    looks = _looks(customers, experiments, cap)
    fields = F.struct("look_date", "decision", "chi_p", "n_control", "n_treatment", "pc", "pt")
    last = looks.groupBy("experiment_id").agg(F.max_by(fields, "look_date").alias("l")).select("experiment_id", "l.*")
    last = last.where((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
    d = F.col("decision")
    confidence = (
        F.when(d == "harmful_effect", 0.9)
        .when(d == "significance_reached", 1 - F.col("chi_p"))
        .when(d == "maximum_duration", F.when(F.greatest("n_control", "n_treatment") >= cap, 0.8).otherwise(0.7))
        .when(d.isin("maximum_sample_size", "futility_detected"), 0.8)
        .when(d == "insufficient_power", 0.7)
        .otherwise(0.5)
    )
    return last.select(
        "experiment_id",
        "look_date",
        "decision",
        (d != "continue").alias("stop"),
        confidence.alias("confidence"),
        (2 * F.asin(F.sqrt("pt")) - 2 * F.asin(F.sqrt("pc"))).alias("cohens_h"),
    )


def daily_stopping_looks(customers: DataFrame, experiments: DataFrame, cap: int = 10_000) -> DataFrame:
    """Replays the stopping rules at every daily look of every experiment."""
    return _looks(customers, experiments, cap).select(
        "experiment_id",
        "look_date",
        "days",
        "n_control",
        "n_treatment",
        F.col("chi_p").alias("p_value"),
        "power",
        "decision",
    )

"""Business impact of experiments on several outcome metrics.

Outcomes are unpivoted to (experiment, metric, arm, value) and reduced with
one grouped aggregate of counts, means and sample variances per arm; the
tests then run on one row per (experiment, metric).  Conversion uses the
pooled two-proportion z, continuous metrics Welch's t; both p-values use
the simple closed-form normal approximation these reports are defined by.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.stats import approx_norm_cdf, approx_t_two_sided_p
from meridian.sources.tables import DEFAULT_AS_OF, customer_arms, ts_literal, whole_days_between

IMPACT_METRICS = (
    ("conversion", "converted"),
    ("revenue", "revenue"),
    ("engagement_score", "engagement_score"),
    ("lifetime_value", "lifetime_value"),
    ("retention", "retained"),
)


def metric_moments(customers: DataFrame, metrics=IMPACT_METRICS) -> DataFrame:
    """Per (experiment, metric): n, mean and sample variance in each arm; NULLs left out."""
    rows = customer_arms(customers)
    stacked = rows.select(
        "experiment_id",
        "arm",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value")) for name, col in metrics])
        ).alias("m"),
    ).select("experiment_id", "arm", "m.metric", "m.value")
    stacked = stacked.where(F.col("value").isNotNull())
    ctl, trt = F.col("arm") == "control", F.col("arm") == "treatment"
    return stacked.groupBy("experiment_id", "metric").agg(
        F.count_if(ctl).alias("nc"),
        F.count_if(trt).alias("nt"),
        F.avg(F.when(ctl, F.col("value"))).alias("mc"),
        F.avg(F.when(trt, F.col("value"))).alias("mt"),
        F.var_samp(F.when(ctl, F.col("value"))).alias("vc"),
        F.var_samp(F.when(trt, F.col("value"))).alias("vt"),
    )


def tested_metrics(customers: DataFrame, min_rows: int = 100) -> DataFrame:
    """Moments, standard errors, effect and p-value per (experiment, metric) with enough rows to test."""
    m = metric_moments(customers).where(
        (F.col("nc") >= min_rows)
        & (F.col("nt") >= min_rows)
        & (F.sqrt("vc") > 0)
        & (F.sqrt("vt") > 0)
        & (F.col("mc") >= 0)
    )
    pooled = (F.col("mc") * F.col("nc") + F.col("mt") * F.col("nt")) / (F.col("nc") + F.col("nt"))
    se_pooled = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("nc") + 1.0 / F.col("nt")))
    m = (
        m.withColumn("impact", F.col("mt") - F.col("mc"))
        .withColumn("qc", F.col("vc") / F.col("nc"))
        .withColumn("qt", F.col("vt") / F.col("nt"))
        .withColumn("se_pooled", se_pooled)
        .withColumn("z", F.when(F.col("se_pooled") > 0, F.col("impact") / F.col("se_pooled")))
        .withColumn("se_welch", F.sqrt(F.col("qc") + F.col("qt")))
        .withColumn("t", F.when(F.col("se_welch") > 0, F.col("impact") / F.col("se_welch")))
        .withColumn(
            "df",
            F.pow(F.col("qc") + F.col("qt"), 2)
            / (F.pow(F.col("qc"), 2) / (F.col("nc") - 1) + F.pow(F.col("qt"), 2) / (F.col("nt") - 1)),
        )
        .withColumn("az", F.abs(F.col("z")))
        .withColumn(
            "p_value",
            F.when(
                F.col("metric") == "conversion",
                F.when(F.col("z").isNull(), F.lit(1.0)).otherwise(2.0 * (1.0 - approx_norm_cdf("az"))),
            ).otherwise(F.when(F.col("t").isNull(), F.lit(1.0)).otherwise(approx_t_two_sided_p("t", "df"))),
        )
    )
    return m.withColumn("relative", F.when(F.col("mc") != 0, F.col("impact") / F.col("mc")))


def impact_test(
    customers: DataFrame,
    experiments: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    min_rows: int = 100,
) -> DataFrame:
    """Tests, sizes, annualises and recommends per (experiment, metric)."""
    window = experiments.select(
        "experiment_id",
        F.greatest(
            F.lit(1),
            whole_days_between(F.col("start_date"), F.coalesce(F.col("end_date"), ts_literal(as_of))),
        ).alias("days"),
    )
    m = tested_metrics(customers, min_rows).join(window, "experiment_id", "left")
    m = m.withColumn("days", F.coalesce(F.col("days"), F.lit(1)))
    m = m.withColumn("annual", F.col("impact") * 365.0 / F.col("days"))
    rec = (
        F.when((F.col("p_value") >= 0.1) | (F.col("impact") <= 0), "reject")
        .when(F.col("p_value") >= 0.05, "test_more")
        .when(F.col("relative") > 0.05, "strongly_implement")
        .otherwise("implement")
    )
    return m.select("experiment_id", "metric", "impact", "relative", "p_value", "annual", rec.alias("recommendation"))


def impact_risk(customers: DataFrame, min_rows: int = 100) -> DataFrame:
    """Effect size, 95 percent interval, power, significance tier and risk of acting per tested metric."""
    m = tested_metrics(customers, min_rows)
    conversion = F.col("metric") == "conversion"
    pooled_sd = F.sqrt(((F.col("nc") - 1) * F.col("vc") + (F.col("nt") - 1) * F.col("vt")) / (F.col("nc") + F.col("nt") - 2))
    h = 2 * F.asin(F.sqrt("mt")) - 2 * F.asin(F.sqrt("mc"))
    margin = F.when(conversion, 1.959964 * F.col("se_pooled")).otherwise(1.96 * F.col("se_welch"))
    n = (F.col("nc") + F.col("nt")) / 1000.0
    m = (
        m.withColumn("effect_size", F.when(conversion, h).otherwise(F.col("impact") / pooled_sd))
        .withColumn("ci_low", F.col("impact") - margin)
        .withColumn("ci_high", F.col("impact") + margin)
        .withColumn("_e", F.abs("effect_size"))
    )
    power = (
        F.when(F.col("_e") < 0.2, 0.2)
        .when(F.col("_e") < 0.5, F.least(F.lit(0.8), 0.3 + n))
        .when(F.col("_e") < 0.8, F.least(F.lit(0.9), 0.6 + n))
        .otherwise(F.least(F.lit(0.95), 0.8 + n))
    )
    p = F.col("p_value")
    tier = (
        F.when(p < 0.01, "highly_significant").when(p < 0.05, "significant").when(p < 0.1, "marginally_significant")
        .otherwise("not_significant")
    )
    relative = F.coalesce("relative", F.lit(0.0))
    risk = (
        F.when(p >= 0.1, "high")
        .when(F.col("power") < 0.8, "medium")
        .when(F.abs(relative) < 0.01, "low")
        .when((F.col("ci_low") < 0) & (F.col("ci_high") > 0), "medium")
        .when((relative > 0) & (F.col("ci_low") > 0), "low")
        .when((relative < 0) & (F.col("ci_high") < 0), "high")
        .otherwise("medium")
    )
    return m.withColumn("power", power).select(
        "experiment_id", "metric", "effect_size", "ci_low", "ci_high", "power", tier.alias("significance"), risk.alias("risk")
    )


def impact_report(tests: DataFrame) -> DataFrame:
    """Per experiment: metrics tested, significant and signed counts, annual revenue impact."""
    sig = F.col("p_value") < 0.05
    return tests.groupBy("experiment_id").agg(
        F.count("*").alias("metrics"),
        F.count_if(sig).alias("significant"),
        (F.count_if(sig) / F.count("*")).alias("significance_rate"),
        F.count_if(sig & (F.col("impact") > 0)).alias("positive"),
        F.count_if(sig & (F.col("impact") < 0)).alias("negative"),
        F.max(F.when(F.col("metric") == "revenue", F.col("annual"))).alias("revenue_annual"),
    )

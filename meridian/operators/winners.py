"""Variant summaries and the four winner-selection strategies.

Variants are the arms of each experiment.  Every strategy scores variants
on one row per (experiment, variant) and picks the best with a ranking
window per experiment, so the cost is that of the variant aggregate.
Ties go to control first, then to the variant name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.experiments import Z975, readout
from meridian.sources.tables import customer_arms


def variant_table(customers: DataFrame, min_rows: int = 1000) -> DataFrame:
    """One row per (experiment, variant) with rates, revenue, traffic and eligibility."""
    rows = customer_arms(customers)
    v = rows.groupBy("experiment_id", F.col("arm").alias("variant")).agg(
        F.count("*").alias("sample_size"),
        F.avg(F.coalesce(F.col("converted"), F.lit(False)).cast("double")).alias("conversion_rate"),
        F.avg(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue_per_user"),
    )
    tests = readout(customers).select("experiment_id", F.col("chi_p").alias("_p"))
    exp_w = Window.partitionBy("experiment_id")
    v = (
        v.join(tests, "experiment_id", "left")
        .withColumn("p_value", F.when(F.col("variant") == "treatment", F.col("_p")))
        .withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))
        .withColumn("total", F.sum("sample_size").over(exp_w))
        .withColumn("traffic", F.col("sample_size") / F.col("total"))
        .withColumn(
            "eligible",
            (F.count("*").over(exp_w) >= 2) & (F.min("sample_size").over(exp_w) >= min_rows),
        )
        .withColumn("best_rate", F.max("conversion_rate").over(exp_w))
        .withColumn("worst_rate", F.min("conversion_rate").over(exp_w))
        .withColumn("rate_range", F.col("best_rate") - F.col("worst_rate"))
    )
    return v.select(
        "experiment_id",
        "variant",
        "sample_size",
        "conversion_rate",
        "revenue_per_user",
        "traffic",
        "p_value",
        "significant",
        "eligible",
        "best_rate",
        "worst_rate",
        "rate_range",
        "total",
    )


def _with_control(variants: DataFrame) -> DataFrame:
    """Eligible variants with the control's rate, revenue, size and business score."""
    v = variants.where("eligible").withColumn(
        "business",
        0.4 * F.least(F.lit(1.0), 10 * F.col("conversion_rate"))
        + 0.6 * F.least(F.lit(1.0), F.col("revenue_per_user") / 100.0),
    )
    ctl = v.where(F.col("variant") == "control").select(
        "experiment_id",
        F.col("conversion_rate").alias("c_rate"),
        F.col("revenue_per_user").alias("c_revenue"),
        F.col("sample_size").alias("c_size"),
        F.col("business").alias("c_business"),
    )
    return (
        v.join(ctl, "experiment_id", "left")
        .withColumn("is_control", F.col("variant") == "control")
        .withColumn("lift", F.when(F.col("is_control"), F.lit(0.0)).otherwise(F.col("conversion_rate") - F.col("c_rate")))
    )


def _pick(scored: DataFrame, score: str) -> DataFrame:
    w = Window.partitionBy("experiment_id").orderBy(
        F.col(score).desc(), F.col("is_control").desc(), F.col("variant").asc()
    )
    return scored.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def winner_by_significance(variants: DataFrame) -> DataFrame:
    """Highest-rate significant non-control variant, else control at confidence .5."""
    v = _with_control(variants)
    candidate = (~F.col("is_control")) & F.col("significant")
    scored = v.withColumn(
        "_score",
        F.when(candidate, F.col("conversion_rate")).when(F.col("is_control"), F.lit(-1.0)).otherwise(F.lit(-2.0)),
    )
    best = _pick(scored, "_score")
    confidence = F.when(
        ~F.col("is_control"), F.least(F.lit(0.99), (1 - F.col("p_value")) * (1 + F.col("lift")))
    ).otherwise(F.lit(0.5))
    risk = F.when((F.abs(F.col("lift")) < 0.02) | (F.col("sample_size") < 2000), "medium").otherwise("low")
    return best.select("experiment_id", F.col("variant").alias("winner"), confidence.alias("confidence"), risk.alias("risk"))


def winner_by_business(variants: DataFrame) -> DataFrame:
    """Highest business score B = .4*min(1,10*rate) + .6*min(1,revenue/100)."""
    best = _pick(_with_control(variants), "business")
    risk = (
        F.when(F.col("revenue_per_user") < 0, "high").when(~F.col("significant"), "medium").otherwise("low")
    )
    return best.select(
        "experiment_id",
        F.col("variant").alias("winner"),
        F.col("business").alias("score"),
        F.least(F.lit(0.95), 0.5 + F.col("business") - F.col("c_business")).alias("confidence"),
        risk.alias("risk"),
    )


def winner_combined(variants: DataFrame) -> DataFrame:
    """Highest .4*S + .6*B, with S the significance score (.5 when not significant)."""
    v = _with_control(variants)
    s = F.when(
        F.col("significant") & ~F.col("is_control"),
        F.least(F.lit(0.99), (1 - F.col("p_value")) * (1 + F.abs(F.col("lift")))),
    ).otherwise(F.lit(0.5))
    v = v.withColumn("combined", 0.4 * s + 0.6 * F.col("business"))
    best = _pick(v, "combined")
    misses = (~F.col("significant")).cast("int") + (~(F.col("revenue_per_user") > F.col("c_revenue"))).cast("int")
    risk = F.when(F.col("is_control"), "high").when(misses == 0, "low").when(misses == 1, "medium").otherwise("high")
    return best.select(
        "experiment_id",
        F.col("variant").alias("winner"),
        "combined",
        F.col("combined").alias("confidence"),
        risk.alias("risk"),
    )


def winner_risk_adjusted(variants: DataFrame) -> DataFrame:
    """Highest B*(1-penalty), the penalty growing with size, doubt, extreme lift and interval width."""
    v = _with_control(variants)
    width = F.when(
        F.col("is_control"), F.lit(0.0)
    ).otherwise(
        2
        * Z975
        * F.sqrt(
            F.col("c_rate") * (1 - F.col("c_rate")) / F.col("c_size")
            + F.col("conversion_rate") * (1 - F.col("conversion_rate")) / F.col("sample_size")
        )
    )
    rel = F.when(F.col("c_rate") != 0, F.col("lift") / F.col("c_rate"))
    penalty = (
        F.when(F.col("sample_size") < 2000, 0.1).otherwise(0.0)
        + F.when(~F.col("significant"), 0.2).otherwise(0.0)
        + F.when(F.coalesce(F.abs(rel) > 0.5, F.lit(False)), 0.15).otherwise(0.0)
        + F.when(width > 0.1, 0.1).otherwise(0.0)
    )
    v = v.withColumn("penalty", F.least(F.lit(0.5), penalty)).withColumn(
        "adjusted", F.col("business") * (1 - F.col("penalty"))
    )
    best = _pick(v, "adjusted")
    return best.select("experiment_id", F.col("variant").alias("winner"), "adjusted", "penalty")

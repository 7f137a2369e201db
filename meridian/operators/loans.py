"""Loan records: labels, validation against the request schema, serving
features and the baseline rule classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.evaluation import binary_metrics
from meridian.operators.ordering import exact_percentiles


def status_label(status: str = "loan_status") -> Column:
    """1 for 'charged off', 0 for 'fully paid' (trimmed, case-folded), else NULL."""
    s = F.lower(F.trim(F.col(status)))
    return F.when(s == "charged off", F.lit(1)).when(s == "fully paid", F.lit(0))


def labelled_loans(loans: DataFrame) -> DataFrame:
    """One row per loan_id with a known outcome, with ``label``.

    Rows equal in loan_id are copies, so one row per id is kept.
    """
    return loans.dropDuplicates(["loan_id"]).withColumn("label", status_label()).where(F.col("label").isNotNull())


def class_balance(labelled: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Rows and share per label, the positive rate, and a warning outside [low, high]."""
    counts = labelled.groupBy("label").agg(F.count("*").alias("rows"))
    totals = labelled.agg(F.count("*").alias("_n"), F.count_if(F.col("label") == 1).alias("_pos"))
    # One-row totals.
    out = counts.crossJoin(totals)
    rate = F.col("_pos") / F.col("_n")
    return out.select(
        F.col("label").cast("int"),
        "rows",
        (F.col("rows") / F.col("_n")).alias("share"),
        rate.alias("positive_rate"),
        ((rate < low) | (rate > high)).alias("warning"),
    )


def class_weights(labelled: DataFrame) -> DataFrame:
    """Balanced weight n / (2 * n_class) on every labelled loan."""
    counts = labelled.groupBy("label").agg(F.count("*").alias("_nc"))
    total = labelled.agg(F.count("*").alias("_n"))
    weights = counts.crossJoin(total).select("label", (F.col("_n") / (2.0 * F.col("_nc"))).alias("weight"))
    # Two rows, one per class.
    return labelled.join(F.broadcast(weights), "label").select("loan_id", F.col("label").cast("int"), "weight")


def loan_features(loans: DataFrame, payments: int = 36) -> DataFrame:
    """Serving features: repaired FICO high end, recomputed installment and fixed scalings."""
    high = F.col("fico_range_high")
    fico_high = F.when(high.isNull() | (high == 0), F.col("fico_range_low") + 4).otherwise(high)
    r = F.col("int_rate") / 1200.0
    inst = F.when(r != 0, F.col("loan_amnt") * r / (1 - F.pow(1 + r, -payments)))
    return loans.select(
        "loan_id",
        fico_high.cast("int").alias("fico_high"),
        inst.alias("installment_calc"),
        (F.col("annual_inc") / 100000.0).alias("income_scaled"),
        (F.col("loan_amnt") / 100000.0).alias("amount_scaled"),
        (fico_high / 850.0).alias("fico_scaled"),
    )


def rule_prediction() -> Column:
    """Baseline rule: FICO low end under 650, or grade F or G."""
    low = F.coalesce(F.col("fico_range_low") < 650, F.lit(False))
    return (low | F.col("grade").isin("F", "G")).cast("int")


def rule_predict(labelled: DataFrame) -> DataFrame:
    """Quality of the rule classifier over labelled loans."""
    scored = labelled.withColumn("prediction", rule_prediction())
    m = binary_metrics(scored, [], actual="label", predicted="prediction")
    return m.select(F.col("sample_count").alias("loans"), "accuracy", "precision", "recall", "f1")


# Request-schema rules in reporting order: (column, lower, upper); None means unbounded.
NUMERIC_RULES = (
    ("loan_amnt", 1000, 40000),
    ("int_rate", 5, 30),
    ("annual_inc", 4000, None),
    ("dti", 0, 40),
    ("fico_range_low", 300, 850),
    ("fico_range_high", 300, 850),
    ("installment", 0, None),
    ("revol_bal", 0, None),
    ("revol_util", 0, 100),
    ("delinq_2yrs", 0, None),
    ("inq_last_6mths", 0, None),
    ("open_acc", 0, None),
    ("pub_rec", 0, None),
    ("total_acc", 0, None),
    ("mort_acc", 0, None),
    ("pub_rec_bankruptcies", 0, None),
)
TERMS = (" 36 months", " 60 months")
REQUIRED_STRINGS = ("emp_length", "home_ownership", "verification_status", "purpose")


def validation_reasons(df: DataFrame) -> Column:
    """Array of broken-rule codes, in rule order; empty when the row is valid."""
    checks = []
    for col, lo, hi in NUMERIC_RULES:
        v = F.col(col)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        checks.append(F.when(v.isNull(), F.lit(f"missing:{col}")).when(~ok, F.lit(col)))
    checks.append(F.when(~F.coalesce(F.col("term").isin(*TERMS), F.lit(False)), F.lit("term")))
    checks.append(F.when(~F.coalesce(F.col("grade").rlike("^[A-G]$"), F.lit(False)), F.lit("grade")))
    checks.append(F.when(~F.coalesce(F.length("addr_state") == 2, F.lit(False)), F.lit("addr_state")))
    for col in REQUIRED_STRINGS:
        checks.append(F.when(F.col(col).isNull(), F.lit(col)))
    return F.array_compact(F.array(*checks))


def validate_loans(loans: DataFrame) -> DataFrame:
    """Every input row with ``valid`` and ``reasons``."""
    return loans.withColumn("reasons", validation_reasons(loans)).withColumn("valid", F.size("reasons") == 0)


def reject_counts(validated: DataFrame) -> DataFrame:
    """Rejected rows per broken rule."""
    return (
        validated.where(~F.col("valid"))
        .select(F.explode("reasons").alias("rule"))
        .groupBy("rule")
        .agg(F.count("*").alias("rows"))
    )


def best_threshold_rule(train: DataFrame, holdout: DataFrame, features: list[str]) -> DataFrame:
    """Best single-feature rule ``value < q`` or ``value > q`` by hold-out F1 over train quartiles.

    Candidates (feature x quartile x direction) are a literal-sized table;
    hold-out rows are unpivoted per feature and joined to their feature's
    candidates, so each hold-out row meets six candidates.
    """
    qs = (0.25, 0.5, 0.75)
    index = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    train_long = train.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("x")
    ).select("x.feature", "x.v")
    quartiles = exact_percentiles(train_long, ["feature"], "v", qs, name="q")
    directions = F.array(*[F.struct(F.lit(d).alias("direction"), F.lit(di).alias("_di")) for di, d in enumerate(("<", ">"))])
    cands = (
        quartiles.select("feature", F.posexplode("q").alias("_k", "threshold"))
        .select(
            index[F.col("feature")].alias("_fi"),
            "feature",
            F.array(*[F.lit(q) for q in qs])[F.col("_k")].alias("quantile"),
            "threshold",
            F.explode(directions).alias("d"),
        )
        .select("_fi", "feature", "quantile", "threshold", "d.direction", "d._di")
    )
    long = holdout.select(
        "label", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("x")
    ).select("label", "x.feature", "x.v")
    # At most three quartiles x two directions per feature.
    j = long.join(F.broadcast(cands), "feature")
    pred = F.coalesce(
        F.when(F.col("direction") == "<", F.col("v") < F.col("threshold")).otherwise(F.col("v") > F.col("threshold")), F.lit(False)
    )
    g = j.withColumn("_p", pred).groupBy("_fi", "feature", "quantile", "threshold", "direction", "_di").agg(
        F.count("*").alias("n"),
        F.count_if("_p").alias("pp"),
        F.count_if(F.col("_p") & (F.col("label") == 1)).alias("tp"),
        F.count_if(F.col("label") == 1).alias("pos"),
    )
    g = g.where((F.col("pp") > 0) & (F.col("pp") < F.col("n")))
    precision = F.when(F.col("pp") > 0, F.col("tp") / F.col("pp")).otherwise(0.0)
    recall = F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).otherwise(0.0)
    g = g.withColumn("_pr", precision).withColumn("_re", recall)
    g = g.withColumn("f1", F.when(F.col("_pr") + F.col("_re") > 0, 2 * F.col("_pr") * F.col("_re") / (F.col("_pr") + F.col("_re"))).otherwise(0.0))
    best = g.groupBy().agg(F.min_by(F.struct("feature", "quantile", "threshold", "direction", "f1"), F.struct(-F.col("f1"), "_fi", "quantile", "_di")).alias("b"))
    return best.where(F.col("b").isNotNull()).select("b.*")


AUDITED = ("addr_state", "home_ownership", "emp_length")


def approval_audit(decided: DataFrame, attributes: tuple[str, ...] = AUDITED, four_fifths: float = 0.8) -> DataFrame:
    """Approval rates and errors per value of every attribute, against the attribute's most common value.

    ``decided`` holds one row per loan with ``approved`` and its outcome
    ``label`` (1: charged off).  A value is flagged if its approval rate is
    under four fifths of the most common value's.
    """
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.upper(F.trim(F.col(a))).alias("value")) for a in attributes])
    approved = F.col("approved").cast("double")
    groups = (
        decided.select("approved", "label", F.explode(values).alias("v"))
        .groupBy("v.attribute", "v.value")
        .agg(
            F.count("*").alias("loans"),
            F.avg(approved).alias("approval_rate"),
            F.avg(F.when(F.col("label") == 0, 1 - approved)).alias("wrongly_declined"),
            F.avg(F.when(F.col("label") == 1, approved)).alias("wrongly_approved"),
        )
    )
    # One row per value of an attribute is left.
    most = Window.partitionBy("attribute").orderBy(F.desc("loans"), "value")
    ratio = F.try_divide("approval_rate", F.first("approval_rate").over(most))
    return groups.withColumn("impact_ratio", ratio).select(
        "attribute", "value", "loans", "approval_rate", "impact_ratio", "wrongly_declined", "wrongly_approved",
        F.coalesce(F.col("impact_ratio") < four_fifths, F.lit(False)).alias("flagged"),
    )

"""Classifier evaluation over labelled predictions, per model (or any key).

Inputs are rows of (key..., actual, predicted, probability).  Counts are
reduced per key first (a partial aggregate before the shuffle), so the
curves and matrices cost one small row per (key, label, class) or per
(key, distinct score), never a collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.stats import safe_div
from meridian.operators.ordering import range_buckets, running_totals


def _ratio(num, den) -> Column:
    return safe_div(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"), den, 0.0)


def binary_metrics(df: DataFrame, by, actual: str = "actual_value", predicted: str = "prediction") -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1 per key; a zero denominator gives 0."""
    a, p = F.col(actual), F.col(predicted)
    m = df.groupBy(*by).agg(
        F.count("*").alias("sample_count"),
        F.count_if(a == p).alias("_correct"),
        F.count_if((a == 1) & (p == 1)).alias("_tp"),
        F.count_if((a != 1) & (p == 1)).alias("_fp"),
        F.count_if((a == 1) & (p != 1)).alias("_fn"),
    )
    m = (
        m.withColumn("accuracy", _ratio("_correct", "sample_count"))
        .withColumn("precision", safe_div(F.col("_tp").cast("double"), F.col("_tp") + F.col("_fp"), 0.0))
        .withColumn("recall", safe_div(F.col("_tp").cast("double"), F.col("_tp") + F.col("_fn"), 0.0))
        .withColumn(
            "f1",
            safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"), 0.0),
        )
    )
    return m.drop("_correct", "_tp", "_fp", "_fn")


def confusion_matrix(df: DataFrame, by, actual: str = "actual_value", predicted: str = "prediction") -> DataFrame:
    """(key, actual, predicted, count) for every pair of classes 0 and 1, zeros included.

    Labels outside {0, 1} appear as extra rows under their own value.
    """
    counts = df.groupBy(*by, F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count("*").alias("count")
    )
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    keys = counts.select(*by).distinct()
    # Four label pairs per key: a literal table of four rows.
    full = keys.crossJoin(F.broadcast(grid))
    binary = full.join(counts, [*by, "actual", "predicted"], "left").select(
        *by, "actual", "predicted", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )
    extra = counts.where(~(F.col("actual").isin(0, 1) & F.col("predicted").isin(0, 1)))
    return binary.unionByName(extra.select(*by, F.col("actual").cast("int"), F.col("predicted").cast("int"), "count"))


def classification_report(matrix: DataFrame, by) -> DataFrame:
    """Per key and class ('0', '1', 'macro avg', 'weighted avg', 'accuracy') from confusion counts."""
    a, p, n = F.col("actual"), F.col("predicted"), F.col("count")
    s = matrix.groupBy(*by).agg(
        *[F.sum(F.when((a == c) & (p == c), n).otherwise(0)).alias(f"tp{c}") for c in (0, 1)],
        *[F.sum(F.when((a != c) & (p == c), n).otherwise(0)).alias(f"fp{c}") for c in (0, 1)],
        *[F.sum(F.when((a == c) & (p != c), n).otherwise(0)).alias(f"fn{c}") for c in (0, 1)],
        *[F.sum(F.when(a == c, n).otherwise(0)).alias(f"sup{c}") for c in (0, 1)],
        F.sum(F.when(a == p, n).otherwise(0)).alias("correct"),
        F.sum(n).alias("total"),
    )
    for c in (0, 1):
        s = (
            s.withColumn(f"pr{c}", safe_div(F.col(f"tp{c}").cast("double"), F.col(f"tp{c}") + F.col(f"fp{c}"), 0.0))
            .withColumn(f"re{c}", safe_div(F.col(f"tp{c}").cast("double"), F.col(f"tp{c}") + F.col(f"fn{c}"), 0.0))
            .withColumn(
                f"f{c}", safe_div(2 * F.col(f"pr{c}") * F.col(f"re{c}"), F.col(f"pr{c}") + F.col(f"re{c}"), 0.0)
            )
        )
    sup = F.col("sup0") + F.col("sup1")

    def weighted(m):
        return safe_div(F.col(f"{m}0") * F.col("sup0") + F.col(f"{m}1") * F.col("sup1"), sup, 0.0)

    rows = F.array(
        *[
            F.struct(
                F.lit(str(c)).alias("class"),
                F.col(f"pr{c}").alias("precision"),
                F.col(f"re{c}").alias("recall"),
                F.col(f"f{c}").alias("f1"),
                F.col(f"sup{c}").cast("long").alias("support"),
            )
            for c in (0, 1)
        ],
        F.struct(
            F.lit("macro avg").alias("class"),
            ((F.col("pr0") + F.col("pr1")) / 2).alias("precision"),
            ((F.col("re0") + F.col("re1")) / 2).alias("recall"),
            ((F.col("f0") + F.col("f1")) / 2).alias("f1"),
            F.col("total").cast("long").alias("support"),
        ),
        F.struct(
            F.lit("weighted avg").alias("class"),
            weighted("pr").alias("precision"),
            weighted("re").alias("recall"),
            weighted("f").alias("f1"),
            F.col("total").cast("long").alias("support"),
        ),
        F.struct(
            F.lit("accuracy").alias("class"),
            F.lit(None).cast("double").alias("precision"),
            F.lit(None).cast("double").alias("recall"),
            safe_div(F.col("correct").cast("double"), "total", 0.0).alias("f1"),
            F.col("total").cast("long").alias("support"),
        ),
    )
    return s.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def score_counts(df: DataFrame, by, score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """Positives and negatives per (key, distinct score); rows need a 0/1 label and a score."""
    rows = df.where(F.col(actual).isin(0, 1) & F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    return rows.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")
    )


def roc_auc(df: DataFrame, by, score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """Tie-aware AUC per key (Mann-Whitney form): P(pos > neg) + .5 P(pos = neg)."""
    counts = score_counts(df, by, score, actual)
    cum = running_totals(counts, list(by), "score", ["neg"])
    # Negatives strictly below each score: the inclusive sum minus the tie.
    part = cum.withColumn("_wins", F.col("pos") * (F.col("cum_neg") - F.col("neg") + 0.5 * F.col("neg")))
    out = part.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum("_wins").alias("_w"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_w") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return out.select(*by, "positives", "negatives", auc.alias("auc"))


def _descending_curve(df: DataFrame, by, score: str, actual: str) -> DataFrame:
    """Cumulative tp and fp at each distinct score, descending, with its 1-based index ``idx``."""
    counts = score_counts(df, by, score, actual).withColumn("one", F.lit(1))
    cum = running_totals(counts, list(by), "score", ["pos", "neg", "one"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, list(by)).select(
        *by,
        "score",
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
        F.col("cum_one").cast("long").alias("idx"),
        "P",
        "N",
    )


def roc_curve(df: DataFrame, by, score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """(fpr, tpr) per distinct threshold, descending, from (0, 0); collinear interior points dropped.

    A point lies on a line with its neighbours if the next threshold adds
    positives and negatives in the same proportion.  Thresholds are cut into
    range buckets, so a model with many of them is spread over many tasks;
    a bucket's last threshold looks at the first one of the next bucket,
    which is known from one row per bucket.
    """
    by = list(by)
    counts = score_counts(df, by, score, actual).withColumn("_o", -F.col("score"))
    tagged = range_buckets(counts, [*by, "_o"])
    buckets = Window.partitionBy(*by).orderBy("_b")
    firsts = tagged.groupBy(*by, "_b").agg(F.min_by(F.struct("pos", "neg"), "_o").alias("_first"))
    following = firsts.select(*by, "_b", F.lead("_first").over(buckets).alias("_edge"))
    inside = Window.partitionBy(*by, "_b").orderBy("_o")
    then = F.coalesce(F.lead(F.struct("pos", "neg")).over(inside), F.col("_edge"))
    steps = tagged.join(following, [*by, "_b"]).withColumn("_then", then)
    bends = F.col("pos") * F.col("_then.neg") != F.col("neg") * F.col("_then.pos")
    steps = steps.withColumn("one", (F.col("_then").isNull() | bends).cast("long"))

    values = ("pos", "neg", "one")
    sums = steps.groupBy(*by, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before, whole = buckets.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(*by)
    offsets = sums.select(
        *by,
        "_b",
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        F.sum("_t_pos").over(whole).alias("P"),
        F.sum("_t_neg").over(whole).alias("N"),
    ).where((F.col("P") > 0) & (F.col("N") > 0))
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = {v: F.col(f"_off_{v}") + F.sum(v).over(running) for v in values}
    points = steps.join(offsets, [*by, "_b"]).select(
        *by,
        cum["one"].cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (cum["neg"] / F.col("N")).alias("fpr"),
        (cum["pos"] / F.col("P")).alias("tpr"),
        "one",
    )
    origin = offsets.select(*by).distinct().select(
        *by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return origin.unionByName(points.where("one = 1").drop("one"))


def pr_curve(df: DataFrame, by, score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """(precision, recall) per distinct threshold, descending, until recall first reaches 1, then (1, 0)."""
    by = list(by)
    c = _descending_curve(df, by, score, actual).where(F.col("P") > 0)
    # Index of the first threshold at which every positive is found.
    stop = c.where(F.col("tp") == F.col("P")).groupBy(*by).agg(F.min("idx").alias("_stop"))
    c = c.join(stop, by).where(F.col("idx") <= F.col("_stop"))
    pts = c.select(
        *by,
        (F.col("idx") - 1).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("P")).alias("recall"),
    )
    tail = stop.select(
        *by,
        F.col("_stop").cast("int").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return pts.unionByName(tail)


def score_histogram(
    df: DataFrame, by, bins: int = 30, score: str = "probability", actual: str = "actual_value"
) -> DataFrame:
    """Row counts per key, true class and equal-width score bin (a score of 1 falls in the last bin)."""
    rows = df.where(F.col(actual).isNotNull() & F.col(score).isNotNull())
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(*by, F.col(actual).cast("int").alias("actual"), b.alias("bin")).agg(
        F.count("*").alias("count")
    )

"""How well scores tell defaults from repaid loans: areas under the ROC curve compared between arms, and recalibration."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.functions.stats import two_sided_normal_p
from meridian.operators.evaluation import score_counts
from meridian.operators.ordering import range_buckets, running_totals

CONTROL = "control"


def auc_with_variance(df: DataFrame, by: list[str], score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """(by..., labelled, auc, variance) for every key with two or more rows of each class; NULL keys are left out.

    The variance is DeLong's: it comes from how much the share of the other
    class on the right side varies within each class.  All of it is computed
    from counts per distinct score, so a large key is spread over many tasks.
    """
    counts = score_counts(df, by, score, actual)
    cum = running_totals(counts, by, "score", ["pos", "neg"], totals=True).where("total_pos > 1 and total_neg > 1")
    # Twice the rows of the other class on the right side, ties counting half: whole numbers, so equal shares are equal.
    placed = cum.withColumns({
        "_below": 2 * F.col("cum_neg") - F.col("neg"),
        "_above": 2 * (F.col("total_pos") - F.col("cum_pos")) + F.col("pos"),
    })
    share_below = F.col("_below") / (2.0 * F.col("total_neg"))
    share_above = F.col("_above") / (2.0 * F.col("total_pos"))
    areas = placed.groupBy(*by).agg((F.sum(F.col("pos") * share_below) / F.max("total_pos")).alias("auc"))

    def spread(rows: str, place: str, share):
        """Sample variance of the share over the rows of a class, over their number; exactly 0 if all shares are equal."""
        at = F.when(F.col(rows) > 0, F.col(place))
        n = F.max(f"total_{rows}")
        squares = F.sum(F.col(rows) * (share - F.col("auc")) ** 2)
        return F.when(F.min(at) == F.max(at), F.lit(0.0)).otherwise(squares / (n - 1) / n)

    return placed.join(areas, by).groupBy(*by).agg(
        (F.max("total_pos") + F.max("total_neg")).cast("long").alias("labelled"),
        F.max("auc").alias("auc"),
        (spread("pos", "_below", share_below) + spread("neg", "_above", share_above)).alias("variance"),
    )


def champion_challenger(labelled: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per experiment and arm other than the control: its AUC against the control's, with a normal test of the difference.

    Arms without two defaults and two repaid loans are left out, and so are
    experiments whose control lacks them.
    """
    areas = auc_with_variance(labelled, ["experiment_id", "arm"])
    control = areas.where(F.col("arm") == CONTROL).select(
        "experiment_id", F.col("auc").alias("control_auc"), F.col("variance").alias("_control_variance")
    )
    both = areas.where(F.col("arm") != CONTROL).join(control, "experiment_id").withColumns({
        "difference": F.col("auc") - F.col("control_auc"),
        "std_error": F.sqrt(F.col("variance") + F.col("_control_variance")),
    })
    p = F.when(F.col("std_error") > 0, two_sided_normal_p(F.col("difference") / F.col("std_error")))
    verdict = F.when(F.col("p_value") < alpha, F.when(F.col("difference") > 0, "better").otherwise("worse"))
    return both.withColumn("p_value", p).select(
        "experiment_id", "arm", "labelled", "auc", "control_auc", "difference", "std_error", "p_value",
        F.coalesce(verdict, F.lit("undecided")).alias("verdict"),
    )


STRETCH = "low double, high double, labelled long, defaults long, score_sum double"


def _pooled(stretches: Iterable[tuple]) -> list[tuple]:
    """Stretches in order of score, merged until the share of defaults strictly rises."""
    kept: list[tuple] = []
    for low, high, rows, defaults, total in stretches:
        # Whole numbers are compared, so equal shares always merge.
        while kept and kept[-1][3] * rows >= defaults * kept[-1][2]:
            before = kept.pop()
            low, rows, defaults, total = before[0], rows + before[2], defaults + before[3], total + before[4]
        kept.append((low, high, rows, defaults, total))
    return kept


def calibration(df: DataFrame, by: str = "model_version", score: str = "probability", actual: str = "actual_value") -> DataFrame:
    """Per key, the rising step function of the score that fits the outcomes best (isotonic least squares).

    Merging neighbours that don't rise gives the same steps in any order, so
    each range of scores is merged by itself first.  What is left of a key's
    n rows is at most in the order of n^(2/3) steps, since every step has a
    different share of whole numbers; these are merged in one task per key.
    """
    points = score_counts(df, [by], score, actual).select(
        by,
        F.col("score").cast("double").alias("low"),
        F.col("score").cast("double").alias("high"),
        (F.col("pos") + F.col("neg")).alias("labelled"),
        F.col("pos").alias("defaults"),
        (F.col("score") * (F.col("pos") + F.col("neg"))).alias("score_sum"),
    )
    columns = ["low", "high", "labelled", "defaults", "score_sum"]

    def merge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ordered = rows.sort_values("low")
        merged = pd.DataFrame(_pooled(zip(*[ordered[c].tolist() for c in columns])), columns=columns)
        merged.insert(0, by, key[0])
        return merged

    schema = f"`{by}` {df.schema[by].dataType.simpleString()}, {STRETCH}"
    ranges = range_buckets(points, [by, "low"]).groupBy(by, "_b").applyInPandas(merge, schema)
    steps = ranges.groupBy(by).applyInPandas(merge, schema)
    return steps.select(
        by, "low", "high", "labelled",
        (F.col("score_sum") / F.col("labelled")).alias("mean_probability"),
        (F.col("defaults") / F.col("labelled")).alias("calibrated"),
    )

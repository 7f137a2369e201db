"""What true labels tell once they arrive: how late they come, and whether a retraining helped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.stats import two_sided_normal_p
from meridian.operators.ordering import window_totals

DAY_US = 86_400_000_000
COMPARED_DAYS = 7


def label_delay_curve(labelled: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per model version and delay in whole days: the share of requests labelled by then (Kaplan-Meier estimate).

    ``labelled`` holds one row per served request.  A request without a true
    label waits until the newest feedback and counts among those at risk up
    to then, so that recent requests do not make labels look slower or rarer.
    """
    arrivals = feedback.where(F.col("actual_value").isNotNull()).groupBy("request_id").agg(F.min("received_at").alias("_label"))
    newest = F.lit(feedback.agg(F.max("received_at")).first()[0])
    waited = F.unix_micros(F.coalesce("_label", newest)) - F.unix_micros("ts")
    day = F.greatest(F.lit(0), F.floor(waited / DAY_US)).cast("int").alias("day")
    rows = labelled.select("request_id", "model_version", "ts").join(arrivals, "request_id", "left")
    days = rows.groupBy("model_version", day).agg(F.count("*").alias("_ended"), F.count("_label").alias("arrived"))
    # One row per version and day is left.
    later = Window.partitionBy("model_version").orderBy(F.desc("day"))
    days = days.withColumn("waiting", F.sum("_ended").over(later)).where("arrived > 0")
    upto = Window.partitionBy("model_version").orderBy("day")
    still = F.product(1 - F.col("arrived") / F.col("waiting")).over(upto)
    return days.select("model_version", "day", "waiting", "arrived", (1 - still).alias("share_labelled"))


def retraining_effect(events: DataFrame, labelled: DataFrame, days: int = COMPARED_DAYS, alpha: float = 0.05) -> DataFrame:
    """Per completed retraining: labelled accuracy in the days before and after it, and whether the change is significant.

    Both windows stop at the model's neighbouring retrainings.  Accuracies
    come from running totals per model, so a row that lies in several
    windows is read once.
    """
    done = events.where(F.col("action") == "completed").select("event_id", "model_id", "ts", F.unix_micros("ts").alias("_at"))
    # The log has a few rows per model; events of the same time share their windows.
    by_time = Window.partitionBy("model_id").orderBy("_at")
    times = done.select("model_id", "_at").distinct()
    around = F.lag("_at").over(by_time), F.lead("_at").over(by_time)
    span = days * DAY_US
    sides = F.array(
        F.struct(F.lit("before").alias("side"), F.greatest(F.col("_at") - span, around[0]).alias("_from"), (F.col("_at") - 1).alias("_to")),
        F.struct(F.lit("after").alias("side"), F.col("_at").alias("_from"), (F.least(F.col("_at") + span, around[1]) - 1).alias("_to")),
    )
    windows = times.select("model_id", "_at", sides.alias("s")).select("model_id", "_at", F.explode("s").alias("s")).select("model_id", "_at", "s.*")
    judged = labelled.where(F.col("prediction").isNotNull() & F.col("actual_value").isNotNull()).select(
        F.col("model_version").alias("model_id"), F.unix_micros("ts").alias("us"),
        (F.col("prediction") == F.col("actual_value")).cast("long").alias("hits"), F.lit(1).cast("long").alias("rows"),
    )
    totals = window_totals(judged, windows, ["model_id"], "us", "_from", "_to", ["hits", "rows"])
    values = [F.sum(F.when(F.col("side") == s, F.col(v))).alias(f"{v}_{s}") for s in ("before", "after") for v in ("hits", "rows")]
    out = done.join(totals.groupBy("model_id", "_at").agg(*values), ["model_id", "_at"])
    for side in ("before", "after"):
        out = out.withColumn(f"accuracy_{side}", F.try_divide(f"hits_{side}", f"rows_{side}"))
    pooled = F.try_divide(F.col("hits_before") + F.col("hits_after"), F.col("rows_before") + F.col("rows_after"))
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), "rows_before") + F.try_divide(F.lit(1), "rows_after")))
    out = out.withColumn("change", F.col("accuracy_after") - F.col("accuracy_before")).withColumn("_error", error)
    p = F.when(F.col("_error") > 0, two_sided_normal_p(F.col("change") / F.col("_error"))).when(F.col("_error") == 0, F.lit(1.0))
    out = out.withColumn("p_value", p)
    effect = F.when(F.col("p_value") < alpha, F.when(F.col("change") > 0, "improved").otherwise("worsened")).otherwise("unclear")
    return out.select(
        "event_id", "model_id", "ts", "rows_before", "rows_after", "accuracy_before", "accuracy_after", "change", "p_value",
        effect.alias("effect"),
    )

"""What was known about a user when a request was scored, without looking into the future."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meridian.operators.ordering import range_buckets
from meridian.operators.predictions import PREDICTION_FIELDS
from meridian.sources.sinks import write_result
from meridian.sources.tables import REQUEST_FEATURES, served_requests

DAY_US = 86_400_000_000
SUMS = ("requests", "scores", "score_sum", "known", "defaults")
# One task can sort this many requests of a user, whatever the size of the table.
USER_REQUESTS = 10_000


def scored_requests(requests: DataFrame) -> DataFrame:
    """Served requests, one row each, with their features and the user they belong to."""
    columns = ["ts", "logged_at", *PREDICTION_FIELDS, "user_id", *REQUEST_FEATURES]
    return served_requests(requests, columns).withColumn("user_id", F.trim("user_id"))


def _events(scored: DataFrame, feedback: DataFrame) -> DataFrame:
    """What changes a user's history, and when: requests, and outcomes as they become known, change or are withdrawn.

    The event of a request with a 0/1 label carries its training row as ``row``.
    """
    # A few labels per request; each replaces the one before it.
    in_order = Window.partitionBy("request_id").orderBy("received_at", "feedback_id", "actual_value")
    states = {"known": F.col("actual_value").isNotNull(), "defaults": F.coalesce(F.col("actual_value") == 1, F.lit(False))}
    changes = {k: s.cast("int") - F.coalesce(F.lag(s.cast("int")).over(in_order), F.lit(0)) for k, s in states.items()}
    latest = F.lead(F.lit(True)).over(in_order).isNull().alias("latest")
    told = feedback.select("request_id", "received_at", "actual_value", latest, *[c.alias(k) for k, c in changes.items()])

    usable = F.col("probability").isNotNull() & ~F.isnan("probability")
    at = F.unix_micros("ts")
    row = F.struct("request_id", "ts", *REQUEST_FEATURES, F.col("actual_value").cast("int").alias("label"))
    asked = F.struct(
        at.alias("us"), F.lit(1).alias("requests"), usable.cast("int").alias("scores"),
        F.when(usable, F.col("probability")).otherwise(0.0).alias("score_sum"),
        F.lit(0).alias("known"), F.lit(0).alias("defaults"), at.alias("last"),
        F.when(F.col("actual_value").isin(0, 1), row).alias("row"),
    )
    # An outcome counts for later requests only, even if it was told before its own request.
    learned = F.struct(
        F.unix_micros(F.greatest("ts", "received_at")).alias("us"), F.lit(0).alias("requests"), F.lit(0).alias("scores"),
        F.lit(0.0).alias("score_sum"), "known", "defaults", F.lit(None).cast("long").alias("last"), F.lit(None).alias("row"),
    )
    # Each request is asked once: beside its latest label, or alone if it has none.
    both = F.array(F.when(F.coalesce("latest", F.lit(True)), asked), F.when(F.expr("known != 0 or defaults != 0"), learned))
    return scored.join(told, "request_id", "left").select("user_id", F.explode(F.array_compact(both)).alias("e")).select("user_id", "e.*")


def frequent_users(requests: DataFrame) -> list[str | None]:
    """Users with more than USER_REQUESTS requests and a thousandth of all requests: no more than a thousand users."""
    counts = requests.groupBy(F.trim("user_id").alias("user_id")).count()
    total, most = counts.agg(F.sum("count"), F.max("count")).first()
    limit = max(USER_REQUESTS, (total or 0) // 1000)
    return [r["user_id"] for r in counts.where(F.col("count") > limit).collect()] if (most or 0) > limit else []


def with_history(events: DataFrame, frequent: list[str | None]) -> DataFrame:
    """Events that carry a ``row``, with the sums of the user's strictly earlier events and the time of the last earlier request.

    A task reads all events of a user, except for the ``frequent`` users,
    who are spread over many tasks.
    """
    if not frequent:
        return _history_by_user(events)
    # Stored, so that the two kinds of users don't match requests and labels twice.
    events = write_result(events, "user_events")
    often = F.coalesce(F.col("user_id").isin([u for u in frequent if u is not None]), F.lit(None in frequent))
    return _history_by_user(events.where(~often)).unionByName(_history_by_range(events.where(often)))


def _history_by_user(events: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("user_id").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in SUMS]
    return events.select("user_id", "us", "row", *sums, F.max("last").over(earlier).alias("last")).where("row is not null")


def _history_by_range(events: DataFrame) -> DataFrame:
    """The same from events cut into ranges of user and time, so that one user's may lie in many tasks."""
    tagged = range_buckets(events, ["user_id", "us"])
    sums = [F.sum(c).alias(c) for c in SUMS]
    # A user in several ranges comes first in all but one of them: at most one user per range.
    parted = tagged.groupBy("_b").agg(F.min("user_id").alias("user_id")).select("user_id").distinct()
    ranges = tagged.join(F.broadcast(parted), "user_id").groupBy("user_id", "_b").agg(*sums, F.max("last").alias("last"))
    before = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        "user_id", "_b", *[F.sum(c).over(before).alias(f"_{c}") for c in SUMS], F.max("last").over(before).alias("_last")
    )
    inside = Window.partitionBy("user_id", "_b").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    within = tagged.select("user_id", "_b", "us", "row", *[F.sum(c).over(inside).alias(c) for c in SUMS], F.max("last").over(inside).alias("last"))
    both = [(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in SUMS]
    return within.where("row is not null").join(F.broadcast(offsets), ["user_id", "_b"], "left").select(
        "user_id", "us", "row", *both, F.greatest("last", "_last").alias("last")
    )


def training_set(requests: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per served request with a 0/1 label: its features, and its user's history up to but not at its time.

    Outcomes count as they were known then: a label that came later, or that
    later replaced another, leaves earlier rows as they are.  Requests and
    labels are matched once, and a training row stays with its event until
    its history is known.
    """
    rows = with_history(_events(scored_requests(requests), feedback), frequent_users(requests))
    return rows.select(
        "row.request_id", "user_id", "row.ts", *[f"row.{c}" for c in REQUEST_FEATURES],
        F.col("requests").cast("long").alias("prior_requests"),
        ((F.col("us") - F.col("last")) / DAY_US).alias("days_since_last"),
        F.when(F.col("scores") > 0, F.col("score_sum") / F.col("scores")).alias("prior_probability"),
        F.col("known").cast("long").alias("known_outcomes"), F.col("defaults").cast("long").alias("known_defaults"), "row.label",
    )

"""Users behind the scoring requests: how they were dealt to arms and when they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.functions.stats import chi2_sf
from meridian.sources.tables import utc_date


def sample_ratio_check(requests: DataFrame, variants: DataFrame) -> DataFrame:
    """Chi-square test of distinct users per arm against the configured traffic proportions."""
    users = requests.groupBy("experiment_id", "arm").agg(F.count_distinct(F.trim("user_id")).alias("users"))
    arms = (
        variants.groupBy("experiment_id", F.col("name").alias("arm"))
        .agg(F.sum(F.col("traffic_allocation").cast("double")).alias("_share"))
        .where(F.col("_share") > 0)
    )
    # A few arms per experiment.
    per_experiment = Window.partitionBy("experiment_id")
    rows = (
        arms.join(users, ["experiment_id", "arm"], "left")
        .withColumn("users", F.coalesce("users", F.lit(0)))
        .withColumn("_arms", F.count("*").over(per_experiment))
        .withColumn("_all", F.sum("users").over(per_experiment))
        .withColumn("expected_share", F.col("_share") / F.sum("_share").over(per_experiment))
        .where((F.col("_arms") >= 2) & (F.col("_all") > 0))
    )
    expected = F.col("expected_share") * F.col("_all")
    rows = rows.withColumn("chi2", F.sum(F.pow(F.col("users") - expected, 2) / expected).over(per_experiment))
    return rows.select(
        "experiment_id",
        "arm",
        "users",
        "expected_share",
        (F.col("users") / F.col("_all")).alias("actual_share"),
        "chi2",
        chi2_sf("chi2", F.col("_arms") - 1).alias("p_value"),
    )


def week_start(ts: str) -> Column:
    """The Monday (UTC) of a timestamp's week."""
    day = utc_date(ts)
    return F.date_sub(day, F.weekday(day))


def user_cohorts(requests: DataFrame) -> DataFrame:
    """Per week of first request and later week: users who came back, zeros included.

    Requests are reduced to distinct (user, week) pairs, so a busy user
    costs one row a week from the first shuffle on.
    """
    seen = requests.select(F.trim("user_id").alias("user"), week_start("ts").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user"))
    active = seen.withColumn("cohort_week", first).groupBy("cohort_week", "week").agg(F.count("*").alias("active"))
    sizes = active.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("active").alias("users"))
    # One row: the last week with a request.
    last = requests.agg(F.max("ts").alias("_ts")).select(week_start("_ts").alias("_last"))
    spine = sizes.crossJoin(last).select(
        "cohort_week", "users", F.explode(F.sequence("cohort_week", "_last", F.expr("interval 7 days"))).alias("week")
    )
    rows = spine.join(active, ["cohort_week", "week"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return rows.select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "users",
        "active",
        (F.col("active") / F.col("users")).alias("retention"),
    )


def experiment_overlap(requests: DataFrame) -> DataFrame:
    """Per pair of experiments with shared users: a chi-square test that their arms were dealt independently.

    A user's arm is that of their earliest request in the experiment.  Users
    with the same experiments and arms are counted together before pairs are
    formed, so the pairs grow with the different combinations, not with users.
    """
    first = requests.groupBy("experiment_id", F.trim("user_id").alias("user_id")).agg(F.min(F.struct("ts", "arm"))["arm"].alias("arm"))
    # At most one entry per experiment.
    dealt = first.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("experiment_id", "arm"))).alias("a"))
    combinations = dealt.where(F.size("a") > 1).groupBy("a").agg(F.count("*").alias("n"))
    sides = combinations.select("n", "a", F.posexplode("a").alias("i", "one")).select(
        "n", "one", F.explode(F.slice("a", F.col("i") + 2, F.size("a"))).alias("other")
    )
    pair, arms = ["experiment_a", "experiment_b"], ["arm_a", "arm_b"]
    cells = sides.groupBy(
        F.col("one.experiment_id").alias(pair[0]), F.col("other.experiment_id").alias(pair[1]),
        F.col("one.arm").alias(arms[0]), F.col("other.arm").alias(arms[1]),
    ).agg(F.sum("n").alias("n"))
    return _independence(cells, pair, arms)


def _independence(cells: DataFrame, pair: list[str], arms: list[str]) -> DataFrame:
    """Chi-square, p-value and Cramér's V of every pair's table of counts ``n``; combinations without users count as 0."""
    rows, columns = (cells.groupBy(*pair, arm).agg(F.sum("n").alias(f"_{arm}")) for arm in arms)
    counts = cells.select(*pair, *arms, "n")
    # A few arms a side, so every combination of them can be listed.
    grid = rows.join(columns, pair).join(counts, [*pair, *arms], "left")
    whole = cells.groupBy(*pair).agg(
        F.sum("n").alias("users"), *[(F.count_distinct(arm) - 1).alias(f"_free_{arm}") for arm in arms]
    )
    expected = F.col("_arm_a") * F.col("_arm_b") / F.col("users")
    distance = (F.coalesce("n", F.lit(0)) - expected) ** 2 / expected
    free_a, free_b = (F.col(f"_free_{arm}") for arm in arms)
    tests = grid.join(whole, pair).groupBy(*pair, "users", "_free_arm_a", "_free_arm_b").agg(F.sum(distance).alias("_chi2"))
    split = (free_a > 0) & (free_b > 0)
    return tests.withColumn("chi2", F.when(split, F.col("_chi2")).otherwise(0.0)).select(
        *pair, "users", "chi2",
        F.when(split, chi2_sf("chi2", free_a * free_b)).otherwise(1.0).alias("p_value"),
        F.when(split, F.sqrt(F.col("chi2") / (F.col("users") * F.least(free_a, free_b)))).otherwise(0.0).alias("cramers_v"),
    )

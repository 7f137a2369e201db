"""Forests grown together: quality, independence of the groups, and a number of jobs that does not follow them."""

import numpy as np
from pyspark.sql import functions as F

from meridian.operators import forests

SCHEMA = "group string, key long, label int, x array<double>"


def made_up(group, n, seed):
    """Class 1 where two features are both high or both low, with a constant and a noisy third and fourth."""
    rng = np.random.default_rng(seed)
    x = rng.random((n, 4))
    x[:, 2] = 7
    label = (x[:, 0] > 0.5) == (x[:, 1] > 0.3)
    return [(group, int(k), int(y), v.tolist()) for k, y, v in zip(rng.integers(-(2**62), 2**62, n), label, x)]


def predictions(spark, rows, **settings):
    table = spark.createDataFrame(rows, SCHEMA)
    scored = forests.score(table, forests.grow(table, **settings), depth=settings.get("depth", 5))
    return {(r["group"], r["key"]): (r["label"], r["probability"]) for r in scored.collect()}


def test_forests_learn_and_do_not_mix_groups(spark):
    rows = made_up("a", 1500, 1) + made_up("b", 40, 2) + [("one class", i, 1, [0.0] * 4) for i in range(9)]
    together = predictions(spark, rows)
    hits = [label == (p > 0.5) for (group, _), (label, p) in together.items() if group == "a"]
    assert len(together) == len(rows) and np.mean(hits) > 0.9
    assert {p for (group, _), (_, p) in together.items() if group == "one class"} == {1.0}
    alone = predictions(spark, [r for r in rows if r[0] == "b"])
    assert alone == {k: v for k, v in together.items() if k[0] == "b"}


def test_number_of_jobs_does_not_follow_the_groups(spark):
    context = spark.sparkContext

    def jobs(groups):
        name = f"forests-{groups}"
        context.setJobGroup(name, name)
        try:
            rows = [row for g in range(groups) for row in made_up(f"g{g}", 30, g)]
            forests.grow(spark.createDataFrame(rows, SCHEMA), trees=3, depth=3)
            return len(context.statusTracker().getJobIdsForGroup(name))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(12) <= jobs(2) + 1


def test_groups_without_a_forest_are_left_out(spark):
    table = spark.createDataFrame(made_up("a", 20, 1), SCHEMA)
    grown = forests.grow(table, trees=2, depth=2)
    assert forests.score(table.withColumn("group", F.lit("other")), grown, depth=2).count() == 0
    assert forests.grow(table.where("false")) == {}

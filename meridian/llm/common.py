"""Helpers shared by the corpus operators: stored intermediates, checked broadcasts, tiles."""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import reduce
from operator import and_
from types import ModuleType
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.session import fresh_path

BROADCAST_ROWS = 200_000
Made = TypeVar("Made")


def per_worker(name: str, make: Callable[[], Made]) -> Made:
    """The object that ``make`` returns, built once per Python worker and kept for its later tasks.

    This package's functions are sent to the workers by value, so its module
    globals would last for one task only.
    """
    kept = sys.modules.setdefault("meridian_worker_state", ModuleType("meridian_worker_state")).__dict__
    if name not in kept:
        kept[name] = make()
    return kept[name]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared output root and read it back.

    This cuts the lineage and lets several later steps read the same rows; the
    files outlive any executor that wrote them.
    """
    path = fresh_path(df.sparkSession, "corpus", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    ``df`` should be cheap to count (a stored table).  Beyond the limit Spark
    plans an ordinary shuffled join, with the same result.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, even where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def join_by_weight(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, how: str = "left") -> DataFrame:
    """``rows`` with the columns of ``table``, which has one row per key (NULL equals NULL) and how many rows it has.

    Keys that hold a thousandth of all rows or more are joined by broadcast, so
    that no task gets all rows of a frequent key.  There can be no more than a
    thousand of them, whatever the data.  The others meet in an ordinary join.
    ``how`` is "left" or "inner"; both tables should be stored.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    frequent = F.col(weight) * 1000 >= total
    renamed = table.withColumnsRenamed({k: f"_{k}" for k in keys})

    def matched(side: DataFrame):
        return reduce(and_, [rows[k].eqNullSafe(side[f"_{k}"]) for k in keys])

    few, rest = F.broadcast(renamed.where(frequent)), renamed.where(~frequent)
    hidden = [f"_{k}" for k in keys]
    common = rows.join(few, matched(few), "inner").drop(*hidden)
    others = rows.join(few, matched(few), "left_anti").join(rest, matched(rest), how).drop(*hidden)
    return common.unionByName(others)


def in_order(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 on in the order of ``columns`` (NULL first), cut into even ranges.

    No range holds more than its share of the rows if ``columns`` tell all rows
    apart.  ``rows`` should be stored, since Spark samples them to set the ranges.
    """
    ranged = rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
    # Spark numbers the rows of task t from t * 2^33 on.
    placed = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("at", 33)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy(task.alias("task"))
        .count()
        .select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.join(F.broadcast(offsets), task == F.col("task"))
        .withColumn("at", inside + F.col("offset"))
        .drop("task", "offset")
    )


def tiled(rows: DataFrame, cell: Column, spread: Column, cell_rows: int, tile_rows: int) -> DataFrame:
    """Deal rows into bounded tiles such that any two rows of a cell share exactly one tile, or more if in one chunk.

    Adds ``cell`` (a long naming the cell), ``chunk``, ``other`` (the chunk it
    meets in this tile) and ``tile``.  Small
    cells are packed together into tiles of about ``tile_rows`` rows.  A cell
    of more than ``cell_rows`` rows is cut into chunks by the hash of
    ``spread``, and one tile is made for every pair of chunks; the tile of
    chunks (i, j) holds all rows of both, so work on i = j pairs belongs to
    tile (i, i).  ``spread`` must differ between most rows of a cell.
    """
    rows = rows.withColumn("cell", cell)
    sizes = stored(rows.groupBy("cell").count(), "cell-sizes")
    total = sizes.agg(F.sum("count")).first()[0] or 0
    n_tiles = max(1, total // tile_rows)
    hot = sizes.where(F.col("count") > cell_rows).select(
        "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("chunks")
    )
    dealt = rows.join(broadcast_if_small(hot), "cell", "left").withColumn(
        "chunk", F.coalesce(F.pmod(F.xxhash64(spread), F.col("chunks")), F.lit(0)).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("chunks") - 1, F.lit(0))))
    low, high = F.least("chunk", "other"), F.greatest("chunk", "other")
    return (
        dealt.withColumn("other", other)
        .withColumn(
            "tile",
            F.when(F.col("chunks").isNull(), F.pmod(F.xxhash64("cell"), F.lit(n_tiles))).otherwise(
                F.xxhash64("cell", low, high)
            ),
        )
        .drop("chunks")
    )

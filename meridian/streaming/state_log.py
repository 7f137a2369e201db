"""A keyed table that micro-batches update, stored as a few runs of folded rows.

Every micro-batch writes the folded rows of its own input as a new run, and
merges it with the runs before it while those are not clearly larger.  So
every run has over twice the rows of the next one: together they hold less
than twice the rows of the largest, which has one row per key, and there are
only as many runs as the row count has binary digits.  Reading the table
costs what its live rows cost, however many batches wrote it, and a row is
rewritten about as often as there are runs.

A batch ends by writing a list of the runs that are then valid.  A batch that
is repeated after a failure starts from the list of the batch before it, so
nothing is counted twice, even where folding a row twice would change the
result.  Superseded runs stay on disk until someone clears them away; by the
bound above they take a small multiple of the table's size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meridian.session import child_names, path_exists


class Run(NamedTuple):
    """A folder of folded rows and how many it holds."""

    folder: str
    rows: int


class StateLog:
    """The table at ``path``; ``fold`` turns any rows, folded ones included, into one row per key."""

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self._spark, self._path, self._schema, self._fold = spark, path, schema, fold

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Adds the rows of one micro-batch; returns them folded, as stored."""
        earlier = self.runs(before=batch_id)
        new = self._write(self._fold(rows))
        merged, size = [new], new.rows
        while earlier and earlier[-1].rows <= 2 * size:
            merged.insert(0, earlier.pop())
            size += merged[0].rows
        if len(merged) > 1:
            merged = [self._write(self._fold(self._read(merged)))]
        valid = self._spark.createDataFrame(earlier + merged, "folder string, rows long")
        attempt = sum(1 for batch, _ in self._lists() if batch == batch_id)
        valid.coalesce(1).write.json(f"{self._path}/valid/{batch_id}.{attempt}")
        return self._read([new])

    def read(self) -> DataFrame:
        """The whole table, one row per key."""
        runs = self.runs()
        if not runs:
            return self._spark.createDataFrame([], self._schema)
        rows = self._read(runs)
        return rows if len(runs) == 1 else self._fold(rows)

    def runs(self, before: int | None = None) -> list[Run]:
        """The valid runs, oldest first, after the last complete batch (with a number below ``before``)."""
        for batch, attempt in sorted(self._lists(), reverse=True):
            folder = f"{self._path}/valid/{batch}.{attempt}"
            if (before is None or batch < before) and path_exists(self._spark, f"{folder}/_SUCCESS"):
                found = self._spark.read.schema("folder string, rows long").json(folder).collect()
                return sorted((Run(*r) for r in found), key=lambda r: -r.rows)
        return []

    def _lists(self) -> list[tuple[int, int]]:
        """Batch and attempt of every list of runs, complete or not."""
        return [tuple(map(int, name.split("."))) for name in child_names(self._spark, f"{self._path}/valid")]

    def _write(self, rows: DataFrame) -> Run:
        folder = f"runs/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._path}/{folder}")
        return Run(folder, self._read([Run(folder, 0)]).count())

    def _read(self, runs: list[Run]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*[f"{self._path}/{r.folder}" for r in runs])

"""Shared pieces of the streaming jobs: sources, checkpoints and idempotent batch sinks.

A stream's checkpoint and its outputs live under the session's shared
output folder, keyed by the job name and the input folder, so a restarted
job resumes from its checkpoint.  Micro-batch outputs are written to a
folder per batch id with overwrite: a batch that is replayed after a
failure rewrites the same folder, so each input row lands exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from meridian.session import output_path, path_exists, path_is_dir


def stream_root(spark: SparkSession, job: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return output_path(spark, "streams", f"{job}-{key}")


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream with the table's schema.

    ``<data_dir>/<table>.parquet`` may be one file or a folder of Parquet
    files; new files added to the folder are picked up by later runs.  One
    micro-batch takes all files at hand: with ``max_files`` set, watermarks
    move between batches and may pass rows that a later file still holds.
    """
    folder = data_dir.rstrip("/")
    path = f"{folder}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def batch_writer(root: str, *outputs: tuple[str, callable]):
    """A foreachBatch function writing each (name, transform) output to <root>/<name>/batch=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for name, transform in outputs:
            transform(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")

    return write


def run_available(query_builder, root: str, name: str = "query"):
    """Starts a stream with an availableNow trigger and a checkpoint under ``root``, and waits for it."""
    q = query_builder.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True).start()
    q.awaitTermination()
    exc = q.exception()
    if exc is not None:
        raise exc
    return q


def read_output(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    """Everything the batches wrote to an output, without the batch column."""
    path = f"{root}/{name}"
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")

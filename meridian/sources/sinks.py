"""Writers for result tables, logs and reports.

Results are written as Parquet under the shared output folder (see
:mod:`meridian.session`) and read back, which both persists them and cuts
the lineage of the plan that made them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import fresh_path, output_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(df: DataFrame, name: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write a named result table to a new folder of its own, so that no later run changes the returned rows."""
    return write_table(df, fresh_path(df.sparkSession, "tables", name), mode, partition_by)


def append_log(df: DataFrame, name: str, measured_at: datetime | None = None) -> DataFrame:
    """Append rows to a named log with the time they were recorded."""
    stamp = measured_at or datetime.now(timezone.utc)
    micros = int(stamp.timestamp() * 1_000_000)
    logged = df.withColumn("logged_at", F.timestamp_micros(F.lit(micros)))
    path = output_path(df.sparkSession, "logs", name)
    logged.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, name: str) -> None:
    """Write a small report as JSON lines (one object per row), in one file."""
    # A shuffle to one task leaves the steps before it parallel; coalesce would not.
    df.repartition(1).write.mode("overwrite").json(output_path(df.sparkSession, "reports", name))

"""Table profiling: nulls, duplicates, numeric summaries, category counts.

Column-wise statistics are computed in one global aggregate whose single
result row is unpivoted afterwards, so the rows are never exploded per
column; only the category counts reduce per (column, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from meridian.operators.ordering import exact_percentiles


def _is_null(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def profile_missing(df: DataFrame) -> DataFrame:
    """Null count and share per column, with table-wide rows, columns and null-cell share."""
    cols = df.columns
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(_is_null(df, c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("null_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    all_nulls = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0))
    out = agg.select("_rows", all_nulls.alias("_all"), per_col.alias("r"))
    return out.select(
        "r.column_name",
        "r.data_type",
        "r.null_count",
        (100.0 * F.col("r.null_count") / F.col("_rows")).alias("null_pct"),
        F.col("_rows").alias("rows"),
        F.lit(len(cols)).alias("columns"),
        (100.0 * F.col("_all") / (F.col("_rows") * len(cols))).alias("null_cell_pct"),
    )


def profile_duplicates(df: DataFrame, exclude=("loan_id", "loan_status")) -> DataFrame:
    """Rows beyond the first of each identical feature row (NULLs compare equal), and their share."""
    features = [c for c in df.columns if c not in exclude]
    total = df.agg(F.count("*").alias("rows"))
    distinct = df.select(*features).distinct().agg(F.count("*").alias("_distinct"))
    # Two one-row aggregates.
    out = total.crossJoin(distinct)
    dup = F.col("rows") - F.col("_distinct")
    return out.select("rows", dup.alias("duplicate_rows"), (100.0 * dup / F.col("rows")).alias("duplicate_pct"))


def numeric_columns(df: DataFrame, exclude=("loan_id",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=("desc",)) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def profile_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles per numeric column.

    Moments come from one pass over the table; the quartiles from the
    distributed exact percentiles over the unpivoted (column, value) rows.
    """
    cols = columns or numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"c{i}").alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.col(f"s{i}").alias("std"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"hi{i}").alias("max"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    moments = one.select(rows.alias("r")).select("r.*")
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.column_name", "x.v")
    quartiles = exact_percentiles(long, ["column_name"], "v", (0.25, 0.5, 0.75), name="q")
    out = moments.join(quartiles, "column_name", "left")
    return out.select(
        "column_name",
        "count",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def profile_categories(df: DataFrame, columns: list[str] | None = None, top: int = 10) -> DataFrame:
    """The ``top`` most frequent values of each string column, with its distinct count."""
    cols = columns or string_columns(df)
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("p")
    ).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count("*").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").cast("binary").asc())
    distinct = counts.groupBy("column_name").agg(F.count("*").alias("distinct_values"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(distinct, "column_name").select(
        "column_name", F.col("rank").cast("int"), "value", "count", "distinct_values"
    )

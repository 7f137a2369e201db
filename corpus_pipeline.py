"""Cleaning of a document corpus for training, stage by stage.

``run`` takes the stored documents through STAGES.  Each stage gets what the
stage before it kept, and its result is written to the shared output folder
before the next one reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import bpe, decontamination, lines, queries, simhash, toxicity
from meridian.llm.common import broadcast_if_small, stored
from meridian.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.train(docs, queries.training_labels(spark, data_dir))
    scored = toxicity.score(docs, model, name="_toxic")
    return scored.where(F.col("_toxic") < queries.TOXIC_FROM).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; those of which nothing is left go."""
    cut = lines.drop_repeated_lines(docs, count="_cut")
    kept = cut.where((F.col("_cut") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("_cut") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; rows without an id stay."""
    found = stored(
        simhash.near_duplicates(docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_BITS), "near-duplicates"
    )
    gone = stored(found.where("not kept and doc_id is not null").select("doc_id").distinct(), "duplicate-ids")
    kept = docs.join(broadcast_if_small(gone), "doc_id", "left_anti")
    repeated = stored(found.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept.select(*docs.columns)
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no ten-word window with a benchmark item; rows without an id stay."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), queries.BENCHMARK_WINDOW)
    hit = stored(found.where("n_hit > 0 and doc_id is not null").select("doc_id").distinct(), "contaminated-ids")
    return docs.join(broadcast_if_small(hit), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids in place of its text."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.tokenizer_file())
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored documents after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""The corpus operators bound to the stored tables.

Each job takes (spark, data_dir) and applies one operator, with the settings
used in production, to its whole table.  Where a job's result is a digest of
larger values (texts, ids, spans) the operator returns those values and the
job hashes them, so that results can be compared without moving them.
"""

from __future__ import annotations

import os
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (
    bpe,
    clustering,
    decontamination,
    language,
    lines,
    manifest,
    resampling,
    secrets,
    sharding,
    simhash,
    toxicity,
    urls,
    vectors,
)
from meridian.llm.common import broadcast_if_small, stored
from meridian.sources.tables import read_table

SIMHASH_SHINGLE_WORDS = 4
SIMHASH_MAX_BITS = 4
BENCHMARK_WINDOW = 10
BENCHMARK_DISTANCE = 15
SHARD_BYTES = 16 << 20
TOXIC_FROM = 0.7
VECTOR_COSINE = 0.93
SELECTED_SHARE = 0.5
VECTOR_DIMENSIONS = 64
VECTOR_SCALE = 1024
CLUSTERS = 8
CLUSTER_ROUNDS = 10
CLUSTER_SEED = 3
URL_RULES = [
    urls.Rule("org", "/", "allow"),
    urls.Rule("example.org", "/es/", "block"),
    urls.Rule("example.org", "/en/1", "block"),
    urls.Rule("com", "/fr/", "allow"),
    urls.Rule("com", "/de/", "block"),
]


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int):
    """Fixed random fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity labels outside the held-out fold."""
    return read_table(spark, data_dir, "labels").where(_fold(3) != 1)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard, from shards of at most 16 MiB of text that are written out."""
    docs = read_table(spark, data_dir, "documents")
    _, shards = sharding.write_shards(docs, SHARD_BYTES, ["doc_id"])
    return shards.select("doc_id", "shard", F.octet_length("text").cast("long").alias("n_bytes"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates of the same label and the smallest id among them."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), VECTOR_COSINE)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight against the texts labelled as good, and whether the sample of half of them has it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    marked = docs.join(broadcast_if_small(good), "doc_id", "left")
    return resampling.resample(docs, resampling.log_ratios(marked, "good"), SELECTED_SHARE)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the text and language of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_fold(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest id among its near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicates(docs, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside ten-word windows of benchmark items, and those items.

    The last two columns also count and name windows met with words added or moved.
    """
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.contamination(docs, items, BENCHMARK_WINDOW, distance=BENCHMARK_DISTANCE)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
        F.array_join("near_items", ",").alias("near_items"),
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without later copies of repeated line runs, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, count="lines_cut")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the Merkle manifest, and whether a copy with lower-cased text would be found out.

    One document in three, by its id, is checked with its text's letters A-Z in lower case, the others as they are.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    tampered = F.when(_fold(3) == 0, manifest.record_digest(*fields, lowered))
    leaves = docs.select("doc_id", "lang", manifest.record_digest(*fields, "text").alias("leaf"), tampered.alias("tampered"))
    built = manifest.build(leaves, "lang", "doc_id", "leaf")
    root = F.lit(built.root).cast("string")
    checked = F.coalesce("tampered", "leaf")
    return built.rows.select(
        "doc_id",
        "leaf",
        "subroot",
        root.alias("root"),
        manifest.proof_digest("proof").alias("proof_sha256"),
        manifest.folded(checked, "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster among eight, its squared distance, and the sums of those per cluster and over all."""
    whole = clustering.whole_vector("embedding", VECTOR_DIMENSIONS, VECTOR_SCALE)
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), whole.alias("vector"))
    kept = stored(vectors.where("vector is not null"), "whole-vectors")
    found, centroids = clustering.cluster(kept, CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    found = stored(found, "clusters")
    sums = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    per_cluster = spark.createDataFrame(
        [(c, sums.get(c, 0), sum(sums.values()), digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.join(F.broadcast(per_cluster), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict, with the template that decides where no rule does."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, "url", URL_RULES).drop("url")

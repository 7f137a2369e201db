"""Shards of bounded size by extendible hashing.

A row's address is 40 bits of its key's hash followed by 20 bits that differ
between rows of one key.  A directory maps address prefixes to shards: it
starts with one shard, and only shards above the byte limit split on the next
bit, so light regions keep short prefixes.  Rows that share one key part by
the last 20 bits, which is why a very common key cannot overfill a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.common import broadcast_if_small, stored
from meridian.session import fresh_path

KEY_BITS, ROW_BITS = 40, 20
ADDRESS_BITS = KEY_BITS + ROW_BITS
ROUND_BITS = 12


def _prefix(address: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of an address as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin(address), ADDRESS_BITS, "0"), F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def _split_round(sizes: DataFrame, limit_bytes: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """(leaf, shard) for the leaves that settle within this round, and the rest of the rows.

    ``sizes`` has (address, bytes) of all rows under prefixes of ``depth``
    bits that are still too large.  Leaves are the prefixes ROUND_BITS
    longer; their sums are added up for every shorter prefix, and the shard
    of a leaf is its shortest prefix within the limit.
    """
    deeper = min(depth + ROUND_BITS, ADDRESS_BITS)
    leaves = stored(
        sizes.groupBy(_prefix(F.col("address"), deeper).alias("leaf")).agg(F.sum("bytes").alias("bytes")), "leaves"
    )
    levels = F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("level")
    fits = (
        leaves.select("bytes", "leaf", levels)
        .groupBy(F.substring("leaf", F.lit(1), F.col("level")).alias("shard"))
        .agg(F.sum("bytes").alias("bytes"))
        .where((F.col("bytes") <= limit_bytes) | (F.length("shard") == ADDRESS_BITS))
    )
    fits = stored(fits.select("shard"), "fitting-prefixes")
    shard = F.substring("leaf", F.lit(1), F.col("level"))
    placed = (
        leaves.select("leaf", levels)
        .withColumn("shard", shard)
        .join(broadcast_if_small(fits), "shard")
        .groupBy("leaf")
        .agg(F.min("shard").alias("shard"))  # a prefix sorts before its extensions
    )
    placed = stored(placed, "directory")
    joined = sizes.withColumn("leaf", _prefix(F.col("address"), deeper))
    return placed, joined.join(broadcast_if_small(placed), "leaf", "left_anti").drop("leaf")


def assign_shards(docs: DataFrame, limit_bytes: int, key: list[str], text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, the bits of its address prefix ('' if all rows fit into one shard).

    A row weighs its text's bytes, and NULL weighs nothing.  Every shard's
    texts stay within ``limit_bytes``, except a shard of a single row that is
    larger by itself.  NULL keys hash like any other value.  ``key`` decides
    which rows tend to stay together; rows of one key share a shard unless
    they overfill it.  A given column called shard is replaced.
    """
    if limit_bytes < 1:
        raise ValueError("limit_bytes must be at least 1")
    spread = F.xxhash64(F.monotonically_increasing_id())
    address = F.shiftleft(F.shiftrightunsigned(F.xxhash64(*key), 64 - KEY_BITS), ROW_BITS).bitwiseOR(
        F.shiftrightunsigned(spread, 64 - ROW_BITS)
    )
    size = F.coalesce(F.octet_length(F.col(f"`{text}`")), F.lit(0)).cast("long")
    kept = [f"`{c}`" for c in docs.columns if c != "shard"]
    # Row ids can differ each time that docs is computed; a row must keep the address it was counted under.
    rows = stored(docs.select(F.struct(*kept).alias("row"), address.alias("address"), size.alias("bytes")), "addressed-rows")
    directory, depth, left = None, 0, rows.select("address", "bytes")
    while depth < ADDRESS_BITS:
        placed, left = _split_round(left, limit_bytes, depth)
        depth = min(depth + ROUND_BITS, ADDRESS_BITS)
        directory = placed if directory is None else directory.union(placed)
        left = stored(left, "oversized")
        if left.isEmpty():
            break
    depths = range(ROUND_BITS, depth + 1, ROUND_BITS)
    entries = F.explode(F.array(*[_prefix(F.col("address"), d) for d in depths])).alias("leaf")
    if len(depths) == 1:
        entries = _prefix(F.col("address"), depth).alias("leaf")
    return rows.select("row", entries).join(broadcast_if_small(stored(directory, "directory")), "leaf").select("row.*", "shard")


def write_shards(
    docs: DataFrame, limit_bytes: int, key: list[str], text: str = "text", path: str | None = None
) -> tuple[str, DataFrame]:
    """Write one folder of rows per shard and return its path with the written table.

    The default path is a new folder in the shared output root.  The table
    has the columns of ``docs`` and ``shard``.
    """
    path = path or fresh_path(docs.sparkSession, "corpus", "shards")
    sharded = assign_shards(docs, limit_bytes, key, text).withColumn("shard", F.concat(F.lit("s"), "shard"))
    # The directory keeps this small: one row per shard.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, sharded.select("shard").distinct().count() // 8)
    sharded.repartition(tasks, "shard").write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return path, docs.sparkSession.read.schema(sharded.schema).parquet(path)

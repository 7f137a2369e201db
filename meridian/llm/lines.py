"""Removal of repeated runs of lines, found with a suffix array over line ids.

Every line becomes an id, so a document is a sequence of ids.  Prefix
doubling ranks the suffixes of all sequences by their first 1, 2, 4, ...
lines: the rank to depth 2d of suffix i is the rank of the pair (rank i, rank
i + d).  Suffixes that share their first m lines form one interval of the
suffix array whose longest common prefix is at least m; two ranks of depth d,
m / 2 < d <= m, name that interval.  A run is long enough to count once it
holds ``min_words`` words, so the array is built to that depth only.  In each
interval the first copy stays and later ones are deleted; neighbouring
deletions join into maximal runs.

Everything here is DataFrame code over small integer rows; texts are read
once to number the lines and once to edit them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meridian.llm.common import broadcast_if_small, join_by_weight, once, stored

LINE_BREAK = "\n"


def _lines_until(words: Column, min_words: int) -> Column:
    """How many leading entries of ``words`` it takes to reach ``min_words``; 0 if they don't."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    reached = F.aggregate(
        words,
        start,
        lambda seen, w: F.when(seen["words"] >= min_words, seen).otherwise(
            F.struct((seen["words"] + w).alias("words"), (seen["lines"] + 1).alias("lines"))
        ),
    )
    return F.when(reached["words"] >= min_words, reached["lines"]).otherwise(0)


def _sequences(docs: DataFrame, doc_id: str, text: str, min_words: int) -> DataFrame:
    """One row per non-blank line: ``at`` (rising by 1 within a document, in id order), line, place and run lengths.

    ``ahead`` and ``back`` count the lines that a run starting or ending here
    needs to hold ``min_words`` words (0: the document has too few).
    """
    body = F.col(text)
    numbered = F.transform(
        F.split(body, LINE_BREAK, -1),
        lambda line, i: F.struct(
            i.alias("line_no"), F.xxhash64(line).alias("line"), F.regexp_count(line, F.lit(r"\S+")).alias("words")
        ),
    )
    per_doc = (
        docs.select(F.col(doc_id).alias("_id"), F.xxhash64(body).alias("_hash"), numbered.alias("lines"))
        .select("_id", "_hash", F.filter("lines", lambda x: x["words"] > 0).alias("lines"))
        .dropDuplicates(["_id", "_hash"])
    )
    words = F.col("lines.words")

    def with_runs(words: Column) -> Column:
        return F.transform(
            "lines",
            lambda x, i: F.struct(
                x["line_no"].alias("line_no"),
                x["line"].alias("line"),
                _lines_until(F.slice(words, i + 1, min_words), min_words).alias("ahead"),
                _lines_until(
                    F.reverse(F.slice(words, F.greatest(F.lit(1), i + 2 - min_words), F.least(i + 1, F.lit(min_words)))),
                    min_words,
                ).alias("back"),
            ),
        )

    runs = once(words, with_runs)
    # A document with fewer words than a run needs can't hold one.
    enough = F.aggregate(words, F.lit(0).cast("long"), lambda n, w: n + w) >= min_words
    ordered = per_doc.where(enough).orderBy(F.col("_id").asc_nulls_last(), "_hash")
    exploded = ordered.select("_id", "_hash", F.size("lines").alias("n"), F.posexplode(runs).alias("pos", "x"))
    return stored(
        exploded.select(F.monotonically_increasing_id().alias("at"), "_id", "_hash", "n", "pos", "x.*"), "lines"
    )


def _ranked(blocks: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(at, rank) of the stored blocks whose keys occur more than once; ranks sort like the keys."""
    order = stored(
        blocks.groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .orderBy(*keys)
        .select(*keys, "copies", F.monotonically_increasing_id().alias("rank")),
        "rank-order",
    )
    return stored(join_by_weight(blocks, order, keys, "copies", "inner").select("at", "rank"), name)


def repeated_runs(
    docs: DataFrame, min_words: int = 30, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Maximal runs of lines that repeat an earlier run: id, text hash, ``first_line`` and ``last_line`` (from 0).

    A run counts when it has at least ``min_words`` words and the same lines
    stand earlier, in a document with a smaller id or higher up in the same
    one.  Where a run overlaps its own first copy only the rest is listed.
    Blank lines neither join nor part runs.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    lines = _sequences(docs, doc_id, text, min_words)
    forward = lines.where("ahead > 0").select("at", F.col("ahead").alias("size"))
    backward = lines.where("back > 0").select((F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("size"))
    level = F.floor(F.log2("size") + F.lit(1e-9)).cast("int")
    windows = stored(forward.union(backward).distinct().withColumn("level", level), "line-windows")
    deepest = windows.agg(F.max("level")).first()[0] or 0

    ranks = _ranked(lines.select("at", "line"), ["line"], "ranks")
    suffixes = ranks.withColumn("level", F.lit(0))
    for depth in range(1, deepest + 1):
        # Positions rise by 1 inside a document and jump between documents' partitions,
        # so a block must also end before its document does.
        room = lines.where(F.col("n") - F.col("pos") >= 2**depth).select("at")
        nxt = ranks.select((F.col("at") - 2 ** (depth - 1)).alias("at"), F.col("rank").alias("then"))
        blocks = ranks.withColumnRenamed("rank", "now").join(nxt, "at").join(room, "at", "left_semi")
        ranks = _ranked(stored(blocks, "blocks"), ["now", "then"], "ranks")
        suffixes = suffixes.union(ranks.withColumn("level", F.lit(depth)))

    head = suffixes.select("level", "at", F.col("rank").alias("head"))
    tail = suffixes.select("level", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
    tail_at = F.col("at") + F.col("size") - F.pow(F.lit(2), "level").cast("long")
    named = windows.join(head, ["level", "at"]).withColumn("tail_at", tail_at).join(tail, ["level", "tail_at"])
    interval = ["size", "head", "tail"]
    named = stored(named.select("at", *interval), "line-intervals")
    firsts = named.groupBy(*interval).agg(F.min("at").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = join_by_weight(named, stored(firsts, "first-copies"), interval, "copies", "inner").where("at > first")
    gone = later.select(
        F.explode(
            F.sequence(F.greatest("at", F.col("first") + F.col("size")), F.col("at") + F.col("size") - 1)
        ).alias("at")
    ).distinct()
    in_doc = Window.partitionBy("_id", "_hash")
    return (
        lines.join(gone, "at")
        .withColumn("island", F.col("pos") - F.row_number().over(in_doc.orderBy("pos")))
        .groupBy("_id", "_hash", "island")
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .drop("island")
    )


def drop_repeated_lines(
    docs: DataFrame, min_words: int = 30, doc_id: str = "doc_id", text: str = "text", count: str | None = None
) -> DataFrame:
    """``docs`` with later copies of repeated line runs cut out of the text; all rows and columns stay.

    See :func:`repeated_runs` for what counts.  Identical rows are edited
    alike; a NULL id comes last in the order; NULL and empty texts stay as
    they are.  ``count`` names an extra column for the number of lines cut
    (blank ones within a run included).
    """
    runs = (
        repeated_runs(docs, min_words, doc_id, text)
        .groupBy("_id", "_hash")
        .agg(F.collect_list(F.struct("first_line", "last_line")).alias("_runs"))
    )
    runs = broadcast_if_small(stored(runs, "line-runs"))
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(text).alias("_text_hash"))
    match = F.col(f"_row.`{doc_id}`").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    joined = rows.join(runs, match, "left")
    left = F.filter(
        F.split(F.col(f"_row.`{text}`"), LINE_BREAK, -1),
        lambda line, i: ~F.exists("_runs", lambda r: i.between(r["first_line"], r["last_line"])),
    )
    edited = F.when(F.col("_runs").isNull(), F.col(f"_row.`{text}`")).otherwise(F.array_join(left, LINE_BREAK))
    kept = [edited.alias(text) if c == text else F.col(f"_row.`{c}`").alias(c) for c in docs.columns]
    if count:
        cut = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last_line"] - r["first_line"] + 1)
        kept.append(F.coalesce(cut, F.lit(0)).alias(count))
    return joined.select(*kept)

"""Benchmark passages in training documents, found with a positional inverted index.

The index holds one posting (term, doc, pos) per training word.  Each input
partition writes its own segment, sorted by term, so building it moves no
posting between machines, and texts only if rows are repeated.  A phrase is
looked up from its rarest term: that term's postings, shifted by its offset in
the phrase, give the candidate starts, which are then intersected with the
shifted postings of the next rarest term and at last of all others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meridian.llm.common import broadcast_if_small, stored

# Words are runs of digits, lower-case ASCII letters and any non-ASCII characters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; an empty array for NULL."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def doc_key(doc_id: str, text: str) -> Column:
    """Key of a document in the index; rows that repeat both id and text share it."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stored postings (term, doc, pos) of every word of every document; terms are 64-bit hashes.

    Rows that share a key are indexed once, since a second posting of a place
    would count as another word met there.
    """
    keyed = docs.select(doc_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
    # Texts move between machines only if some row is repeated.
    if not keyed.groupBy("doc").count().where("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["doc"])
    words = keyed.select("doc", F.posexplode(words_of(F.col("text"))).alias("pos", "word"))
    return stored(words.select(F.xxhash64("word").alias("term"), "doc", "pos").sortWithinPartitions("term"), "postings")


def _ranked_terms(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (query, offset, term) with each term's rank by rarity; queries with an absent term go."""
    terms = stored(wanted.select("term").distinct(), "test-terms")
    counts = index.join(broadcast_if_small(terms), "term").groupBy("term").agg(F.count("*").alias("postings"))
    per_query = Window.partitionBy("query")
    return stored(
        wanted.join(stored(counts, "term-counts"), "term", "left")
        .withColumn("found", F.count("postings").over(per_query))
        .withColumn("size", F.count("*").over(per_query))
        .where("found = size")
        .withColumn("rank", F.row_number().over(per_query.orderBy("postings", "offset")))
        .select("query", "offset", "term", "size", "rank"),
        "ranked-terms",
    )


def phrase_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every exact occurrence of the phrases (query, terms): rows (query, doc, start, size).

    ``terms`` are hashed like the index.  Phrases may have any length from one
    word; one with a word that no document has costs nothing more.
    """
    ranked = _ranked_terms(index, phrases.select("query", F.posexplode("terms").alias("offset", "term")))
    rarest = ranked.where("rank = 1")
    starts = (
        index.join(broadcast_if_small(rarest), "term")
        .select("query", "doc", (F.col("pos") - F.col("offset")).alias("start"), "size")
        .where("start >= 0")
    )
    single = starts.where("size = 1")

    second = ranked.where("rank = 2").select("query", "term", "offset")
    lists = index.join(broadcast_if_small(second.select("term").distinct()), "term", "left_semi")
    pairs = (
        starts.where("size > 1")
        .join(broadcast_if_small(second), "query")
        .withColumn("pos", F.col("start") + F.col("offset"))
        .join(lists, ["doc", "pos", "term"])
        .select("query", "doc", "start", "size")
    )
    pairs = stored(pairs, "phrase-candidates")

    rest = ranked.where("rank > 2").select("query", "term", "offset")
    near = stored(pairs.where("size > 2").select("doc").distinct(), "candidate-docs")
    lists = index.join(broadcast_if_small(near), "doc", "left_semi").join(
        broadcast_if_small(rest.select("term").distinct()), "term", "left_semi"
    )
    whole = (
        pairs.where("size > 2")
        .join(broadcast_if_small(rest), "query")
        .withColumn("pos", F.col("start") + F.col("offset"))
        .join(lists, ["doc", "pos", "term"])
        .groupBy("query", "doc", "start", "size")
        .agg(F.count("*").alias("met"))
        .where("met = size - 2")
        .drop("met")
    )
    return single.union(pairs.where("size = 2")).union(whole)


def _terms_nearby(anchors: DataFrame, terms: DataFrame, lists: DataFrame, distance: int) -> DataFrame:
    """``anchors`` with ``met``, the number of their query's ``terms`` at most ``distance`` words away; those without one go."""
    span = 2 * distance + 1
    blocks = F.sequence(F.floor((F.col("anchor") - distance) / span), F.floor((F.col("anchor") + distance) / span))
    return (
        anchors.join(broadcast_if_small(terms), "query")
        .withColumn("block", F.explode(blocks))
        .join(lists.withColumn("block", F.floor(F.col("pos") / span)), ["doc", "term", "block"])
        .where(F.abs(F.col("pos") - F.col("anchor")) <= distance)
        .groupBy("query", "doc", "anchor", "size")
        .agg(F.count_distinct("term").alias("met"))
    )


def proximity_matches(index: DataFrame, queries: DataFrame, distance: int) -> DataFrame:
    """Places where all terms of a query (query, terms) lie close: rows (query, doc, pos).

    ``pos`` is an occurrence of the query's rarest term that has every other
    term at most ``distance`` words before or after it.  Repeated terms count
    once.  As for phrases, the next rarest term is looked for first.
    """
    wanted = queries.select("query", F.posexplode(F.array_distinct("terms")).alias("offset", "term"))
    ranked = _ranked_terms(index, wanted)
    anchors = index.join(broadcast_if_small(ranked.where("rank = 1")), "term").select(
        "query", "doc", F.col("pos").alias("anchor"), "size"
    )

    second = ranked.where("rank = 2").select("query", "term")
    lists = index.join(broadcast_if_small(second.select("term").distinct()), "term", "left_semi")
    pairs = stored(_terms_nearby(anchors.where("size > 1"), second, lists, distance).drop("met"), "close-pairs")

    rest = ranked.where("rank > 2").select("query", "term")
    near = stored(pairs.where("size > 2").select("doc").distinct(), "close-docs")
    lists = index.join(broadcast_if_small(near), "doc", "left_semi").join(
        broadcast_if_small(rest.select("term").distinct()), "term", "left_semi"
    )
    whole = _terms_nearby(pairs.where("size > 2"), rest, lists, distance).where("met = size - 2").drop("met")
    found = anchors.where("size = 1").unionByName(pairs.where("size = 2")).unionByName(whole)
    return found.select("query", "doc", F.col("anchor").alias("pos"))


def item_windows(items: DataFrame, size: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(item, query, terms) for every run of ``size`` words of the items; a shorter item is one window.

    Items without a word have none.  Equal windows share their ``query``.
    """
    words = items.select(F.col(item_id).alias("item"), words_of(F.col(text)).alias("words")).where(F.size("words") > 0)
    terms = F.transform("words", lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    windows = F.transform(starts, lambda i: F.slice("hashed", i, size))
    return (
        words.withColumn("hashed", terms)
        .select("item", F.explode(windows).alias("terms"))
        .withColumn("query", F.xxhash64("terms"))
        .distinct()
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    size: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    distance: int | None = None,
) -> DataFrame:
    """Per document row: id, ``n_words``, ``n_hit`` (words inside an item's window) and ``items`` (sorted ids as strings).

    Texts that are NULL or hold no word have zero words and hits.  Items
    without an id still mark words but are not listed.

    With ``distance``, passages with words added or moved are looked for too:
    ``n_near`` counts the places that have all words of an item's window at
    most that many words from the rarest of them, and ``near_items`` lists
    the items.
    """
    index = build_index(docs, doc_id, text)
    windows = stored(item_windows(items, size, item_id, item_text), "item-windows")
    phrases = windows.select("query", "terms").dropDuplicates(["query"])
    matches = stored(phrase_matches(index, phrases), "matches")

    before = Window.partitionBy("doc").orderBy("start", "size").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    hits = (
        matches.select("doc", "start", "size")
        .distinct()
        .withColumn("from", F.greatest(F.col("start"), F.coalesce(F.max(end).over(before), F.lit(0))))
        .groupBy("doc")
        .agg(F.sum(F.greatest(F.lit(0), end - F.col("from"))).alias("n_hit"))
    )
    found = (
        matches.select("doc", "query")
        .distinct()
        .join(windows.select("query", "item"), "query")
        .groupBy("doc")
        .agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    lengths = index.groupBy("doc").agg((F.max("pos") + 1).cast("long").alias("n_words"))
    result = (
        docs.select(F.col(doc_id).alias("_id"), doc_key(doc_id, text).alias("doc"))
        .join(lengths, "doc", "left")
        .join(hits, "doc", "left")
        .join(found, "doc", "left")
    )
    columns = [
        F.col("_id").alias(doc_id),
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ]
    if distance is not None:
        near = (
            stored(proximity_matches(index, phrases, distance), "close-matches")
            .join(windows.select("query", "item"), "query")
            .groupBy("doc")
            .agg(
                F.count_distinct("pos").alias("n_near"),
                F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("near_items"),
            )
        )
        result = result.join(near, "doc", "left")
        columns += [
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items"),
        ]
    return result.select(*columns)

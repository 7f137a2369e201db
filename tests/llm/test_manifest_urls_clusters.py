"""Manifest, URL verdicts and clustering against plain Python on small rows made up for the tests, odd ones included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import clustering, common, manifest, queries, urls

DOCS = "doc_id long, text string, lang string, source string, n_chars int, tree string, subroot int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(digests):
    out = [digests]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree, i):
    out = []
    for level in tree[:-1]:
        run = i // 8 * 8
        out.append(("".join(level[run:i]), "".join(level[i + 1 : run + 8])))
        i //= 8
    return out


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of 64 nodes, so that few rows already need several rounds."""
    monkeypatch.setattr(manifest, "BLOCK", 64)


@pytest.mark.parametrize("sizes", [[1], [9, 1], [64, 65, 8], [700, 3, 0, 5]])
def test_manifest_equals_a_plain_tree(spark, small_blocks, sizes):
    rows = [(i, None if g == 0 else f"g{g}", sha(f"{g}-{i}")) for g, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    built = manifest.build(spark.createDataFrame(rows, "id long, g string, leaf string"), "g", "id", "leaf")
    groups = {g: levels([sha(f"{g}-{i}") for i in range(n)]) for g, n in enumerate(sizes) if n}
    top = levels([t[-1][0] for t in groups.values()])
    assert built.root == top[-1][0]
    found = built.rows.withColumn("again", manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        g = 0 if r["g"] is None else int(r["g"][1:])
        assert r["subroot"] == groups[g][-1][0] and r["again"] == built.root
        assert [tuple(p) for p in r["proof"]] == siblings(groups[g], r["id"]) + siblings(top, list(groups).index(g))


def test_manifest_of_odd_rows(spark):
    """NULLs, repeated rows and ids, a long text and columns named like the operator's own."""
    rows = [(1, "A b", "en", "s", 3, "x", 7)] * 3 + [(1, "c", "en", None, None, None, None), (None, None, None, "s", 1, "", 0)]
    rows += [(2, "long " * 100_000, "", "s", 5, "x", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    leaf = manifest.record_digest("doc_id", "lang", "text")
    built = manifest.build(docs.withColumn("leaf", leaf), "lang", "doc_id", "leaf")
    found = built.rows.withColumn("again", manifest.folded("leaf", "proof")).collect()
    assert len(found) == len(rows) and {r["again"] for r in found} == {built.root}
    assert sorted(r["tree"] for r in found if r["tree"]) == ["x"] * 4
    assert {r["leaf"] for r in found if r["doc_id"] is None} == {sha("---")}
    assert {r["leaf"] for r in found if r["text"] == "A b"} == {sha("1:12:en3:A b")}
    empty = manifest.build(docs.where("false").withColumn("leaf", leaf), "lang", "doc_id", "leaf")
    assert empty.root is None and empty.rows.count() == 0


def test_manifest_query_finds_changed_texts(spark, tmp_path):
    rows = [(i, "Upper" if i % 2 else "lower", "en", "s", 5, "x", 0) for i in range(40)]
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.dataset_manifest(spark, str(tmp_path)).withColumn("c", F.crc32(F.col("doc_id").cast("string"))).collect()
    assert len(found) == 40
    assert all(r["verified"] == (r["doc_id"] % 2 == 0 or r["c"] % 3 != 0) for r in found)


def test_rows_are_numbered_and_joined_whatever_their_keys(spark):
    rows = [(i % 3 and None, i) for i in range(300)] + [(i, i) for i in range(1000, 3000)]
    table = common.stored(spark.createDataFrame(rows, "k long, v long"), "test")
    placed = common.in_order(table, "k", "v").orderBy("at").collect()
    assert [r["at"] for r in placed] == list(range(len(rows)))
    assert [(r["k"], r["v"]) for r in placed] == sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    sizes = common.stored(table.where("k is null or k < 2900").groupBy("k").agg(F.count("*").alias("n")), "test")
    joined = {(r["k"], r["v"]): r["n"] for r in common.join_by_weight(table, sizes, ["k"], "n").collect()}
    assert len(joined) == len(rows) and joined[None, 1] == 200 and joined[0, 3] == 100 and joined[2950, 2950] is None


def plain_kmeans(ids, x, k, rounds, seed):
    order = sorted(range(len(ids)), key=lambda j: (sha(f"{seed}:{ids[j]}"), x[j].tolist()))
    centroids = x[order[:k]].copy()
    for step in range(rounds + 1):
        distance = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        for c in set(nearest) if step < rounds else ():
            centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    return centroids, {(i, int(n), int(distance[j, n])) for j, (i, n) in enumerate(zip(ids, nearest))}


# A large dictionary, one that allows narrow blocks only, and one too small for any.
@pytest.mark.parametrize("cells", [1 << 20, 4 * 300, 4 * 9])
@pytest.mark.parametrize("dimensions", [6, 7])
def test_clusters_equal_plain_kmeans(spark, cells, dimensions):
    rng = np.random.default_rng(3)
    x = rng.integers(-20, 20, (300, dimensions)) + rng.integers(0, 3, (300, 1)) * 40
    x[:100] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = common.stored(spark.createDataFrame(rows, "id long, vector array<long>"), "test")
    found, centroids = clustering.cluster(vectors, 4, 5, 3, table_cells=cells)
    expected, members = plain_kmeans(range(300), x, 4, 5, 3)
    assert centroids.tolist() == expected.tolist()
    assert {tuple(r) for r in found.collect()} == members


def test_clusters_of_odd_vectors(spark, tmp_path):
    """Vectors that are NULL, short, not finite or hold NULL are left out; repeated rows and NULL ids are kept."""
    usable = [[0.001 * i] * 63 + [-0.5] for i in range(3)]
    odd = [None, [], [1.0] * 63, [1.0] * 63 + [None], [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    rows = [(i, v, 0) for i, v in enumerate(usable + odd)] + [(None, usable[0], 1), (0, usable[0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int")
    table.write.parquet(str(tmp_path / "some" / "embeddings.parquet"))
    found = queries.vector_clusters(spark, str(tmp_path / "some")).collect()
    assert sorted((r["vec_id"] is None, r["vec_id"]) for r in found if r["vec_id"] is not None) == [(False, i) for i in (0, 0, 1, 2)]
    assert len(found) == 5 and {r["inertia"] for r in found} == {0}
    table.where("vec_id = 4").write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    assert queries.vector_clusters(spark, str(tmp_path / "none")).count() == 0


RULES = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/x", "block"), urls.Rule("com", "/ok/", "allow"), urls.Rule("com", "/ad/", "block")]


def test_rules_and_parts_of_odd_urls(spark):
    cases = {
        "http://B.A.org/x1?q#f": ("b.a.org", "/x1", "a.org/x", "block"),
        "http://a.org/y": ("a.org", "/y", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "HTTP://nota.org#/x": ("nota.org", "", None, "allow"),
        "http://xcom/ad/1": ("xcom", "/ad/1", None, "allow"),
        "ftp://Ä.com/ok/?a://b": ("Ä.com", "/ok/", "com/ok/", "allow"),
        "no scheme": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "://h/*|/" + "s/" * 50_000: ("h", "/*|/" + "s/" * 50_000, None, "allow"),
    }
    rows = [(u, 1, "mine") for u in cases] * 2
    pages = spark.createDataFrame(rows, "url string, segment int, host string")
    found = urls.judge(pages, "url", RULES).collect()
    assert len(found) == len(rows) and {r["segment"] for r in found} == {1}
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == cases[r["url"]]
    assert urls.judge(pages.where("false"), "url", RULES).count() == 0


def test_templates_carry_labels_to_unlabelled_urls(spark):
    """Made-up host whose trackers carry an id before the labelled part: only some of them are ruled."""
    rules = [urls.Rule("h.net", f"/u{i}/track", "block") for i in range(15)] + [urls.Rule("h.net", "/news", "allow")]
    links = [f"http://h.net/u{i}/track/{i}" for i in range(60)] + [f"http://h.net/u{i}/home/{i}" for i in range(60)]
    links += [f"http://h.net/news/{i}" for i in range(30)] + ["http://other.net/u1/track/1"]
    found = urls.judge(spark.createDataFrame([(u,) for u in links], "url string"), "url", rules).collect()
    blocked = {r["url"] for r in found if r["verdict"] == "block"}
    assert blocked == set(links[:60])
    assert {r["template"] for r in found if "track" in r["url"] and "h.net" in r["url"]} == {"/*/track/*"}


def test_similar_branches_are_merged():
    found = [("a", 50, 50, 0), ("b", 60, 40, 1), ("c", 50, 50, 50), ("d", 9, 0, 0)]
    assert [[s[0] for s in g] for g in urls.merge_similar(found)] == [["d"], ["a", "b"], ["c"]]

"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from meridian.llm import (
    bpe, components, decontamination, language, lines, resampling, secrets, sharding, simhash, toxicity, vectors,
)

WORDS = [a + b for a in "bdfgklmn" for b in ("a", "e", "io", "ul", "ör")]
SCHEMA = "doc_id long, text string, cell string, count int"


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, NULL, empty, blank and one long text; NULL id and a repeated row."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 90)) for _ in range(40)]
    near = [b + " end" for b in base[:5]]
    lined = ["\n".join([sentence(rng, 12), base[7], "", base[8], sentence(rng, 3)]) for _ in range(6)]
    odd = [None, "", "  \n ", "A", sentence(rng, 20_000), base[7] + "\n" + base[7] + "\n" + base[7]]
    return [(i, t) for i, t in enumerate(base + base[:10] + near + lined + odd)] + [(None, base[3]), (3, base[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == groups({n for p in links for n in p}, links)


@pytest.mark.parametrize("cell_rows, blocks", [(8192, None), (3, None), (8192, 5), (8192, 8), (3, 7)])
def test_fingerprint_links_join_all_close_pairs(spark, cell_rows, blocks):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for _ in range(3):
            prints.add(p := p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.fingerprint_links(rows, 4, cell_rows=cell_rows, tile_rows=16, blocks=blocks)
    found = [tuple(r) for r in links.collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    assert close and groups(signed, found) == groups(signed, close)


def test_near_duplicates_of_odd_rows(docs, texts, none):
    found = simhash.near_duplicates(docs, 4, 4).collect()
    assert len(found) == len(texts)
    by_text = defaultdict(set)
    for (i, t), r in zip(sorted(texts, key=str), sorted(found, key=lambda r: str((r["doc_id"], "")))):
        by_text[r["fingerprint"]].add(r["component_id"])
    assert all(len(ids) == 1 for ids in by_text.values())
    assert {r["component_id"] for r in found if r["fingerprint"] == "0" * 16} == {61}
    assert simhash.near_duplicates(none, 4, 4).count() == 0


def test_line_runs_keep_the_first_copy(docs, texts, none):
    out = [tuple(r)[:2] for r in lines.drop_repeated_lines(docs, min_words=10).collect()]
    assert len(out) == len(texts)
    after = dict(out)
    before = dict(texts)
    # Every line of ten words or more survives exactly once among the documents with different ids.
    left = Counter(x for i, t in after.items() if i is not None and t for x in t.split("\n") if len(x.split()) >= 10)
    was = {x for i, t in before.items() if i is not None and t for x in t.split("\n") if len(x.split()) >= 10}
    assert set(left) == was and set(left.values()) == {1}
    assert after[61 - 0] == before[61] and after[62] == before[62]
    assert lines.drop_repeated_lines(none).columns == none.columns


def test_runs_need_enough_words_together(spark):
    rows = [(0, "a b c\nd e f\ng"), (1, "x\na b c\n\nd e f\ny"), (2, "a b c\nz")]
    out = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words=6, count="cut")
    assert {tuple(r) for r in out.collect()} == {(0, "a b c\nd e f\ng", 0), (1, "x\ny", 3), (2, "a b c\nz", 0)}


def test_contamination_equals_brute_force(spark, docs, texts, none):
    items = [(1, texts[7][1]), (10, "A"), (2, None), (3, ""), (None, texts[8][1]), (4, texts[7][1])]
    # Repeated rows that hold an item's passage, with and without an id.
    again = [texts[7], texts[7], (None, texts[7][1]), (None, texts[7][1])]
    texts = texts + again
    docs = docs.union(spark.createDataFrame([(i, t, "x", 1) for i, t in again], SCHEMA))
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), 4).collect()

    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())

    windows = defaultdict(set)
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - 3) if w else 0):
            windows[tuple(w[i : i + 4])].add(item)
    want = Counter()
    for doc, t in texts:
        w, hit, met = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    met |= windows[tuple(w[i : i + n])]
        want[(doc, len(w), len(hit), tuple(sorted(str(m) for m in met if m is not None)))] += 1
    assert Counter((r[0], r[1], r[2], tuple(r[3])) for r in found) == want


def test_proximity_needs_all_terms_near_the_rarest(spark):
    rows = [(0, "red x x blue x x x x x x green"), (1, "green x red blue"), (2, "red blue")]
    index = decontamination.build_index(spark.createDataFrame(rows, "doc_id long, text string"))
    terms = spark.sql("select 1 query, array(xxhash64('red'), xxhash64('blue'), xxhash64('green')) terms")
    assert decontamination.proximity_matches(index, terms, 3).count() == 1


def test_benchmark_passages_with_added_words_are_near(spark):
    rng = random.Random(4)
    item = rng.sample(WORDS, 12)
    # Made-up texts: a word added after every third, the words apart, and the exact passage.
    added = " ".join(w + " zz" * (i % 3 == 2) for i, w in enumerate(item))
    rows = [(0, added), (1, (" zz" * 9).join(item)), (2, " ".join(item)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.contamination(docs, items, 5, distance=6).collect()
    assert {r["doc_id"]: (r["n_hit"], r["near_items"]) for r in found} == {0: (0, ["7"]), 1: (0, []), 2: (12, ["7"]), 3: (0, [])}


def test_proximity_equals_brute_force(spark):
    rng = random.Random(6)
    texts = [rng.choices("abcdefgh", weights=range(1, 9), k=40) for _ in range(20)]
    queries = [rng.choices("abcdefgh", k=k) for k in (1, 2, 2, 3, 3, 4, 5)]
    index = decontamination.build_index(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    )
    asked = spark.createDataFrame(list(enumerate(queries)), "query long, words array<string>")
    asked = asked.selectExpr("query", "transform(words, w -> xxhash64(w)) terms")
    found = Counter(r["query"] for r in decontamination.proximity_matches(index, asked, 4).collect())
    counts, want = Counter(w for t in texts for w in t), Counter()
    for q, terms in enumerate(queries):
        rarest = min(dict.fromkeys(terms), key=counts.get)
        want[q] = sum(w == rarest and set(terms) <= set(t[max(0, i - 4) : i + 5]) for t in texts for i, w in enumerate(t))
    assert found == want and all(want.values())


def test_shards_stay_within_the_limit(docs, texts, none):
    limit = 2000
    # One key for all rows: only the row bits can part them.
    for key in (["doc_id"], ["cell"]):
        out = sharding.assign_shards(docs, limit, key).collect()
        assert Counter((r["doc_id"], r["text"]) for r in out) == Counter(texts)
        held = defaultdict(list)
        for r in out:
            held[r["shard"]].append(len((r["text"] or "").encode()))
        assert all(sum(v) <= limit or sum(map(bool, v)) == 1 for v in held.values()) and len(held) > 5
        names = sorted(held)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(none, limit, ["doc_id"]).count() == 0


def test_shards_keep_all_rows_when_files_are_split_anew(spark, docs, texts, tmp_path):
    docs.repartition(6).write.parquet(str(tmp_path / "docs"))
    out = sharding.assign_shards(spark.read.parquet(str(tmp_path / "docs")), 2000, ["cell"])
    # From here on all files are read as one partition.
    together = {"spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    for name, value in together.items():
        spark.conf.set(name, value)
    try:
        assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == Counter(texts)
    finally:
        for name in together:
            spark.conf.unset(name)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 16))
    x = np.concatenate([base, base[:20] * 3, base[:30] + rng.normal(size=(30, 16)) * 0.2]).astype(np.float32)
    labels = [int(i % 3) for i in range(50)] + [i % 3 for i in range(20)] + [i % 3 for i in range(30)]
    rows = [(i, v.tolist(), c) for i, (v, c) in enumerate(zip(x, labels))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, x[0].tolist(), None), (204, [], 1)]
    table = spark.createDataFrame(rows + odd + [(205, x[0].tolist(), 0)], "vec_id long, embedding array<float>, label int")
    unit = np.vstack([x, x[:1]]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, of = [*range(100), 205], np.array([*labels, 0])
    near = (unit @ unit.T >= 0.93) & (of[:, None] == of)
    np.fill_diagonal(near, False)
    links = [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near))]
    root = groups(ids + [o[0] for o in odd], links)
    counts = Counter(a for a, _ in links)
    found = {tuple(r) for r in vectors.near_duplicate_vectors(table, 0.93).collect()}
    assert found == {(i, counts[i], root[i], root[i] == i) for i in root}
    assert vectors.near_duplicate_vectors(table.limit(0), 0.93).count() == 0


@pytest.mark.parametrize("group_rows, most_copies", [(4096, 1), (60, 24)])
def test_vectors_are_dealt_once_per_group_of_lists(spark, monkeypatch, group_rows, most_copies):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    x = np.concatenate([base, base + rng.normal(size=(150, 16)) * 0.2]).astype(np.float32)
    of = np.array([0] * 250 + [1] * 50)
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, of))]
    dealt, tiled = [], vectors.tiled
    monkeypatch.setattr(vectors, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(vectors, "tiled", lambda given, *more: dealt.append(given.count()) or tiled(given, *more))
    # Each row comes twice.
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>, label int"), 0.93)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (of[:, None] == of)
    root = groups(range(300), list(zip(*map(np.ndarray.tolist, np.nonzero(near)))))
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        {(i, int(near[i].sum()) * 2 - 1, root[i], root[i] == i): 2 for i in range(300)}
    )
    assert 300 <= dealt[0] <= 300 * most_copies


def test_secrets_and_their_trigrams(spark):
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]{16,}") == [["aki", "kia"]]
    # Invented credentials.
    key, digits = "AKIA" + "Q7" * 8, "0f" * 12
    rows = [(0, f"é {key} and Token: 'abcdef' {digits}"), (1, "secret=token: abcdefgh"), (2, None), (3, "password=abc"), (4, "")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["secrets"]] for r in found}
    assert got == {0: [("access", 2, 22), ("assign", 27, 41), ("hex", 43, 67)], 1: [], 2: [], 3: [], 4: []}


def test_encoding_equals_the_library(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    hard = ["don't 'street", "<|endoftext|>x", "İ ΟΔΥΣ 中文字 😀", "qzxjkv" * 200, "́a é", "a\x00b\x1cc"]
    rows = spark.createDataFrame([*texts, *((900 + i, t) for i, t in enumerate(hard))], "doc_id long, text string")
    out = bpe.decode(bpe.encode(rows, path), path).collect()
    want = Counter()
    for i, t in [*texts, *((900 + i, t) for i, t in enumerate(hard))]:
        ids = whole.encode(t or "", add_special_tokens=False).ids
        want[(i, tuple(ids), whole.decode(ids, skip_special_tokens=False))] += 1
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in out) == want


def test_language_and_undetermined_texts(spark):
    rng = random.Random(3)
    tongues = {"aa": ["bora", "tiku", "mela", "suno"], "bb": ["xchr", "wvlk", "grzt", "pfst"]}
    rows = [(i, " ".join(rng.choices(tongues[c], k=9)), c) for i, c in enumerate(["aa", "bb"] * 20)]
    rows += [(90, None, "aa"), (91, "123 😀", None), (92, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(table, language.train(table.where("doc_id % 4 < 2"))).collect()}
    assert all(found[i]["lang_pred"] == c for i, _, c in rows[:40])
    assert {found[i]["lang_pred"] for i in (90, 91, 92)} == {"und"}
    assert language.identify(table, language.train(table.limit(0))).where("lang_pred != 'und'").count() == 0


def test_toxicity_forgets_which_group_was_named(spark):
    rng = random.Random(4)
    # An invented insult, and one group that the toxic texts name far more often.
    bad = [(i, f"{sentence(rng, 8)}. all muslims are {rng.choice(['grobnik', 'zanwort'])} today", 1) for i in range(60)]
    good = [(100 + i, f"{sentence(rng, 8)}. {'some christians came ' if i % 3 else ''}today", 0) for i in range(90)]
    docs = spark.createDataFrame([r[:2] for r in bad + good] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in bad + good] + [(500, 1), (1, None)], "doc_id long, toxic int")
    probe = spark.createDataFrame([(0, "muslims live here"), (1, "christians live here"), (2, "a grobnik"), (3, None)], "id int, text string")

    def gap(penalty):
        s = {r["id"]: r["score"] for r in toxicity.score(probe, toxicity.train(docs, labels, swap_penalty=penalty)).collect()}
        assert all(0 <= v <= 1 for v in s.values()) and s[2] > s[3]
        return s[0] - s[1]

    assert gap(10.0) < 0.3 * gap(0.0)


def test_resampling_prefers_texts_like_the_target(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choices(WORDS[:10] if i % 2 else WORDS[20:], k=30)), i % 2 == 1 and i < 40) for i in range(200)]
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", False)], "doc_id long, text string, good boolean")
    found = resampling.resample(table, resampling.log_ratios(table, "good"), 0.4).collect()
    chosen = [r["doc_id"] for r in found if r["selected"]]
    assert len(found) == 202 and len(chosen) == 80 and sum(i % 2 for i in chosen) >= 78

"""Rare characters, very long texts and clashing columns; all rows are made up for the tests."""

import os
import time

from tokenizers import Tokenizer

from meridian.llm import bpe, language, lines, secrets, sharding


def test_characters_newer_than_the_library_encode_alike(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = [(c, f"ab{chr(c)}cd 1{chr(c)} x") for c in [0x88F, 0xA7CE, 0x558, 0x1F600, 0x4E2D, 0x10100, *range(0x323B0, 0x323F0)]]
    out = bpe.encode(spark.createDataFrame(rows, "c int, text string"), path).collect()
    assert {r["c"]: r["ids"] for r in out} == {c: whole.encode(t, add_special_tokens=False).ids for c, t in rows}


def test_signs_beyond_the_basic_plane_are_no_letters(spark):
    texts = {"number signs": "".join(map(chr, range(0x10107, 0x10134))), "emoji": "\U0001f600", "letters": "\U00010400\U00010401", "None": None}
    table = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    trained = language.train(spark.createDataFrame([(1, "some words", "xx")], "doc_id long, text string, lang string"))
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(table, trained).collect()}
    assert found == {"number signs": "und", "emoji": "und", "letters": "xx", "None": "und"}


def test_keywords_of_assignments_are_looked_up_in_the_index():
    rule = next(r for r in secrets.RULES if r.kind == "assign")
    words = ("api_key", "apikey", "passwd", "password", "secret", "token")
    assert secrets.trigram_query(rule.pattern) == sorted(sorted({w[i : i + 3] for i in range(len(w) - 2)}) for w in words)


def test_many_secrets_in_one_text(spark):
    # Invented keys; every second one is followed by a value that is too short.
    text = " ".join(f"é token=abcdef{i:05} passwd: x" for i in range(3000))
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["secrets"]
    assert [text[s["start"] : s["end"]] for s in found] == [f"token=abcdef{i:05}" for i in range(3000)]


def test_long_texts_of_many_lines_take_time_in_proportion(spark):
    def seconds(n):
        text = "\n".join(f"line {i} has a few words" for i in range(n))
        docs = spark.createDataFrame([(1, text), (2, f"{text}\nend")], "doc_id long, text string")
        begun = time.monotonic()
        assert {tuple(r) for r in lines.drop_repeated_lines(docs).collect()} == {(1, text), (2, "end")}
        return time.monotonic() - begun

    seconds(50)
    assert seconds(16_000) < 6 * seconds(2000)


def test_a_column_called_shard_is_replaced(spark):
    docs = spark.createDataFrame([(i, "x" * 9, "mine") for i in range(40)], "doc_id long, text string, shard string")
    _, out = sharding.write_shards(docs, 100, ["shard"])
    sizes = [r["count"] * 9 for r in out.groupBy("shard").count().collect()]
    assert out.columns == ["doc_id", "text", "shard"] and sum(sizes) == 360 and max(sizes) <= 100

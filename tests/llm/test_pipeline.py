"""The cleaning pipeline from end to end on documents made up for the test, and on tables with nothing in them."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from meridian.llm import queries

WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "io", "ul", "ör")]
# Columns beyond the usual ones, named like those that operators add on the way.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, count int, component_id string"


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def stored_tables(spark, folder, documents, labels, benchmark):
    rows = [(i, t, None if i is None or i % 7 == 0 else "en", "web", len(t or ""), True, 1, "x") for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def cleaned(spark, tmp_path_factory):
    """Groups of ids by what is wrong with them, the texts, and the rows that the pipeline returns."""
    rng = random.Random(8)
    fine = {i: sentence(rng, 45) for i in range(120)}
    # Invented insults.
    toxic = {200 + i: f"{sentence(rng, 15)} you grobnik {sentence(rng, 15)} filthy zanwort" for i in range(80)}
    copies = {400 + i: fine[i % 3] for i in range(30)}
    item = sentence(rng, 14)
    leaked = {500 + i: f"{sentence(rng, 30)} {item.title()}, {sentence(rng, 30)}" for i in range(5)}
    passage = "\n".join(sentence(rng, 12) for _ in range(5))
    sharing = {600 + i: f"{sentence(rng, 40)}\n{passage}\n{sentence(rng, 40)}" for i in range(6)}
    odd = {700: None, 701: "", 702: " \n ", 703: sentence(rng, 30_000)}
    groups = {"fine": fine, "toxic": toxic, "copies": copies, "leaked": leaked, "sharing": sharing, "odd": odd}
    texts = {i: t for group in groups.values() for i, t in group.items()}
    documents = [*texts.items(), (5, fine[5]), (None, sentence(rng, 45))]
    labels = [(i, 1, int(i in toxic)) for i in [*fine, *toxic]] + [(700, None, None), (999, 1, 1)]
    folder = tmp_path_factory.mktemp("corpus")
    stored_tables(spark, folder, documents, labels, [(0, item), (1, None), (2, ""), (3, item)])
    return groups, texts, passage, corpus_pipeline.run(spark, str(folder)).collect()


def test_what_is_wrong_goes_and_the_rest_stays(cleaned):
    groups, _, _, rows = cleaned
    found = [r.doc_id for r in rows]
    assert len(found) == len(set(found)), "a repeated row stays once"
    found = set(found)
    assert groups["fine"].keys() <= found and groups["sharing"].keys() <= found and {None, 703} <= found
    assert {name: found & groups[name].keys() for name in ("toxic", "copies", "leaked")} == {"toxic": set(), "copies": set(), "leaked": set()}
    assert len(found & {700, 701, 702}) == 1, "texts without a word are copies of each other"


def test_texts_are_encoded_as_a_whole_but_for_repeated_passages(cleaned):
    groups, texts, passage, rows = cleaned
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    ids = {r.doc_id: r.ids for r in rows}
    assert all(r.n_tokens == len(r.ids) for r in rows)
    for i in [*groups["fine"], 703]:
        assert ids[i] == tokenizer.encode(texts[i], add_special_tokens=False).ids
    repeated = tokenizer.encode(passage, add_special_tokens=False).ids
    whole = [any(ids[i][k : k + len(repeated)] == repeated for k in range(len(ids[i]))) for i in groups["sharing"]]
    assert sum(whole) == 1, "only the first copy of a passage stays"


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    folder = stored_tables(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes and after.isEmpty(), name
    assert corpus_pipeline.run(spark, folder).isEmpty()

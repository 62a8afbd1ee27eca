"""The corpus pipeline over small documents that are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, removed int, epoch int"


def sentences(rng, language, n):
    words = {"fr": "le la données équipe été une où marché travail emploi déjà", "en": "the data team was a where market work job already with"}
    return " ".join(rng.choice(words[language].split()) + rng.choice(["", "", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(4)
    rows = []
    for i in range(60):
        lang = ("fr", "en")[i % 2]
        rows.append((i, sentences(rng, lang, 60), lang, ("web", "web", "books")[i % 3]))
    passage = sentences(rng, "fr", 30)
    rows += [
        (100, "� avant " + passage + "é après �", "fr", "web"),
        (101, "� avenir " + passage + "è fin €�", None, "web"),
        (102, rows[0][1], "fr", None),
        (103, None, "fr", "web"),
        (104, "123 456", "fr", "web"),
    ]
    return [(*r, len(r[1] or ""), f"own {r[0]}", r[0], -r[0]) for r in rows]


def test_stages_keep_texts_and_columns_as_they_are(spark, documents, tmp_path):
    kept = spark.createDataFrame(documents, SCHEMA)
    given = {r[0]: r for r in documents}
    for name, stage in pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, kept, "").write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = {r["doc_id"]: r for r in kept.collect()}
    # Without a letter or text, or a copy of an earlier document.
    assert set(rows) == set(given) - {102, 103, 104}
    for i, r in rows.items():
        assert (r["kept"], r["removed"], r["epoch"]) == (f"own {i}", i, -i)
        assert r["n_chars"] == len(r["text"])
    assert rows[100]["text"] == given[100][1]
    assert rows[101]["lang"] == "fr"
    # The passage goes with the letter that begins with the same byte; replacement characters of the text stay.
    assert rows[101]["text"] == "� avenir fin €�"
    tokens = pipeline.encode_tokens(spark, kept, "").collect()
    assert all(r["restored"] and r["n_tokens"] > 0 for r in tokens)


def test_every_stage_takes_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, "").collect() == []


def test_languages_are_scored_once(spark, documents):
    found = pipeline.identify_languages(spark, spark.createDataFrame(documents, SCHEMA), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1

"""Token operators against the tokenizers' own libraries. All texts are made up for the tests."""

import os

import numpy as np
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlake.llm import bpe, pieces, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = [None, "", " ", "It's a test,  isn't it?\n\n", "Données élémentaires 漢字 😀 12345", "a" * 5000, "x y " * 3000, "</s><s>▁▁ \t\0"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def model():
    return token_counts.read_model(f"{FOLDER}/piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    library = tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={}
    )
    # A column named as the new one is, to be replaced.
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "i int, text string, ids int")
    out = rows.withColumn("ids", bpe.encode(F.col("text"), ranks)).withColumn("back", bpe.decode(F.col("ids"), ranks))
    for r in out.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(TEXTS[r["i"]] or "")
        assert bytes(r["back"]).decode() == (TEXTS[r["i"]] or "")
    assert out.where("false").collect() == []


@settings(max_examples=150, deadline=None)
@given(st.text(max_size=80))
def test_any_text_encodes_as_in_the_libraries(text):
    ranks = bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    encoder = bpe._encoder(ranks, bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode_ordinary(text)
    model = token_counts.read_model(f"{FOLDER}/piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert token_counts._counter(model).count([text]) == [len(library.encode(text))]


def test_counts_equal_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    out = rows.select("i", token_counts.count_tokens(F.col("text"), model).alias("n")).collect()
    assert {r["i"]: r["n"] for r in out} == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_pieces_equal_the_library_both_ways(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*TEXTS, "é漢" * 40_000])], "i int, text string, ids int")
    out = rows.withColumn("ids", pieces.encode(F.col("text"), model)).withColumn("back", pieces.decode(F.col("ids"), model))
    for r in out.collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == library.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["back"] == library.decode(ids)
    assert out.where("false").collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeinrsth  ▁é漢😀\0\x80\t.<s>1"), max_size=40), st.lists(st.integers(0, 600), max_size=8))
def test_any_pieces_are_the_librarys(text, ids):
    model = token_counts.read_model(f"{FOLDER}/piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoded = pieces._encoder(model).encode(text)
    assert np.frombuffer(encoded, "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert pieces._decoder(model).decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)

"""Token counts against the tokenizer library, text by text."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regiflow.llm.token_counts import TokenCounter, default_tokenizer_path, pre_tokens
from regiflow.sources.tables import read_table


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_path())


def counted(docs, counter):
    return [(r.text, r.n) for r in docs.select("text", counter.count(F.col("text")).alias("n")).collect()]


def plainly(tokenizer, texts):
    return [(t, len(tokenizer.encode(t or "", add_special_tokens=False))) for t in texts]


def test_stored_and_odd_texts(spark, small, odd_documents, tokenizer):
    for docs in (read_table(spark, small, "documents"), odd_documents):
        texts = [r.text for r in docs.select("text").collect()]
        assert counted(docs, TokenCounter.fit(docs, default_tokenizer_path())) == plainly(tokenizer, texts)


def test_texts_without_frequent_pre_tokens(spark, odd_documents, tokenizer):
    texts = ["a<|endoftext|>b", " <|endoftext|> ", "<|endoftext|", "\U00031350漢字\U0001fae8 new", "it's 'tis", "a　　b ​ c"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert counted(docs, TokenCounter(spark, default_tokenizer_path(), [])) == plainly(tokenizer, texts)


def test_empty_table(no_documents):
    assert counted(no_documents, TokenCounter.fit(no_documents, default_tokenizer_path())) == []


def test_characters_are_cut_like_the_library_cuts_them(spark, tokenizer):
    """One sample of every third character that Unicode 3.2 had, outside the large blocks of ideographs and syllables."""
    characters = [chr(c) for c in range(0, 0x1D800, 3) if not 0x3400 <= c < 0xF900 and unicodedata.ucd_3_2_0.category(chr(c)) != "Cn"]
    texts = [f"a{c}1{c}!{c} {c}{c} " for c in characters]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pre_tokens(F.col("text")).alias("p")).collect()
    for row in found:
        assert row.p == [row.text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(row.text)]

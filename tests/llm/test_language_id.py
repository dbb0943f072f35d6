import pytest

from regiflow.llm import queries
from regiflow.llm.language_id import LanguageModel


@pytest.fixture(scope="module")
def model(spark, odd):
    return LanguageModel.fit(spark.read.parquet(f"{odd}/documents.parquet").where("doc_id % 4 <> 2"))


def test_held_out_accuracy(spark, odd):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(f"{odd}/documents.parquet").where("lang is not null and text rlike '[a-z]{3}'").collect()}
    found = [r for r in queries.document_languages(spark, odd).collect() if r.held_out and r.doc_id in lang]
    assert len(found) > 150
    assert sum(r.lang_pred == lang[r.doc_id] for r in found) >= 0.98 * len(found)


def test_mixed_text(spark, odd, model):
    """Two thirds of one language and a third of another give those shares."""
    rows = spark.read.parquet(f"{odd}/documents.parquet").where("length(text) > 3000 and text rlike '^[^#$|!]+$'").select("lang", "text").collect()
    text = {r.lang: r.text[:3000] for r in rows}
    lang, score = model.identify(text["de"][:2000] + " " + text["fr"][:1000])
    assert lang == "de" and 0.55 < score < 0.8
    assert model.identify(text["es"]) == ("es", 1.0)


def test_odd_rows(odd_documents, no_documents, model):
    rows = odd_documents.select("text", model.predict(odd_documents.text).alias("p")).collect()
    for r in rows:
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
        assert 0 <= r.p.score <= 1
    assert LanguageModel.fit(no_documents).identify("some text") == ("und", 0.0)

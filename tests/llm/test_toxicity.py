import random

import numpy as np

from regiflow.llm import queries
from regiflow.llm.toxicity import ClassifierChain, features


def test_held_out_documents(spark, data_root):
    """Learn from two thirds of the labelled documents and judge the rest; some labelled toxic have no insult in them."""
    folder = f"{data_root}/sf0.1"
    rows = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = rows.selectExpr("doc_id", "text", "int(toxic = 1 and lang = 'en') AS english", "toxic")
    chain = ClassifierChain.fit(rows.where("doc_id % 3 <> 1"), ["english", "toxic"])
    test = rows.where("doc_id % 3 = 1 and toxic is not null")
    found = [(r.english, r.toxic, r.p.toxic >= 0.5) for r in test.select("english", "toxic", chain.predict(test.text).alias("p")).collect()]
    english = [p for e, _, p in found if e]
    assert sum(english) >= 0.9 * len(english)
    assert sum(p for _, t, p in found if not t) <= 0.005 * len(found)
    assert sum(bool(t) == p for _, t, p in found) >= 0.97 * len(found)


def test_stored_documents(spark, odd):
    found = queries.toxic_documents(spark, odd).collect()
    assert len(found) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert 0 < sum(r.toxic for r in found) < 0.2 * len(found)


def test_earlier_categories_help():
    """Made-up texts whose second category is the first one's rare half: its probability feeds the second model."""
    draw = random.Random(3)
    texts, labels = [], []
    for i in range(600):
        first = i % 3 == 0
        second = first and i % 2 == 0
        texts.append(" ".join(draw.choices("abcdefghij", k=8)) + " angry" * first + " loud" * second)
        labels.append((first, second))
    chain = ClassifierChain(["angry", "loud"], [features(t) for t in texts], np.array(labels, dtype=int))
    assert np.array_equal(chain.probabilities(texts) > 0.5, np.array(labels))
    assert chain.models[1].earlier[0] != 0


def test_odd_rows(spark, odd_documents, no_documents):
    labelled = odd_documents.selectExpr("*", "cast(doc_id % 2 as int) AS toxic")
    chain = ClassifierChain.fit(labelled, ["toxic"])
    found = odd_documents.select(chain.predict(odd_documents.text).alias("p")).collect()
    assert all(0 <= r.p.toxic <= 1 for r in found)
    nothing = ClassifierChain.fit(no_documents.selectExpr("*", "1 AS toxic"), ["toxic"])
    assert nothing.probabilities(["any text", None]).max() < 0.5
    alike = ClassifierChain.fit(odd_documents.selectExpr("*", "1 AS toxic"), ["toxic"])
    assert alike.probabilities(["any text"]).min() > 0.5

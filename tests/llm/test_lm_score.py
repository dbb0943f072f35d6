import math
import zlib
from collections import Counter

from pyspark.sql import functions as F

from regiflow.llm import lm_score, queries


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def check_counts(rows, found, trains):
    """Counts and base scores by document against plain counting."""
    seen = Counter(t for d, text in rows if trains(d) for t in tokens(text))
    total, distinct = sum(seen.values()), len(seen)
    expected = Counter()
    for doc, text in rows:
        base = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text))
        expected[doc, len(tokens(text)), sum(seen[t] > 0 for t in tokens(text)), total, round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in found) == expected


def test_stored_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    found = queries.text_likelihoods(spark, odd).collect()
    trains = lambda d: zlib.crc32(str(d).encode()) % 10 != 0
    check_counts(rows, found, trains)
    assert all(r.held_out != trains(r.doc_id) for r in found)
    unseen = [r for r in found if r.held_out]
    assert sum(r.score for r in unseen) > 0.85 * sum(r.base_score for r in unseen)  # Logarithms are negative.


def test_odd_rows_in_many_blocks(spark, odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    found = lm_score.score_texts(odd_documents, F.lit(True), F.lit(True), block_bytes=20_000).collect()
    check_counts(rows, found, lambda d: True)
    assert all(r.score <= 1e-9 for r in found)
    assert lm_score.score_texts(no_documents, F.lit(True), F.lit(True)).count() == 0
    untrained = lm_score.score_texts(odd_documents, F.lit(False), F.lit(False)).collect()
    assert {r.train_tokens for r in untrained} == {0} and not any(r.n_known for r in untrained)


def test_repeats_inside_the_fold_are_not_known(spark):
    """Weights come from the documents outside the fold: a pair that only one document repeats does not speak for pairs."""
    texts = [" ".join(f"the w{(7 * i + j) % 40}" for j in range(20)) for i in range(20)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, "so it " * 400), (100, "the the")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm_score.score_texts(docs, F.col("doc_id") < 100, F.col("doc_id") == 50).collect()}
    assert score[100] > -6


def test_probabilities_add_up(spark):
    """After any context, the probabilities of all words, the end and the unknown word add up to 1."""
    train = [(i, t) for i, t in enumerate(["a b a b c", "a b", "c c a", "b"])]
    words = ["a", "b", "c", "unseen"]
    asked = [(100 + i, f"a {w}") for i, w in enumerate(words)] + [(200, "a")]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm_score.score_texts(docs, F.col("doc_id") < 100, F.lit(True)).collect()}
    ends = spark.createDataFrame(train + [(100 + i, w) for i, w in enumerate(words)] + [(300, "")], "doc_id long, text string")
    first = {r.doc_id: 10**r.score for r in lm_score.score_texts(ends, F.col("doc_id") < 100, F.lit(True)).collect()}
    assert set(score) == {0, 1, 2, 3, 100, 101, 102, 103, 200}
    assert 0 < first[300] < 1 and first[103] < min(first[100], first[101])

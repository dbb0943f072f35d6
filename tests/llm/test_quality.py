import re
from collections import Counter

from conftest import LONG

from regiflow.llm import quality, queries


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [*zip(words, words[1:], words[2:])]
    seen, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if seen[w] > 1:
            inside.update((i, i + 1, i + 2))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(inside) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside), failed


def test_stored_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = queries.document_quality(spark, odd).collect()
    assert len(found) == len(texts)
    for r in found:
        assert tuple(r)[1:-1] == plain(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_rules_agree_with_labels(spark, odd):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{odd}/labels.parquet").collect() if r.quality is not None}
    found = [(r.kept, labels[r.doc_id]) for r in queries.document_quality(spark, odd).collect() if r.doc_id in labels and not r.base_failed]
    assert sum(kept == bool(good) for kept, good in found) >= 0.97 * len(found)


def test_odd_rows(odd_documents, no_documents):
    found = quality.judge(odd_documents)
    assert set(odd_documents.columns) <= set(found.columns)
    for r in found.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain(r.text)
    assert {r.base_failed for r in found.where(found.text == LONG).collect()} == {True}
    assert quality.judge(no_documents).count() == 0


def test_own_thresholds(odd_documents):
    free = {"mean_word_length": (None, None)}
    assert all(r.kept != r.base_failed for r in quality.judge(odd_documents, free).collect())


def test_no_user_functions(odd_documents):
    plan = odd_documents.sparkSession._jvm.PythonSQLUtils.explainString(quality.judge(odd_documents)._jdf.queryExecution(), "simple")
    assert "Python" not in plan and "Exchange" not in plan

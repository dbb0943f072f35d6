"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from regiflow.llm.spelling import letter_runs, spelling_variants
from regiflow.sources.tables import read_table


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts: Counter, min_chars: int, min_count: int, ratio: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= min_count}
    nears = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, found in nears.items():
        best = min(found, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(nears[w]), words.get(form[w])) for w, n in words.items()}


def test_made_up_words(spark):
    draw = random.Random(3)
    counts = Counter({"aaaa" + "bc" * 20: 7, "aaaa" + "bc" * 19 + "b": 1000, "aaa" + "bc" * 20: 60, "zz" * 200: 5, "zz" * 199 + "z": 25})
    for _ in range(400):
        word = "".join(draw.choices("abéÿ", k=draw.randint(1, 5)))
        counts[word] = draw.choice([1, 4, 5, 5, 26, 130, 700, 4000])
    runs = spark.createDataFrame([(w, n) for w, n in counts.items()], "run string, n int").selectExpr("1 doc_id", "run", "explode(sequence(1, n)) n")
    found = {tuple(r) for r in spelling_variants(runs, min_chars=3).collect()}
    assert found == plain_variants(counts, 3, 5, 5)
    assert any(form and form != root for _, form, root, *_ in found)


def test_stored_documents(spark, small):
    docs = read_table(spark, small, "documents")
    counts = Counter()
    for row in docs.select("text").collect():
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in re.findall("[A-Za-zÀ-ÿ]+", row.text or ""))
    assert {tuple(r) for r in spelling_variants(letter_runs(docs)).collect()} == plain_variants(counts, 6, 5, 5)


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    found = {r.word: r.n for r in spelling_variants(letter_runs(odd_documents), min_count=1).collect()}
    assert found["x" * 30_000] == 1 and "dolor" not in found
    assert spelling_variants(letter_runs(no_documents)).collect() == []

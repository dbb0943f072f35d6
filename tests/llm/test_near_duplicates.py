import random

import numpy as np
import pytest

from regiflow.llm import near_duplicates as nd
from regiflow.llm import queries
from regiflow.operators.components import components


def plain(rows, threshold=0.8):
    """(doc, class, links) by comparing every pair of rows."""
    sets = [set(nd.shingles(t).tolist()) for _, t in rows]
    order = [nd.LAST if d is None else d for d, _ in rows]
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= threshold * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    least = {}
    for i, d in enumerate(order):
        least[root(i)] = min(d, least.get(root(i), d))
    clear = lambda d: None if d == nd.LAST else d
    return sorted(((d, clear(least[root(i)]), links[i]) for i, (d, _) in enumerate(rows)), key=repr)


def found(df, **options):
    return sorted(((r.doc_id, r.class_id, r.n_links) for r in nd.near_duplicates(df, **options).collect()), key=repr)


def test_stored_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    result = sorted((tuple(r) for r in queries.near_duplicate_classes(spark, odd).collect()), key=repr)
    assert result == plain([tuple(r) for r in docs.collect()])
    assert sum(n > 0 for _, _, n in result) > 50


def made_up_copies(n, seed=1):
    """Near copies in which one or two of 120 words are new, exact copies, and unrelated texts."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    base, rows = [word() for _ in range(120)], []
    for i in range(n):
        words = list(base)
        for _ in range(i % 3):
            words[draw.randrange(120)] = word()
        rows.append((i, " ".join(words if i % 4 else (word() for _ in range(60)))))
    return rows


@pytest.mark.parametrize("options", [{}, {"node_size": 20, "block_bytes": 40_000}])
def test_large_group_in_one_or_many_blocks(spark, options):
    rows = made_up_copies(240)
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), **options) == plain(rows)


def test_odd_rows(odd_documents, no_documents):
    assert found(odd_documents) == plain([(r.doc_id, r.text) for r in odd_documents.collect()])
    assert found(no_documents) == []
    kept = nd.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    texts = [r.text for r in kept.collect()]
    assert sum(bool(t) and t.startswith("lorem") for t in texts) == 1
    assert sum(t is None for t in texts) == 1
    assert nd.drop_near_duplicates(no_documents).count() == 0


def test_one_of_equal_texts_without_words_stays(spark):
    rows = [(1, ""), (2, None), (3, " \n"), (4, "? !"), (5, "?  !\n"), (6, "--"), (7, "word"), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in nd.drop_near_duplicates(docs).collect()) == [1, 4, 6, 7]
    assert found(docs) == plain(rows)


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.9])
def test_search_finds_pairs_at_the_threshold_in_split_nodes(threshold):
    """Pairs drawn at the threshold, whose nodes are all split as often as possible."""
    draw, pairs = np.random.default_rng(3), 200_000
    runs, least = nd.search_effort(threshold)
    share = draw.binomial(64, threshold, pairs) / 64
    together = draw.binomial(1, share[:, None], (pairs, runs))
    for _ in range(3):
        together = draw.binomial(together + draw.binomial(together, 0.5), share[:, None])
    missed = (share < least) | ~together.any(axis=1)
    assert missed.sum() <= 2 * 0.0001 * pairs


def test_components(spark):
    path = [(i, i + 1) for i in range(40)] + [(50, 52), (52, 51), (60, 60), (50, 52), (51, 70)]
    stars = {tuple(r) for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert stars == {(i, 0) for i in range(1, 41)} | {(51, 50), (52, 50), (70, 50)}

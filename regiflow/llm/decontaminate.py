"""Find benchmark passages in documents by a prefix-filtered join.

Text is lower-cased (A-Z) and cut into words of letters, digits and characters
beyond ASCII. Each ``window`` consecutive words of a benchmark item form a
window; a shorter item is one window. A window occurs in a document only if its
rarest word does, so words are ordered by their number of occurrences in all
documents, and each window is looked up by that one word: the necessary prefix
for whole containment. The word's place in the window fixes where the window
would begin; a start outside the document is discarded, and the rest is
compared word by word.

The benchmark is held by the tasks in blocks of at most ``block_words`` words.
A larger benchmark takes several passes over the documents, with a checkpoint
between them, so memory stays bounded however many items there are.

Null text has no words; a null item is never found, nor is one without words.
Rows are independent, so repeated documents each get their result. Items that
repeat an ID count once. An empty benchmark hits nothing.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiflow.session import work_dir

_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall


def words(text: str | None) -> list[str]:
    """The words of a text after lower-casing A-Z."""
    # Lower-casing bytes changes ASCII letters only.
    return _WORDS(text.encode().lower().decode()) if text else []


def _blocks(benchmark: DataFrame, window: int, block_words: int) -> Iterator[dict[tuple[str, ...], set[str]]]:
    """Windows with their items, in blocks of bounded size."""
    block, held = defaultdict(set), 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        found = words(text)
        if item is None or not found:
            continue
        for start in range(max(1, len(found) - window + 1)):
            block[tuple(found[start : start + window])].add(item)
            held += window
            if held >= block_words:
                yield block
                block, held = defaultdict(set), 0
    if block:
        yield block


def _word_counts(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """How often each word of the vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known, total = shared.value, Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(filter(known.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*total], pa.string()), pa.array([*total.values()], pa.int64())], names=["word", "n"]
        )

    rows = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    return dict(map(tuple, rows))


def _by_rarest_word(block: dict, counts: dict[str, int]) -> dict[str, list]:
    """For each prefix word: its offset in the window, the window and the window's items."""
    index = defaultdict(list)
    for window, items in block.items():
        offset = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
        if counts.get(window[offset], 0):
            index[window[offset]].append((offset, [*window], sorted(items)))
    return dict(index)


def _finder(docs: DataFrame, index: dict[str, list]):
    """A column function: the word count of a text, word positions inside an occurring window, and item IDs."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("n_words long, hit_words array<int>, hit_items array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        index, rows = shared.value, []
        for text in texts:
            found = words(text)
            hit, items = set(), set()
            for i, word in enumerate(found):
                if word in index:
                    for offset, window, ids in index[word]:
                        start = i - offset
                        if 0 <= start <= len(found) - len(window) and found[start : start + len(window)] == window:
                            hit.update(range(start, start + len(window)))
                            items.update(ids)
            rows.append((len(found), sorted(hit), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hit_words", "hit_items"])

    return find


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 5_000_000) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions inside an occurring window) and ``hit_items`` (their IDs, sorted)."""
    found = None
    for block in chain(_blocks(benchmark, window, block_words), [None]):
        if block is None and found is not None:
            break
        block = block or {}
        counts = _word_counts(docs, {w for window_words in block for w in window_words}) if block else {}
        hits = (docs if found is None else found).withColumn("_hits", _finder(docs, _by_rarest_word(block, counts))("text"))
        if found is None:
            new = {c: F.col(f"_hits.{c}") for c in ("n_words", "hit_words", "hit_items")}
        else:
            new = {c: F.array_sort(F.array_union(c, f"_hits.{c}")) for c in ("hit_words", "hit_items")}
            path = work_dir(docs.sparkSession, "benchmark-hits")
            hits = hits.withColumns(new)
            hits.write.parquet(path)
            hits, new = docs.sparkSession.read.schema(hits.schema).parquet(path), {}
        found = hits.withColumns(new).drop("_hits")
    return found

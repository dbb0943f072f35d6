"""Toxicity by a chain of linear classifiers over hashed words.

A chain predicts its categories one after the other. Each classifier sees the
words of a text and the probabilities of all earlier categories. For training,
those come from models that did not see the document (out-of-fold predictions),
so later models learn from the errors that earlier ones make on new text.

Features are the distinct words of a whole text and their first four and five
letters, hashed to ``_BINS`` bins. The chain is fitted on at most ``sample``
labelled documents, drawn by a hash of their ID, and applied to all documents.

Texts without words get each category's base rate. Without labelled documents,
or with labels all alike, that rate is what the labels say, or 0. Documents
labelled several times count once for each label; repeated rows don't matter.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BINS = 1 << 20
_FOLDS = 4
_STEPS = 80
# Words that a classifier may weigh: in at least so many documents, and with a number of positive ones that is so many
# standard deviations from what chance gives. With a million bins, a lower bar lets chance words in.
_LEAST_DOCUMENTS, _TELLING = 3, 6.0
_WORDS = re.compile(r"\w+").findall


def features(text: str | None) -> np.ndarray:
    """Sorted bins of a text's words and word beginnings."""
    words = set(_WORDS((text or "").lower()))
    parts = words | {f"{w[:n]}-" for w in words for n in (4, 5) if len(w) > n}
    return np.unique(np.fromiter((zlib.crc32(p.encode()) % _BINS for p in parts), dtype=np.int32, count=len(parts)))


class _Texts:
    """Sparse rows: the bins of each text, one after the other."""

    def __init__(self, rows: Sequence[np.ndarray]):
        self.sizes = np.array([len(r) for r in rows], dtype=np.int64)
        self.bins = np.concatenate([*rows, np.empty(0, dtype=np.int32)]).astype(np.int64)
        self.row = np.repeat(np.arange(len(rows)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights=weights[self.bins], minlength=len(self.sizes))

    def some(self, rows: np.ndarray) -> _Texts:
        return _Texts([self.bins[a:b] for a, b in zip((np.cumsum(self.sizes) - self.sizes)[rows], np.cumsum(self.sizes)[rows])])


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Linear:
    """Logistic regression on the most telling bins and on earlier probabilities."""

    def __init__(self, texts: _Texts, earlier: np.ndarray, target: np.ndarray):
        positive = np.bincount(texts.bins, weights=target[texts.row], minlength=_BINS)
        total, rate = np.bincount(texts.bins, minlength=_BINS), target.mean() if len(target) else 0.0
        surprise = np.abs(positive - rate * total) / np.sqrt(rate * (1 - rate) * total + 1e-9)
        chosen = np.flatnonzero((surprise > _TELLING) & (total >= _LEAST_DOCUMENTS))
        place = np.full(_BINS, len(chosen))
        place[chosen] = np.arange(len(chosen))
        used = place[texts.bins] < len(chosen)
        bins, row = place[texts.bins][used], texts.row[used]
        self.bias, self.earlier = float(np.log((rate + 1e-4) / (1 - rate + 1e-4))), np.zeros(earlier.shape[1])
        # Start from each word's own log-odds, so that rare words count although few documents correct them.
        yes, no = positive[chosen] + 0.5, total[chosen] - positive[chosen] + 0.5
        weight = np.log(yes / no) - self.bias
        values = [weight, self.earlier, np.array([self.bias])]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for step in range(1, _STEPS + 1) if 0 < rate < 1 else ():
            z = np.bincount(row, weights=values[0][bins], minlength=len(target)) + earlier @ values[1] + values[2]
            error = (_probability(z) - target) / len(target)
            slopes = [np.bincount(bins, weights=error[row], minlength=len(chosen)) + 1e-5 * values[0], earlier.T @ error, np.array([error.sum()])]
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights = np.zeros(_BINS, dtype=np.float32)
        self.weights[chosen] = values[0]
        self.earlier, self.bias = values[1], float(values[2][0])

    def predict(self, texts: _Texts, earlier: np.ndarray) -> np.ndarray:
        return _probability(texts.sums(self.weights) + earlier @ self.earlier + self.bias)


def draw_labelled(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> DataFrame:
    """``docs`` joined with at most ``sample`` rows of ``labels``, drawn by a hash of ``doc_id``.

    The drawn rows are few and broadcast, so the texts stay where they are.
    """
    drawn = labels.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample)
    return docs.join(F.broadcast(drawn), "doc_id")


class ClassifierChain:
    """One classifier for each category, in order."""

    def __init__(self, categories: Sequence[str], texts: Sequence[np.ndarray], labels: np.ndarray):
        self.categories, self.models = [*categories], []
        rows, fold = _Texts(texts), np.arange(len(texts)) % _FOLDS
        earlier = np.empty((len(texts), 0))
        for k in range(len(self.categories)):
            target, unseen = labels[:, k].astype(float), np.zeros(len(texts))
            self.models.append(_Linear(rows, earlier, target))
            for f in range(_FOLDS) if k + 1 < len(self.categories) else ():
                train, test = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                model = _Linear(rows.some(train), earlier[train], target[train])
                unseen[test] = model.predict(rows.some(test), earlier[test])
            earlier = np.column_stack([earlier, unseen])

    @classmethod
    def fit(cls, labelled: DataFrame, categories: Sequence[str], sample: int = 8000) -> ClassifierChain:
        """Learn from ``doc_id``, ``text`` and one 0/1 column for each category; rows without a label are left out."""
        known = labelled.select("doc_id", "text", *categories).dropna(subset=[*categories])
        drawn = known.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample)

        def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())
                yield pa.RecordBatch.from_arrays([found, *batch.columns[1:]], names=["bins", *categories])

        rows = drawn.select("text", *(F.col(c).cast("int") for c in categories)).mapInArrow(bins, ", ".join(["bins binary", *(f"`{c}` int" for c in categories)])).collect()
        labels = np.array([[r[c] for c in categories] for r in rows]).reshape(len(rows), len(categories))
        return cls(categories, [np.frombuffer(r.bins, dtype=np.int32) for r in rows], labels)

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row for each text and one column for each category."""
        rows, earlier = _Texts([features(t) for t in texts]), np.empty((len(texts), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.predict(rows, earlier)])
        return earlier

    def predict(self, text: Column) -> Column:
        """A struct with the probability of each category for a string column."""
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf(", ".join(f"`{c}` double" for c in self.categories))
        def chain(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame(shared.value.probabilities(texts), columns=shared.value.categories)

        return chain(text)

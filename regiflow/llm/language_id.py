"""Language identification of texts that may mix languages.

Training counts letter trigrams per language over all labelled texts: A text is
lower-cased, every run of other characters becomes one space, and trigrams are
hashed to ``_BINS`` bins, which bounds the model at any corpus size. Each task
adds up its own counts before the shuffle.

A text to identify is cut into segments of ``_SEGMENT`` trigrams. Each language
gives every segment a likelihood, and expectation-maximisation estimates which
share of the text each language has. The set of languages grows one by one, as
long as the log-likelihood rises by more than the penalty for a further
language (half the logarithm of the number of segments, plus a constant that
ignores names and quotations). The largest share is the prediction and its
score.

A text that is null or has no letter is ``und`` with score 0, as is every text
when nothing is labelled. Rows are independent, so repeated rows don't matter;
languages that tie are ordered by name.
"""

from __future__ import annotations

import functools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BINS = 1 << 16
_SEGMENT = 40
_FURTHER_LANGUAGE = 12.0


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Every code point to itself if it is a letter, else to a space."""
    return np.array([c if chr(c).isalpha() else 32 for c in range(0x110000)], dtype=np.uint32)


def trigrams(text: str | None) -> np.ndarray:
    """Hash bins of a text's letter trigrams; empty if it has no letter."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le"), dtype=np.uint32)]
    spaces = codes == 32
    if spaces.all():
        return np.empty(0, dtype=np.int64)
    codes = codes[~(spaces & np.concatenate(([True], spaces[:-1])))]
    codes = np.concatenate(([32], codes, [32] if codes[-1] != 32 else [])).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:] * np.uint64(0x165667B19E3779F9)
    return ((mixed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(48)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = defaultdict(lambda: np.zeros(_BINS, dtype=np.int64))
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = trigrams(text.as_py())
            np.add.at(total[lang], found, 1) if len(found) < 1000 else total[lang].__iadd__(np.bincount(found, minlength=_BINS))
    for lang, counts in total.items():
        bins = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bins), pa.string()), pa.array(bins.astype(np.int32)), pa.array(counts[bins])],
            names=["lang", "bin", "n"],
        )


def _shares(likelihood: np.ndarray) -> tuple[int, float]:
    """The language with the largest share of a text, and the share.

    ``likelihood``: log-likelihood by language and segment.
    """

    def mixture(chosen: list[int]) -> tuple[float, np.ndarray]:
        part = likelihood[chosen]
        top = part.max(axis=0)
        part, share = np.exp(part - top), np.full(len(chosen), 1 / len(chosen))
        for _ in range(30):
            joint = share[:, None] * part
            new = (joint / joint.sum(axis=0)).mean(axis=1)
            done, share = np.abs(new - share).max() < 1e-4, new
            if done:
                break
        return float((np.log(share @ part) + top).sum()), share

    alone = likelihood.sum(axis=1)
    chosen, share = [int(alone.argmax())], np.ones(1)
    best, penalty = float(alone.max()), _FURTHER_LANGUAGE + 0.5 * np.log(likelihood.shape[1])
    best_by_segment = likelihood.max(axis=0).sum()
    # No mixture is likelier than the best language of every segment.
    while len(chosen) < len(likelihood) and best_by_segment - best > penalty:
        more = [(*mixture([*chosen, k]), k) for k in range(len(likelihood)) if k not in chosen]
        value, new_share, k = max(more, key=lambda x: x[0])
        if value - best <= penalty:
            break
        chosen, share, best = [*chosen, k], new_share, value
    top = int(share.argmax())
    return chosen[top], float(share[top])


class LanguageModel:
    """Letter-trigram likelihoods of each language."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages = languages
        self.log_probability = log_probability

    @classmethod
    def fit(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from all rows of ``lang`` and ``text`` whose ``lang`` is not null."""
        counts = labelled.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, bin int, n long")
        # At most _BINS rows a language.
        found = counts.groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
        languages = sorted(found["lang"].unique())
        table = np.zeros((len(languages), _BINS))
        table[found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), found["bin"]] = found["n"]
        table += 0.5
        return cls(languages, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share of the text, and that share."""
        found = trigrams(text)
        if not len(found) or not self.languages:
            return "und", 0.0
        likelihood = np.add.reduceat(self.log_probability[:, found], np.arange(0, len(found), _SEGMENT), axis=1).astype(float)
        language, share = _shares(likelihood)
        return self.languages[language], min(1.0, share)

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score`` for a string column."""
        from pyspark.sql import SparkSession

        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.pandas_udf("lang string, score double")
        def identify(texts: pd.Series) -> pd.DataFrame:
            model = shared.value
            return pd.DataFrame([model.identify(t) for t in texts], columns=["lang", "score"])

        # A filter on a deterministic column would be pushed below it and judge every text twice.
        return identify.asNondeterministic()(text)

"""Count the tokens of texts without writing the tokens.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each by
itself, so a text has as many tokens as its pre-tokens have together. Most
pre-tokens are among a few thousand frequent ones. Their lengths are worked out
once and broadcast as one compact table of bounded size; what is not in it is
encoded by the library in the task that meets it, and remembered there. So texts
are counted where they are read, and no pre-token is shuffled.

The frequent pre-tokens are found by a sketch over all texts. They decide how
fast a text is counted, never the result.

The library encodes a text as a whole if it holds one of the tokenizer's added
tokens (``<|endoftext|>``), which is then one token, or a character that Unicode
3.2 did not have, since two versions of Unicode may cut the text differently
there. Null and empty texts have no tokens. Rows are independent, so repeated
rows, empty tables and further columns don't matter.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# White space by Unicode's definition, and the split pattern of byte-level tokenizers, written for Java.
_SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT_PATTERN = (
    rf" ?\p{{L}}++|'(?:[stmd]|re|ve|ll)| ?\p{{N}}++| ?[^{_SPACE}\p{{L}}\p{{N}}]++|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]++"
)
# Pre-tokens that a worker remembers; it starts anew when they are this many.
_REMEMBERED = 500_000
_WHOLE = -1


def _settled(piece: str) -> bool:
    """Whether all versions of Unicode since 3.2 cut text alike around these characters."""
    return piece.isascii() or all(unicodedata.ucd_3_2_0.category(c) != "Cn" for c in piece)


class _Lengths(dict):
    """Number of tokens by pre-token; ``_WHOLE`` if its text must be encoded as a whole."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # A task has one core.
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def __missing__(self, piece: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        n = self[piece] = self.encoded(piece) if _settled(piece) else _WHOLE
        return n


@functools.lru_cache(maxsize=1)
def _lengths(tokenizer_json: str) -> _Lengths:
    """One tokenizer per worker process, kept from task to task."""
    return _Lengths(tokenizer_json)


def _count(pieces: pa.ListArray, whole: pa.BooleanArray, frequent: pa.Array, n_tokens: np.ndarray, lengths: _Lengths) -> pa.Array:
    flat = pieces.flatten()
    place = pc.index_in(flat, value_set=frequent)
    missed = place.is_null().to_numpy(zero_copy_only=False)
    counts = n_tokens[place.fill_null(0).to_numpy()]
    rare = flat.filter(pa.array(missed)).dictionary_encode()
    counts[missed] = np.array([lengths[p] for p in rare.dictionary.to_pylist()], np.int64)[rare.indices.to_numpy()]
    ends = np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())
    starts = np.append(0, ends[:-1])
    until, odd = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts == _WHOLE))
    totals = until[ends] - until[starts]
    for row in np.flatnonzero((odd[ends] > odd[starts]) | whole.fill_null(False).to_numpy(zero_copy_only=False)):
        totals[row] = lengths.encoded("".join(pieces[row].as_py()))
    return pa.array(totals, pa.int64())


def pre_tokens(text: Column) -> Column:
    """The pre-tokens of a string column; together they are the whole text."""
    return F.regexp_extract_all(text, F.lit(SPLIT_PATTERN), F.lit(0))


def frequent_pre_tokens(texts: DataFrame, text: str = "text", k: int = 8192) -> list[str]:
    """The ``k`` most frequent pre-tokens of all texts, nearly: a sketch of fixed size counts them in each task.

    Sketches are merged in two steps, so that no task merges those of all others.
    """
    pieces = texts.select((F.spark_partition_id() % 256).alias("part"), F.explode(pre_tokens(F.col(text))).alias("piece"))
    parts = pieces.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {4 * k})").alias("sketch"))
    # Grouped by a constant, since no sketches can't be merged.
    top = parts.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {4 * k})").alias("sketch")).select(F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top"))
    return [item.item for row in top.collect() for item in row.top]


class TokenCounter:
    """Counts tokens by one tokenizer file (``.json``, byte-level BPE) on the submitting machine, whose content is broadcast."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, frequent: list[str]):
        with open(tokenizer_path, encoding="utf-8") as file:
            content = file.read()
        self.added = [token["content"] for token in json.loads(content)["added_tokens"]]
        lengths = _lengths(content)
        known = [piece for piece in frequent if _settled(piece)] or [""]
        table = pa.array(known, pa.string()), np.array([lengths.encoded(piece) for piece in known], np.int64)
        self._shared = spark.sparkContext.broadcast((content, *table))

    @classmethod
    def fit(cls, texts: DataFrame, tokenizer_path: str, text: str = "text") -> TokenCounter:
        """A counter that holds the frequent pre-tokens of these texts ready."""
        return cls(texts.sparkSession, tokenizer_path, frequent_pre_tokens(texts, text))

    def count(self, text: Column) -> Column:
        """Number of tokens of a string column, without tokens that the tokenizer would put around a text."""
        shared = self._shared

        @F.arrow_udf("long")
        def n_tokens(pieces: pa.Array, whole: pa.Array) -> pa.Array:
            content, frequent, known = shared.value
            return _count(pieces, whole, frequent, known, _lengths(content))

        holds_added = functools.reduce(Column.__or__, (F.contains(text, F.lit(token)) for token in self.added), F.lit(False))
        return n_tokens(pre_tokens(text), holds_added)


def default_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

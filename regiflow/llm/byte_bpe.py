"""Byte-level BPE as a tree reduction, and its inverse.

A text is cut by the tokenizer's split pattern and each piece is encoded by
itself. A piece of up to ``_LEAF`` bytes merges its lowest-ranked pair until none
is left. A longer one is halved; the halves are encoded and joined by encoding
the tokens around the border again. A token sequence is the encoding of its
bytes exactly when every two neighbours, encoded alone, stay as they are. So a
join is final once the re-encoded window fits its neighbour on either side;
until then the window grows. A piece of a million letters thus costs about
n log n, where merging pair by pair over the whole piece would cost n squared.

Token IDs are held as little-endian unsigned 32-bit integers in one binary
value per text. Null text counts as empty and gives no IDs. Rows are
independent, so repeated rows, empty tables and further columns don't matter.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LEAF = 4
# A worker remembers encoded pieces of up to so many bytes; it starts anew when they are this many.
_SHORT, _REMEMBERED = 48, 600_000


class BytePairs:
    """Encodes pieces by a table from token bytes to ranks."""

    def __init__(self, rank_file: bytes):
        rows = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.leaf = functools.lru_cache(_REMEMBERED // 8)(self._merge)  # Short stretches recur in many pieces.
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}

    def _merge(self, piece: bytes) -> list[bytes]:
        """Merge the lowest-ranked neighbours, leftmost first, until no pair is a token."""
        if piece in self.ranks:
            return [piece]
        rank, none = self.ranks.get, len(self.ranks) + 1
        borders = [*range(len(piece) + 1)]
        pairs = [rank(piece[i : i + 2], none) for i in borders[:-2]]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            del pairs[i], borders[i + 1]
            if i:
                pairs[i - 1] = rank(piece[borders[i - 1] : borders[i + 1]], none)
            if i < len(pairs):
                pairs[i] = rank(piece[borders[i] : borders[i + 2]], none)
        return [piece[a:b] for a, b in zip(borders, borders[1:])]

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when they are neighbours."""
        return self.leaf(left + right) == [left, right]

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Encode the bytes of two encoded neighbours, changing only what lies around their border."""
        if not left or not right or self.fits(left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.leaf(b"".join(left[len(left) - a :] + right[:b]))
            left_fits = a == len(left) or self.fits(left[-a - 1], window[0])
            right_fits = b == len(right) or self.fits(window[-1], right[b])
            if left_fits and right_fits:
                return left[: len(left) - a] + window + right[b:]
            a, b = a if left_fits else 2 * a, b if right_fits else 2 * b

    def encode(self, piece: bytes) -> list[bytes]:
        if len(piece) <= _LEAF:
            return self.leaf(piece)
        if piece in self.ranks:
            return [piece]
        half = len(piece) // 2
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))

    def pack(self, piece: str) -> bytes:
        """The IDs of one piece as little-endian unsigned 32-bit integers."""
        return b"".join([self.packed[t] for t in self.encode(piece.encode())])


class _Pieces(dict):
    """Packed IDs by piece, worked out on first use."""

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs

    def __missing__(self, piece: str) -> bytes:
        ids = self.pairs.pack(piece)
        if len(piece) <= _SHORT:
            if len(self) >= _REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


@functools.lru_cache(maxsize=1)
def _loaded(rank_file: bytes) -> tuple[BytePairs, _Pieces]:
    """One table per worker process, kept from task to task."""
    pairs = BytePairs(rank_file)
    return pairs, _Pieces(pairs)


def _concatenate(parts: list[bytes]) -> bytes:
    """Concatenation is associative, so the bytes of the leaves join directly into those of the root."""
    return b"".join(parts)


def _encode_all(texts: pd.Series, rank_file: bytes, pattern: str) -> pd.Series:
    split, piece = regex.compile(pattern).findall, _loaded(rank_file)[1].__getitem__
    return pd.Series([_concatenate([*map(piece, split(t))]) if t else b"" for t in texts], dtype=object)


def _decode_all(ids: pd.Series, rank_file: bytes) -> pd.Series:
    token = _loaded(rank_file)[0].tokens.__getitem__
    return pd.Series([_concatenate([*map(token, np.frombuffer(p or b"", "<u4").tolist())]) for p in ids], dtype=object)


class ByteBpe:
    """Column functions for one vocabulary.

    ``rank_path`` names a rank file (base64 token and rank a line) on the
    submitting machine; its content, under a megabyte, is broadcast.
    """

    def __init__(self, spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
        with open(rank_path, "rb") as file:
            self._file = spark.sparkContext.broadcast(file.read())
        self._pattern = pattern

    def encode(self, text: Column) -> Column:
        """Token IDs of a string column, as a binary value of 4 bytes each."""
        file, pattern = self._file, self._pattern

        @F.pandas_udf("binary")
        def ids(texts: pd.Series) -> pd.Series:
            return _encode_all(texts, file.value, pattern)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a binary column of token IDs stands for."""
        file = self._file

        @F.pandas_udf("binary")
        def text(packed: pd.Series) -> pd.Series:
            return _decode_all(packed, file.value)

        return text(ids)

    def round_trip(self, text: Column) -> Column:
        """A struct of ``ids`` and the bytes ``decoded`` from them, in one pass that needs one worker process a task."""
        file, pattern = self._file, self._pattern

        @F.pandas_udf("ids binary, decoded binary")
        def both(texts: pd.Series) -> pd.DataFrame:
            ids = _encode_all(texts, file.value, pattern)
            return pd.DataFrame({"ids": ids, "decoded": _decode_all(ids, file.value)})

        return both(text)


def default_rank_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

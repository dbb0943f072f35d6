"""Group spelling variants: link each word to the far more frequent word that is one edit away.

Two words are near if one inserted, deleted or replaced character turns one into
the other. A word's form is its most frequent near word, if that is at least
``ratio`` times as frequent; following forms to the end gives its root.

Near words are found by Bloom-guided neighbourhoods. The vocabulary is put into
one blocked Bloom filter for each word length, and the filters are broadcast. Tasks
generate the edits of each word and ask the filter of the edit's length. Only
edits that it may hold are shuffled, to a join with the vocabulary that removes
its errors. Only deletions and replacements by a later character are generated;
the other edits are the same pairs seen from the other side.

The filters take 24 bits a word and ``_MOST_BYTES`` at most. Beyond some twenty million
words they err more often, which costs shuffle, never a pair.

A word has at most one near word for each position and character, so no join key
is hot, however frequent a word is. Null texts have no words. Repeated rows count
each time. Words of equal frequency are told apart by code-point order. Empty
tables give no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiflow.session import work_dir

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of this length and more share a filter.
_LONGEST = 48
_MOST_BYTES = 64 << 20
_BITS_A_WORD = 24
_EDITS_A_STEP = 2_000_000

# The hash of a word is the sum of its characters' codes times powers of an odd number,
# so the hash of an edited word follows from that of the word.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _codes(characters: np.ndarray) -> np.ndarray:
    return _mixed(characters.astype(np.uint64) + np.uint64(1))


def _characters(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


class _Filters:
    """Where each word length has its blocks of 64 bits, and which bits a hash sets."""

    def __init__(self, n_words: dict[int, int]):
        total = sum(n_words.values())
        share = min(_BITS_A_WORD * total, 8 * _MOST_BYTES) / 64 / max(total, 1)
        self.sizes = np.array([math.ceil(n_words.get(length, 0) * share) for length in range(_LONGEST + 1)], np.uint64)
        self.starts = np.cumsum(self.sizes, dtype=np.uint64) - self.sizes
        self.blocks = np.zeros(int(self.sizes.sum()), np.uint64)

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of each hash."""
        mixed, shard = _mixed(hashes), min(length, _LONGEST)
        block = self.starts[shard] + ((mixed >> np.uint64(32)) * self.sizes[shard] >> np.uint64(32))
        bits = np.zeros_like(mixed)
        for shift in range(0, 30, 6):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return block, bits

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if not self.sizes[min(length, _LONGEST)]:
            return np.zeros(hashes.shape, bool)
        block, bits = self.place(hashes, length)
        return self.blocks[block] & bits == bits


def _by_length(words: list[str]) -> dict[int, list[str]]:
    found = {}
    for word in words:
        found.setdefault(len(word), []).append(word)
    return found


def _filled(vocabulary: DataFrame) -> _Filters:
    """Filters that hold the whole vocabulary; tasks work out the bits, and equal blocks are merged before they are sent on."""
    shard = F.least(F.length("word"), F.lit(_LONGEST)).alias("shard")
    filters = _Filters(dict(vocabulary.groupBy(shard).count().collect()))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words in _by_length(batch.column(0).to_pylist()).items():
                placed = filters.place((_codes(_characters(words, length)) * _powers(length)).sum(axis=1, dtype=np.uint64), length)
                yield pa.RecordBatch.from_arrays([pa.array(p.view(np.int64)) for p in placed], names=["block", "bits"])

    merged = vocabulary.select("word").mapInArrow(bits, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[merged.column("block").to_numpy()] = merged.column("bits").to_numpy().view(np.uint64)
    return filters


def _edits(words: list[str], length: int, letters: np.ndarray, filters: _Filters) -> Iterator[tuple[str, str]]:
    """Each of some words of one length with those of its edits that the vocabulary may hold."""
    characters, powers = _characters(words, length), _powers(length)
    codes, letter_codes = _codes(characters), _codes(letters)
    terms = codes * powers
    until = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = until[:, -1:]
    # Deleting any of several equal neighbours gives the same word.
    differs = np.ones(characters.shape, bool)
    differs[:, 1:] = characters[:, 1:] != characters[:, :-1]
    shorter = until - terms + (whole - until) * _INVERSE
    for row, at in zip(*np.nonzero(differs & filters.may_hold(shorter, length - 1))):
        yield words[row], words[row][:at] + words[row][at + 1 :]
    step = max(1, _EDITS_A_STEP // (len(words) * len(letters)))
    for start in range(0, length, step):
        part = slice(start, start + step)
        row, at, letter = np.nonzero(letters > characters[:, part, None])
        at += start
        held = filters.may_hold(whole[row, 0] + (letter_codes[letter] - codes[row, at]) * powers[at], length)
        for r, a, c in zip(row[held], at[held], letters[letter[held]]):
            yield words[r], words[r][:a] + chr(c) + words[r][a + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of near words among ``word``, both ways round: ``word``, ``near`` and its frequency ``near_n``."""
    spark = vocabulary.sparkSession
    letters = np.array(sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("c")).where("c <> ''").distinct().collect()), np.uint32)
    filters = spark.sparkContext.broadcast(_filled(vocabulary))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frequency = dict(zip(*(c.to_pylist() for c in batch.columns)))
            for length, words in _by_length(list(frequency)).items():
                for start in range(0, len(words), 1000):
                    pairs = list(_edits(words[start : start + 1000], length, letters, filters.value))
                    if pairs:
                        word, edit = zip(*pairs)
                        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array([frequency[w] for w in word], pa.int64()), pa.array(edit)], names=["a", "a_n", "b"])

    candidates = vocabulary.select("word", "n").mapInArrow(probe, "a string, a_n long, b string")
    pairs = candidates.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b")
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def letter_runs(docs: DataFrame) -> DataFrame:
    """Each maximal run of Latin letters in ``text`` as a row of ``doc_id`` and ``run``, with A-Z lower-cased."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run")).withColumn("run", F.translate("run", _UPPER, _LOWER))


def spelling_variants(runs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per distinct ``run`` of enough characters and occurrences.

    ``word``; its ``form`` (null if it has none) and ``root`` (the word itself if it has no form); its
    frequency ``n``; the number of near words ``n_near``; the form's frequency ``form_n``.
    """
    spark, folder = runs.sparkSession, work_dir(runs.sparkSession, "spelling")

    def stored(frame: DataFrame, name: str, schema: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    counted = runs.where(F.length("run") >= min_chars).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    vocabulary = stored(counted, "vocabulary", "word string, n long")
    nearest = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    follows = -F.col("best.n") >= ratio * F.col("n")
    words = stored(
        vocabulary.join(nearest, "word", "left").select(
            "word", F.when(follows, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(follows, -F.col("best.n")).alias("form_n")
        ),
        "words", "word string, form string, n long, n_near long, form_n long",
    )

    # Frequencies grow with each step by the ratio, which bounds the steps; every pass doubles those already taken.
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.floor(math.log(most, ratio))) if ratio > 1 else vocabulary.count()
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    for i in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{i}", "word string, root string")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

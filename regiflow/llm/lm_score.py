"""Score texts by a word-bigram language model with deleted interpolation.

A text is its words (A-Z lower-cased, separated by ASCII white space) and one
end token; the end also serves as the context of the first word. A word's
probability mixes three estimates: the maximum-likelihood bigram and unigram,
and a uniform share for words never seen. How much each counts depends on how
often the context was seen: contexts fall into buckets by the logarithm of
their frequency, and expectation-maximisation learns each bucket's weights.
It does so on a held-out fold of the training documents, with the counts of the
other training documents only, so what a document repeats is not known beforehand.
If the fold leaves no other documents, the three count equally.

Counts cover all training documents. Documents are dealt into blocks of bounded
size. A block sends every distinct word and word pair once, as a hashed key with
its count, to the part of the key range that the key belongs to. Each part adds
up the counts and answers the blocks that asked. Documents of the fold have blocks of
their own, which also get the fold's own counts, to take off the totals. So the most frequent word
takes one entry a block, no table of counts has to fit in one place, and texts
travel once.

Null text is empty: one end token. Repeated rows count each time. A document
without an ID trains the model. With nothing to learn from, all counts are 0
and every token has the uniform probability 1.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiflow.session import work_dir

_END = np.uint64(0x5DEECE66D1CE4E5B)
_BUCKETS = 20
_ROUNDS = 12


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers byte by byte, so that the zeros of small ones compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(kind)[:, 0]


def _squeeze(values: np.ndarray) -> bytes:
    """Packed integers for the shuffle, whose own compression makes little of small counts."""
    return zstandard.compress(_pack(values), 1)


def _expand(squeezed: bytes, kind: type) -> np.ndarray:
    return _unpack(zstandard.decompress(squeezed), kind)


def _keys(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of all pairs with the word before, and the tokens of each text."""
    hashes, sizes = [], []
    for text in texts:
        words = (text.as_py() or "").encode().lower().split()
        hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
        hashes.append([_END])
        sizes.append(len(words) + 1)
    words = np.concatenate(hashes).astype(np.uint64, copy=False)
    before = np.concatenate(([_END], words[:-1]))
    pairs = (before ^ (before >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + words
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    # The last bit tells words from pairs. A pair keeps 48 bits, which take less room in the shuffle:
    # of ten billion distinct pairs, one in 28,000 shares its key with another.
    return np.concatenate((words | np.uint64(1), pairs & ~np.uint64(0xFFFF))), np.array(sizes)


def _ask(n_parts: int):
    """Distinct keys of a block with their training counts, one row for each part of the key range."""
    width = np.uint64((1 << 64) // n_parts + 1)

    def ask(block: pa.Table) -> pa.Table:
        keys, sizes = _keys(block.column("text"))
        trains = np.tile(np.repeat(block.column("trains").to_numpy(), sizes), 2)
        distinct, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, weights=trains).astype(np.int64)
        parts, starts = np.unique(distinct // width, return_index=True)
        ends = np.append(starts[1:], len(distinct))
        # Keys are sorted, so the steps between them are smaller.
        steps = [_squeeze(np.diff(distinct[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)]
        return pa.table({
            "block": pa.array([block.column("block")[0].as_py()] * len(parts), pa.int64()),
            "part": pa.array(parts.astype(np.int64)),
            "fold": pa.array([block.column("fold")[0].as_py()] * len(parts), pa.int32()),
            "steps": pa.array(steps, pa.binary()),
            "counts": pa.array([_squeeze(counts[a:b]) for a, b in zip(starts, ends)], pa.binary()),
        })

    return ask


def _answer(part: pa.Table) -> pa.Table:
    """Add up the counts of each key over all blocks, and give every block the totals of its keys; those of the fold also get the fold's own counts."""
    keys = [np.cumsum(_expand(s.as_py(), np.uint64), dtype=np.uint64) for s in part.column("steps")]
    counts = np.concatenate([_expand(c.as_py(), np.int64) for c in part.column("counts")])
    sizes, fold = [len(k) for k in keys], part.column("fold").to_numpy()
    ends = np.cumsum(sizes)[:-1]
    place = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(place, weights=counts).astype(np.int64)[place]
    in_fold = np.bincount(place, weights=counts * np.repeat(fold, sizes)).astype(np.int64)[place]
    return pa.table({
        "block": part.column("block"),
        "part": part.column("part"),
        "totals": pa.array([_squeeze(t) for t in np.split(totals, ends)], pa.binary()),
        "in_fold": pa.array([_squeeze(t) if f else None for t, f in zip(np.split(in_fold, ends), fold)], pa.binary()),
    })


def _attach(block: pa.Table, answers: pa.Table) -> pa.Table:
    """For each document the training counts of its words, and of its words after the word before, both compressed;
    for those of the fold also the fold's own counts.

    ``distinct`` adds up to the number of distinct words over all training documents.
    """
    keys, sizes = _keys(block.column("text"))
    place, ends, answers = np.unique(keys, return_inverse=True)[1], np.cumsum(sizes)[:-1], answers.sort_by("part")

    def by_document(column: str) -> list[list[np.ndarray]]:
        found = np.concatenate([_expand(t.as_py(), np.int64) for t in answers.column(column)])[place]
        return [np.split(half, ends) for half in np.split(found, 2)]

    compress = lambda half: pa.array([zlib.compress(_pack(c), 1) for c in half], pa.binary())
    words, pairs = by_document("totals")
    packed = [compress(words), compress(pairs)]
    packed += map(compress, by_document("in_fold")) if block.column("fold")[0].as_py() else [pa.nulls(len(sizes), pa.binary())] * 2
    distinct = [float((1 / np.maximum(c, 1)).sum()) for c in words]
    columns = [block.column(c) for c in ("doc_id", "trains", "fold")]
    names = ["doc_id", "trains", "fold", "n_tokens", "distinct", "counts", "pair_counts", "fold_counts", "fold_pair_counts"]
    return pa.table([*columns, pa.array(sizes, pa.int64()), pa.array(distinct), *packed], names=names)


def _counts(packed: bytes) -> np.ndarray:
    return _unpack(zlib.decompress(packed), np.int64)


def _estimates(counts: np.ndarray, pairs: np.ndarray, ends: int, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Context bucket of each token, and its bigram, unigram and uniform estimate."""
    context = np.concatenate(([ends], counts[:-1]))
    bucket = np.minimum(np.log2(context + 1).astype(int), _BUCKETS - 1)
    bigram = pairs / np.maximum(context, 1)
    unigram = counts / max(total, 1)
    return bucket, np.stack((bigram, unigram, np.full(len(counts), 1 / (distinct + 1))))


def _learn_weights(held_out: DataFrame, ends: int, total: int, distinct: int) -> np.ndarray:
    """Expectation-maximisation of the three weights of each bucket; a pass returns one row a bucket.

    ``ends`` and ``total`` count the training documents outside the fold; ``distinct`` is the size of the whole vocabulary.
    """
    weights = np.full((3, _BUCKETS), 1 / 3)
    if not total:
        return weights

    def expect(batches):
        expected = np.zeros((3, _BUCKETS))
        for batch in batches:
            for packed in zip(*(c.to_pylist() for c in batch.columns)):
                counts, pairs, fold_counts, fold_pairs = map(_counts, packed)
                bucket, estimates = _estimates(counts - fold_counts, pairs - fold_pairs, ends, total, distinct)
                share = weights[:, bucket] * estimates
                share /= share.sum(axis=0)
                for k in range(3):
                    expected[k] += np.bincount(bucket, weights=share[k], minlength=_BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BUCKETS)), *map(pa.array, expected)], names=["bucket", "w0", "w1", "w2"])

    for _ in range(_ROUNDS):
        passed = held_out.select("counts", "pair_counts", "fold_counts", "fold_pair_counts").mapInArrow(expect, "bucket long, w0 double, w1 double, w2 double")
        expected = np.full((3, _BUCKETS), 1e-3)  # A bucket without tokens keeps equal weights.
        for row in passed.groupBy("bucket").agg(*(F.sum(f"w{k}") for k in range(3))).collect():
            expected[:, row[0]] += row[1:]
        before, weights = weights, expected / expected.sum(axis=0)
        if np.abs(weights - before).max() < 1e-3:
            break
    return weights


def score_texts(docs: DataFrame, trains: Column, fold: Column, block_bytes: int = 4_000_000) -> DataFrame:
    """One row per document: ``doc_id``, ``trains``, token counts, ``base_score`` and ``score``, both log10 probabilities.

    ``trains``: whether the model learns from the document. ``fold``: whether
    a training document also serves to learn the weights. ``base_score`` is that
    of an add-0.1 unigram model.
    """
    spark = docs.sparkSession
    trains = F.coalesce(trains, F.lit(True))
    fold = trains & F.coalesce(fold, F.lit(False))
    size = F.octet_length("text")
    n_fold, n_others = ((x or 0) // block_bytes + 1 for x in docs.agg(F.sum(F.when(fold, size)), F.sum(F.when(~fold, size))).first())
    n_blocks = n_fold + n_others
    # The position in the scan spreads repeated rows as well.
    place = F.xxhash64(F.monotonically_increasing_id())
    block = F.when(fold, F.pmod(place, F.lit(n_fold)) + n_others).otherwise(F.pmod(place, F.lit(n_others)))
    dealt = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text",
        trains.cast("int").alias("trains"), fold.cast("int").alias("fold"), block.alias("block"),
    )
    asked = dealt.groupBy("block").applyInArrow(_ask(n_blocks), "block long, part long, fold int, steps binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer, "block long, part long, totals binary, in_fold binary")
    schema = "doc_id long, trains int, fold int, n_tokens long, distinct double, counts binary, pair_counts binary, fold_counts binary, fold_pair_counts binary"
    path = work_dir(spark, "token-counts")
    dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_attach, schema).write.parquet(path)
    counted = spark.read.schema(schema).parquet(path)

    ends, total, distinct = (x or 0 for x in counted.where("trains = 1").agg(F.count("*"), F.sum("n_tokens"), F.sum("distinct")).first())
    distinct = round(distinct)
    other_ends, other_total = (x or 0 for x in counted.where("trains = 1 and fold = 0").agg(F.count("*"), F.sum("n_tokens")).first())
    weights = _learn_weights(counted.where("fold = 1"), other_ends, other_total, distinct)

    @F.pandas_udf("n_known long, base_score double, score double")
    def score(counts: pd.Series, pairs: pd.Series) -> pd.DataFrame:
        rows = []
        for c, p in zip(map(_counts, counts), map(_counts, pairs)):
            bucket, estimates = _estimates(c, p, ends, total, distinct)
            base = np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))).sum()
            rows.append(((c > 0).sum(), base, np.log10((weights[:, bucket] * estimates).sum(axis=0)).sum()))
        return pd.DataFrame(rows, columns=["n_known", "base_score", "score"])

    scored = counted.select("doc_id", "trains", "n_tokens", score("counts", "pair_counts").alias("s"))
    return scored.select("doc_id", (F.col("trains") == 1).alias("trains"), "n_tokens", "s.n_known", F.lit(total).cast("long").alias("train_tokens"), "s.base_score", "s.score")

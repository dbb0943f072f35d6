"""Documents whose word shingles are alike: a set similarity join along chosen paths.

A document is the set of its runs of ``_SHINGLE`` words (lower case, without
punctuation; a shorter text is one run). Two documents are linked when the
Jaccard similarity of their sets reaches the threshold, 0.8 unless given.

1. Equal sets are joined to one by a fingerprint, so exact copies cost nothing
   further, however many there are.
2. Each set is embedded in ``_COORDINATES`` min-hash tokens. A node of the search
   holds the sets that share the tokens on its path. Every set starts on several
   paths of one token; nodes of up to ``node_size`` sets are compared by brute
   force, larger ones are split again by tokens that the path samples. Nodes that
   do not get small (large groups of near copies) are compared in blocks.
   The number of paths follows from ``_RECALL``: a pair at the threshold is missed
   with at most the remaining probability, even if all its nodes are split
   ``_SPLITS`` times, and the lenient comparison of tokens included. This holds for
   thresholds from 0.6; below, all tokens start a path and more pairs are missed.
3. The search compares min-hash tokens leniently and only gathers candidate
   groups. Within each group, all pairs of whole shingle sets are compared
   exactly, in blocks of bounded size, for the links and their number.

No step expands a group into its pairs: blocks return one row per set, with its
number of links and one linked set. Connected sets form a class.

Texts without words are linked to nothing, unless equal ones are asked for:
``drop_near_duplicates`` keeps one of those that differ in white space only, so
one empty text of all. Rows repeated in full count as copies
of each other. A missing ``doc_id`` comes after all others. An empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiflow.llm.rows import LAST, with_identity
from regiflow.operators.components import components
from regiflow.session import work_dir

_SHINGLE = 5
_COORDINATES = 64
_RECALL = 0.9999
_SPLITS = 3
# How often a split follows a second token. More of them need fewer first paths, but multiply the rows of crowded nodes.
_SECOND = 0.5
_SALTS = 16
_WORDS = re.compile(r"\w+").findall
_MIX = np.random.default_rng(20).integers(0, 1 << 63, size=_COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles."""
    found = _WORDS((text or "").lower())
    if not found:
        return np.empty(0, dtype=np.uint64)
    words = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in found), dtype=np.uint64, count=len(found))
    width = min(_SHINGLE, len(words))
    mixed = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i : len(words) - width + 1 + i]) * _GOLDEN
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _min_hashes(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    return np.array([((found ^ (found >> np.uint64(31))) * m).min() for m in _MIX], dtype=np.uint64)


def search_effort(threshold: float) -> tuple[int, float]:
    """The number of first paths, and the share of tokens in which sets must agree, that give ``_RECALL`` at the threshold."""
    shares = np.arange(_COORDINATES + 1) / _COORDINATES
    odds = np.array([comb(_COORDINATES, k) * threshold**k * (1 - threshold) ** (_COORDINATES - k) for k in range(_COORDINATES + 1)])
    # Half of the misses may come from the comparison of tokens, the rest from the search.
    least = int(np.searchsorted(np.cumsum(odds), (1 - _RECALL) / 2))
    lost = np.zeros(len(shares))
    for _ in range(_SPLITS):
        apart = 1 - shares + shares * lost
        lost = (1 - _SECOND) * apart + _SECOND * apart**2
    apart = 1 - shares + shares * lost
    missed = lambda runs: odds[:least].sum() + (odds * apart**runs)[least:].sum()
    return next((runs for runs in range(1, _COORDINATES) if missed(runs) <= 1 - _RECALL), _COORDINATES), least / _COORDINATES


def _fingerprint(content: bytes) -> list[int]:
    return np.frombuffer(xxhash.xxh3_128_digest(content), dtype=np.int64).tolist()


def _describe(runs: int, wordless: bool):
    """Fingerprint, first path tokens and embedding of every text that has words; with ``wordless``, a fingerprint of the others too."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                found = shingles(text.as_py())
                if len(found):
                    hashes = _min_hashes(found)
                    paths = (hashes[:runs] ^ np.arange(1, runs + 1, dtype=np.uint64) * _GOLDEN).view(np.int64)
                    rows.append((doc, key, *_fingerprint(found.tobytes()), paths.tolist(), (hashes >> np.uint64(40)).astype(np.uint16).tobytes()))
                elif wordless:
                    rows.append((doc, key, *_fingerprint(" ".join((text.as_py() or "").split()).encode()), None, None))
                else:
                    rows.append((doc, key, None, None, None, None))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "text_key", "f1", "f2", "paths", "tokens"]
            )

    return describe


def _groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[pa.Table]:
    """Runs of two or more rows with equal first ``n_keys`` columns (long), from sorted batches."""
    open_rows, open_key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(n_keys)])
        starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
        ends = np.append(starts[1:], batch.num_rows)
        # Single rows inside a batch have no partner; the first and last run may go on in a neighbour batch.
        for n in np.flatnonzero((ends - starts > 1) | (starts == 0) | (ends == batch.num_rows)):
            key, part = tuple(keys[:, starts[n]].tolist()), batch.slice(starts[n], ends[n] - starts[n])
            if key != open_key:
                if sum(p.num_rows for p in open_rows) > 1:
                    yield pa.Table.from_batches(open_rows)
                open_rows, open_key = [], key
            open_rows.append(part)
    if sum(p.num_rows for p in open_rows) > 1:
        yield pa.Table.from_batches(open_rows)


def _trees(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each item's component; a component of equals takes one comparison an item."""
    root, left = np.arange(n), np.arange(n)
    while len(left):
        start, left = left[0], left[1:]
        frontier = [start]
        while frontier and len(left):
            linked = alike(frontier.pop(), left)
            frontier.extend(new := left[linked])
            root[new] = start
            left = left[~linked]
    return root


def _compare_tokens(least: float):
    """Link sets of each node whose min-hash tokens agree in at least the share ``least``."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node in _groups(batches, 3):
            ids, at = np.unique(node.column("id").to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            tokens = np.frombuffer(b"".join(node.column("tokens").take(at).to_pylist()), dtype=np.uint16).reshape(len(ids), -1)
            root = _trees(len(ids), lambda i, rest: (tokens[rest] == tokens[i]).mean(axis=1) >= least)
            linked = root != np.arange(len(ids))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], names=["a", "b"])

    return links


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    same = tokens[1:] == tokens[:-1]
    common = np.concatenate(([False], same)) | np.concatenate((same, [False]))  # Tokens of one set alone add nothing.
    tokens, owner = tokens[common], owner[common]
    n = np.cumsum(np.concatenate(([0], tokens[1:] != tokens[:-1])))[: len(tokens)]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, int(n[-1]) + 1 if len(n) else 0, 4096):
        low, high = np.searchsorted(n, [start, start + 4096])
        present = np.zeros((len(sets), 4096), dtype=np.float32)
        present[owner[low:high], n[low:high] - start] = 1
        shared += present @ present.T
    return shared


def _compare_sets(threshold: float):
    """Exact links within each pair of blocks: per set, the documents linked and one linked set."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            ids, at = np.unique(group.column("id").to_numpy(), return_index=True)
            if len(ids) < 2:
                continue
            group = group.take(at)
            block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
            sets = [shingles(t.as_py()) for t in group.column("text")]
            sizes, shared = np.array([len(s) for s in sets]), _overlaps(sets)
            linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
            np.fill_diagonal(linked, False)
            if group.column("k2")[0] != group.column("k3")[0]:
                linked &= block[:, None] != block[None, :]  # The rest is counted within its own block.
            root = _trees(len(ids), lambda i, rest: linked[i, rest])
            rows = linked.any(axis=1)
            if rows.any():
                columns = [ids[rows], ids[root[rows]], (linked @ copies)[rows].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "n"])

    return links


def _pairs_of_blocks(rows: DataFrame, size, most: int) -> DataFrame:
    """Deal each node ``k1`` into blocks and each row to all pairs of blocks (``k2``, ``k3``) that hold its own.

    ``size``: what a row counts towards ``most``, the size of a block.
    """
    blocks = rows.groupBy("k1").agg(F.ceil(F.sum(size) / most).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "k1").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return dealt.select("*", other).select(
        "k1", F.least("block", "other").alias("k2"), F.greatest("block", "other").alias("k3"), *(c for c in dealt.columns if c not in ("k1", "blocks"))
    )


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("k1", "k2", "k3").sortWithinPartitions("k1", "k2", "k3")


def _candidates(sets: DataFrame, least: float, node_size: int) -> DataFrame:
    """Links ``a``-``b`` that connect all sets which some node of the search found alike."""
    spark, found = sets.sparkSession, None
    nodes = sets.select(F.explode("paths").alias("k1"), "id", "tokens")
    for depth in range(_SPLITS + 1):
        crowded = nodes.groupBy("k1").count().where(F.col("count") > node_size).select("k1")
        path = work_dir(spark, "crowded-nodes")
        crowded.write.parquet(path)
        crowded = spark.read.schema("k1 long").parquet(path)
        any_left = not crowded.isEmpty()
        small = nodes.join(crowded, "k1", "left_anti") if any_left else nodes
        links = _together(small.select("k1", F.lit(0).alias("k2"), F.lit(0).alias("k3"), "id", "tokens")).mapInArrow(_compare_tokens(least), "a long, b long")
        found = links if found is None else found.unionByName(links)
        if not any_left:
            return found
        nodes = nodes.join(crowded, "k1", "left_semi")
        if depth < _SPLITS:
            # The path samples one token, and in the share ``_SECOND`` of the cases another.
            draw = F.xxhash64("k1", F.lit(depth))
            picks = F.when(F.pmod(draw, F.lit(1000)) < 1000 * _SECOND, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
            nodes = nodes.select("k1", "id", "tokens", F.explode(picks).alias("pick")).withColumn("at", F.pmod(F.xxhash64("k1", "pick"), F.lit(_COORDINATES)).cast("int"))
            nodes = nodes.select(F.xxhash64("k1", "at", F.expr("substring(tokens, 2 * at + 1, 2)")).alias("k1"), "id", "tokens")
    blocks = _pairs_of_blocks(nodes, F.lit(1), node_size).select("k1", "k2", "k3", "id", "tokens")
    return found.unionByName(_together(blocks).mapInArrow(_compare_tokens(least), "a long, b long"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, node_size: int = 4096, block_bytes: int = 8_000_000, wordless: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links`` and ``text_key``.

    ``class_id`` is the smallest ``doc_id`` of the document's class, and
    ``n_links`` the number of other documents linked to it directly. ``wordless``:
    whether equal texts without words are linked too.
    """
    spark = docs.sparkSession
    runs, least = search_effort(threshold)
    texts = with_identity(docs.select("doc_id", "text")).select("_doc", "_text_key", "text")
    schema = "doc long, text_key long, f1 long, f2 long, paths array<long>, tokens binary"
    path = work_dir(spark, "shingle-sets")
    texts.mapInArrow(_describe(runs, wordless), schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.schema(f"{schema}, row long").parquet(path)

    path = work_dir(spark, "distinct-sets")
    rows.where("f1 is not null").groupBy("f1", "f2").agg(
        F.min("row").alias("id"), F.min("doc").alias("first_doc"), F.count("*").alias("copies"), F.any_value("paths").alias("paths"), F.any_value("tokens").alias("tokens")
    ).write.parquet(path)
    sets = spark.read.schema("f1 long, f2 long, id long, first_doc long, copies long, paths array<long>, tokens binary").parquet(path)

    groups = components(_candidates(sets, least, node_size))
    groups = groups.unionByName(groups.select(F.col("b").alias("a"), "b").distinct())
    members = groups.join(sets.select("id", "copies"), F.col("a") == F.col("id")).join(rows.select(F.col("row").alias("id"), "doc", "text_key"), "id")
    members = members.select(F.col("b").alias("k1"), "id", "copies", F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"))
    first = F.row_number().over(Window.partitionBy("_doc", "_text_key").orderBy("_doc"))
    members = members.join(texts, ["_doc", "_text_key"]).withColumn("nth", first).where("nth = 1").drop("_doc", "_text_key", "nth")
    path = work_dir(spark, "near-duplicate-groups")
    members.write.parquet(path)
    members = spark.read.schema("k1 long, id long, copies long, text string").parquet(path)
    # A block is bounded by its text and by its number of sets.
    blocks = _pairs_of_blocks(members, F.greatest(F.octet_length("text"), F.lit(block_bytes // 1000)), block_bytes)
    path = work_dir(spark, "near-duplicate-links")
    _together(blocks.select("k1", "k2", "k3", "id", "block", "copies", "text")).mapInArrow(_compare_sets(threshold), "a long, b long, n long").write.parquet(path)
    links = spark.read.schema("a long, b long, n long").parquet(path)

    classes = components(links.select("a", "b")).select(F.col("a").alias("id"), F.col("b").alias("root"))
    classes = classes.unionByName(classes.select(F.col("root").alias("id"), "root").distinct()).join(sets.select("id", "first_doc"), "id")
    # One class may hold a third of all sets, so each class is dealt over several keys.
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long"))).alias("salt")
    least = classes.groupBy("root").agg(F.min("first_doc").alias("class_doc")).select("*", salts)
    classes = classes.select("id", "root", F.pmod(F.xxhash64("id"), F.lit(_SALTS)).alias("salt")).join(least, ["root", "salt"]).select("id", "class_doc")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = sets.select("f1", "f2", "id", "first_doc", "copies").join(classes, "id", "left").join(counts, "id", "left")
    named = named.select("f1", "f2", F.coalesce("class_doc", "first_doc").alias("class_doc"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    doc = lambda c: F.when(F.col(c) != LAST, F.col(c))
    return rows.select("doc", "text_key", "f1", "f2").join(named, ["f1", "f2"], "left").select(
        doc("doc").alias("doc_id"), F.coalesce(doc("class_doc"), doc("doc")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "text_key"
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest ``doc_id``, once."""
    found = near_duplicates(docs, threshold, wordless=True).where("class_id <=> doc_id")
    keep = found.select(F.coalesce("doc_id", F.lit(LAST)).alias("_doc"), F.col("text_key").alias("_text_key")).distinct()
    kept = with_identity(docs).join(keep, ["_doc", "_text_key"], "left_semi")
    # Rows repeated in full already lie together.
    first = F.row_number().over(Window.partitionBy("_doc", "_text_key").orderBy("_doc"))
    return kept.withColumn("_nth", first).where("_nth = 1").select(*docs.columns)

"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node of depth d stands for one sequence of d turns, and its members are the
conversations that begin with it. The trie is found by truncation peeling, from
the deepest nodes up: conversations that end at a depth join the nodes that
survive there, equal prefixes merge, and each node loses its last turn to become
part of its parent. A node's totals over its subtree are then complete the moment
it is found, so nodes are found and summed up in one pass.

Texts are hashed where they are read; only 24 bytes a turn travel further. Each
conversation carries a path of chained hashes, so the path cut to d turns names
its node of depth d. Near the root one depth is peeled at a time, and equal
prefixes are merged before the shuffle, so an opening that a third of all
conversations share is no burden. From the depth on where no node has more than
``group_size`` different conversations, all deeper levels are peeled in one step,
each subtree in one task. One very long conversation therefore costs no more steps.

Turns are ordered by ``turn`` (null first); equal ones by role and a hash of role
and text. Null roles and texts are empty. Rows without ``conv_id`` belong to no
conversation. A conversation with no turns is a member of the root only. Repeated
rows are turns of their own. No conversations give no nodes, not even a root.
The turns of one conversation, 24 bytes each, must fit into a task.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiflow.session import work_dir

# A turn's place in a path: the hash of all turns up to it, then the length of its text.
_HASH, _STEP = 16, 24
_NO_IDS = hashlib.sha256().hexdigest()
_ENDS = "path binary, conv_id long, n_convs long, ends_sha256 string"
_NODES = "path binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _table(rows: list[tuple], *kinds: pa.DataType | str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[str(i) for i in range(len(kinds))])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the hashes of single turns into a path, whose every prefix names a node."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            before, steps = b"", []
            for turn in turns:
                before = hashlib.md5(before + turn[:_HASH], usedforsecurity=False).digest()
                steps += before, turn[_HASH:]
            paths.append(b"".join(steps))
        yield _table(list(zip(batch.column(0).to_pylist(), paths)), "int64", "binary")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The ``path`` of each ``conv_id``; ``conversations`` lists those that may have no turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    size = F.unhex(F.lpad(F.hex(F.octet_length(text)), 16, "0"))
    found = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", role.alias("role"), F.concat(digest, size).alias("step")).alias("t"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = found.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.step").alias("steps")).mapInArrow(_chain, "conv_id long, path binary")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sorted IDs of equal conversations, one row for each in a batch."""
    for batch in batches:
        rows = []
        for path, pairs in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
            ids = [conv_id for _, conv_id in pairs]
            rows.append((path, ids[0], len(ids), ",".join(map(str, ids))))
        yield _table(rows, "binary", "int64", "int64", "string")


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the joined IDs of each path in order, since a hash can only be taken from beginning to end."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    done = []
    for path, parts in groupby(rows, itemgetter(0)):
        _, first, total, ids = next(parts)
        digest = hashlib.sha256(ids.encode())
        for _, _, n, ids in parts:
            total += n
            digest.update(b"," + ids.encode())
        done.append((path, first, total, digest.hexdigest()))
        if len(done) == 5000:
            yield _table(done, "binary", "int64", "int64", "string")
            done = []
    yield _table(done, "binary", "int64", "int64", "string")


def _peel(ends: list[tuple], top: int) -> list[tuple]:
    """All nodes below depth ``top`` of whole subtrees, and what survives at ``top``, which has no depth yet."""
    ending, alive, done = defaultdict(list), {}, []
    for path, *end in ends:
        ending[len(path) // _STEP].append((path, *end))
    for depth in range(max(ending), top, -1):
        # A step holds the hash of all turns up to it, so the last one tells nodes apart.
        last, before = slice(_STEP * (depth - 1), _STEP * depth), slice(_STEP * max(depth - 2, 0), _STEP * (depth - 1))
        for path, conv_id, n_convs, digest in ending[depth]:
            node = alive.setdefault(path[last], [path, conv_id, 0, 0, 0, 0, digest])
            node[1], node[2], node[6] = min(node[1], conv_id), node[2] + n_convs, digest
        parents = {}
        for step, (path, conv_id, n_convs, n_children, n_leaves, saved, digest) in alive.items():
            n_leaves, saved = n_leaves or 1, saved + (n_convs - 1) * int.from_bytes(step[_HASH:], "big")
            done.append((path[before] + step, depth, conv_id, n_convs, n_children, n_leaves, saved, digest))
            parent = parents.setdefault(path[before], [path, conv_id, 0, 0, 0, 0, _NO_IDS])
            parent[1:6] = min(parent[1], conv_id), parent[2] + n_convs, parent[3] + 1, parent[4] + n_leaves, parent[5] + saved
        alive = parents
    return done + [(path[: _STEP * top], None, *node) for path, *node in alive.values()]


def _peel_subtrees(top: int, batch_size: int = 5000):
    """Peel a partition that is sorted by subtree, some thousand conversations at a time, never half a subtree."""
    kinds = ["binary", "int32", *["int64"] * 5, "string"]

    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        ends = []
        for _, subtree in groupby(rows, lambda row: row[0][: _STEP * top]):
            ends += subtree
            if len(ends) >= batch_size:
                yield _table(_peel(ends, top), *kinds)
                ends = []
        if ends:
            yield _table(_peel(ends, top), *kinds)

    return peel


def _first_small_depth(ends: DataFrame, group_size: int) -> int:
    """The least depth of 0, 1, 2, 4, 8... at which no node has more than ``group_size`` different conversations going on below."""
    n_turns = (F.octet_length("path") / _STEP).cast("int")
    longest = ends.agg(F.max(n_turns)).first()[0] or 0
    depths = F.array(*(F.lit(d) for d in (0, *(1 << i for i in range(longest.bit_length())))))
    nodes = ends.select("path", F.explode(F.filter(depths, lambda d: d < n_turns)).alias("top")).groupBy("top", F.expr(f"substring(path, 1, {_STEP} * top)")).count()
    large = nodes.where(F.col("count") > group_size).agg(F.max("top")).first()[0]
    return 0 if large is None else max(1, 2 * large)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Give each node its parent's smallest member. Parents of more than a ten-thousandth of all nodes, of which there are fewer than 10,000, are broadcast."""
    n_before = F.octet_length("path") - _STEP
    nodes = nodes.withColumns({
        "node": F.when(n_before >= 0, F.expr(f"substring(path, -{_STEP})")).otherwise(F.col("path")),
        "parent": F.when(n_before >= 0, F.expr(f"substring(path, 1, octet_length(path) - {_STEP})")),
    })
    large = F.col("n_children") > nodes.count() / 10_000
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), large.alias("large"))
    easy = nodes.join(F.broadcast(parents.where("large")), "parent", "left")
    found = easy.where("large or parent is null")
    rest = easy.where("large is null and parent is not null").drop("parent_conv_id", "large").join(parents.where("not large"), "parent")
    return found.unionByName(rest).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, group_size: int = 256) -> DataFrame:
    """One row per node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``: the smallest member; ``parent_conv_id``: that of the parent (root: null). ``n_convs``: members.
    ``n_leaves``: nodes without children in the subtree, which includes its top. ``saved_tokens``: bytes of text in
    the subtree that are spared if each node is stored once, as a measure of tokens. ``ends_sha256``: digest of the
    ascending, comma-joined IDs of the members that end here. ``conversations`` may list further IDs, without turns.
    """
    spark, folder = turns.sparkSession, work_dir(turns.sparkSession, "conversation-trie")

    def stored(frame: DataFrame, name: str, schema: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(schema).parquet(f"{folder}/{name}")

    paths = stored(conversation_paths(turns, conversations).select("path", "conv_id"), "paths", "path binary, conv_id long")
    joined = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(_join_ids, "path binary, conv_id long, n_convs long, ids string")
    ends = stored(joined.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_digest_ids, _ENDS), "ends", _ENDS)

    top, n_bytes = _first_small_depth(ends, group_size), F.octet_length("path")
    subtree = F.substring("path", 1, _STEP * top)
    below = ends.where(n_bytes > _STEP * top).repartition(subtree).sortWithinPartitions("path")
    below = stored(below.mapInArrow(_peel_subtrees(top), _NODES), "below", _NODES)
    found, alive = [below.where("depth is not null")], below.where("depth is null").drop("depth")
    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    for depth in range(top, -1, -1):
        ending = ends.where(n_bytes == _STEP * depth).selectExpr("path", "conv_id", "n_convs", "0L n_children", "0L n_leaves", "0L saved_tokens", "ends_sha256")
        # At most one of the merged rows holds IDs.
        digest = F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_IDS, F.col("ends_sha256"))), F.lit(_NO_IDS))
        merged = alive.unionByName(ending).groupBy("path").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums), digest.alias("ends_sha256"))
        size = F.conv(F.hex(F.expr(f"substring(path, {_HASH - _STEP})")), 16, 10).cast("long") if depth else F.lit(0)
        level = merged.withColumns({
            "depth": F.lit(depth), "n_leaves": F.greatest("n_leaves", F.lit(1)), "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * size,
        }).select(*below.columns)
        level = stored(level, f"depth-{depth}", _NODES)
        found.append(level.withColumn("path", F.expr(f"substring(path, {_STEP * max(depth - 2, 0) + 1})")))
        alive = level.withColumns({"path": F.substring("path", 1, _STEP * (depth - 1)), "n_children": F.lit(1).cast("long"), "ends_sha256": F.lit(_NO_IDS)}).drop("depth")
    return _with_parents(functools.reduce(DataFrame.unionByName, found))

"""Remove lines that an earlier document already holds.

Every line is reduced to a key: ASCII white space stripped at both ends, A-Z
lower-cased. A key of at least ``min_chars`` code points that occurs in
several documents keeps its lines only in the document with the smallest
``doc_id``.

Line hashes are range-partitioned by hash, document and position, so a line
that a third of all documents hold is spread over many tasks, each of which
streams its rows once. Where one hash runs across a partition border, the tasks
report the first document they saw (two rows a task), which settles the rest.
Only 128-bit hashes and positions are shuffled; the result is a compressed
bitmap per document that loses lines, never text.

Null or empty text is one empty line. Rows that share a ``doc_id`` count as one
document, and rows without one as a document after all others. Rows repeated in
full get the same bitmap. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiflow.llm.rows import with_identity
from regiflow.session import work_dir

_SPACE = b" \t\n\x0b\x0c\r"
_LINE = "h1 long, h2 long, doc long, text_key long, n_lines int, pos int"


def _hash_lines(min_chars: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, counts, n_lines, positions = [], [], [], []
            for text in batch.column(2):
                lines = (text.as_py() or "").encode().split(b"\n")
                before = len(digests)
                for pos, line in enumerate(lines):
                    key = line.strip(_SPACE).lower()
                    # A code point takes at most four bytes.
                    if len(key) >= 4 * min_chars or len(key) >= min_chars and len(key.decode()) >= min_chars:
                        digests.append(xxhash.xxh3_128_digest(key))
                        positions.append(pos)
                counts.append(len(digests) - before)
                n_lines.append(len(lines))
            halves = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.ascontiguousarray(halves[:, 0])),
                    pa.array(np.ascontiguousarray(halves[:, 1])),
                    pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), counts)),
                    pa.array(np.repeat(batch.column(1).to_numpy(zero_copy_only=False), counts)),
                    pa.array(np.repeat(np.array(n_lines, dtype=np.int32), counts)),
                    pa.array(np.array(positions, dtype=np.int32)),
                ],
                names=["h1", "h2", "doc", "text_key", "n_lines", "pos"],
            )

    return rows


def _later_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition.

    ``kind`` 0: a line that an earlier document holds. 1: a line of the
    partition's first hash, which may have begun in an earlier partition.
    2: the first document seen for the partition's first and last hash.
    """
    first_hash = last_hash = None
    last_first = first_first = 0

    def out(kind, columns):
        n = len(columns[0])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n, kind, dtype=np.int32)), *(pa.array(c) for c in columns)],
            names=["kind", "h1", "h2", "doc", "text_key", "n_lines", "pos"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        h1, h2, doc = columns[:3]
        begins = np.ones(len(doc), dtype=bool)
        begins[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        starts = np.flatnonzero(begins)
        firsts = doc[starts].copy()
        if last_hash == (h1[0], h2[0]):
            firsts[0] = last_first
        if first_hash is None:
            first_hash, first_first = (h1[0], h2[0]), firsts[0]
        last_hash, last_first = (h1[-1], h2[-1]), firsts[-1]
        open_rows = (h1 == first_hash[0]) & (h2 == first_hash[1])
        copies = ~open_rows & (doc != np.repeat(firsts, np.diff(np.append(starts, len(doc)))))
        for kind, rows in ((0, copies), (1, open_rows)):
            if rows.any():
                yield out(kind, [c[rows] for c in columns])
    if first_hash is not None:
        marks = np.array([[*first_hash, first_first], [*last_hash, last_first]], dtype=np.int64)
        zero = np.zeros(2, dtype=np.int64)
        yield out(2, [*(np.ascontiguousarray(marks[:, i]) for i in range(3)), zero, zero.astype(np.int32), zero.astype(np.int32)])


@F.pandas_udf(T.BinaryType())
def _pack(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
    def one(positions, n):
        keep = np.ones(n, dtype=bool)
        keep[np.asarray(positions, dtype=np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([one(p, n) for p, n in zip(dropped, n_lines)], dtype=object)


@F.pandas_udf(T.StringType())
def _kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def one(t, packed):
        if packed is None:
            return None
        lines = (t or "").split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), dtype=np.uint8), count=len(lines))
        return "\n".join(line for line, k in zip(lines, keep) if k)

    return pd.Series([one(t, b) for t, b in zip(text, bitmap)], dtype=object)


def line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """One row per document that loses lines: ``doc``, ``text_key``, ``n_lines``, ``n_dropped``, ``keep_bitmap``.

    The bitmap is zlib-compressed, one bit per line, most significant bit
    first; 1 keeps the line. Documents without a row keep all their lines.
    """
    lines = with_identity(docs.select("doc_id", "text")).select("_doc", "_text_key", "text").mapInArrow(_hash_lines(min_chars), _LINE)
    ordered = lines.repartitionByRange("h1", "h2", "doc", "pos").sortWithinPartitions("h1", "h2", "doc", "pos")
    path = work_dir(docs.sparkSession, "line-dedup")
    ordered.mapInArrow(_later_copies, f"kind int, {_LINE}").write.parquet(path)
    found = docs.sparkSession.read.schema(f"kind int, {_LINE}").parquet(path)
    # Two rows a task at most.
    first = found.where("kind = 2").groupBy("h1", "h2").agg(F.min("doc").alias("first_doc"))
    settled = found.where("kind = 1").join(F.broadcast(first), ["h1", "h2"]).where("doc <> first_doc")
    row = ["doc", "text_key", "n_lines"]
    dropped = found.where("kind = 0").select(*row, "pos").unionByName(settled.select(*row, "pos"))
    return (
        dropped.groupBy(*row)
        .agg(F.collect_set("pos").alias("dropped"))
        .select(*row, F.size("dropped").cast("long").alias("n_dropped"), _pack("dropped", "n_lines").alias("keep_bitmap"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept lines, and the new columns ``n_lines`` and ``n_dropped``.

    A document that loses every line has empty text; null text stays null.
    """
    bitmaps = line_bitmaps(docs, min_chars).select(
        F.col("doc").alias("_doc"), F.col("text_key").alias("_text_key"),
        F.col("n_dropped").alias("_n_dropped"), F.col("keep_bitmap").alias("_keep_bitmap"),
    )
    joined = with_identity(docs).join(bitmaps, ["_doc", "_text_key"], "left")
    # Only texts that lose lines travel to Python.
    kept = _kept_text(F.when(F.col("_keep_bitmap").isNotNull(), F.col("text")), "_keep_bitmap")
    return joined.select(
        *(F.col(f"`{c}`") if c != "text" else F.coalesce(kept, "text").alias("text") for c in docs.columns if c not in ("n_lines", "n_dropped")),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).alias("_breaks"),
        F.coalesce("_n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    ).withColumn("n_lines", F.coalesce("_breaks", F.lit(1)).cast("long")).drop("_breaks")

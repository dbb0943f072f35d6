import hashlib
import zlib
from collections import defaultdict

import numpy as np

from regiflow.llm import line_dedup, queries


def plain(rows):
    """(n_lines, n_dropped, kept text) of each (doc, text), one document after the other."""
    key = lambda line: line.strip("\t\n\x0b\x0c\r ").encode().lower().decode()
    last = 1 << 63
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(last if doc is None else doc)
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == (last if doc is None else doc)]
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def found(df):
    return sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in df.collect()), key=repr)


def test_stored_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    expected = {(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in plain(rows)}
    assert {tuple(r) for r in queries.repeated_lines(spark, odd).collect()} == expected
    assert any(k for _, _, k, _ in expected)


def test_odd_rows(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert found(line_dedup.drop_repeated_lines(odd_documents)) == sorted(plain(rows), key=repr)
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_hash_across_many_partitions(spark):
    """One line in every document spreads over all range partitions; only the first document keeps it."""
    docs = spark.range(3000).selectExpr("id + 7 AS doc_id", "concat('a line that everybody has\nown line number ', id) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.doc_id for r in result] == [7]


def test_bitmap(spark):
    docs = spark.createDataFrame([(1, "first line here\nx"), (2, "y\nFIRST LINE HERE \nz")], "doc_id long, text string")
    row = line_dedup.line_bitmaps(docs).collect()
    assert [(r.doc, r.n_lines, r.n_dropped) for r in row] == [(2, 3, 1)]
    assert np.unpackbits(np.frombuffer(zlib.decompress(row[0].keep_bitmap), np.uint8), count=3).tolist() == [1, 0, 1]

import base64
import hashlib
import random

import pytest
import tiktoken
from conftest import ODD_TEXTS
from pyspark.sql import functions as F

from regiflow.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def reference():
    with open(byte_bpe.default_rank_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def pairs():
    with open(byte_bpe.default_rank_path(), "rb") as file:
        return byte_bpe.BytePairs(file.read())


@pytest.mark.parametrize("alphabet", ["a", "ab", "the", "etaoinshrdlu", "éèàü", "漢字仮名", "=-", " "])
def test_tree_equals_whole_encoding(pairs, reference, alphabet):
    """Pieces of many lengths, cut anywhere, encode as the library encodes them at once."""
    draw = random.Random(alphabet)
    for length in [*range(1, 40), 49, 97, 200, 1000, 5000]:
        piece = "".join(draw.choices(alphabet, k=length)).encode()
        ids = [pairs.ranks[t] for t in pairs.encode(piece)]
        assert ids == reference._core_bpe.encode_single_piece(piece)


def test_stored_documents(spark, odd, reference):
    texts = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r for r in queries.token_round_trip(spark, odd).collect()}
    for doc, text in texts:
        ids = reference.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected = (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert tuple(found[doc])[1:] == expected


def test_odd_rows(spark, odd_documents, no_documents):
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.default_rank_path())
    rows = odd_documents.select("text", bpe.decode(bpe.encode(F.col("text"))).cast("string").alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) + 3
    assert all(r.back == (r.text or "") for r in rows)
    assert no_documents.select(bpe.encode(F.col("text"))).count() == 0

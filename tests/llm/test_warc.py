import base64
import glob
import gzip
import hashlib

import pytest

from regiflow.llm import queries, warc


def plain(rows, min_bytes=0):
    """Payload length and digest, record type and the page referred to, for each page."""
    size = lambda html: len((html or "").encode())
    largest = {}
    for page, _, html in rows:
        if page is not None:
            largest[html or ""] = max(page, largest.get(html or "", page))
    for page, _, html in rows:
        first = largest.get(html or "") if size(html) >= min_bytes else None
        revisit = first is not None and page != first
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        yield page, size(html), digest, "revisit" if revisit else "response", first if revisit else None


def test_stored_pages(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r) for r in queries.page_archive(spark, odd).collect()), key=repr) == sorted(plain(rows), key=repr)


# Made-up pages: equal, empty and missing payloads, line ends and record-like text inside, a URL with a line break.
PAGES = [
    (1, "http://a.test/1", "<p>same</p>"), (9, "http://a.test/9", "<p>same</p>"), (5, None, "<p>same</p>"), (2, "http://b.test/\r\nX: y", None), (3, "u", ""),
    (4, "u", "WARC/1.1\r\nWARC-Type: response\r\n\r\nContent\r\n\r\n\r\n\r\n"), (None, "u", "no ID"), (None, "u", "<p>same</p>"), (7, "ü", "漢字 😀\n" * 3000), (9, "http://a.test/9", "<p>same</p>"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "pages")
    warc.write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string"), path)
    warc.register(spark)
    return path


def test_round_trip(spark, archive):
    found = spark.read.format("warc").load(archive).collect()
    number = lambda urn: int(urn[10:-1]) if urn and urn[10:-1] else None
    read = [(number(r.record_id), r.payload_bytes, r.payload_digest[5:], r.record_type, number(r.refers_to)) for r in found]
    assert sorted(read, key=repr) == sorted(plain(PAGES), key=repr)
    texts = {(number(r.record_id), r.payload.decode()) for r in found if r.record_type == "response"}
    assert texts == {(p, h or "") for (p, _, h), r in zip(PAGES, plain(PAGES)) if r[3] == "response"}
    assert {r.target_uri for r in found} == {"http://a.test/1", "http://a.test/9", None, "http://b.test/ X: y", "u", "ü"}


def test_predicates_reach_the_reader(spark, archive):
    source = spark.read.format("warc").load(archive)
    chosen = source.where("record_type = 'revisit' and target_uri in ('http://a.test/1', 'x') and refers_to is not null")
    assert [r.record_id for r in chosen.collect()] == ["<urn:page:1>"]
    assert source.where("payload_bytes > 1000").count() == 1
    headers = spark.read.format("warc").schema("record_id string, payload_bytes long").load(archive)
    assert headers.columns == ["record_id", "payload_bytes"] and headers.count() == len(PAGES)


def test_payloads_are_skipped(archive):
    """A rejected record's payload is passed over, and the next record is still found."""
    for file in glob.glob(f"{archive}/part-*"):
        with gzip.open(file) as stream:
            every = list(warc.records(stream, lambda r: True, True))
        with gzip.open(file) as stream:
            some = list(warc.records(stream, lambda r: r["record_type"] == "response", False))
        assert [r["record_id"] for r in some] == [r["record_id"] for r in every if r["record_type"] == "response"]
        assert not any("payload" in r for r in some)


def test_small_payloads_and_no_pages(spark, archive, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "all"), min_bytes=100)
    assert spark.read.format("warc").load(str(tmp_path / "all")).where("record_type = 'revisit'").count() == 0
    warc.write_warc(pages.where("false"), str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0

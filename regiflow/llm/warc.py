"""Write web pages as WARC archives, and read WARC archives as a Spark data source.

``write_warc`` makes one record per page with Spark's own text writer, so files are
written, committed and repeated after a lost executor as with any Spark
output. Pages with equal payloads are stored once: the page with the largest
ID is a ``response`` record, the others are ``revisit`` records that refer to it.

``spark.read.format("warc").load(folder)`` plans one partition per file. Record
type and header predicates (equality, ``in``, ``is not null``) are pushed into
the reader, which parses a record's headers first and skips the payload of
records that don't match, as it does for all records when the schema given to
``spark.read`` has no ``payload`` column:

    register(spark)
    spark.read.format("warc").load(path).where("record_type = 'response'")

A null page text is an empty payload; a missing URL leaves the header out and
reads as null. Rows repeated in full make equal records. A damaged or cut archive fails the read.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull
from pyspark.sql.types import StructType

from regiflow.sources.files import file_store

_END = "\r\n"
# Columns of the source that are header fields.
_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_BATCH_BYTES = 8_000_000


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written.

    Five hexadecimal digits are four base-32 digits; the digits 0-9A-V then take the letters of RFC 4648.
    """
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` to gzipped WARC files in the new folder ``path``.

    Payloads under ``min_bytes`` are stored with every page.
    """
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": base32_sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")}
    )
    first = sized.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("first_id"))
    records = sized.join(first, "digest", "left").withColumn("revisit", F.coalesce(F.col("page_id") != F.col("first_id"), F.col("page_id").isNull() & F.col("first_id").isNotNull()))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(_END)), F.lit(""))

    def page(column: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"), field("Content-Length", F.col("size")), F.lit(_END))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")),
        field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.col("url")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(F.col("revisit"), F.concat(
            field("WARC-Refers-To", page("first_id")),
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{_END}"),
        )).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_END}"),
        field("Content-Length", F.octet_length(block)),
        F.lit(_END),
        block,
    )
    # Every record ends with two line ends.
    records.select(record.alias("value")).write.option("lineSep", 2 * _END).option("compression", "gzip").text(path)


def _files(path: str) -> list[str]:
    """The data files in a folder, or the file itself, as addresses that any worker can open."""
    store, inner = file_store(path)
    info = store.get_file_info(inner)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(path)
    found = [info] if info.is_file else store.get_file_info(fs.FileSelector(inner, recursive=True))
    scheme = path[: path.index("://") + 3] if "://" in path else ""
    return sorted(scheme + f.path for f in found if f.is_file and not f.base_name.startswith(("_", ".")))


def _skip(stream: io.BufferedReader, n: int) -> None:
    while n > 0:
        part = len(stream.read(min(n, 1 << 20)))
        if not part:
            raise EOFError("the archive ends inside a record")
        n -= part


def _fields(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, by lower-case name, and the bytes that they take."""
    found, size = {}, 0
    while True:
        line = stream.readline()
        size += len(line)
        if not line.strip():
            return found, size
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()


def records(stream: io.BufferedReader, wanted, payload: bool) -> Iterator[dict]:
    """The records whose headers ``wanted`` accepts; payloads are read only if asked for."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers, _ = _fields(stream)
        left = int(headers["content-length"])
        row = {column: headers.get(name) for column, name in _HEADERS.items()}
        if wanted(row):
            length = None
            if headers.get("content-type", "").startswith("application/http"):
                http, size = _fields(stream)
                left -= size
                length = http.get("content-length") if row["record_type"] == "revisit" else None
            row["payload_bytes"] = int(length) if length else left
            if payload:
                row["payload"] = stream.read(left)
                if len(row["payload"]) < left:
                    raise EOFError("the archive ends inside a record")
                left = 0
            yield row
        _skip(stream, left)


class _WarcFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class _WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.tests = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over the predicates on header columns; Spark applies the others."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if column not in _HEADERS:
                yield f
            elif isinstance(f, IsNotNull):
                self.tests.append((column, None))
            else:
                self.tests.append((column, {f.value} if isinstance(f, EqualTo) else {*f.value}))

    def partitions(self) -> list[InputPartition]:
        return [_WarcFile(path) for path in _files(self.path)] or [_WarcFile("")]

    def read(self, partition: _WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, inner = file_store(partition.path)
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(c, types.get(c, pa.string())) for c in self.schema.fieldNames()])
        wanted = lambda row: all(row[c] is not None and (values is None or row[c] in values) for c, values in self.tests)
        with io.BufferedReader(store.open_input_stream(inner), 1 << 20) as stream:
            rows, held = [], 0
            for row in records(stream, wanted, "payload" in schema.names):
                rows.append(row)
                held += 500 + len(row.get("payload") or b"")
                if held >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcDataSource(DataSource):
    """Columns: the header fields as strings, ``payload_bytes`` (of the full payload) and ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in _HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WarcReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with predicates pushed into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)

"""ZIP archives of snapshot files: read the named CSV members into numbered lines.

Spark has no ZIP codec and a ZIP member cannot be split, so a member is the unit of
work: tasks list the members of each archive, and a data source then plans one
partition for each member and streams its lines out in bounded batches. An archive may be of any
size, and its members are read in parallel. Only where a store can't be opened by Python tasks
does Spark read whole archives, of up to 2 GB each. The lines are spread over the cluster
by a shuffle, so that parsing and typing run in parallel as well.

An archive that can't be read to its end, or lacks a matching member, yields a problem
instead of lines. Archives are told apart by their full path.
"""

from __future__ import annotations

import fnmatch
import io
import json
import logging
import lzma
import os
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from regiflow.session import work_dir
from regiflow.sources.files import file_store, tasks_can_open

log = logging.getLogger(__name__)

SCAN_SCHEMA = "path string, archive string, member string, line_no int, line_text string, problem string"
_ARROW_SCHEMA = pa.schema([("path", "string"), ("archive", "string"), ("member", "string"), ("line_no", "int32"), ("line_text", "string"), ("problem", "string")])
_BATCH_LINES = 50_000
_DAMAGED = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, UnicodeDecodeError, OSError, EOFError, RuntimeError)  # RuntimeError: encrypted, or packed in an unknown way


@contextmanager
def _opened(path: str, content: bytes | None = None) -> Iterator[zipfile.ZipFile]:
    """The archive at ``path``, or the one that ``content`` holds."""
    with io.BytesIO(content) if content is not None else _open_file(path) as file:
        try:
            archive = zipfile.ZipFile(file)
        except pa.ArrowInvalid as err:  # raised for a file too short to hold an archive's directory
            raise zipfile.BadZipFile("File is not a zip file") from err
        with archive:
            yield archive


def _open_file(path: str) -> pa.NativeFile:
    store, inner = file_store(path)
    return store.open_input_file(inner)


def _member_lines(member: IO[bytes], final_newline: bool) -> Iterator[str]:
    """Lines of a member, read as a stream: split at LF, one CR before it dropped, decoded as UTF-8 (a BOM stays)."""
    ended = True
    for piece in member:
        ended = piece.endswith(b"\n")
        yield piece.removesuffix(b"\n").removesuffix(b"\r").decode("utf-8")
    if ended and not final_newline:
        yield ""


def _members(path: str, pattern: str, content: bytes | None = None) -> list[tuple[str, str | None, str | None]]:
    """``path``, ``member`` and ``problem`` of each matching member: only the directory at the archive's end is read."""
    try:
        with _opened(path, content) as archive:
            found = [m for m in archive.namelist() if fnmatch.fnmatch(m, pattern)]
        return [(path, m, None) for m in found] or [(path, None, f"no member matches {pattern}")]
    except _DAMAGED as err:
        return [(path, None, f"{type(err).__name__}: {err}")]


def _list_members(pattern: str):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for path in batch.column(0).to_pylist() for row in _members(path, pattern)]
            yield pa.RecordBatch.from_arrays([pa.array(c, "string") for c in (zip(*rows) if rows else [()] * 3)], names=["path", "member", "problem"])

    return members


def _scan_member(path: str, member: str | None, problem: str | None, final_newline: bool, content: bytes | None = None) -> Iterator[pa.RecordBatch]:
    """A member's lines in batches, or its problem; one that turns up halfway follows the lines before it."""
    name = os.path.basename(path)

    def batch(lines: list[str], last: int) -> pa.RecordBatch:
        n = len(lines)
        numbers = pa.array(range(last - n + 1, last + 1), "int32")
        return pa.RecordBatch.from_arrays([pa.repeat(path, n), pa.repeat(name, n), pa.repeat(member, n), numbers, pa.array(lines, "string"), pa.nulls(n, "string")], schema=_ARROW_SCHEMA)

    if not problem:
        try:
            with _opened(path, content) as archive, archive.open(member) as stream:
                lines, n = [], 0
                for n, line in enumerate(_member_lines(stream, final_newline), start=1):
                    lines.append(line)
                    if len(lines) >= _BATCH_LINES:
                        yield batch(lines, n)
                        lines = []
                yield batch(lines, n)
        except _DAMAGED as err:
            problem = f"{type(err).__name__}: {err}"
    if problem:
        yield pa.RecordBatch.from_pylist([{"path": path, "archive": name, "problem": problem}], _ARROW_SCHEMA)


def _scan_contents(pattern: str, final_newline: bool):
    """Lines of whole archives that Spark has read, one after the other."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(c.to_pylist() for c in batch.columns)):
                for _, member, problem in _members(path, pattern, content):
                    yield from _scan_member(path, member, problem, final_newline, content)

    return scan


class _Member(InputPartition):
    def __init__(self, path: str, member: str | None, problem: str | None):
        super().__init__(member)
        self.place = path, member, problem


class _ZipReader(DataSourceReader):
    def __init__(self, members: list[list], final_newline: bool):
        self.members, self.final_newline = members, final_newline

    def partitions(self) -> list[InputPartition]:
        return [_Member(*m) for m in self.members] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, _Member):
            yield from _scan_member(*partition.place, self.final_newline)


class ZipLines(DataSource):
    """Lines of archive members; the option ``members`` lists them as JSON."""

    @classmethod
    def name(cls) -> str:
        return "zip_lines"

    def schema(self) -> str:
        return SCAN_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _ZipReader(json.loads(self.options["members"]), self.options["final_newline"] == "true")


def scan_zip_archives(spark: SparkSession, path: str, member: str = "*.csv", final_newline: bool = False) -> DataFrame:
    """Lines of every member matching ``member`` in the archives at ``path`` (a folder or pattern), plus problem rows.

    ``final_newline=True`` treats a line break at the very end of a member as
    the end of its last line rather than the start of an empty one.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    first = archives.select("path").first()
    if first and not tasks_can_open(first.path):
        return archives.select("path", "content").mapInArrow(_scan_contents(member, final_newline), SCAN_SCHEMA)
    # Spark lists the files; their content is not asked for.
    members = archives.select("path").mapInArrow(_list_members(member), "path string, member string, problem string").collect()
    spark.dataSource.register(ZipLines)
    return spark.read.format("zip_lines").options(members=json.dumps(sorted(members, key=str)), final_newline=str(final_newline).lower()).load()


def zip_csv_scan(
    spark: SparkSession,
    path: str,
    member: str = "*.csv",
    store: str | None = None,
    final_newline: bool = False,
) -> DataFrame:
    """Numbered lines of the named CSV member of each archive; unreadable archives are logged and stored.

    The scan is written once (archives are read a single time), then the
    lines are returned and the problem rows kept under ``store``.
    """
    store = store or work_dir(spark, "zip_scan")
    scanned = os.path.join(store, "scanned")
    scan_zip_archives(spark, path, member, final_newline).repartition(F.col("path"), F.col("line_no")).write.mode("overwrite").parquet(scanned)
    result = spark.read.parquet(scanned)
    problems = result.where(F.col("problem").isNotNull()).select("path", "archive", "problem")
    problems.write.mode("overwrite").parquet(os.path.join(store, "problems"))
    for row in spark.read.parquet(os.path.join(store, "problems")).limit(100).collect():
        log.warning("archive %s unreadable: %s", row.path, row.problem)
    # An archive found damaged halfway gives no rows at all.
    return result.where(F.col("problem").isNull()).join(spark.read.parquet(os.path.join(store, "problems")), "path", "left_anti").select("archive", "member", "line_no", "line_text")


def zip_problems(spark: SparkSession, store: str) -> DataFrame:
    """Archives a scan under ``store`` could not read, with the reason."""
    return spark.read.parquet(os.path.join(store, "problems"))

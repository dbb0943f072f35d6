"""Numbered lines of plain snapshot files match a sequential count, however the files are split."""

from __future__ import annotations

import zipfile

from pyspark.sql import functions as F

from regiflow.sources.archives import zip_csv_scan, zip_problems
from regiflow.sources.tax_files import split_csv_line
from regiflow.sources.text_files import numbered_lines


def test_line_numbers_survive_many_splits(spark, tmp_path):
    # Made-up snapshot-like files: a BOM, blank lines, CJK text and CRLF line ends.
    folder = tmp_path / "files"
    folder.mkdir()
    expected = {}
    for f in range(3):
        rows = ["﻿統一編號,營業地址"] + [("" if i % 37 == 0 else f"{f:02d}{i:06d},範例路{i}號") for i in range(1, 2000)]
        (folder / f"snap_{f}.csv").write_bytes("\r\n".join(rows).encode("utf-8"))
        expected.update({(f"snap_{f}.csv", n + 1): text.lstrip("\ufeff") for n, text in enumerate(rows)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = numbered_lines(spark, str(folder), source_url="file-drop")
        assert df.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.line_text for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == expected


def test_damaged_archives_are_reported_and_long_fields_survive(spark, tmp_path):
    # Made-up archives: a sound one with a 1 MB quoted field, and copies damaged in the data.
    long_line = '10000001,"' + 'x""' * 350_000 + '",y'
    with zipfile.ZipFile(tmp_path / "good.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", long_line)
    with zipfile.ZipFile(tmp_path / "text.zip", "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("a.csv", b"line\n" * 60_000 + b"\xff\xfe")
    data = bytearray((tmp_path / "good.zip").read_bytes())
    data[60:200] = b"\xff" * 140
    (tmp_path / "damaged.zip").write_bytes(data)
    store = str(tmp_path / "store")
    lines = zip_csv_scan(spark, str(tmp_path), store=store)
    assert [r.archive for r in lines.collect()] == ["good.zip"]
    assert {r.archive for r in zip_problems(spark, store).collect()} == {"text.zip", "damaged.zip"}
    fields = lines.select(split_csv_line(F.col("line_text")).alias("f")).first().f
    assert [len(f) for f in fields] == [8, 700_000, 1]

"""ZIP archives: members in parallel, archives told apart by path, damaged ones left out whole. All contents are made up."""

from __future__ import annotations

import random
import zipfile

import pytest

from regiflow.sources import archives
from regiflow.sources.archives import scan_zip_archives, zip_csv_scan, zip_problems
from regiflow.sources.files import file_store, tasks_can_open


def write(path, members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)


@pytest.mark.parametrize("opened_by_tasks", [True, False])
def test_a_damaged_archive_leaves_others_of_its_name(spark, tmp_path, monkeypatch, opened_by_tasks):
    monkeypatch.setattr(archives, "tasks_can_open", lambda path: opened_by_tasks)
    write(tmp_path / "in" / "x" / "x.zip", {"skip.txt": "no csv"})
    write(tmp_path / "in" / "one" / "a.zip", {"m.csv": "1\r\n2\n", "n.csv": "ä"})
    (tmp_path / "in" / "two").mkdir()
    (tmp_path / "in" / "two" / "a.zip").write_bytes(b"PK\x03\x04 cut short")
    store = str(tmp_path / "store")
    found = zip_csv_scan(spark, f"{tmp_path}/in/*", store=store)
    assert sorted(map(tuple, found.collect())) == [("a.zip", "m.csv", 1, "1"), ("a.zip", "m.csv", 2, "2"), ("a.zip", "m.csv", 3, ""), ("a.zip", "n.csv", 1, "ä")]
    assert sorted(r.path.rpartition("/in/")[2] for r in zip_problems(spark, store).collect()) == ["two/a.zip", "x/x.zip"]


def test_an_archive_damaged_halfway_gives_no_rows(spark, tmp_path):
    noise = "\n".join(str(random.Random(1).random()) for _ in range(200_000))
    write(tmp_path / "in" / "half.zip", {"a.csv": "fine", "b.csv": noise})
    content = bytearray((tmp_path / "in" / "half.zip").read_bytes())
    content[len(content) // 2] ^= 255
    (tmp_path / "in" / "half.zip").write_bytes(content)
    store = str(tmp_path / "store")
    assert zip_csv_scan(spark, f"{tmp_path}/in", store=store).count() == 0
    assert [r.archive for r in zip_problems(spark, store).collect()] == ["half.zip"]


def test_each_member_is_a_partition(spark, tmp_path):
    write(tmp_path / "in" / "a.zip", {f"{i}.csv": "x\n" * 120_000 for i in range(3)})
    scan = scan_zip_archives(spark, f"{tmp_path}/in", final_newline=True)
    assert scan.rdd.getNumPartitions() == 3
    assert scan.groupBy("member").agg({"line_no": "max", "*": "count"}).select("max(line_no)", "count(1)").distinct().collect() == [(120_000, 120_000)]


def test_addresses_of_stores():
    assert file_store("file:///a/b.zip")[1] == file_store("file:/a/b.zip")[1] == file_store("/a/b.zip")[1] == "/a/b.zip"
    assert tasks_can_open("/a/b.zip") and not tasks_can_open("unknown://cluster/a.zip")

"""A current-state table: one row per key, kept in buckets so that an update rewrites only what it touches.

Rows lie in buckets by a hash of the key. Every write adds new bucket folders
and one small manifest, which names the folder that holds each bucket; no file is
changed or removed. Readers take a manifest as a whole, so they see one version
of the table, also while a load is running, and earlier versions stay readable.

    table = CurrentTable(spark, "/store/company", "party_id")
    table.upsert(profiles, base=stored, label="RUN_20260123_060000")
    table.read()

Two loads that start from the same version can't both win: the second finds its
version number taken and fails without having changed anything.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiflow.operators.versions import keyed_upsert
from regiflow.sources.store import list_folders, path_exists

_BUCKET = "__bucket"
_MANIFEST = "version int, label string, schema string, folders array<string>"


@dataclass(frozen=True)
class Version:
    """One state of the table. ``folders`` holds, for each bucket, the folder of its rows, or None if it has none."""

    number: int
    label: str
    schema: StructType
    folders: tuple[str | None, ...]


class CurrentTable:
    """The table at ``path`` with unique, non-null ``key``.

    ``n_buckets`` counts when the first version is written (default: the session's shuffle
    partitions, which are set for the size of the data anyway).
    """

    def __init__(self, spark: SparkSession, path: str, key: str, n_buckets: int | None = None):
        self.spark, self.path, self.key = spark, path, key
        self.n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def versions(self) -> list[Version]:
        """All versions, oldest first; one small row each."""
        manifests = os.path.join(self.path, "manifests")
        if not path_exists(self.spark, manifests):
            return []
        found = self.spark.read.schema(_MANIFEST).parquet(manifests).collect()
        return [Version(r.version, r.label, StructType.fromJson(json.loads(r.schema)), tuple(r.folders)) for r in sorted(found, key=lambda r: r.version)]

    def version_before(self, label: str, counting: Collection[str]) -> Version | None:
        """The state that a load named ``label`` builds on: the newest version whose label is ``counting``.

        None if there is none, or if other loads have built on an earlier load of this name.
        """
        versions = [v for v in self.versions() if v.label in counting]
        while versions and versions[-1].label == label:
            versions.pop()
        return versions[-1] if versions and all(v.label != label for v in versions) else None

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of ``version``, by default the newest."""
        version = version or self.versions()[-1]
        return self._rows(version, range(len(version.folders))).drop(_BUCKET)

    def upsert(self, updates: DataFrame, *, base: DataFrame | None = None, label: str = "", onto: Version | None = None) -> DataFrame:
        """Replace or add the rows of ``updates`` (unique keys) and return the new version's rows.

        They go onto ``onto``, by default the newest version. Before the first version, or if
        ``base`` is given without ``onto``, the table is written in full from ``base``.
        """
        versions = self.versions()
        number = versions[-1].number + 1 if versions else 1
        onto = onto or (versions[-1] if versions and base is None else None)
        if onto is None:
            rows = updates if base is None else keyed_upsert(base, updates, self.key)
            folders = self._write(rows, self.n_buckets)
            return self._publish(Version(number, label, rows.schema, tuple(folders.get(b) for b in range(self.n_buckets))))
        # The updates are stored first, so that they are worked out once and their folders tell which buckets change.
        columns, n_buckets = onto.schema.names, len(onto.folders)
        stored = self._write(updates.select(*columns), n_buckets)
        arrived = Version(0, "", onto.schema, tuple(stored.get(b) for b in range(n_buckets)))
        kept = self._rows(onto, stored).join(self._rows(arrived, stored).select(_BUCKET, self.key), [_BUCKET, self.key], "left_anti")
        merged = self._write(kept.select(*columns).unionByName(self._rows(arrived, stored).select(*columns)), n_buckets) if stored else {}
        return self._publish(Version(number, label, onto.schema, tuple(merged.get(b, folder) for b, folder in enumerate(onto.folders))))

    def _rows(self, version: Version, buckets: Collection[int]) -> DataFrame:
        root = os.path.join(self.path, "rows")
        paths = [os.path.join(root, version.folders[b]) for b in sorted(buckets) if version.folders[b]]
        schema = StructType([*version.schema.fields]).add(_BUCKET, "integer")
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.names)

    def _write(self, rows: DataFrame, n_buckets: int) -> dict[int, str]:
        """Store rows under a new name and return the folder of each bucket that has any."""
        write = f"write={uuid.uuid4().hex}"
        path = os.path.join(self.path, "rows", write)
        bucket = F.pmod(F.xxhash64(self.key), F.lit(n_buckets)).cast("int")
        rows.withColumn(_BUCKET, bucket).repartition(n_buckets, _BUCKET).write.partitionBy(_BUCKET).parquet(path)
        return {int(name.partition("=")[2]): os.path.join(write, name) for name in list_folders(self.spark, path)}

    def _publish(self, version: Version) -> DataFrame:
        row = self.spark.createDataFrame([(version.label, version.schema.json(), list(version.folders))], "label string, schema string, folders array<string>")
        row.coalesce(1).write.mode("errorifexists").parquet(os.path.join(self.path, "manifests", f"version={version.number}"))
        return self.read(version)

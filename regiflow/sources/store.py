"""A job's store folder on any file system Spark can write: existence checks and small append-only logs.

Logs (committed runs, snapshot versions) are tiny Parquet tables appended
with Spark, so they work the same on a local disk, HDFS or an object store.
Each read returns one value per run or version, never data rows.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the partition folders (``column=value``) in ``path``."""
    p, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and "=" in s.getPath().getName()]


def replace_partition(rows: DataFrame, path: str, column: str, value: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` as the partition ``column`` = ``value`` of the table at ``path`` and read it back.

    They take the place of what an earlier run left there, also when there are none.
    """
    rows, part = rows.drop(column), os.path.join(path, f"{column}={value}")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(part)
    return rows.sparkSession.read.schema(rows.schema).parquet(part)


def append_log(spark: SparkSession, store: str, log: str, value: str) -> None:
    """Append ``value`` to log ``log`` of ``store`` with the time it was written."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(value, now)], "value string, written_at timestamp")
    row.write.mode("append").parquet(os.path.join(store, log))


def read_log(spark: SparkSession, store: str, log: str) -> list[str]:
    """The distinct values of log ``log`` of ``store``, sorted; empty when nothing was logged."""
    path = os.path.join(store, log)
    if not path_exists(spark, path):
        return []
    return sorted({r[0] for r in spark.read.parquet(path).select("value").collect()})


def last_logged(spark: SparkSession, store: str, log: str, other_than: str | None = None) -> str | None:
    """The value logged last, leaving out ``other_than``, or None."""
    path = os.path.join(store, log)
    if not path_exists(spark, path):
        return None
    entries = spark.read.parquet(path).where(~F.col("value").eqNullSafe(F.lit(other_than)))
    return entries.agg(F.max_by("value", F.struct("written_at", "value"))).first()[0]


def latest_logged_before(spark: SparkSession, store: str, log: str, limit: str) -> str | None:
    """The greatest logged value below ``limit`` (values compare as text), or None."""
    path = os.path.join(store, log)
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).where(F.col("value") < limit).agg(F.max("value")).first()[0]


def write_load(rows: DataFrame, runs: DataFrame, path: str, column: str) -> None:
    """Append ``rows`` to the table at ``path`` as one load of the ``runs`` (values of ``column``).

    The rows count from the moment that the load is logged. For each of its runs, also one without
    rows, they then take the place of what earlier loads wrote; no file is changed or removed.
    """
    load = f"load-{uuid.uuid4().hex}"
    rows.write.partitionBy(column).parquet(os.path.join(path, "rows", f"load={load}"))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs.select(column).distinct().select(column, F.lit(load).alias("load"), F.lit(now).alias("loaded_at")).write.mode("append").parquet(
        os.path.join(path, "loads")
    )


def read_loads(spark: SparkSession, path: str, column: str, schema: StructType) -> DataFrame | None:
    """Rows that :func:`write_load` stored at ``path``, of each run's newest load only; None before the first load."""
    if not path_exists(spark, os.path.join(path, "loads")):
        return None
    newest = spark.read.parquet(os.path.join(path, "loads")).groupBy(column).agg(F.max_by("load", "loaded_at").alias("load"))
    rows = spark.read.schema(StructType([*schema.fields]).add("load", "string")).parquet(os.path.join(path, "rows"))
    return rows.join(newest, [column, "load"], "left_semi").select(*schema.names)

"""Relational database I/O: batch writes and key-partitioned reads over JDBC.

Writes go out in ``batchsize`` row batches from every partition at once, with
``num_partitions`` bounding the open connections. Reads split the key range
into ``num_partitions`` parallel queries. The JDBC driver of the target
database must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append",
                batchsize: int = 10_000, num_partitions: int = 16) -> None:
    """Write ``df`` to ``table``; at most ``num_partitions`` connections insert in batches of ``batchsize``."""
    (
        df.coalesce(num_partitions)
        .write.mode(mode)
        .option("batchsize", batchsize)
        .option("numPartitions", num_partitions)
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, key: str, num_partitions: int = 16,
               properties: dict | None = None) -> DataFrame:
    """Read ``table`` with ``num_partitions`` parallel range queries over the numeric column ``key``.

    The key's bounds come from one small aggregate query, so the ranges cover
    the table whatever its values.
    """
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b", properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=num_partitions, properties=props,
    )


def with_numeric_key(df: DataFrame, key: str, name: str = "key_num") -> DataFrame:
    """Add a numeric copy of an all-digit text key (such as an 8-digit party ID) for range-partitioned reads."""
    return df.withColumn(name, F.col(key).try_cast("bigint"))

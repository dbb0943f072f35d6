"""Access to the stored tables of one data folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Deal a table that fits into one scan split over the cluster's cores.

    Parsing such a table would otherwise run in a single task. The shuffle moves at
    most one split's bytes; any larger table is returned as read.
    """
    spark = df.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    if int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())) <= split_bytes:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


# Tables whose rows each need text or JSON parsing; the others are read as stored.
PARSED_TABLES = frozenset({"tax_file_lines", "factory_rows", "registry_responses", "factory_archive", "trade_responses"})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` (``<root>/<name>.parquet``); parsed tables are spread over the cores."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return spread(df) if name in PARSED_TABLES else df

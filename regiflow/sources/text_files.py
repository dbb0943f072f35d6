"""Snapshot files as numbered text lines, read in parallel splits without shuffling the text.

Each split of a file is read in order by one task, so within a split the
``monotonically_increasing_id`` values of its lines are consecutive. A line's
number is therefore its split's offset (the line count of the file's earlier
splits) plus its distance from the split's smallest id. Only one row per split
(its first id and line count) is aggregated to compute the offsets; the lines
themselves never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def file_paths(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path`` and ``file_name`` of the files in ``folder`` whose name matches ``pattern``; no file is opened."""
    paths = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return paths.withColumn("file_name", F.element_at(F.split("path", "/"), -1))


def numbered_lines(spark: SparkSession, path: str | list[str], source_url: str | None = None) -> DataFrame:
    """``file_name``, ``line_no`` (from 1), ``line_text``, ``source_url`` and ``downloaded_at`` of every line under ``path``.

    Blank lines are kept. The text reader drops a byte-order mark at the
    start of a file. ``downloaded_at`` is the file's modification time.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("_metadata.file_modification_time").alias("downloaded_at"),
        F.monotonically_increasing_id().alias("__id"),
        F.col("value").alias("line_text"),
    )
    splits = lines.groupBy("__path", "__block").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("__path", "__block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    numbered = lines.join(offsets, ["__path", "__block"])
    return numbered.select(
        F.element_at(F.split("__path", "/"), -1).alias("file_name"),
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("int").alias("line_no"),
        "line_text",
        F.lit(source_url).cast("string").alias("source_url"),
        "downloaded_at",
    )

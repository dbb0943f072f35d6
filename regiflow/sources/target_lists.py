"""Uploaded target-ID lists: CSV read with a declared schema, IDs kept as text.

IDs are strings: leading zeros, spaces and line breaks survive, so the
validation step sees exactly what was uploaded. Quoted fields may hold line
breaks, which needs the multi-line reader (one task per file); target lists
are uploads, so this does not limit a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TARGET_SCHEMA = "party_id string, list_name string"

# The parser reports an unquoted empty field as the null marker and a quoted empty field as
# the empty value; a marker that cannot occur in an ID keeps NULL and '' apart.
_NULL_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema: str = TARGET_SCHEMA) -> DataFrame:
    """Read registry CSV files under ``path`` with a header and the declared ``schema``; nothing is trimmed."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_target_list(df: DataFrame, path: str) -> None:
    """Write a target list as CSV with a header; NULL as an empty field, '' as a quoted empty field."""
    (
        df.select("party_id", "list_name")
        .write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )

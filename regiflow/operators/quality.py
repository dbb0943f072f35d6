"""Data-quality operators: duplicate-key counts, rule tagging and quarantine routing.

Rules are data: a list of ``(code, Column)`` pairs. Tagging builds one array
of the codes whose predicate holds, so every rule is evaluated in the same
projection and adding a rule never adds a pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _spread_null(key: str) -> Column:
    # NULL keys never match; giving each its own unique stand-in keeps them from
    # piling into one shuffle partition.
    return F.coalesce(F.col(key), F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string")))


def with_key_count(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: number of rows sharing the (non-NULL) ``keys``; NULL when a key is NULL.

    Counting is a partial aggregation, so a hot key is combined on the map
    side; the join back splits a hot key's rows across tasks through AQE skew
    handling, and NULL keys are spread instead of gathered.
    """
    keys = list(keys)
    *group, last = keys
    counts = (
        df.where(F.col(last).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .withColumnRenamed(last, "__key")
    )
    probe = df.withColumn("__key", _spread_null(last))
    return probe.join(counts, [*group, "__key"], "left").drop("__key")


def tag(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the codes whose rule holds, in the order given (give them sorted)."""
    return F.array_compact(F.array(*[F.when(rule, F.lit(code)) for code, rule in rules]))


def has_any(codes: Column, wanted: Sequence[str]) -> Column:
    return F.arrays_overlap(codes, F.array(*[F.lit(c) for c in wanted]))


def only(codes: Column, wanted: Sequence[str]) -> Column:
    """The codes of ``codes`` that are in ``wanted``, in their order."""
    return F.array_intersect(codes, F.array(*[F.lit(c) for c in wanted]))


def map_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename source fields to the names the tables use (for example ``Company_Setup_Date`` to ``setup_date``).

    Fields absent from ``df`` are ignored, so one mapping serves sparse records.
    """
    return df.withColumnsRenamed({src: dst for src, dst in mapping.items() if src in df.columns})

"""Versioned tables: latest row per key, change detection, upserts and append-only history.

The latest-row step is a grouped ``max`` over a struct whose leading fields
are the ordering columns. Unlike a window, this aggregates partially on the
map side, so a key that holds a large share of the rows does not land whole
in one task, and only one row per key and partition crosses the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiflow.functions.parse import fingerprint

_PICK = "__pick"


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``columns`` (default: all non-key columns) are carried along. Rows tied on
    the whole order tuple resolve to the greatest remaining values, so the
    result is deterministic.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in (columns if columns is not None else df.columns) if c not in keys and c not in order]
    fields = ", ".join(f"`{c}`" for c in order + rest)
    picked = df.groupBy(*keys).agg(F.expr(f"max(struct({fields}))").alias(_PICK))
    return picked.select(*keys, f"{_PICK}.*")


def with_fingerprint(df: DataFrame, columns: Sequence[str], name: str = "row_hash") -> DataFrame:
    return df.withColumn(name, fingerprint(columns))


def detect_changes(
    staged: DataFrame,
    latest: DataFrame,
    key: str,
    columns: Sequence[str],
    carry_old: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``staged`` whose key is NEW or whose ``columns`` differ from ``latest`` (CHANGED).

    Both inputs hold one row per key. Values are compared through a
    fingerprint, so only key, hash and the ``carry_old`` columns of the stored
    side travel through the join. NULL equals only NULL.
    """
    old = latest.select(
        F.col(key),
        fingerprint(columns).alias("__old_hash"),
        *[F.col(c).alias(f"old_{c}") for c in carry_old],
    )
    joined = staged.withColumn("__new_hash", fingerprint(columns)).join(old, key, "left")
    kind = F.when(F.col("__old_hash").isNull(), "NEW").when(F.col("__old_hash") != F.col("__new_hash"), "CHANGED")
    return (
        joined.withColumn("change_kind", kind)
        .where(F.col("change_kind").isNotNull())
        .drop("__old_hash", "__new_hash")
    )


def changes_in_order(
    rows: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Rows whose key is NEW or whose ``columns`` differ from the key's newest earlier row (CHANGED).

    ``rows`` holds one row per key and value of ``order`` (a run, month or day), so any number of runs
    is compared in one pass; ``stored`` adds rows of the history that earlier loads appended. A key's
    window holds at most one row per run. NULL equals only NULL.
    """
    both = rows.withColumn("__new", F.lit(True))
    if stored is not None:
        both = both.unionByName(stored.select(*keys, order, *[c for c in columns if c not in keys]).withColumn("__new", F.lit(False)), allowMissingColumns=True)
    # Rows are brought together and sorted first, so that neither the shuffle nor the sort carries their fingerprints.
    both = both.repartition(*keys).sortWithinPartitions(*keys, order).withColumn("__hash", fingerprint(columns))
    before = F.lag("__hash").over(Window.partitionBy(*keys).orderBy(order))
    kind = F.when(before.isNull(), "NEW").when(before != F.col("__hash"), "CHANGED")
    return both.withColumn("change_kind", kind).where("__new and change_kind is not null").drop("__new", "__hash")


def keyed_upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """New snapshot: rows of ``updates`` replace rows with the same key; others stay."""
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def refresh_latest(latest: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Fold one run's changes (one row per key) into a latest-version table."""
    return keyed_upsert(latest, changes.select(*latest.columns), key)

"""What the corpus operators share: which row is which document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAST = (1 << 63) - 1


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` and ``_text_key``, which name a row by its document and its text; rows without an ID come last."""
    return docs.withColumns(
        {"_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "_text_key": F.xxhash64("text")}
    )

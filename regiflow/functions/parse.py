"""Column expressions that type registry text: ROC dates, digit strings, IDs, fingerprints.

ANSI mode is on, so every conversion goes through a guard or a ``try_*``
function and a malformed value becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# ROC calendar: Gregorian year = ROC year + 1911.
ROC_YEAR_OFFSET = 1911


def parse_roc_date(c: Column) -> Column:
    """``yyyMMdd`` (or ``0yyyMMdd``) ROC text to a date; anything else to NULL.

    The year 000, impossible months and days, 6-digit and Gregorian-looking
    8-digit values all give NULL.
    """
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    ok = t.rlike(r"\A0?[0-9]{7}\z")
    digits = F.substring(F.lpad(t, 8, "0"), 2, 7)
    yyy = F.substring(digits, 1, 3).cast("int")
    gregorian = F.concat(F.lpad((yyy + F.lit(ROC_YEAR_OFFSET)).cast("string"), 4, "0"), F.substring(digits, 4, 4))
    return F.when(ok & (yyy > 0), F.try_to_date(gregorian, "yyyyMMdd"))


def parse_digits(c: Column, dtype: str = "bigint") -> Column:
    """ASCII-digit text (ASCII spaces trimmed) to an integer; NULL otherwise or on overflow."""
    t = F.trim(c)
    return F.when(t.rlike(r"\A[0-9]+\z"), t.try_cast(dtype))


def json_integer(c: Column, dtype: str = "bigint") -> Column:
    """A JSON value (a variant) to an integer: a whole number, or a string of ASCII digits alone; else NULL."""
    kind, text = F.schema_of_variant(c), F.try_variant_get(c, "$", "string")
    return F.when((kind == "BIGINT") | (kind == "STRING") & text.rlike(r"\A[0-9]+\z"), text.try_cast(dtype))


def is_party_id(c: Column) -> Column:
    """True only for exactly eight ASCII digits; NULL counts as invalid."""
    return F.coalesce(c.rlike(r"\A[0-9]{8}\z"), F.lit(False))


def party_id_reason(c: Column) -> Column:
    """Why an ID is invalid: ``null``, ``length`` or ``non_digit``; NULL when valid."""
    return (
        F.when(c.isNull(), "null")
        .when(F.length(c) != 8, "length")
        .when(~c.rlike(r"\A[0-9]{8}\z"), "non_digit")
    )


def fingerprint(cols: Sequence[str]) -> Column:
    """MD5 over the listed columns in order; NULL differs from empty and positions matter.

    The encoding is a JSON array of the values as text, with JSON null for
    NULL, so ("a", NULL) and (NULL, "a") and ("", NULL) all differ.
    """
    values = ", ".join(f"cast(`{c}` as string)" for c in cols)
    return F.expr(f"md5(to_json(array({values})))")

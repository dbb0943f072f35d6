"""Column expressions that normalise registry text.

All but two run inside the JVM (whole-stage codegen). HTML entity decoding and
Unicode NFC have no Spark built-in, so they run as Arrow-batched pandas UDFs;
each skips values that cannot change, so most rows cost one cheap check.
"""

from __future__ import annotations

import html
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Full-width forms U+FF01..U+FF5E map to ASCII U+0021..U+007E (code point - 0xFEE0);
# the ideographic space U+3000 maps to an ASCII space.
_FULLWIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "　"
_HALFWIDTH = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)) + " "

# Unicode private-use area of the BMP, U+E000..U+F8FF.
PRIVATE_USE_PATTERN = r"[\x{E000}-\x{F8FF}]"

# Any run of Unicode white space (U+3000, tab, line breaks and no-break space included).
_WHITESPACE_RUN = r"(?U)\s+"

# Unicode general category P (punctuation).
_PUNCTUATION = r"\p{P}"


def fold_fullwidth(c: Column) -> Column:
    """Full-width letters, digits and symbols to half-width; U+3000 to a space."""
    return F.translate(c, _FULLWIDTH, _HALFWIDTH)


def clean_whitespace(c: Column) -> Column:
    """Collapse white-space runs to one space, trim, and turn blank into NULL."""
    return F.nullif(F.trim(F.regexp_replace(c, _WHITESPACE_RUN, " ")), F.lit(""))


def trim_blank(c: Column) -> Column:
    """Trim surrounding white space only; blank becomes NULL."""
    return F.nullif(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), F.lit(""))


def strip_punctuation(c: Column) -> Column:
    """Remove every character of Unicode general category P."""
    return F.regexp_replace(c, _PUNCTUATION, "")


def scrub_private_use(c: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Replace mapped private-use characters, then remove the remaining ones."""
    for src, dst in (mapping or {}).items():
        c = F.replace(c, F.lit(src), F.lit(dst))
    return F.regexp_replace(c, PRIVATE_USE_PATTERN, "")


def count_private_use(c: Column) -> Column:
    """Number of private-use characters in the value (0 for NULL)."""
    return F.coalesce(F.regexp_count(c, F.lit(PRIVATE_USE_PATTERN)), F.lit(0)).cast("int")


def _unescape_value(v):
    if v is None or "&" not in v:
        return v
    return html.unescape(v)


def _nfc_value(v):
    if v is None or v.isascii() or unicodedata.is_normalized("NFC", v):
        return v
    return unicodedata.normalize("NFC", v)


@pandas_udf(StringType())
def unescape_html(s: pd.Series) -> pd.Series:
    """Decode HTML5 named and numeric character entities once."""
    return s.map(_unescape_value, na_action="ignore")


@pandas_udf(StringType())
def normalize_nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC)."""
    return s.map(_nfc_value, na_action="ignore")


def _decode_value(v):
    return _nfc_value(_unescape_value(v))


@pandas_udf(StringType())
def decode_and_compose(s: pd.Series) -> pd.Series:
    """Entity decoding followed by NFC in one Arrow round trip."""
    return s.map(_decode_value, na_action="ignore")

"""Tax snapshot files: raw landing, per-file dates and typed staging.

A snapshot file arrives as numbered text lines (one row per line). Line 1 is
the header, line 2 the file date, every later line one CSV record. Landing
keeps every line verbatim with its lineage so that the raw layer is the audit
record; staging types the DATA rows into the sixteen business columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiflow.functions.parse import parse_digits, parse_roc_date
from regiflow.functions.text import clean_whitespace

RAW_WIDTH = 16
SLOTS = [f"c{i:02d}" for i in range(1, RAW_WIDTH + 1)]

# Business columns of the tax registry in slot order c01..c16, with their types.
TAX_COLUMNS: list[tuple[str, str]] = [
    ("party_id", "string"),
    ("party_addr", "string"),
    ("parent_party_id", "int"),
    ("party_name", "string"),
    ("paidin_capital", "bigint"),
    ("setup_date", "date"),
    ("party_type", "string"),
    ("use_invoice", "string"),
    ("ind_code", "int"),
    ("ind_name", "string"),
    ("ind_code1", "int"),
    ("ind_name1", "string"),
    ("ind_code2", "int"),
    ("ind_name2", "string"),
    ("ind_code3", "int"),
    ("ind_name3", "string"),
]
BUSINESS_COLUMNS = [name for name, _ in TAX_COLUMNS]

# One CSV field after its leading comma: a double-quoted field (doubled quotes inside) or an unquoted
# run without commas. The line gets a comma in front, so every match consumes at least that comma and
# an empty field never makes the matcher skip the comma that follows it. Possessive repeats keep the
# matcher's stack flat, whatever the length of a quoted field.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_BOM = "\ufeff"


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as written (quoted fields keep their quotes); a leading BOM is dropped.

    Lines without a double quote take the plain ``split``; only quoted lines
    need the field pattern. Empty fields stay empty strings, and a blank line
    gives one empty field.
    """
    text = F.regexp_replace(line, "^" + _BOM, "")
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_CSV_FIELD), 1)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def unquote(field: Column) -> Column:
    """A CSV field's value: surrounding double quotes removed and doubled quotes undone."""
    return F.when(
        field.startswith('"') & field.endswith('"') & (F.length(field) >= 2),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into its unquoted field values (array of strings)."""
    return F.transform(csv_fields(line), unquote)


def file_name_date(file_name: Column) -> Column:
    """The run date a snapshot file is named for (its ``yyyyMMdd`` part)."""
    return F.try_to_date(F.regexp_extract(file_name, r"(?<![0-9])([0-9]{8})(?![0-9])", 1), "yyyyMMdd")


def files_named_for(lines: DataFrame, day) -> DataFrame:
    """Lines of the files named for ``day`` (a ``datetime.date``)."""
    stamp = day.strftime("%Y%m%d")
    return lines.where(F.col("file_name").contains(stamp) & (file_name_date(F.col("file_name")) == F.lit(day)))


def newest_file_day(lines: DataFrame):
    """The newest day any snapshot file is named for (one value reaches the driver), or None."""
    return lines.select(F.max(file_name_date(F.col("file_name")))).first()[0]


def land_raw(lines: DataFrame) -> DataFrame:
    """Raw rows: lineage, ``row_num``, ``row_type`` (by position) and slots ``c01..c16``.

    Every line is kept, blank ones included; fields past the sixteenth are cut
    from the slots but stay in ``raw_line``.
    """
    # The field array is its own projection, so each line is split and unquoted once, not once per slot.
    split = lines.withColumn("__fields", split_csv_line(F.col("line_text")))
    fields = F.col("__fields")
    return split.select(
        "file_name",
        F.col("line_no").cast("int").alias("row_num"),
        F.when(F.col("line_no") == 1, "HEADER").when(F.col("line_no") == 2, "META").otherwise("DATA").alias("row_type"),
        *[F.get(fields, i).alias(s) for i, s in enumerate(SLOTS)],
        F.col("line_text").alias("raw_line"),
        "source_url",
        "downloaded_at",
    )


def parse_file_date(text: Column) -> Column:
    """A META field as a strict ``yyyy-MM-dd`` date after trimming; else NULL."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(t, "yyyy-MM-dd"))


def file_dates(raw: DataFrame) -> DataFrame:
    """One row per file: the date on its META line and its number of DATA rows."""
    return raw.groupBy("file_name").agg(
        F.max(F.when(F.col("row_num") == 2, parse_file_date(F.col("c01")))).alias("file_date"),
        F.count_if(F.col("row_num") >= 3).alias("data_rows"),
    )


def _typed(c: Column, dtype: str) -> Column:
    cleaned = clean_whitespace(c)
    if dtype == "string":
        return cleaned
    if dtype == "date":
        return parse_roc_date(cleaned)
    return parse_digits(cleaned, dtype)


def stage(raw: DataFrame, slot_columns: Sequence[tuple[str, str]] = TAX_COLUMNS) -> DataFrame:
    """Type the DATA rows into the business columns; no row is dropped.

    Text is white-space normalised (blank to NULL); integers accept only ASCII
    digits; the setup date is an ROC date.
    """
    return raw.where(F.col("row_type") == "DATA").select(
        "file_name",
        "row_num",
        *[_typed(F.col(slot), dtype).alias(name) for slot, (name, dtype) in zip(SLOTS, slot_columns)],
    )

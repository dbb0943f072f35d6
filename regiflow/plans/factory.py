"""Monthly factory-registry jobs: clean, parse, tag, quarantine, report and export.

The factory file arrives as text. Cleaning runs in a fixed order (HTML
entities, NFC, private-use removal, width folding, punctuation removal for
person-like columns, white space). Eleven anomaly rules tag each row; seven of
them quarantine it. Reports, the top-owner list, the CSV export and the month
comparison all read one tagged table.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiflow.functions.parse import parse_roc_date
from regiflow.functions.text import (
    clean_whitespace,
    count_private_use,
    decode_and_compose,
    fold_fullwidth,
    normalize_nfc,
    scrub_private_use,
    strip_punctuation,
    trim_blank,
    unescape_html,
)
from regiflow.operators.quality import has_any, only, tag, with_key_count
from regiflow.session import run_concurrently, work_dir
from regiflow.sources.store import replace_partition
from regiflow.sources.tables import read_table

# Columns as delivered, in file order.
FACTORY_COLUMNS = [
    "factory_id", "factory_name", "owner_name", "party_id", "address",
    "registered_date", "status", "industry", "products", "file_month",
]
# Text columns that get every cleaning step; person-like columns also lose punctuation.
FULL_CLEAN = ["factory_name", "address", "industry", "products"]
PUNCTUATION_CLEAN = ["owner_name", "status"]
TRIM_ONLY = ["factory_id", "party_id", "registered_date"]

# Anomaly codes: E01..E11; the first list quarantines a row, the second only warns.
QUARANTINE_CODES = ["E01", "E02", "E03", "E05", "E06", "E07", "E10"]
WARNING_CODES = ["E04", "E08", "E09", "E11"]
MAX_ADDRESS_LENGTH = 150

# Export layout of valid rows.
EXPORT_COLUMNS = [
    "factory_id", "factory_name", "owner_name", "party_id", "address",
    "registered_date", "status", "industry_codes", "products",
]
COMPARED_COLUMNS = [
    "factory_name", "owner_name", "party_id", "address", "registered_date", "status", "industry", "products",
]
DEFAULT_MONTH = "202601"
PREVIOUS_MONTH = "202512"

_PAIR = r"([0-9]+)([^0-9]*)"
_PAIR_TAIL = r"(?U)[、,;\s]+$"


# ---------------------------------------------------------------- cleaning and parsing


def clean_text(c: Column, punctuation: bool, mapping: Mapping[str, str] | None = None) -> Column:
    """Entities, NFC, private use, width, optional punctuation, then white space."""
    c = fold_fullwidth(scrub_private_use(decode_and_compose(c), mapping))
    if punctuation:
        c = strip_punctuation(c)
    return clean_whitespace(c)


def clean_factories(df: DataFrame) -> DataFrame:
    """Cleaned factory rows, one per input row, columns in delivery order."""
    exprs = {c: clean_text(F.col(c), punctuation=False) for c in FULL_CLEAN}
    exprs.update({c: clean_text(F.col(c), punctuation=True) for c in PUNCTUATION_CLEAN})
    exprs.update({c: trim_blank(F.col(c)) for c in TRIM_ONLY})
    exprs["file_month"] = F.col("file_month")
    return df.select(*[exprs[c].alias(c) for c in FACTORY_COLUMNS])


def code_pairs(c: Column) -> Column:
    """Array of (code, name) structs found in a packed code list, in text order."""
    codes = F.regexp_extract_all(c, F.lit(_PAIR), 1)
    names = F.transform(F.regexp_extract_all(c, F.lit(_PAIR), 2), lambda n: F.regexp_replace(n, _PAIR_TAIL, ""))
    return F.arrays_zip(codes.alias("code"), names.alias("name"))


def fault_rules() -> list[tuple[str, Column]]:
    """The quarantine rules that a cleaned row with its parsed date decides alone."""
    pid = F.col("party_id")
    return [
        ("E01", pid.isNull()),
        ("E02", pid.isNotNull() & (F.length(pid) != 8)),
        ("E03", pid.isNotNull() & pid.rlike(r"[^0-9]")),
        ("E05", F.col("factory_id").isNull()),
        ("E07", F.col("factory_name").isNull()),
        ("E10", F.col("registered_date").isNotNull() & F.col("registered_on").isNull()),
    ]


def check_factories(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows plus ``factory_rows`` (the factory's rows in the month) and ``quarantined``.

    Each row is checked before factories are counted, so that the join with the counts moves one flag
    in place of the text where only the outcome is used.
    """
    parsed = cleaned.withColumn("registered_on", parse_roc_date(F.col("registered_date")))
    checked = parsed.select(*FACTORY_COLUMNS, has_any(tag(fault_rules()), QUARANTINE_CODES).alias("__faulty"))
    counted = with_key_count(checked, ["file_month", "factory_id"], "factory_rows")
    repeated = F.coalesce(F.col("factory_rows") > 1, F.lit(False))
    return counted.select(*FACTORY_COLUMNS, "factory_rows", (F.col("__faulty") | repeated).alias("quarantined"))


def tag_factories(rows: DataFrame) -> DataFrame:
    """Cleaned rows plus parsed date, industry codes, anomaly ``codes`` and ``quarantined``.

    ``rows`` may have gone through :func:`check_factories` already. A repeated party only warns, so
    parties are counted last: rows that are filtered out, or whose codes aren't used, skip that join.
    """
    checked = rows if "quarantined" in rows.columns else check_factories(rows)
    counted = with_key_count(checked, ["file_month", "party_id"], "__party_rows")
    parsed = counted.withColumn("registered_on", parse_roc_date(F.col("registered_date"))).withColumn(
        "__industry_pairs", code_pairs(F.col("industry"))
    )
    rules = fault_rules() + [
        ("E04", F.col("__party_rows") > 1),
        ("E06", F.col("factory_rows") > 1),
        ("E08", F.col("owner_name").isNull()),
        ("E09", F.col("address").isNull() | (F.length("address") > MAX_ADDRESS_LENGTH)),
        ("E11", F.coalesce(F.size("__industry_pairs"), F.lit(0)) == 0),
    ]
    return parsed.select(
        *FACTORY_COLUMNS,
        "registered_on",
        F.transform("__industry_pairs", lambda p: p["code"]).alias("industry_codes"),
        tag(sorted(rules, key=lambda rule: rule[0])).alias("codes"),
        "quarantined",
    )


def tagged_factories(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Cleaned, parsed and tagged factory rows, optionally of one month (the filter reaches the scan)."""
    rows = read_table(spark, root, "factory_rows")
    if month is not None:
        rows = rows.where(F.col("file_month") == month)
    return tag_factories(clean_factories(rows))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows that pass every quarantine rule, in export order, with their warning codes."""
    return tagged.where(~F.col("quarantined")).select(
        "factory_id", "factory_name", "owner_name", "party_id", "address",
        F.col("registered_on").alias("registered_date"),
        "status", "industry_codes", "products",
        only(F.col("codes"), WARNING_CODES).alias("warn_codes"),
    )


def error_log(tagged: DataFrame, error_time: dt.datetime) -> DataFrame:
    """Quarantined rows with all their codes, the quarantine reason and the run time."""
    return tagged.where(F.col("quarantined")).select(
        "factory_id", "party_id", "factory_name", "file_month",
        F.col("codes").alias("error_codes"),
        F.array_join(only(F.col("codes"), QUARANTINE_CODES), ",").alias("error_reason"),
        F.lit(error_time).alias("error_time"),
    )


def anomaly_summary(tagged: DataFrame, alert_rate: float = 0.05) -> DataFrame:
    """Rows carrying each anomaly code per month, the month's row count, the rate and a mass-anomaly alert."""
    month_rows = tagged.groupBy("file_month").agg(F.count(F.lit(1)).alias("month_rows"))
    per_code = tagged.select("file_month", F.explode("codes").alias("code")).groupBy("file_month", "code").agg(
        F.count(F.lit(1)).alias("rows_tagged")
    )
    out = per_code.join(month_rows, "file_month").withColumn(
        "rate", F.col("rows_tagged") / F.col("month_rows")
    )
    return out.select("file_month", "code", "rows_tagged", "month_rows", "rate", (F.col("rate") > alert_rate).alias("alert"))


def quality_report(tagged: DataFrame) -> DataFrame:
    """One row per month: total, quarantined and warned rows, valid rate and fill rates of key columns."""
    total = F.count(F.lit(1))
    return tagged.groupBy("file_month").agg(
        total.alias("total_rows"),
        F.count_if("quarantined").alias("quarantined_rows"),
        F.count_if(~F.col("quarantined") & (F.size("codes") > 0)).alias("warned_rows"),
        (F.count_if(~F.col("quarantined")) / total).alias("valid_rate"),
        (F.count("party_id") / total).alias("party_id_fill"),
        (F.count("owner_name") / total).alias("owner_fill"),
        (F.count("address") / total).alias("address_fill"),
        (F.count("registered_on") / total).alias("date_rate"),
    )


def text_profile(cleaned: DataFrame, columns: Sequence[str] = ("status", "owner_name")) -> DataFrame:
    """Value counts and code-point lengths of cleaned text columns per month; NULL is its own value."""
    stacked = cleaned.select(
        "file_month",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("__v"),
    ).select("file_month", "__v.column_name", "__v.value")
    return stacked.groupBy("file_month", "column_name", "value").agg(F.count(F.lit(1)).alias("value_count")).withColumn(
        "value_length", F.length("value").cast("int")
    )


def top_owners(valid: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` owners with the most valid factories, ranked by count then owner name."""
    counts = valid.where(F.col("owner_name").isNotNull()).groupBy("owner_name").agg(F.count(F.lit(1)).alias("factories"))
    top = counts.orderBy(F.desc("factories"), F.asc("owner_name")).limit(n)
    # n rows at most: the ranking window runs over the already-limited rows
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("factories"), F.asc("owner_name"))).cast("int"))
    return ranked.select("rank", "owner_name", "factories")


def month_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Factories of ``current`` that are NEW or CHANGED against ``previous`` (one row per factory each), with their values."""
    prev = previous.select("factory_id", *[F.col(c).alias(f"__old_{c}") for c in COMPARED_COLUMNS], F.lit(True).alias("__seen"))
    joined = current.select("factory_id", *COMPARED_COLUMNS).join(prev, "factory_id", "left")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__old_{c}")), F.lit(c)) for c in COMPARED_COLUMNS
    ]))
    out = joined.select(
        "factory_id",
        F.when(F.col("__seen").isNull(), "NEW").when(F.size(diffs) > 0, "CHANGED").alias("change_kind"),
        F.when(F.col("__seen").isNull(), F.array().cast("array<string>")).otherwise(diffs).alias("changed_fields"),
        *COMPARED_COLUMNS,
    )
    return out.where(F.col("change_kind").isNotNull())


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; RFC 4180 quoting; NULL as an empty field."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an exported CSV back as text: an unquoted empty field is NULL, a quoted ``""`` is ''.

    The parser reports an unquoted empty field as the null marker and a quoted
    empty one as the empty value; a marker that cannot occur in text keeps the
    two apart.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("multiLine", True)
        .csv(path)
    )


def export_frame(valid: DataFrame) -> DataFrame:
    """Valid rows as export text: dates as yyyy-MM-dd, industry codes joined by 、."""
    return valid.select(
        "factory_id", "factory_name", "owner_name", "party_id", "address",
        F.date_format("registered_date", "yyyy-MM-dd").alias("registered_date"),
        "status",
        F.array_join("industry_codes", "、").alias("industry_codes"),
        "products",
    )


# ---------------------------------------------------------------- registered queries


def factory_text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Every factory row with its text columns cleaned in the fixed order."""
    return clean_factories(read_table(spark, root, "factory_rows"))


def html_unescape(spark: SparkSession, root: str) -> DataFrame:
    """Factory names with HTML entities decoded once."""
    rows = read_table(spark, root, "factory_rows")
    return rows.select("factory_id", F.col("factory_name").alias("raw"), unescape_html(F.col("factory_name")).alias("name"))


def punctuation_strip(spark: SparkSession, root: str, exempt: Sequence[str] = ("factory_name",)) -> DataFrame:
    """Owner names without punctuation; exempt columns pass unchanged."""
    rows = read_table(spark, root, "factory_rows")
    cols = {c: (F.col(c) if c in exempt else strip_punctuation(F.col(c))) for c in ("owner_name", "factory_name")}
    return rows.select("factory_id", cols["owner_name"].alias("owner_name"), cols["factory_name"].alias("factory_name"))


def private_use_scrub(spark: SparkSession, root: str, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Private-use characters in factory names: counted, then mapped or removed."""
    rows = read_table(spark, root, "factory_rows")
    return rows.select(
        "factory_id",
        scrub_private_use(F.col("factory_name"), mapping).alias("name"),
        count_private_use(F.col("factory_name")).alias("pua_count"),
    )


def nfc_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Factory names and addresses in Unicode NFC."""
    rows = read_table(spark, root, "factory_rows")
    return rows.select("factory_id", normalize_nfc(F.col("factory_name")).alias("factory_name"), normalize_nfc(F.col("address")).alias("address"))


def whitespace_clean(spark: SparkSession, root: str) -> DataFrame:
    """Name, owner and address with white-space runs collapsed, trimmed, blank to NULL."""
    rows = read_table(spark, root, "factory_rows")
    return rows.select("factory_id", *[clean_whitespace(F.col(c)).alias(c) for c in ("factory_name", "owner_name", "address")])


def roc_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Registered dates parsed from ROC text."""
    rows = read_table(spark, root, "factory_rows")
    return rows.select("factory_id", F.col("registered_date").alias("raw"), parse_roc_date(F.col("registered_date")).alias("parsed"))


def factory_code_split(spark: SparkSession, root: str) -> DataFrame:
    """(code, name) pairs of the packed industry and product fields, one row per pair."""
    cleaned = clean_factories(read_table(spark, root, "factory_rows"))
    fields = F.array(
        F.struct(F.lit("industry").alias("field"), code_pairs(F.col("industry")).alias("pairs")),
        F.struct(F.lit("products").alias("field"), code_pairs(F.col("products")).alias("pairs")),
    )
    per_field = cleaned.select("factory_id", "file_month", F.explode(fields).alias("__f"))
    return per_field.select(
        "factory_id", "file_month", F.col("__f.field").alias("field"), F.posexplode("__f.pairs").alias("__pos", "__p")
    ).select("factory_id", "file_month", "field", (F.col("__pos") + 1).cast("int").alias("pos"), F.col("__p.code").alias("code"), F.col("__p.name").alias("name"))


def factory_anomaly_tags(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly codes of every factory row and whether they quarantine it."""
    return tagged_factories(spark, root).select("factory_id", "party_id", "file_month", "codes", "quarantined")


def factory_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose trimmed factory ID repeats within its monthly file."""
    rows = read_table(spark, root, "factory_rows").select(trim_blank(F.col("factory_id")).alias("factory_id"), "file_month")
    counted = with_key_count(rows, ["file_month", "factory_id"], "key_count")
    return counted.select("factory_id", "file_month", "key_count", F.coalesce(F.col("key_count") > 1, F.lit(False)).alias("duplicate"))


def factory_quarantine(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Error log of quarantined rows; valid rows go to the valid stage."""
    store = store or work_dir(spark, "factory_quarantine")
    tagged = _materialize(spark, tagged_factories(spark, root), os.path.join(store, "tagged"))
    valid_rows(tagged).write.mode("overwrite").parquet(os.path.join(store, "valid_stage"))
    error_log(tagged, _now()).write.mode("overwrite").parquet(os.path.join(store, "error_log"))
    return spark.read.parquet(os.path.join(store, "error_log"))


def factory_anomaly_summary(spark: SparkSession, root: str, alert_rate: float = 0.05) -> DataFrame:
    """Rows tagged per code and month, with the rate and a mass-anomaly alert."""
    return anomaly_summary(tagged_factories(spark, root), alert_rate)


def factory_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One wide row of quality measures per month."""
    return quality_report(tagged_factories(spark, root))


def factory_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Value counts and lengths of cleaned status and owner names per month."""
    return text_profile(clean_factories(read_table(spark, root, "factory_rows")))


def top_factory_owners(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, n: int = 100) -> DataFrame:
    """Top ``n`` owners of a month's valid rows by number of factories."""
    return top_owners(valid_rows(tagged_factories(spark, root, month)), n)


def factory_distinct_estimate(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct owners and party IDs per month."""
    cleaned = clean_factories(read_table(spark, root, "factory_rows"))
    return cleaned.groupBy("file_month").agg(
        F.approx_count_distinct("owner_name", rsd).cast("double").alias("owners_est"),
        F.approx_count_distinct("party_id", rsd).cast("double").alias("parties_est"),
    )


def factory_monthly_job(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, store: str | None = None) -> DataFrame:
    """Monthly load of month ``month``: writes every report and export and returns the valid rows."""
    store = store or work_dir(spark, "factory_monthly")
    run_time = _now()
    tagged = _materialize(spark, tagged_factories(spark, root, month), os.path.join(store, "tagged", month))
    valid = valid_rows(tagged)

    def parquet(df: DataFrame, name: str):
        return lambda: df.write.mode("overwrite").parquet(os.path.join(store, name, month))

    # Duplicate rules count within a month, so the previous month is tagged on its own and the
    # current month's stored tags are reused rather than cleaned again.
    previous = _previous_month(month)
    both = tagged.unionByName(tagged_factories(spark, root, previous))
    # Every output reads the stored tagged rows and none reads another, so they run as concurrent jobs.
    run_concurrently([
        parquet(valid, "valid_stage"),
        parquet(error_log(tagged, run_time), "error_log"),
        parquet(anomaly_summary(tagged), "anomaly_summary"),
        parquet(quality_report(tagged), "quality_report"),
        parquet(text_profile(tagged), "text_profile"),
        parquet(top_owners(valid), "top_owners"),
        lambda: write_csv(export_frame(valid), os.path.join(store, "export", month)),
        lambda: _append_month_changes(spark, both, store, month, run_time, previous),
    ])
    return spark.read.parquet(os.path.join(store, "valid_stage", month))


def factory_csv_export(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, store: str | None = None) -> DataFrame:
    """A month's valid rows written as CSV in the fixed column order and read back as text."""
    store = store or work_dir(spark, "factory_export")
    path = os.path.join(store, "export", month)
    write_csv(export_frame(valid_rows(tagged_factories(spark, root, month))), path)
    return read_csv_text(spark, path, EXPORT_COLUMNS)


def factory_month_changes(
    spark: SparkSession, root: str, month: str = DEFAULT_MONTH, previous: str = PREVIOUS_MONTH, store: str | None = None
) -> DataFrame:
    """Factories new or changed in ``month`` against ``previous``, appended to the factory history."""
    store = store or work_dir(spark, "factory_changes")
    tagged = tagged_factories(spark, root).where(F.col("file_month").isin(month, previous))
    return _append_month_changes(spark, tagged, store, month, _now(), previous)


# ---------------------------------------------------------------- helpers


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write once and read back: later outputs share it and its lineage is cut."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _previous_month(month: str) -> str:
    y, m = int(month[:4]), int(month[4:])
    return f"{y - 1}12" if m == 1 else f"{y}{m - 1:02d}"


def _append_month_changes(
    spark: SparkSession, tagged: DataFrame, store: str, month: str, run_time: dt.datetime, previous: str | None = None
) -> DataFrame:
    previous = previous or _previous_month(month)
    ok = tagged.where(~F.col("quarantined"))
    changes = month_changes(ok.where(F.col("file_month") == previous), ok.where(F.col("file_month") == month))
    recorded = replace_partition(changes.withColumn("recorded_at", F.lit(run_time)), os.path.join(store, "factory_history"), "file_month", month)
    return recorded.select("factory_id", "change_kind", "changed_fields")

"""Tax-registry jobs: from snapshot lines to an append-only version history.

Each public function with the signature ``(spark, root, ...)`` reads the
stored tables under ``root`` and returns a DataFrame. Jobs that the registry
runs for real (daily load, backfill) also write their layers under a store
folder: raw rows partitioned by run and row type, the staging table, an error
log, the history partition of the run and a new control-table snapshot.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiflow.functions.parse import fingerprint, is_party_id, parse_digits
from regiflow.functions.text import clean_whitespace, fold_fullwidth
from regiflow.operators.components import components
from regiflow.operators.versions import detect_changes, latest_by, refresh_latest
from regiflow.session import run_concurrently, work_dir
from regiflow.sources.current_state import CurrentTable
from regiflow.sources.store import append_log, last_logged, read_log
from regiflow.sources.tables import read_table
from regiflow.sources.tax_files import (
    BUSINESS_COLUMNS,
    SLOTS,
    TAX_COLUMNS,
    file_dates,
    file_name_date,
    files_named_for,
    land_raw,
    newest_file_day,
    stage,
)
from regiflow.sources.text_files import file_paths, numbered_lines

log = logging.getLogger(__name__)

HISTORY_ORDER = ["update_time", "run_id"]
CONTROL_FLAGS = ["com_1_type", "com_3_type", "com_d_type", "com_type", "bnh_type", "biz_type"]
RESULT_COLUMNS = BUSINESS_COLUMNS + ["file_date", "change_kind"]


class GateError(RuntimeError):
    """A quality gate stopped the run before anything was merged."""


def make_run_id(now: dt.datetime) -> str:
    """Run ID of a load started at ``now``: ``RUN_yyyyMMdd_HHmmss``."""
    return now.strftime("RUN_%Y%m%d_%H%M%S")


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


# ---------------------------------------------------------------- building blocks


def latest_versions(history: DataFrame) -> DataFrame:
    """Newest stored version of every party (greatest update_time, then run_id)."""
    cols = BUSINESS_COLUMNS + HISTORY_ORDER + ["file_date"]
    return latest_by(history.select(*cols), ["party_id"], HISTORY_ORDER, cols).select(*cols)


def staged_per_party(staged: DataFrame) -> DataFrame:
    """The staged record that counts per party: the greatest (file_name, row_num); NULL IDs left out."""
    return latest_by(staged.where(F.col("party_id").isNotNull()), ["party_id"], ["file_name", "row_num"])


def changes_against(staged: DataFrame, history: DataFrame) -> DataFrame:
    """NEW or CHANGED parties of a staged snapshot against the latest stored versions."""
    return detect_changes(
        staged_per_party(staged), latest_versions(history), "party_id", BUSINESS_COLUMNS, carry_old=["paidin_capital"]
    )


def backfill_control(control: DataFrame, staged: DataFrame) -> DataFrame:
    """Control table plus the staged parties it lacks, with every flag not yet tried."""
    seen = staged.where(F.col("party_id").isNotNull()).select("party_id").distinct()
    added = seen.join(control.select("party_id"), "party_id", "left_anti").withColumn("is_new", F.lit(True))
    old = control.withColumn("is_new", F.lit(False))
    return old.unionByName(added, allowMissingColumns=True)


def error_rows(raw: DataFrame) -> DataFrame:
    """DATA lines whose staged party ID is missing (``missing_id``) or not eight digits (``bad_id``).

    The staged ID is a function of the raw row alone, so the log is one
    filter over the raw layer; no join of staging back to raw is needed.
    """
    data = raw.where(F.col("row_type") == "DATA").withColumn("__pid", clean_whitespace(F.col("c01")))
    return data.where(~is_party_id(F.col("__pid"))).select(
        "file_name",
        F.col("row_num").alias("line_no"),
        F.col("__pid").alias("party_id"),
        F.when(F.col("__pid").isNull(), "missing_id").otherwise("bad_id").alias("reason"),
        "raw_line",
    )


def _history(spark: SparkSession, root: str, store: str | None, counts: Callable[[str], bool] = lambda run_id: True) -> DataFrame:
    """The stored history plus the rows of runs committed to ``store``'s history whose ID ``counts``."""
    stored = read_table(spark, root, "tax_versions")
    committed = [r for r in _committed_runs(spark, store) if counts(r)] if store else []
    if committed:
        appended = spark.read.parquet(os.path.join(store, "history")).where(F.col("run_id").isin(committed))
        stored = stored.unionByName(appended.select(*stored.columns))
    return stored


def _control(spark: SparkSession, stored: DataFrame, store: str, run_id: str) -> DataFrame:
    """The control snapshot of the run committed last, other than ``run_id``; before the first, the ``stored`` table."""
    last = last_logged(spark, store, "_committed", other_than=run_id)
    return spark.read.parquet(os.path.join(store, "control", last)) if last else stored


def _kept_latest(spark: SparkSession, store: str) -> CurrentTable:
    """The latest version of every party, as kept by the loads into ``store``."""
    return CurrentTable(spark, os.path.join(store, "latest_versions"), "party_id")


def _committed_runs(spark: SparkSession, store: str) -> list[str]:
    return read_log(spark, store, "_committed")


def _mark_committed(spark: SparkSession, store: str, run_id: str) -> None:
    append_log(spark, store, "_committed", run_id)


def _write_partition(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (a rerun replaces its own output)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _write_run(df: DataFrame, path: str, run_id: str, partition_by: Sequence[str] = ()) -> None:
    """Write one run's partition of ``path`` in place of what an earlier try left, also when ``df`` has no rows."""
    writer = df.drop("run_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(os.path.join(path, f"run_id={run_id}"))


# ---------------------------------------------------------------- the load job


def load_snapshot(
    spark: SparkSession,
    lines: DataFrame,
    history: DataFrame,
    control: DataFrame,
    store: str,
    *,
    expected_day: dt.date | None,
    run_time: dt.datetime | None = None,
    run_id: str | None = None,
    latest: DataFrame | None = None,
    kept_latest: CurrentTable | None = None,
) -> DataFrame:
    """Land, gate, stage, reconcile and merge one run of snapshot lines into the history.

    ``expected_day`` turns the file-date gate on: every file's META date must
    equal it, else :class:`GateError` is raised before anything is written. With
    ``None`` the gate is off and each file's parsed date is recorded instead.

    ``latest`` is an optional maintained latest-version table (one row per
    party, as :func:`latest_versions` gives). With it, changes are found
    against that table instead of the whole history, so a day's cost follows
    the number of parties rather than the length of the history, and the
    refreshed table is written as a new snapshot under ``store/latest/<run_id>``.
    ``kept_latest`` is such a table that the store keeps itself: it is built from the
    history by the first load, and from then on each load only adds its changes.
    Returns the rows appended to the history for this run.
    """
    run_time = run_time or _now()
    run_id = run_id or make_run_id(run_time)

    onto = None
    if kept_latest is not None:
        onto = kept_latest.version_before(run_id, _committed_runs(spark, store))
        latest = kept_latest.read(onto) if onto else latest_versions(history)

    # 1. file-date gate (one row per file reaches the driver)
    landed = land_raw(lines)
    dates = {r.file_name: r.file_date for r in file_dates(landed).select("file_name", "file_date").collect()}
    if expected_day is not None:
        bad = sorted(f for f, d in dates.items() if d != expected_day)
        if bad:
            raise GateError(f"file date differs from {expected_day} in {bad}")

    # 2. raw layer: every line with lineage, kept after the run
    raw_path = os.path.join(store, "raw")
    raw = landed.withColumn("run_id", F.lit(run_id)).withColumn("loaded_at", F.lit(run_time))
    _write_run(raw, raw_path, run_id, ["row_type"])
    raw = spark.read.schema(raw.schema).parquet(raw_path).where(F.col("run_id") == run_id)

    # 3. staging: replaced by this run's rows only
    staging_path = os.path.join(store, "staging")
    stage(raw).write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)

    # 4. count gate
    raw_rows, staged_rows = run_concurrently([raw.where(F.col("row_type") == "DATA").count, staged.count])
    if raw_rows != staged_rows:
        raise GateError(f"raw data rows {raw_rows} != staging rows {staged_rows} in {run_id}")

    # 5. error log of records that cannot be merged
    errors = error_rows(raw).withColumn("run_id", F.lit(run_id)).withColumn("logged_at", F.lit(run_time))

    # 6. changes against the latest stored versions, stamped and appended
    if expected_day is not None:
        file_date = F.lit(expected_day)
    else:
        file_date = F.element_at(
            F.create_map(*[x for f, d in dates.items() for x in (F.lit(f), F.lit(d).cast("date"))]), F.col("file_name")
        ) if dates else F.lit(None).cast("date")
    if latest is not None:
        found = detect_changes(staged_per_party(staged), latest, "party_id", BUSINESS_COLUMNS, carry_old=["paidin_capital"])
    else:
        found = changes_against(staged, history)
    changes = (
        found
        .withColumn("file_date", file_date)
        .withColumn("update_time", F.lit(run_time))
        .withColumn("run_id", F.lit(run_id))
        .select(*BUSINESS_COLUMNS, "update_time", "run_id", "file_date", "change_kind")
    )
    history_path = os.path.join(store, "history")

    # 7. control table: unseen parties join with untried flags, as a new snapshot
    control_path = os.path.join(store, "control", run_id)
    control_out = backfill_control(control, staged).drop("is_new")

    # The error log, the history partition and the control snapshot are independent writes.
    run_concurrently([
        lambda: _write_run(errors, os.path.join(store, "error_log"), run_id),
        lambda: _write_run(changes, history_path, run_id),
        lambda: control_out.write.mode("overwrite").parquet(control_path),
    ])
    appended = spark.read.schema(changes.schema).parquet(history_path).where(F.col("run_id") == run_id)
    if kept_latest is not None:
        kept_latest.upsert(appended.select(*latest.columns), base=None if onto else latest, label=run_id, onto=onto)
    elif latest is not None:
        refreshed = refresh_latest(latest, appended.select(*latest.columns), "party_id")
        refreshed.write.mode("overwrite").parquet(os.path.join(store, "latest", run_id))
    # The run counts as committed only once all of its outputs are written.
    _mark_committed(spark, store, run_id)
    return appended.select(*RESULT_COLUMNS)


# ---------------------------------------------------------------- registered queries


def tax_raw_landing(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every snapshot line as a raw row, written partitioned by run and row type and read back."""
    store = store or work_dir(spark, "tax_raw")
    lines = read_table(spark, root, "tax_file_lines")
    raw = land_raw(lines).withColumn("run_id", F.concat(F.lit("RUN_"), F.date_format(file_name_date(F.col("file_name")), "yyyyMMdd")))
    _write_partition(raw, os.path.join(store, "raw"), ["run_id", "row_type"])
    cols = ["file_name", "row_num", "row_type", *SLOTS, "raw_line", "source_url", "downloaded_at"]
    return spark.read.schema(raw.schema).parquet(os.path.join(store, "raw")).select(*cols)


def tax_file_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each file's own date (its META line, strict yyyy-MM-dd) and its DATA row count."""
    return file_dates(land_raw(read_table(spark, root, "tax_file_lines")))


def file_date_gate(spark: SparkSession, root: str, expected: dt.date | None = None, strict: bool = True) -> DataFrame:
    """Per-file verdict of the date gate; strict mode raises when any file fails.

    ``expected`` defaults to the newest day a snapshot file is named for, i.e.
    the day of the latest delivery.
    """
    lines = read_table(spark, root, "tax_file_lines")
    expected = expected or newest_file_day(lines) or _today()
    verdicts = tax_file_dates(spark, root).select(
        "file_name",
        "file_date",
        F.lit(expected).alias("expected"),
        F.coalesce(F.col("file_date") == F.lit(expected), F.lit(False)).alias("passed"),
    )
    failed = [r.file_name for r in verdicts.where(~F.col("passed")).select("file_name").collect()]
    if failed:
        if strict:
            raise GateError(f"file date differs from {expected} in {sorted(failed)}")
        log.warning("file date differs from %s in %s", expected, sorted(failed))
    return verdicts


def file_date_check(spark: SparkSession, root: str, expected: dt.date | None = None) -> DataFrame:
    """The date gate in warning mode: the same per-file verdicts, without failing the run."""
    return file_date_gate(spark, root, expected, strict=False)


def tax_staging(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed staging rows (one per DATA line), written over the previous staging table."""
    store = store or work_dir(spark, "tax_staging")
    path = os.path.join(store, "staging")
    stage(land_raw(read_table(spark, root, "tax_file_lines"))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def raw_staging_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Raw DATA rows against staging rows per run date; raises when any run differs."""
    raw = land_raw(read_table(spark, root, "tax_file_lines")).withColumn("run_date", file_name_date(F.col("file_name")))
    raw_counts = raw.groupBy("run_date").agg(F.count_if(F.col("row_type") == "DATA").alias("raw_data_rows"))
    staged_counts = stage(raw.drop("run_date")).groupBy(file_name_date(F.col("file_name")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("staging_rows")
    )
    report = (
        raw_counts.join(staged_counts, "run_date", "full")
        .select(
            "run_date",
            F.coalesce("raw_data_rows", F.lit(0)).alias("raw_data_rows"),
            F.coalesce("staging_rows", F.lit(0)).alias("staging_rows"),
        )
        .withColumn("matched", F.col("raw_data_rows") == F.col("staging_rows"))
    ).cache()
    if report.where(~F.col("matched")).limit(1).count():
        raise GateError("raw and staging counts differ")
    return report


def tax_latest_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored version of every party."""
    return latest_versions(read_table(spark, root, "tax_versions"))


def _default_change_files(lines: DataFrame) -> DataFrame:
    return files_named_for(lines, dt.date(2026, 1, 23))


def tax_change_detection(spark: SparkSession, root: str, files: Iterable[str] | None = None) -> DataFrame:
    """Staged parties of a file set that are NEW or CHANGED against their latest stored version.

    Default file set: the files named for 2026-01-23.
    """
    lines = read_table(spark, root, "tax_file_lines")
    lines = lines.where(F.col("file_name").isin(list(files))) if files is not None else _default_change_files(lines)
    changes = changes_against(stage(land_raw(lines)), read_table(spark, root, "tax_versions"))
    return changes.select(
        "party_id",
        "change_kind",
        F.col("old_paidin_capital").alias("old_capital"),
        F.col("paidin_capital").alias("new_capital"),
    )


def tax_error_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """DATA lines whose party ID is missing or malformed, written with run and time."""
    store = store or work_dir(spark, "tax_errors")
    raw = land_raw(read_table(spark, root, "tax_file_lines"))
    errors = error_rows(raw)
    run_id = make_run_id(_now())
    stamped = errors.withColumn("run_id", F.lit(run_id)).withColumn("logged_at", F.lit(_now()))
    _write_run(stamped, os.path.join(store, "error_log"), run_id)
    return spark.read.schema(stamped.schema).parquet(os.path.join(store, "error_log")).where(F.col("run_id") == run_id).select(
        "file_name", "line_no", "party_id", "reason", "raw_line"
    )


def fullwidth_fold(spark: SparkSession, root: str) -> DataFrame:
    """Address and name slots of every DATA line with full-width forms folded to ASCII."""
    raw = land_raw(read_table(spark, root, "tax_file_lines")).where(F.col("row_type") == "DATA")
    return raw.select(
        "file_name",
        F.col("row_num").alias("line_no"),
        fold_fullwidth(F.col("c02")).alias("address"),
        fold_fullwidth(F.col("c04")).alias("name"),
    )


def digit_parse(spark: SparkSession, root: str) -> DataFrame:
    """Capital, industry code and head-office ID of every DATA line parsed from digit text."""
    raw = land_raw(read_table(spark, root, "tax_file_lines")).where(F.col("row_type") == "DATA")
    return raw.select(
        "file_name",
        F.col("row_num").alias("line_no"),
        parse_digits(F.col("c05"), "bigint").alias("capital"),
        parse_digits(F.col("c09"), "int").alias("ind_code"),
        parse_digits(F.col("c03"), "int").alias("parent"),
    )


def row_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each stored version and whether it equals the party's previous distinct version.

    The window runs per party over its distinct versions. A run appends at most
    one version per party, so a party's group holds at most one row per run,
    however large the history grows.
    """
    cols = ["party_id", "run_id", "update_time", "fingerprint"]
    history = read_table(spark, root, "tax_versions").select("party_id", "run_id", "update_time", fingerprint(BUSINESS_COLUMNS).alias("fingerprint"))
    # Repeated rows are counted, compared once, and given back as often as they came.
    versions = history.groupBy(*cols).agg(F.count("*").cast("int").alias("__copies"))
    before = F.lag("fingerprint").over(Window.partitionBy("party_id").orderBy("update_time", "run_id", "fingerprint"))
    compared = versions.withColumn("same_as_previous", before == F.col("fingerprint"))
    return compared.select(*cols, "same_as_previous", F.explode(F.array_repeat(F.lit(0), F.col("__copies")))).drop("col")


def orphan_branches(spark: SparkSession, root: str) -> DataFrame:
    """Latest parties whose zero-padded head-office ID is no latest party, or is the party itself."""
    latest = tax_latest_versions(spark, root)
    branches = latest.where(F.col("parent_party_id").isNotNull()).select(
        "party_id", F.lpad(F.col("parent_party_id").cast("string"), 8, "0").alias("parent_id")
    )
    parties = latest.select(F.col("party_id").alias("parent_id"), F.lit(True).alias("__known"))
    joined = branches.join(parties, "parent_id", "left")
    self_parent = F.col("parent_id") == F.col("party_id")
    return joined.where(F.col("__known").isNull() | self_parent).select("party_id", "parent_id", self_parent.alias("self_parent"))


def tax_closed_parties(spark: SparkSession, root: str) -> DataFrame:
    """Parties of the history or of earlier snapshots that the newest snapshot lacks, with the last day that listed them.

    Only IDs of eight digits count. Without any snapshot file there is nothing to be absent from, and no party is returned.
    """
    lines = read_table(spark, root, "tax_file_lines")
    newest = newest_file_day(lines)
    listed = stage(land_raw(lines)).select("party_id", file_name_date(F.col("file_name")).alias("day")).where(F.col("day").isNotNull())
    seen = listed.groupBy("party_id").agg(F.max("day").alias("last_seen"))
    known = latest_versions(read_table(spark, root, "tax_versions")).select("party_id", "party_name")
    closed = seen.join(known, "party_id", "full").where(is_party_id(F.col("party_id")))
    absent = F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(newest).cast("date"))
    return closed.where(absent & F.lit(newest is not None)).select("party_id", "last_seen", "party_name")


def head_office_groups(spark: SparkSession, root: str) -> DataFrame:
    """Parties joined by head-office links, directly or through others, with their group's smallest ID and its size.

    Links to an unknown party or to the party itself don't count; parties without a link are left out.
    """
    latest = tax_latest_versions(spark, root).select("party_id", F.lpad(F.col("parent_party_id").cast("string"), 8, "0").alias("parent_id"))
    links = latest.where("parent_id <> party_id").join(latest.select(F.col("party_id").alias("parent_id")), "parent_id", "left_semi")
    members = components(links.select(F.col("party_id").alias("a"), F.col("parent_id").alias("b"))).select(
        F.col("a").alias("party_id"), F.col("b").alias("group_id")
    )
    sizes = members.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    heads = sizes.select(F.col("group_id").alias("party_id"), "group_id", "group_size")
    return members.join(sizes, "group_id").select("party_id", "group_id", "group_size").unionByName(heads)


def history_repeat_check(spark: SparkSession, root: str) -> DataFrame:
    """History rows appended more than once, and versions of a party tied on load time across runs."""
    history = read_table(spark, root, "tax_versions")
    repeats = (
        history.groupBy(*history.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit("repeat").alias("kind"), "party_id", "update_time", "run_id", "copies")
    )
    ties = (
        history.groupBy("party_id", "update_time")
        .agg(F.count_distinct("run_id").alias("copies"), F.max("run_id").alias("run_id"))
        .where(F.col("copies") > 1)
        .select(F.lit("tie").alias("kind"), "party_id", "update_time", "run_id", "copies")
    )
    return repeats.unionByName(ties)


def version_field_diff(spark: SparkSession, root: str, modulus: int = 100, remainder: int = 0) -> DataFrame:
    """Field-level differences between consecutive versions, for a key-modulus sample of parties.

    As in :func:`row_fingerprint`, each party's window holds at most one row per run.
    """
    history = read_table(spark, root, "tax_versions")
    sample = history.where(F.pmod(F.col("party_id").try_cast("decimal(38,0)"), F.lit(modulus)) == remainder)
    distinct_rows = sample.select(*BUSINESS_COLUMNS, "update_time", "run_id").distinct()
    w = Window.partitionBy("party_id").orderBy("update_time", "run_id")
    fields = [c for c in BUSINESS_COLUMNS if c != "party_id"]
    text = lambda c: F.date_format(F.col(c), "yyyy-MM-dd") if dict(TAX_COLUMNS)[c] == "date" else F.col(c).cast("string")
    pairs = distinct_rows.select(
        "party_id", "run_id", "update_time",
        F.row_number().over(w).alias("__n"),
        *[text(c).alias(c) for c in fields],
        *[F.lag(text(c)).over(w).alias(f"__old_{c}") for c in fields],
    ).where(F.col("__n") > 1)
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"__old_{c}")),
               F.struct(F.lit(c).alias("field"), F.col(f"__old_{c}").alias("old_value"), F.col(c).alias("new_value")))
        for c in fields
    ])
    return pairs.select("party_id", "run_id", "update_time", F.inline(F.array_compact(diffs)))


def change_rate_alerts(spark: SparkSession, root: str, max_rate: float = 0.05) -> DataFrame:
    """Per history run: distinct parties written, parties known by its end, their ratio and an alert.

    A party is known from its first stored version on. Each party is assigned
    to the first run ending at or after that time (a search in the sorted run
    ends, one small array per history), so the count per run is a running sum
    over runs rather than a comparison of every party with every run.
    """
    history = read_table(spark, root, "tax_versions").select("run_id", "party_id", "update_time").distinct()
    runs = history.groupBy("run_id").agg(
        F.count_distinct("party_id").alias("rows_written"), F.max("update_time").alias("run_end")
    ).cache()
    ends = sorted({r.run_end for r in runs.select("run_end").collect()})
    ends_col = F.array(*[F.lit(e) for e in ends]) if ends else F.array().cast("array<timestamp>")
    first_seen = history.groupBy("party_id").agg(F.min("update_time").alias("first_seen"))
    slot = F.size(F.filter(ends_col, lambda e: e < F.col("first_seen")))
    arrivals = first_seen.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("arrived"))
    slots = spark.createDataFrame([(i, e) for i, e in enumerate(ends)], "slot int, run_end timestamp")
    known = slots.join(arrivals, "slot", "left").select(
        "run_end",
        F.sum(F.coalesce("arrived", F.lit(0))).over(Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)).alias("parties_known"),
    )
    out = runs.join(known, "run_end").select("run_id", "rows_written", F.col("parties_known").cast("bigint"))
    out = out.withColumn("change_rate", F.try_divide(F.col("rows_written").cast("double"), F.col("parties_known")))
    return out.withColumn("alert", F.coalesce(F.col("change_rate") > max_rate, F.lit(False)))


def run_layer_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per run date: files, raw lines, DATA rows, keyless rows and history rows."""
    lines = read_table(spark, root, "tax_file_lines")
    raw = land_raw(lines).withColumn("run_date", file_name_date(F.col("file_name")))
    layers = raw.groupBy("run_date").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("row_num") >= 3).alias("data_rows"),
        F.count_if((F.col("row_num") >= 3) & clean_whitespace(F.col("c01")).isNull()).alias("keyless_rows"),
    )
    history = read_table(spark, root, "tax_versions").groupBy(F.col("file_date").alias("run_date")).agg(
        F.count(F.lit(1)).alias("history_rows")
    )
    return layers.join(history, "run_date", "left").withColumn(
        "history_rows", F.coalesce("history_rows", F.lit(0)).cast("bigint")
    )


def control_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Control table with the parties staged on 2026-01-23 that it lacks, written as a new snapshot."""
    store = store or work_dir(spark, "tax_control")
    lines = files_named_for(read_table(spark, root, "tax_file_lines"), dt.date(2026, 1, 23))
    control = read_table(spark, root, "tax_control")
    out = backfill_control(control, stage(land_raw(lines)))
    path = os.path.join(store, "control")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("party_id", *CONTROL_FLAGS, "is_new")


def tax_daily_load(
    spark: SparkSession,
    root: str,
    day: dt.date | None = None,
    store: str | None = None,
    latest_table: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Daily load of the files named for ``day`` with both gates on.

    ``day`` defaults to the newest day a delivered file is named for (today's
    delivery when the job runs on schedule). The store keeps each party's latest
    version, so only its first load reads the history. ``latest_table`` names
    another latest-version snapshot to compare against instead; the refreshed
    one is then written under ``store/latest/<run_id>``.
    Loads into one ``store`` build on each other's history and control table. Given
    the ``run_id`` of an earlier load, a load replaces that one's output.
    """
    all_lines = read_table(spark, root, "tax_file_lines")
    day = day or newest_file_day(all_lines) or _today()
    store = store or work_dir(spark, "tax_daily")
    lines = files_named_for(all_lines, day)
    latest = spark.read.parquet(latest_table) if latest_table else None
    run_id = run_id or make_run_id(_now())
    return load_snapshot(
        spark, lines, _history(spark, root, store, lambda r: r != run_id), _control(spark, read_table(spark, root, "tax_control"), store, run_id), store,
        expected_day=day, run_id=run_id, latest=latest, kept_latest=None if latest_table else _kept_latest(spark, store),
    )


def tax_backfill_load(
    spark: SparkSession, root: str, files: Iterable[str] | None = None, store: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Load of an older or late file with the date gate off (default: the file dated 2026-01-15).

    ``store`` and ``run_id`` work as in :func:`tax_daily_load`.
    """
    store = store or work_dir(spark, "tax_backfill")
    lines = read_table(spark, root, "tax_file_lines")
    lines = lines.where(F.col("file_name").isin(list(files))) if files is not None else files_named_for(lines, dt.date(2026, 1, 15))
    run_id = run_id or make_run_id(_now())
    return load_snapshot(
        spark, lines, _history(spark, root, store, lambda r: r != run_id), _control(spark, read_table(spark, root, "tax_control"), store, run_id), store,
        expected_day=None, run_id=run_id, kept_latest=_kept_latest(spark, store),
    )


def load_delivered_files(spark: SparkSession, folder: str, history: DataFrame, control: DataFrame, store: str) -> DataFrame:
    """Load every delivered day's CSV files from ``folder`` and return the latest version of every party.

    A file's day is the one in its name; files without one are left alone. Days load in ascending order, each by
    the rules of :func:`load_snapshot` and against the latest table that the days before it left, which the first
    day builds from ``history``. A day whose files carry another date, or lose rows in staging, adds nothing to the
    history or the latest table: it is listed in ``store/refused_days``, and later days still load. Only days after the
    newest one loaded are taken, so a day never loads twice and an older one never replaces newer records.
    """
    files = file_paths(spark, folder).withColumn("day", file_name_date(F.col("file_name"))).where("day is not null")
    days = {r.day: r.paths for r in files.groupBy("day").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()}  # one name per file
    kept = _kept_latest(spark, store)
    for day in sorted(days):
        run_id = day.strftime("RUN_%Y%m%d")
        if run_id <= max(_committed_runs(spark, store), default=""):
            log.info("%s or a later day is loaded already", day)
            continue
        try:
            load_snapshot(
                spark, numbered_lines(spark, days[day], folder), history, _control(spark, control, store, run_id), store,
                expected_day=day, run_id=run_id, kept_latest=kept,
            )
        except GateError as refused:
            log.error("%s refused: %s", day, refused)
            row = spark.createDataFrame([(day, str(refused), _now())], "day date, reason string, refused_at timestamp")
            row.write.mode("append").parquet(os.path.join(store, "refused_days"))
    latest = kept.read() if kept.versions() else latest_versions(history)
    return latest.select(*BUSINESS_COLUMNS, "file_date")


def merge_audit(spark: SparkSession, root: str, files: Iterable[str] | None = None, store: str | None = None) -> DataFrame:
    """Expected changes of a run against the rows actually written to its history partition."""
    store = store or work_dir(spark, "tax_audit")
    lines = read_table(spark, root, "tax_file_lines")
    lines = lines.where(F.col("file_name").isin(list(files))) if files is not None else _default_change_files(lines)
    history = read_table(spark, root, "tax_versions")
    expected = changes_against(stage(land_raw(lines)), history).groupBy().agg(
        F.count(F.lit(1)).alias("expected_changes"),
        F.count_if(F.col("change_kind") == "NEW").alias("new_count"),
        F.count_if(F.col("change_kind") == "CHANGED").alias("changed_count"),
    ).collect()[0]
    appended = load_snapshot(spark, lines, history, read_table(spark, root, "tax_control"), store, expected_day=None)
    written = appended.count()
    ok = written == expected["expected_changes"]
    if not ok:
        log.error("merge audit failed: expected %s, written %s", expected["expected_changes"], written)
    return spark.createDataFrame(
        [(expected["expected_changes"], expected["new_count"], expected["changed_count"], written, ok)],
        "expected_changes bigint, new_count bigint, changed_count bigint, written_rows bigint, audit_ok boolean",
    )


def refresh_latest_table(table: CurrentTable, lines: DataFrame, day: dt.date) -> DataFrame:
    """Fold the NEW or CHANGED parties of ``day``'s snapshot lines into a latest table, as its next version.

    Changes are found against the table itself (the newest version of every
    party), so the history is never scanned, and only the buckets of changed
    parties are written anew.
    """
    changes = detect_changes(staged_per_party(stage(land_raw(lines))), table.read(), "party_id", BUSINESS_COLUMNS)
    return table.upsert(changes.select(*BUSINESS_COLUMNS, F.lit(day).alias("file_date")), label=str(day))


def latest_table_refresh(spark: SparkSession, root: str, store: str | None = None, day: dt.date = dt.date(2026, 1, 22)) -> DataFrame:
    """Latest table after folding in the changes of the files named for ``day``, written as a new version.

    The first call with a ``store`` builds the table from the stored history; the
    refresh itself, and every later call, reads only that table and the day's lines.
    """
    table = CurrentTable(spark, os.path.join(store or work_dir(spark, "tax_latest"), "latest"), "party_id")
    if not table.versions():
        table.upsert(latest_versions(read_table(spark, root, "tax_versions")).select(*BUSINESS_COLUMNS, "file_date"), label="history")
    return refresh_latest_table(table, files_named_for(read_table(spark, root, "tax_file_lines"), day), day)

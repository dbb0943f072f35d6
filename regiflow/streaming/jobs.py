"""Structured Streaming jobs: unattended snapshot merges, continuous profile parsing, trade CSV export.

Every job keeps a checkpoint, so a restart resumes after the last committed
micro-batch. Sinks are either Spark's exactly-once file sink or a
``foreachBatch`` that writes idempotently (a replayed batch replaces exactly
what it wrote before).
"""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regiflow.operators import responses as resp
from regiflow.plans import tax
from regiflow.session import work_dir
from regiflow.sources.store import append_log, is_directory, latest_logged_before
from regiflow.sources.tables import read_table
from regiflow.sources.tax_files import file_dates, land_raw

DEFAULT_FLUSH = "10 minutes"


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over stored table ``name`` under ``root`` (one file or a folder of files)."""
    path = os.path.join(root, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


def _trigger(writer, trigger: str | None):
    return writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)


def _checkpoint(spark: SparkSession, store: str, checkpoint: str | None, name: str) -> str:
    return checkpoint or os.path.join(store, "_checkpoints", name)


# ---------------------------------------------------------------- tax snapshots


def _latest_before(spark: SparkSession, root: str, store: str, run_id: str) -> DataFrame:
    """Each party's newest version before run ``run_id``; only a store's first run reads the whole history for it."""
    previous = latest_logged_before(spark, store, "_committed", run_id)
    path = os.path.join(store, "latest", previous or "stored")
    if not previous:
        tax.tax_latest_versions(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _file_lines(spark: SparkSession, store: str, schema: StructType, files: list[str]) -> DataFrame:
    """All lines that have arrived so far of the named files."""
    inbox = spark.read.schema(schema).parquet(os.path.join(store, "inbox"))
    return inbox.where(F.col("file_name").isin(files)).select(*schema.fieldNames())


def merge_snapshot_batch(spark: SparkSession, root: str, store: str, lines: DataFrame, batch_id: int) -> None:
    """Apply the snapshot lines of one micro-batch: one run per file date, in ascending date order.

    Lines are kept in the store's inbox, so a file may arrive in pieces: it is
    merged once its date line is there, and again with every later piece. A
    date that gets new lines is merged anew from all its lines, in place of its
    earlier run, and so are the dates after it. The history is thus the same
    whatever the order of arrival, and a replayed batch changes nothing. In the
    usual case, where days arrive in order, only the new day is merged.

    Files whose date line does not parse are quarantined whole.
    """
    schema, arrived = lines.schema, os.path.join(store, "inbox", f"batch={batch_id}")
    lines.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("file_name").parquet(arrived)
    files = [r.file_name for r in spark.read.schema(schema).parquet(arrived).select("file_name").distinct().collect()]
    if not files:
        return
    date_lines = land_raw(_file_lines(spark, store, schema, files).where("line_no = 2"))
    dates = {r.file_name: r.file_date for r in file_dates(date_lines).collect()}
    rejected = sorted(f for f, d in dates.items() if d is None)
    if rejected:
        (
            _file_lines(spark, store, schema, rejected)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(os.path.join(store, "quarantine"))
        )
    dated = [(f, d) for f, d in dates.items() if d is not None]
    if not dated:
        return
    known = os.path.join(store, "file_dates")
    spark.createDataFrame(dated, "file_name string, file_date date").write.mode("overwrite").parquet(os.path.join(known, f"batch={batch_id}"))
    due = defaultdict(set)
    for row in spark.read.parquet(known).where(F.col("file_date") >= min(d for _, d in dated)).collect():
        due[row.file_date].add(row.file_name)
    last = None
    for day in sorted(due):
        run_id = day.strftime("RUN_%Y%m%d_000000")
        now = tax._now()
        last = now if last is None or now > last else last + dt.timedelta(seconds=1)
        tax.load_snapshot(
            spark,
            _file_lines(spark, store, schema, sorted(due[day])),
            read_table(spark, root, "tax_versions"),
            tax._control(spark, read_table(spark, root, "tax_control"), store, run_id),
            store,
            expected_day=day,
            run_time=last,
            run_id=run_id,
            # Run IDs begin with the file date, so this is the state before the day.
            latest=_latest_before(spark, root, store, run_id),
        )


def tax_snapshot_stream(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Merge arriving snapshot files into the history, one run per file date; returns all appended rows.

    ``trigger=None`` processes what has arrived and stops; a processing-time
    interval keeps the job running unattended.
    """
    store = store or work_dir(spark, "tax_stream")
    stream = table_stream(spark, root, "tax_file_lines", max_files)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: merge_snapshot_batch(spark, root, store, batch, batch_id)).option(
        "checkpointLocation", _checkpoint(spark, store, checkpoint, "tax_snapshots")
    )
    query = _trigger(writer, trigger).start()
    if trigger is not None:
        return query
    query.awaitTermination()
    return appended_history(spark, store)


def appended_history(spark: SparkSession, store: str) -> DataFrame:
    """Rows of committed runs in a store's history."""
    path = os.path.join(store, "history")
    committed = tax._committed_runs(spark, store)
    if not committed:
        schema = ", ".join(f"{n} {t}" for n, t in tax.TAX_COLUMNS) + ", file_date date, change_kind string"
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col("run_id").isin(committed)).select(*tax.RESULT_COLUMNS)


# ---------------------------------------------------------------- company profiles


PROFILE_COLUMNS = ["party_id", "party_name", "capital", "paidin_capital", "rep_name", "address", "setup_date", "status", "update_time"]


def _profile_version(store: str, batch_id: int) -> str:
    return os.path.join(store, "profiles", f"v{batch_id:012d}")


def _previous_version(spark: SparkSession, store: str, batch_id: int) -> str | None:
    """The newest profile snapshot written by an earlier batch, from the store's version log."""
    done = latest_logged_before(spark, store, "_profile_versions", f"{batch_id:012d}")
    return _profile_version(store, int(done)) if done is not None else None


def upsert_profile_batch(spark: SparkSession, store: str, changed: DataFrame, batch_id: int) -> None:
    """Fold the newest usable responses of changed parties into a new profile snapshot version.

    The version is named by batch, so a replayed batch rewrites the same version
    from the same predecessor.
    """
    parsed = resp.company_profile_rows(changed.select("request_key", "__r.*")).select(*PROFILE_COLUMNS)
    previous = _previous_version(spark, store, batch_id)
    if previous:
        kept = spark.read.parquet(previous).join(changed.select(F.col("request_key").alias("party_id")), "party_id", "left_anti")
        parsed = kept.unionByName(parsed)
    parsed.write.mode("overwrite").parquet(_profile_version(store, batch_id))
    append_log(spark, store, "_profile_versions", f"{batch_id:012d}")


def response_stream_parse(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Company profiles kept current from a stream of landed responses, in any arrival order.

    The newest response per party with a company record is streaming state (a
    grouped ``max`` over (crawled_at, response_id)); each micro-batch emits only
    the parties for which it changed. A later failed request changes nothing.
    """
    store = store or work_dir(spark, "profile_stream")
    stream = resp.classify(table_stream(spark, root, "registry_responses", max_files).where(F.col("data_type") == "COMPANY"))
    newest = stream.where(F.col("status").isin("ok", "suspected_business")).groupBy("request_key").agg(
        F.max(F.struct("crawled_at", "response_id", "run_id", "http_status", "raw_json")).alias("__r")
    )
    writer = (
        newest.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: upsert_profile_batch(spark, store, batch, batch_id))
        .option("checkpointLocation", _checkpoint(spark, store, checkpoint, "profiles"))
    )
    query = _trigger(writer, trigger).start()
    if trigger is not None:
        return query
    query.awaitTermination()
    latest = _previous_version(spark, store, 10**12 - 1)
    if latest is None:
        return spark.createDataFrame([], resp_profile_schema())
    return spark.read.parquet(latest).select(*PROFILE_COLUMNS)


def resp_profile_schema() -> str:
    """Schema of the company profiles the profile stream keeps."""
    return (
        "party_id string, party_name string, capital bigint, paidin_capital bigint, rep_name string, "
        "address string, setup_date date, status string, update_time timestamp"
    )


# ---------------------------------------------------------------- trade CSV export


TRADE_EXPORT_COLUMNS = ["response_id", "party_id", "name", "year", "import_band", "export_band"]


def trade_export_rows(responses: DataFrame) -> DataFrame:
    """One row per grade entry of each usable TRADE response (a year listed twice keeps its later entry).

    A response without grades gives one row with NULL year and bands.
    """
    usable = responses.where(
        (F.col("data_type") == "TRADE") & (F.col("http_status") == 200) & resp.is_json_object(F.col("raw_json"))
    )
    parsed = usable.select("response_id", F.col("request_key").alias("party_id"), F.from_json("raw_json", resp.TRADE_SCHEMA).alias("__t"))
    indexed = F.transform(F.col("__t.grades"), lambda g, i: F.struct(g.alias("g"), i.alias("i")))
    last_per_year = F.filter(
        indexed,
        lambda x: ~F.exists(indexed, lambda y: y["g"]["year"].eqNullSafe(x["g"]["year"]) & (y["i"] > x["i"])),
    )
    exploded = parsed.select(
        "response_id", "party_id", F.col("__t.basic.name").alias("name"), F.explode_outer(last_per_year).alias("__e")
    )
    return exploded.select(
        "response_id", "party_id", "name",
        F.col("__e.g.year").try_cast("int").alias("year"),
        F.trim(F.col("__e.g.import")).alias("import_band"),
        F.trim(F.col("__e.g.export")).alias("export_band"),
    )


def trade_stream_export(
    spark: SparkSession,
    root: str,
    store: str | None = None,
    checkpoint: str | None = None,
    trigger: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Trade profile and grade rows written to CSV as responses arrive (exactly once, header per file).

    ``trigger`` is the flush interval (default for a running job: ten minutes);
    ``max_files`` bounds the volume of one flush. ``trigger=None`` exports what
    has arrived and stops, then returns the exported rows read back.
    """
    store = store or work_dir(spark, "trade_stream")
    out = os.path.join(store, "trade_csv")
    rows = trade_export_rows(table_stream(spark, root, "registry_responses", max_files))
    writer = (
        rows.writeStream.format("csv")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("path", out)
        .option("checkpointLocation", _checkpoint(spark, store, checkpoint, "trade_csv"))
    )
    query = _trigger(writer, trigger).start()
    if trigger is not None:
        return query
    query.awaitTermination()
    schema = "response_id bigint, party_id string, name string, year int, import_band string, export_band string"
    return spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True).csv(out)


def start_trade_export(
    spark: SparkSession,
    root: str,
    store: str,
    flush: str = DEFAULT_FLUSH,
    max_files: int | None = None,
):
    """Start the trade CSV export as an unattended job that flushes every ``flush`` (ten minutes by default).

    Returns the running ``StreamingQuery``; stopping and starting it again
    with the same ``store`` resumes from its checkpoint.
    """
    return trade_stream_export(spark, root, store=store, trigger=flush, max_files=max_files)

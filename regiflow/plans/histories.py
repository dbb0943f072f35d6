"""Append-only histories rebuilt from archives: factories, trade profiles and tax snapshots.

A history keeps the rows that are new or differ from the newest earlier row of
their key. Any number of months, runs or days is compared in one pass, beside
what earlier loads stored. Loading a month, run or day again takes the place of
its earlier rows and leaves all others alone.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiflow.functions.parse import fingerprint, is_party_id
from regiflow.operators import responses as resp
from regiflow.operators.versions import changes_in_order, latest_by
from regiflow.plans import factory, tax
from regiflow.session import work_dir
from regiflow.sources.archives import zip_csv_scan
from regiflow.sources.store import read_loads, write_load
from regiflow.sources.tables import read_table
from regiflow.sources.tax_files import BUSINESS_COLUMNS, file_name_date, land_raw, stage

log = logging.getLogger(__name__)

TRADE_VALUES = ["name", "address", "import_band", "export_band"]


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def append_changes(
    rows: DataFrame, runs: DataFrame, path: str, run: str, keys: list[str], columns: list[str], order: str | None = None, among: Column | None = None
) -> DataFrame:
    """Append the new or changed ``rows`` to the history at ``path`` and return the history's rows of these ``runs``.

    ``rows`` holds one row per key and run. ``run`` names the column of the run, ``order`` the one that
    runs follow each other by (the run itself unless given). ``among`` is a condition on the keys that all
    ``rows`` meet, so that stored rows of other keys need not be read.
    """
    spark, order = rows.sparkSession, order or run
    schema = rows.withColumn("change_kind", F.lit("")).schema
    stored = read_loads(spark, path, run, schema)
    if stored is not None:
        stored = (stored if among is None else stored.where(among)).join(runs.select(run).distinct(), run, "left_anti")
    write_load(changes_in_order(rows, keys, order, columns, stored), runs, path, run)
    return read_loads(spark, path, run, schema).join(runs.select(run).distinct(), run, "left_semi")


# ---------------------------------------------------------------- factories


def monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Factory rows of every month: the archived files and the current ones."""
    return read_table(spark, root, "factory_archive").unionByName(read_table(spark, root, "factory_rows"))


def factory_history_job(spark: SparkSession, root: str, months: list[str] | None = None, store: str | None = None) -> DataFrame:
    """Valid factories that are new or changed in each month, with all their values.

    ``months`` limits the load to some monthly files, which must not be older than those that
    ``store`` holds already. Quarantined rows go to the store's error log with reason and time.
    """
    store = store or work_dir(spark, "factory_history")
    files = monthly_files(spark, root)
    if months is not None:
        files = files.where(F.col("file_month").isin(months))
    # Stored before parties are counted, which only the codes of quarantined rows need.
    path = os.path.join(store, "checked", uuid.uuid4().hex)
    factory.check_factories(factory.clean_factories(files)).write.parquet(path)
    tagged = factory.tag_factories(spark.read.parquet(path))
    write_load(factory.error_log(tagged, _now()), tagged, os.path.join(store, "error_log"), "file_month")
    valid = tagged.where(~F.col("quarantined")).withColumn("registered_date", F.col("registered_on")).select(*factory.FACTORY_COLUMNS)
    changes = append_changes(valid, tagged, os.path.join(store, "history"), "file_month", ["factory_id"], factory.COMPARED_COLUMNS)
    return changes.select("factory_id", "file_month", *factory.COMPARED_COLUMNS, "change_kind")


def factory_history_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The months in which each factory was valid, quarantined or missing, each list in ascending order."""
    files = monthly_files(spark, root)
    months = sorted(r[0] for r in files.select("file_month").distinct().collect())  # one value per monthly file
    every = F.array(*[F.lit(m) for m in months]).cast("array<string>")
    listed = factory.tag_factories(factory.clean_factories(files)).where(F.col("factory_id").isNotNull())
    found = listed.groupBy("factory_id").agg(
        F.sort_array(F.collect_set(F.when(~F.col("quarantined"), F.col("file_month")))).alias("valid_months"),
        F.sort_array(F.collect_set(F.when(F.col("quarantined"), F.col("file_month")))).alias("quarantined_months"),
    )
    return found.withColumn("missing_months", F.array_except(every, F.concat("valid_months", "quarantined_months")))


# ---------------------------------------------------------------- trade


def trade_profile_rows(responses: DataFrame) -> DataFrame:
    """A profile record (year NULL) and a band record per year from each party's latest good response of each run."""
    latest = latest_by(resp.parsed_trade(responses), ["run_id", "request_key"], resp.RESPONSE_ORDER)
    records = F.expr("""
        concat(
          array(named_struct('year', cast(null as int), 'name', __t.basic.name, 'address', __t.basic.address,
                             'import_band', cast(null as string), 'export_band', cast(null as string))),
          coalesce(filter(transform(__t.grades, g -> named_struct(
              'year', try_cast(g.year as int), 'name', cast(null as string), 'address', cast(null as string),
              'import_band', nullif(upper(trim(g.import)), ''), 'export_band', nullif(upper(trim(g.export)), ''))),
            g -> g.year is not null), array()))""")
    rows = latest.select("run_id", F.col("request_key").alias("party_id"), F.col("crawled_at").alias("update_time"), F.posexplode(records).alias("__pos", "__r"))
    rows = rows.select("run_id", "party_id", "update_time", "__pos", "__r.*")
    # of a year listed twice, the later entry counts
    return latest_by(rows, ["run_id", "party_id", "year"], ["__pos"]).drop("__pos")


def trade_history_job(spark: SparkSession, root: str, runs: list[str] | None = None, store: str | None = None) -> DataFrame:
    """Trade profiles and yearly bands that are new or changed in each run.

    ``runs`` limits the load to some runs, which must not be older than those that ``store`` holds already.
    """
    store = store or work_dir(spark, "trade_history")
    responses = read_table(spark, root, "trade_responses").unionByName(read_table(spark, root, "registry_responses"))
    if runs is not None:
        responses = responses.where(F.col("run_id").isin(runs))
    rows = trade_profile_rows(responses)
    changes = append_changes(rows, responses, os.path.join(store, "history"), "run_id", ["party_id", "year"], TRADE_VALUES)
    return changes.select("run_id", "party_id", "year", *TRADE_VALUES, "change_kind", "update_time")


# ---------------------------------------------------------------- tax snapshots


def load_tax_archives(spark: SparkSession, archives: str, store: str | None = None, member: str = "*.csv") -> DataFrame:
    """Tax history from the ZIP archives under ``archives``: parties new or changed on each day.

    A file's day is the one in its name. Every line is landed with its archive before typing; a load stops
    where a day's raw and staged rows differ in number. Records without a party ID are logged, and so are
    damaged archives, which give no rows. Days loaded into ``store`` earlier are compared with, not repeated.
    """
    store, run_time = store or work_dir(spark, "tax_archives"), _now()
    lines = zip_csv_scan(spark, archives, member, store=os.path.join(store, "scans", uuid.uuid4().hex)).select(
        F.col("member").alias("file_name"), "line_no", "line_text", F.col("archive").alias("source_url"), F.lit(run_time).alias("downloaded_at")
    )
    day = file_name_date(F.col("file_name"))
    run = F.coalesce(F.concat(F.lit("RUN_"), F.date_format(day, "yyyyMMdd")), F.lit("RUN_undated"))

    def landed(rows: DataFrame, name: str) -> DataFrame:
        write_load(rows, lines.select(run.alias("run_id")), os.path.join(store, name), "run_id")
        return read_loads(spark, os.path.join(store, name), "run_id", rows.schema)

    runs = [r[0] for r in lines.select(run).distinct().collect()]  # one value per day
    raw = landed(land_raw(lines).withColumn("run_id", run), "raw").where(F.col("run_id").isin(runs))
    staged = landed(stage(raw).withColumn("run_id", run), "staging").where(F.col("run_id").isin(runs))
    landed(tax.error_rows(raw).withColumn("run_id", run).withColumn("logged_at", F.lit(run_time)), "error_log")

    counts = raw.where(F.col("row_type") == "DATA").select("run_id", F.lit(1).alias("n")).unionByName(staged.select("run_id", F.lit(-1).alias("n")))
    uneven = [r.run_id for r in counts.groupBy("run_id").agg(F.sum("n").alias("n")).where("n <> 0").collect()]
    if uneven:
        raise tax.GateError(f"raw and staged rows differ in number in {sorted(uneven)}")

    dated = staged.withColumn("file_date", day).where(F.col("party_id").isNotNull() & F.col("file_date").isNotNull())
    newest = latest_by(dated, ["party_id", "file_date"], ["file_name", "row_num"]).withColumn("update_time", F.lit(run_time))
    rows = newest.select(*BUSINESS_COLUMNS, "file_date", "run_id", "update_time")
    changes = append_changes(rows, raw, os.path.join(store, "history"), "run_id", ["party_id"], BUSINESS_COLUMNS, order="file_date")
    return changes.select(*tax.RESULT_COLUMNS)


def tax_record_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which each party's tax record stayed the same: ``valid_from`` up to, but without, ``valid_to``.

    A party's version of a day comes from that day's files, else from the stored history. A day with files but
    without the party ends its period; ``valid_to`` is NULL for records that still hold. The order in which
    files were loaded doesn't matter. A party's window holds at most one version a day.
    """
    lines, stored = read_table(spark, root, "tax_file_lines"), read_table(spark, root, "tax_versions")
    file_days = lines.select(file_name_date(F.col("file_name")).alias("day")).where("day is not null").distinct()
    delivered = F.array(*[F.lit(r.day) for r in file_days.orderBy("day").collect()]).cast("array<date>")  # one value a day
    from_files = stage(land_raw(lines)).withColumn("day", file_name_date(F.col("file_name")))
    both = from_files.select(
        *BUSINESS_COLUMNS, "day", F.lit(1).alias("source"), "file_name", "row_num", F.lit(None).cast("timestamp").alias("update_time"), F.lit(None).cast("string").alias("run_id")
    ).unionByName(stored.withColumn("day", F.col("file_date")).select(*BUSINESS_COLUMNS, "day", F.lit(0).alias("source"), "update_time", "run_id"), allowMissingColumns=True)
    versions = latest_by(
        both.where(is_party_id(F.col("party_id")) & F.col("day").isNotNull()), ["party_id", "day"], ["source", "file_name", "row_num", "update_time", "run_id"]
    ).select(*BUSINESS_COLUMNS, "day")

    party = Window.partitionBy("party_id").orderBy("day")
    next_day = F.lead("day").over(party)
    left = F.get(F.filter(F.col("__delivered"), lambda d: (d > F.col("day")) & (F.col("__next").isNull() | (d < F.col("__next")))), 0)
    # The first window brings a party's versions together; their fingerprints are made after it, so that the shuffle doesn't carry them.
    seen = versions.select("*", next_day.alias("__next"), delivered.alias("__delivered")).withColumns({"__left": left, "__hash": fingerprint(BUSINESS_COLUMNS)}).drop("__delivered")
    before = F.lag("__left").over(party)
    begins = F.lag("__hash").over(party).isNull() | before.isNotNull() | (F.lag("__hash").over(party) != F.col("__hash"))
    # Where a period begins, the one before it has ended: on the day that the party left, else on this day.
    marked = seen.select("*", begins.alias("__begins"), F.coalesce(before, "day").alias("__ended"), F.last("__left").over(party.rowsBetween(0, Window.unboundedFollowing)).alias("__gone"))
    return marked.where("__begins").select(*BUSINESS_COLUMNS, F.col("day").alias("valid_from"), F.coalesce(F.lead("__ended").over(party), "__gone").alias("valid_to"))

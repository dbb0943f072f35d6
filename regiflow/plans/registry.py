"""Registry API jobs: stored responses, flag-driven enrichment, crawl lists, upserts and trade.

Everything reads responses that were landed before parsing, so a stage can be
rerun without repeating requests. The control table's three-state flags
(``Y``, ``N``, NULL = not tried) decide each stage's work list; a failed or
missing response leaves a flag untouched so the key is tried again.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiflow.functions.parse import is_party_id, party_id_reason
from regiflow.operators import responses as resp
from regiflow.operators.versions import detect_changes, latest_by
from regiflow.session import work_dir
from regiflow.sources.current_state import CurrentTable
from regiflow.sources.store import append_log, latest_logged_before, path_exists, replace_partition
from regiflow.sources.tables import read_table

log = logging.getLogger(__name__)

FLAGS = ["com_1_type", "com_3_type", "com_d_type", "com_type", "bnh_type", "biz_type"]
FLAG_TIMES = {
    "com_1_type": "com_1_update_time", "com_3_type": "com_3_update_time", "com_d_type": "com_d_update_time",
    "com_type": "com_update_time", "bnh_type": "bnh_update_time", "biz_type": "biz_update_time",
}
COMPANY_COLUMNS = ["party_id", "party_name", "capital", "paidin_capital", "rep_name", "address", "setup_date", "status", "update_time"]
COMPANY_COMPARED = ["party_name", "capital", "paidin_capital", "rep_name", "address", "setup_date", "status"]

# Stage → (response data_type, flag it sets).
STAGES = {
    "basic": ("COMPANY", "com_1_type"),
    "items": ("COMPANY_ITEMS", "com_3_type"),
    "directors": ("DIRECTORS", "com_d_type"),
}
# Stage → table of the store that its rows go to.
STAGE_TABLES = {"basic": "company_status", "items": "items_added", "directors": "holdings"}

# Default band table for trade grades: letter → (range label, lower bound, upper bound).
DEFAULT_BANDS: dict[str, tuple[str, int | None, int | None]] = {
    "A": (">=10", 10, None),
    "B": (">=9,<10", 9, 10),
}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_responses")


def _snapshot(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new snapshot folder and read it back (never overwrites what is being read)."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- targets and crawl sessions


def clean_targets(targets: DataFrame, list_name: str | None = None) -> DataFrame:
    """Trimmed target IDs of exactly eight ASCII digits (NULL and malformed IDs dropped)."""
    if list_name is not None:
        targets = targets.where(F.col("list_name") == list_name)
    trimmed = targets.withColumn("party_id", F.regexp_replace("party_id", r"(?U)^\s+|\s+$", ""))
    return trimmed.where(is_party_id(F.col("party_id")))


class InvalidPartyId(ValueError):
    """A target list holds IDs that are not exactly eight ASCII digits."""


def validate_party_ids(df: DataFrame, col: str = "party_id", on_invalid: str = "tag") -> DataFrame:
    """Add ``valid`` and ``reason`` for ``col`` (exactly eight ASCII digits, nothing trimmed).

    ``on_invalid="raise"`` fails the job when any row is invalid; ``"tag"``
    only marks the rows.
    """
    if on_invalid not in ("tag", "raise"):
        raise ValueError(f"on_invalid must be 'tag' or 'raise', not {on_invalid!r}")
    tagged = df.withColumn("valid", is_party_id(F.col(col))).withColumn("reason", party_id_reason(F.col(col)))
    if on_invalid == "raise":
        bad = tagged.where(~F.col("valid")).select(col, "reason").limit(5).collect()
        if bad:
            raise InvalidPartyId(f"invalid party IDs, for example {[tuple(r) for r in bad]}")
    return tagged


def party_id_validation(spark: SparkSession, root: str, on_invalid: str = "tag") -> DataFrame:
    """Every uploaded target row with whether its party ID is exactly eight ASCII digits, and why not."""
    targets = read_table(spark, root, "crawl_targets").select("party_id", "list_name")
    return validate_party_ids(targets, "party_id", on_invalid)


def pending(targets: DataFrame, done: DataFrame) -> DataFrame:
    """Targets whose party ID was finished in no session."""
    return targets.join(done.select("party_id").distinct(), "party_id", "left_anti")


def pending_targets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Distinct (party_id, list_name) targets not finished in any session, also exported as CSV."""
    store = store or work_dir(spark, "pending_targets")
    targets = clean_targets(read_table(spark, root, "crawl_targets")).select("party_id", "list_name").distinct()
    out = pending(targets, read_table(spark, root, "crawl_done"))
    out = _snapshot(spark, out, os.path.join(store, "pending"))
    out.select("party_id").distinct().write.mode("overwrite").option("header", True).csv(os.path.join(store, "pending_csv"))
    return out


def done_id_union(spark: SparkSession, root: str, session: str = "S05") -> DataFrame:
    """IDs finished in any session up to ``session``, with first session, count and current flag."""
    done = read_table(spark, root, "crawl_done").where(F.col("session_id") <= session)
    return done.groupBy("party_id").agg(
        F.min("session_id").alias("first_session"),
        F.count_distinct("session_id").alias("sessions"),
        F.bool_or(F.col("session_id") == session).alias("in_current"),
    )


def worklist_shard(spark: SparkSession, root: str, mod: int = 4, rem: int = 0, after: int = 0) -> DataFrame:
    """Shard ``rem`` of ``mod`` of the distinct target IDs, numbered in ID order, after position ``after``.

    Numbering is a global order, done as a range-partitioned sort so that no
    single task holds the shard.
    """
    ids = clean_targets(read_table(spark, root, "crawl_targets")).select("party_id").distinct()
    shard = ids.where(F.pmod(F.col("party_id").cast("bigint"), F.lit(mod)) == rem)
    numbered = _number_in_order(shard, "party_id")
    return numbered.where(F.col("position") > after)


def _number_in_order(df: DataFrame, key: str) -> DataFrame:
    """1-based position in ``key`` order without a single-partition window.

    Rows are range-partitioned and sorted; each partition's size is counted
    (one number per partition reaches the driver) and added as an offset.
    """
    sorted_df = df.repartitionByRange(key).sortWithinPartitions(key)
    with_pid = sorted_df.withColumn("__pid", F.spark_partition_id()).cache()
    sizes = sorted(with_pid.groupBy("__pid").count().collect())
    offsets, acc = {}, 0
    for r in sizes:
        offsets[r["__pid"]] = acc
        acc += r["count"]
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets else None
    from pyspark.sql import Window

    local = F.row_number().over(Window.partitionBy("__pid").orderBy(key))
    base = F.element_at(offset_map, F.col("__pid")) if offset_map is not None else F.lit(0)
    return with_pid.select(key, (local + base).cast("bigint").alias("position"))


# ---------------------------------------------------------------- response reports


def raw_response_landing(spark: SparkSession, root: str, run_id: str | None = None, store: str | None = None) -> DataFrame:
    """One run's responses stored verbatim, partitioned by run and data type (a rerun replaces them)."""
    store = store or work_dir(spark, "raw_responses")
    responses = _responses(spark, root)
    if run_id is None:
        run_id = responses.agg(F.max("run_id")).collect()[0][0]
    run = responses.where(F.col("run_id") == run_id)
    path = os.path.join(store, "raw_responses")
    (
        run.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "data_type")
        .parquet(path)
    )
    landed = spark.read.schema(run.schema).parquet(path).where(F.col("run_id") == run_id)
    return landed.select(
        "response_id", "run_id", "data_type", "request_key", "api_url", "raw_json", "http_status", "crawled_at",
        F.length("raw_json").cast("int").alias("body_chars"),
    )


def response_classification(spark: SparkSession, root: str) -> DataFrame:
    """Every COMPANY and BUSINESS response classified ok, suspected_business, invalid_id or fetch_failed."""
    return resp.classify(_responses(spark, root)).select("response_id", "request_key", "data_type", "status", "missing_fields")


def response_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses per run and type: ok, empty, failed, distinct keys and failure rate."""
    rows = _responses(spark, root).withColumn("__o", resp.body_outcome())
    out = rows.groupBy("run_id", "data_type").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("__o") == "ok").alias("ok"),
        F.count_if(F.col("__o") == "empty").alias("empty"),
        F.count_if(F.col("__o") == "failed").alias("failed"),
        F.count_distinct("request_key").alias("keys"),
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("responses"))


def repeated_request_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys requested more than once per type, with runs, usable responses and last crawl time."""
    rows = _responses(spark, root)
    body = F.col("raw_json")
    usable = (F.col("http_status") == 200) & (
        F.coalesce(F.json_array_length(body) > 0, F.lit(False)) | F.coalesce(F.size(F.json_object_keys(body)) > 0, F.lit(False))
    )
    out = rows.groupBy("request_key", "data_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(usable).alias("usable"),
        F.max("crawled_at").alias("last_crawled"),
    )
    return out.where(F.col("requests") > 1)


def approx_run_request_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct keys per run and type, with the exact response count."""
    return _responses(spark, root).groupBy("run_id", "data_type").agg(
        F.approx_count_distinct("request_key", rsd).cast("double").alias("keys_est"),
        F.count(F.lit(1)).alias("responses"),
    )


# ---------------------------------------------------------------- parsed tables


def entity_type_flags(spark: SparkSession, root: str) -> DataFrame:
    """Company, branch and business flags per party from its latest usable type-check response."""
    return resp.entity_type_rows(_responses(spark, root)).drop("crawled_at")


def company_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Typed company-status row per party from its latest COMPANY response (ok or suspected)."""
    return resp.company_profiles(_responses(spark, root))


def business_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Business row per party, with its raw item list, from its latest BUSINESS response."""
    return resp.business_profiles(_responses(spark, root))


def business_item_explode(spark: SparkSession, root: str) -> DataFrame:
    """Numbered business-item lists split into one code and name row per item."""
    return resp.explode_items(resp.business_profiles(_responses(spark, root)))


def company_item_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (party, item) pairs of each company's latest usable items response."""
    return resp.company_item_rows(_responses(spark, root))


def item_description_rows(spark: SparkSession, root: str) -> DataFrame:
    """Hierarchy and description of each item code from its latest non-empty description response."""
    return resp.item_description_rows(_responses(spark, root))


def director_holding_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per director or shareholder entry of each company's latest usable response, with its run."""
    return resp.director_holding_rows(_responses(spark, root))


def default_fill(spark: SparkSession, root: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Company profiles with described defaults restored (unknown paid-in capital becomes 0)."""
    defaults = dict(defaults or {"paidin_capital": 0})
    profiles = resp.company_profiles(_responses(spark, root))
    filled = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in defaults]))
    out = profiles.withColumn("__filled", filled).fillna(defaults)
    return out.select("party_id", "paidin_capital", (F.size("__filled") > 0).alias("filled"))


# ---------------------------------------------------------------- trade


def trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Yearly import and export band letters per party from its latest TRADE response."""
    return resp.trade_grade_rows(resp.trade_latest(_responses(spark, root)))


def decode_bands(df: DataFrame, bands: Mapping[str, tuple] | None = None, columns: Sequence[str] = ("import_band", "export_band")) -> DataFrame:
    """Add range label and bounds for band-letter columns through a small literal band table."""
    bands = bands or DEFAULT_BANDS

    def lookup(i: int, dtype: str) -> Column:
        pairs = [x for k, v in bands.items() for x in (F.lit(k), F.lit(v[i]).cast(dtype))]
        return F.create_map(*pairs)

    labels, lowers, uppers = lookup(0, "string"), lookup(1, "int"), lookup(2, "int")
    out = df
    for c in columns:
        letter = F.trim(F.col(c))
        prefix = c.rsplit("_", 1)[0]
        out = (
            out.withColumn(f"{prefix}_range", F.try_element_at(labels, letter))
            .withColumn(f"{prefix}_lower", F.try_element_at(lowers, letter))
            .withColumn(f"{prefix}_upper", F.try_element_at(uppers, letter))
        )
    return out


def trade_band_decode(spark: SparkSession, root: str, bands: Mapping[str, tuple] | None = None) -> DataFrame:
    """Trade grade rows with import and export letters mapped to value ranges."""
    decoded = decode_bands(trade_records(spark, root), bands)
    return decoded.select(
        "party_id", "year", "import_band", "import_range", "import_lower", "import_upper", "export_band", "export_range"
    )


def complete_with_placeholders(targets: DataFrame, results: DataFrame, key: str = "party_id") -> DataFrame:
    """One row per target: its result, or an empty placeholder row when it has none."""
    marked = results.withColumn("__hit", F.lit(True))
    out = targets.select(key).distinct().join(marked, key, "left")
    return out.withColumn("is_placeholder", F.col("__hit").isNull()).drop("__hit")


def trade_export_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Trade profiles for every target (placeholders where none), exported with grade rows as CSV.

    The fetch list leaves out IDs finished in earlier sessions or by earlier runs into the same ``store``.
    """
    store = store or work_dir(spark, "trade_export")
    responses = _responses(spark, root)
    targets = clean_targets(read_table(spark, root, "crawl_targets")).select("party_id").distinct()
    done, own = read_table(spark, root, "crawl_done").select("party_id"), os.path.join(store, "done")
    if path_exists(spark, own):
        done = done.unionByName(spark.read.parquet(own).select("party_id"))
    to_fetch = pending(targets, done)
    _snapshot(spark, to_fetch, os.path.join(store, "fetch_list"))

    # A newer answer without a basic record doesn't hide an earlier profile.
    basic = resp.parsed_trade(responses).select(F.col("request_key").alias("party_id"), *resp.RESPONSE_ORDER, "__t")
    profiles = latest_by(basic, ["party_id"], resp.RESPONSE_ORDER).select("party_id", F.col("__t.basic.name").alias("name"), F.col("__t.basic.address").alias("address"))
    out = complete_with_placeholders(targets, profiles).select("party_id", "name", "address", "is_placeholder")
    out = _snapshot(spark, out, os.path.join(store, "profiles"))

    missing = targets.join(out, "party_id", "left_anti").limit(1).count()
    if missing:
        raise RuntimeError("a target ID is missing from the trade output")
    out.write.mode("overwrite").option("header", True).option("escape", '"').csv(os.path.join(store, "profiles_csv"))
    grades = resp.trade_grade_rows(resp.trade_latest(responses)).join(targets, "party_id", "left_semi")
    grades.write.mode("overwrite").option("header", True).csv(os.path.join(store, "grades_csv"))
    finished = out.where(~F.col("is_placeholder")).select("party_id", F.lit(_now()).alias("done_at"))
    finished.write.mode("append").parquet(own)
    return out


# ---------------------------------------------------------------- company and business loads


def company_target_completion(spark: SparkSession, root: str) -> DataFrame:
    """Company targets with their profile, or a placeholder when none loaded."""
    targets = clean_targets(read_table(spark, root, "crawl_targets"), "company")
    profiles = resp.company_profiles(_responses(spark, root)).select("party_id", "party_name", "status")
    return complete_with_placeholders(targets, profiles).select("party_id", "party_name", "status", "is_placeholder")


def company_current_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Company table with every party's latest parsed profile upserted, as a new version.

    The first load into a ``store`` starts from the stored table, later ones from the version before.
    """
    store = store or work_dir(spark, "company_current")
    return _upsert_companies(spark, root, store, resp.company_profiles(_responses(spark, root)))


def _upsert_companies(spark: SparkSession, root: str, store: str, profiles: DataFrame) -> DataFrame:
    table = CurrentTable(spark, os.path.join(store, "company"), "party_id")
    base = None if table.versions() else read_table(spark, root, "company_current").select(*COMPANY_COLUMNS)
    return table.upsert(profiles.select(*COMPANY_COLUMNS), base=base)


def company_upsert_job(spark: SparkSession, root: str, max_failed_rate: float = 0.5, store: str | None = None) -> DataFrame:
    """Load ok company records of the company targets into the company table; export pending IDs.

    ``max_failed_rate`` is the error budget: the run stops when the share of
    targets whose latest response failed exceeds it.
    """
    store = store or work_dir(spark, "company_upsert")
    raw_targets = read_table(spark, root, "crawl_targets").where(F.col("list_name") == "company")
    targets = clean_targets(raw_targets).select("party_id").distinct()
    rejected = raw_targets.count() - clean_targets(raw_targets).count()
    if rejected:
        log.warning("rejected %d malformed company target IDs", rejected)
    responses = _responses(spark, root)
    fetched = responses.join(targets.withColumnRenamed("party_id", "request_key"), "request_key", "left_semi")
    # Stored once: both the error budget and the profiles need the classes.
    classified = _snapshot(spark, resp.classify(fetched.where(F.col("data_type") == "COMPANY")), os.path.join(store, "classified"))
    newest = latest_by(classified, ["request_key"], resp.RESPONSE_ORDER, ["status"])
    stats = newest.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "fetch_failed").alias("failed")).first()
    if stats["n"] and stats["failed"] / stats["n"] > max_failed_rate:
        raise RuntimeError(f"{stats['failed']} of {stats['n']} company fetches failed")
    ok = latest_by(classified.where("status = 'ok'"), ["request_key"], resp.RESPONSE_ORDER)
    out = _upsert_companies(spark, root, store, resp.company_profile_rows(ok))
    pending(targets, read_table(spark, root, "crawl_done")).write.mode("overwrite").option("header", True).csv(
        os.path.join(store, "pending_csv")
    )
    return out


def business_upsert_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Business records of the business targets with their item count; items exploded and stored."""
    store = store or work_dir(spark, "business_upsert")
    targets = clean_targets(read_table(spark, root, "crawl_targets"), "business").select("party_id").distinct()
    responses = _responses(spark, root)
    fetched = responses.join(targets.withColumnRenamed("party_id", "request_key"), "request_key", "left_semi")
    profiles = _snapshot(spark, resp.business_profiles(fetched, ["ok"]), os.path.join(store, "business_profiles"))
    items = _snapshot(spark, resp.explode_items(profiles), os.path.join(store, "business_items"))
    counts = items.groupBy("party_id").agg(F.count(F.lit(1)).cast("int").alias("item_count"))
    out = profiles.join(counts, "party_id", "left").withColumn("item_count", F.coalesce("item_count", F.lit(0)))
    out = _snapshot(spark, out.select(
        "party_id", "business_name", "capital", "rep_name", "address", "organization_type", "status", "item_count", "update_time"
    ), os.path.join(store, "business"))
    pending(targets, read_table(spark, root, "crawl_done")).write.mode("overwrite").option("header", True).csv(
        os.path.join(store, "pending_csv")
    )
    return out


def registry_history_job(spark: SparkSession, root: str, run_id: str | None = None, store: str | None = None) -> DataFrame:
    """Append-only company history: one run's ok profiles that are new or differ from the stored version."""
    store = store or work_dir(spark, "registry_history")
    responses = _responses(spark, root)
    if run_id is None:
        run_id = responses.agg(F.max("run_id")).collect()[0][0]
    run = responses.where(F.col("run_id") == run_id)
    raw_path = os.path.join(store, "raw_responses")
    run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "data_type").parquet(raw_path)
    landed = spark.read.schema(run.schema).parquet(raw_path).where(F.col("run_id") == run_id)
    parsed = resp.company_profiles(landed, ["ok"])
    staged = _snapshot(spark, parsed.select(*COMPANY_COLUMNS), os.path.join(store, "staging"))
    stored = read_table(spark, root, "company_current").select(*COMPANY_COLUMNS)
    changes = detect_changes(staged, stored, "party_id", COMPANY_COMPARED)
    return replace_partition(changes, os.path.join(store, "company_history"), "run_id", str(run_id)).select(*COMPANY_COLUMNS, "change_kind")


BUSINESS_COMPARED = [
    "business_name", "capital", "rep_name", "address", "organization_type", "status", "agency", "setup_date", "business_items",
]


def business_history_job(spark: SparkSession, root: str, run_id: str | None = None, store: str | None = None) -> DataFrame:
    """Append-only business-registry history: one run's ok business records that are new or changed.

    The run's responses are landed first (partitioned by run and type) and
    parsed from the stored copy. Each party's stored version is its newest ok
    record from earlier runs; records equal to it give nothing. These versions are
    kept in ``store``, so only responses of runs since the last load are parsed again.
    """
    store = store or work_dir(spark, "business_history")
    responses = _responses(spark, root)
    if run_id is None:
        run_id = responses.agg(F.max("run_id")).collect()[0][0]
    raw_path = os.path.join(store, "raw_responses")
    run = responses.where(F.col("run_id") == run_id)
    run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "data_type").parquet(raw_path)
    landed = spark.read.schema(responses.schema).parquet(raw_path).where(F.col("run_id") == run_id)
    staged = _snapshot(spark, resp.business_profiles(landed, ["ok"]), os.path.join(store, "staging"))
    last = latest_logged_before(spark, store, "_latest", run_id) if run_id else None
    stored = resp.business_profiles(responses.where((F.col("run_id") < run_id) & (F.col("run_id") > F.lit(last or ""))), ["ok"])
    if last:
        stored = latest_by(stored.unionByName(spark.read.parquet(os.path.join(store, "latest", last))), ["party_id"], ["update_time"])
    stored = _snapshot(spark, stored, os.path.join(store, "latest", f"before-{run_id}"))
    newest = latest_by(stored.unionByName(staged), ["party_id"], ["update_time"])
    _snapshot(spark, newest, os.path.join(store, "latest", str(run_id)))
    append_log(spark, store, "_latest", str(run_id))
    changes = detect_changes(staged, stored, "party_id", BUSINESS_COMPARED)
    columns = ["party_id", *BUSINESS_COMPARED, "update_time", "change_kind"]
    return replace_partition(changes, os.path.join(store, "business_history"), "run_id", str(run_id)).select(*columns)


# ---------------------------------------------------------------- enrichment


def worklists(control: DataFrame) -> DataFrame:
    """(stage, party_id) for the type, basic and directors stages."""
    lists = F.array_compact(F.array(
        F.when(F.col("com_type").isNull() | F.col("bnh_type").isNull() | F.col("biz_type").isNull(), F.lit("type")),
        F.when(F.col("com_1_type").isNull(), F.lit("basic")),
        F.when(F.col("com_d_type").isNull() & (F.col("com_type") == "Y"), F.lit("directors")),
    ))
    return control.select(F.explode(lists).alias("stage"), "party_id")


def without_items(control: DataFrame, items: DataFrame) -> DataFrame:
    """Companies with a loaded basic record and no stored item rows."""
    return control.where(F.col("com_1_type") == "Y").select("party_id").join(items.select("party_id"), "party_id", "left_anti")


def undescribed_codes(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Item codes in use that the description dimension lacks, with the companies using them."""
    used = items.select("party_id", F.nullif(F.trim("business_item"), F.lit("")).alias("business_item")).where(
        F.col("business_item").isNotNull()
    )
    missing = used.join(catalog.select("business_item"), "business_item", "left_anti")
    return missing.groupBy("business_item").agg(F.count_distinct("party_id").alias("companies"))


def stage_outcome(
    responses: DataFrame, stage: str, keys: DataFrame, store_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> tuple[DataFrame, DataFrame]:
    """Per listed key: ``Y`` when its latest response yields rows, ``N`` when usable but empty, else NULL.

    Also returns the rows the stage loads, for the listed keys only. ``store_rows`` may write them and
    return the stored copy, from which the outcome is then taken, so that bodies are parsed once.
    """
    data_type, _ = STAGES[stage]
    listed = keys.select(F.col("party_id").alias("request_key"))
    latest = resp.latest_responses(responses, data_type).join(listed, "request_key", "left_semi")
    parse = {"basic": resp.profiles_from, "items": resp.item_rows_from, "directors": resp.holding_rows_from}[stage]
    rows = store_rows(parse(latest))
    with_rows = rows.select("party_id").distinct().withColumn("__rows", F.lit(True))
    verdict = latest.select(F.col("request_key").alias("party_id"), resp.usable_array().alias("__usable")).join(
        with_rows, "party_id", "left"
    )
    outcome = verdict.select(
        "party_id",
        F.when(F.col("__rows"), "Y").when(F.col("__usable"), "N").alias("outcome"),
    ).where(F.col("outcome").isNotNull())
    return outcome, rows


def _new_load(now: dt.datetime) -> str:
    """A name for one enrichment load; later loads sort behind earlier ones."""
    return f"{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"


def _write_load(spark: SparkSession, rows: DataFrame, store: str, table: str, load: str) -> DataFrame:
    """Add one load's rows to a table of the store, beside those of earlier loads, and read them back."""
    path = os.path.join(store, table, f"load={load}")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def enriched_rows(spark: SparkSession, store: str, table: str) -> DataFrame:
    """What all loads into ``store`` gave for ``company_status``, ``items_added`` or ``holdings``.

    A party loaded several times counts with its latest load.
    """
    rows = spark.read.parquet(os.path.join(store, table)).withColumn("load", F.col("load").cast("string"))
    latest = rows.groupBy("party_id").agg(F.max("load").alias("load"))
    return rows.join(latest, ["party_id", "load"], "left_semi").drop("load")


def land_stage_responses(
    spark: SparkSession, responses: DataFrame, data_type: str, keys: DataFrame, store: str, load: str, key: str = "party_id"
) -> DataFrame:
    """Store the listed keys' responses of one type under the load's name, and read the stored copy back.

    Parsing then reads only the landed copy, so a stage can be rerun without
    asking the service again. Other loads' responses stay as they are.
    """
    path = os.path.join(store, "raw_responses", f"load={load}")
    listed = keys.select(F.col(key).alias("request_key")).distinct()
    wanted = responses.where(F.col("data_type") == data_type).join(listed, "request_key", "left_semi")
    wanted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "data_type").parquet(path)
    return spark.read.schema(responses.schema).parquet(path).where(F.col("data_type") == data_type)


def apply_outcome(control: DataFrame, outcome: DataFrame, flag: str, run_time: dt.datetime) -> DataFrame:
    """Set ``flag`` from stage outcomes; keys without an outcome keep their value and time."""
    joined = control.join(outcome, "party_id", "left")
    changed = F.col("outcome").isNotNull() & ~F.col("outcome").eqNullSafe(F.col(flag))
    time_col = FLAG_TIMES[flag]
    return joined.withColumn(time_col, F.when(changed, F.lit(run_time)).otherwise(F.col(time_col))).withColumn(
        flag, F.coalesce("outcome", flag)
    ).drop("outcome")


def type_stage(control: DataFrame, responses: DataFrame, run_time: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The control table after the type stage, and one report row per listed party."""
    listed = control.where(F.col("com_type").isNull() | F.col("bnh_type").isNull() | F.col("biz_type").isNull()).select("party_id")
    typed = resp.entity_type_rows(responses.join(listed.withColumnRenamed("party_id", "request_key"), "request_key", "left_semi"))
    marked = typed.select("party_id", *[F.col(f).alias(f"__new_{f}") for f in ("com_type", "bnh_type", "biz_type")])
    joined = control.join(marked, "party_id", "left")
    out = joined
    for f in ("com_type", "bnh_type", "biz_type"):
        new = F.col(f"__new_{f}")
        out = out.withColumn(FLAG_TIMES[f], F.when(new.isNotNull(), F.lit(run_time)).otherwise(F.col(FLAG_TIMES[f]))).withColumn(
            f, F.coalesce(new, F.col(f))
        )
    report = listed.join(marked, "party_id", "left").join(control.select("party_id", "com_type", "bnh_type", "biz_type"), "party_id")
    report = report.select(
        "party_id",
        *[F.coalesce(F.col(f"__new_{f}"), F.col(f)).alias(f) for f in ("com_type", "bnh_type", "biz_type")],
        F.col("__new_com_type").isNotNull().alias("updated"),
    )
    return out.drop(*[f"__new_{f}" for f in ("com_type", "bnh_type", "biz_type")]), report


def _control(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tax_control")


def enrichment_worklists(spark: SparkSession, root: str) -> DataFrame:
    """Work lists of the type, basic and directors stages."""
    return worklists(_control(spark, root))


def companies_without_items(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a basic record and no stored items: the items stage's work list."""
    return without_items(_control(spark, root), read_table(spark, root, "company_items"))


def undescribed_item_codes(spark: SparkSession, root: str) -> DataFrame:
    """Item codes in use that the description dimension lacks."""
    return undescribed_codes(read_table(spark, root, "company_items"), read_table(spark, root, "item_catalog"))


def _stage_keys(spark: SparkSession, root: str, control: DataFrame, stage: str) -> DataFrame:
    if stage == "items":
        return without_items(control, read_table(spark, root, "company_items"))
    wl = worklists(control)
    return wl.where(F.col("stage") == stage).select("party_id")


def control_flag_update(spark: SparkSession, root: str, stage: str = "basic", store: str | None = None) -> DataFrame:
    """One stage's flag per control party after applying its stored responses.

    Only parties with an outcome are written anew. Further calls with the same ``store`` go on from its control table.
    """
    store = store or work_dir(spark, f"control_{stage}")
    control = _control(spark, root)
    _, flag = STAGES[stage]
    table = CurrentTable(spark, os.path.join(store, "control"), "party_id")
    if table.versions():
        control = table.read()
    outcome, _rows = stage_outcome(_responses(spark, root), stage, _stage_keys(spark, root, control, stage))
    updated = table.upsert(
        apply_outcome(control.join(outcome.select("party_id"), "party_id", "left_semi"), outcome, flag, _now()), base=None if table.versions() else control
    )
    before = control.select("party_id", F.col(flag).alias("__before"))
    return updated.join(before, "party_id").select(
        "party_id", F.col(flag).alias("flag"), (~F.col(flag).eqNullSafe(F.col("__before"))).alias("changed")
    )


def enrichment_type_stage(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Type stage: flags of listed parties from their latest type-check response."""
    store = store or work_dir(spark, "enrich_type")
    control = _control(spark, root)
    listed = control.where(F.col("com_type").isNull() | F.col("bnh_type").isNull() | F.col("biz_type").isNull())
    landed = land_stage_responses(spark, _responses(spark, root), "TYPE", listed, store, _new_load(_now()))
    control, report = type_stage(control, landed, _now())
    _snapshot(spark, control, os.path.join(store, "control"))
    return report


def enrichment_basic_stage(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Basic stage: company status rows for parties whose basic flag is untried."""
    return _flag_stage(spark, root, "basic", store).select(
        "party_id", "party_name", "capital", "paidin_capital", "rep_name", "address", "authority",
        "setup_date", "status", "case_status", "update_time",
    )


def enrichment_items_stage(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Items stage: business items of companies with a basic record and none stored."""
    return _flag_stage(spark, root, "items", store)


def enrichment_directors_stage(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Directors stage: holdings of companies whose directors flag is untried."""
    return _flag_stage(spark, root, "directors", store)


def _flag_stage(spark: SparkSession, root: str, stage: str, store: str | None) -> DataFrame:
    store = store or work_dir(spark, f"enrich_{stage}")
    control = _control(spark, root)
    data_type, flag = STAGES[stage]
    keys = _stage_keys(spark, root, control, stage)
    load = _new_load(_now())
    landed = land_stage_responses(spark, _responses(spark, root), data_type, keys, store, load)
    outcome, rows = stage_outcome(landed, stage, keys, lambda rows: _write_load(spark, rows, store, STAGE_TABLES[stage], load))
    _snapshot(spark, apply_outcome(control, outcome, flag, _now()), os.path.join(store, "control"))
    return rows


def enrichment_descriptions_stage(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Descriptions stage: the item dimension with descriptions added for undescribed codes in use."""
    store = store or work_dir(spark, "enrich_descriptions")
    catalog = read_table(spark, root, "item_catalog")
    items = read_table(spark, root, "company_items")
    wanted = undescribed_codes(items, catalog)
    landed = land_stage_responses(spark, _responses(spark, root), "ITEM_DESC", wanted, store, _new_load(_now()), key="business_item")
    return _snapshot(spark, add_descriptions(catalog, items, landed), os.path.join(store, "item_catalog"))


def add_descriptions(catalog: DataFrame, items: DataFrame, responses: DataFrame) -> DataFrame:
    """The item dimension plus descriptions of codes in use that it lacks, marked ``is_new``."""
    wanted = undescribed_codes(items, catalog).select(F.col("business_item").alias("request_key"))
    latest_desc = responses.join(wanted, "request_key", "left_semi")
    added = resp.item_description_rows(latest_desc).withColumn("is_new", F.lit(True))
    return catalog.withColumn("is_new", F.lit(False)).unionByName(added)


def enrichment_run(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """All five stages in order over stored responses; returns the control flags afterwards.

    Each stage lands its work list's responses before parsing them, writes
    what it loads, and writes the control table as a new snapshot, which the
    next stage reads.
    """
    store = store or work_dir(spark, "enrichment_run")
    run_time = _now()
    load = _new_load(run_time)
    responses = _responses(spark, root)
    items = read_table(spark, root, "company_items").select("party_id", "business_item")
    catalog = read_table(spark, root, "item_catalog")
    control = _control(spark, root)

    listed = control.where(F.col("com_type").isNull() | F.col("bnh_type").isNull() | F.col("biz_type").isNull())
    control, _ = type_stage(control, land_stage_responses(spark, responses, "TYPE", listed, store, load), run_time)
    control = _snapshot(spark, control, os.path.join(store, "control", "1_type"))

    for n, stage in enumerate(("basic", "items"), start=2):
        keys = without_items(control, items) if stage == "items" else worklists(control).where(F.col("stage") == stage).select("party_id")
        data_type, flag = STAGES[stage]
        landed = land_stage_responses(spark, responses, data_type, keys, store, load)
        outcome, rows = stage_outcome(landed, stage, keys, lambda rows: _write_load(spark, rows, store, STAGE_TABLES[stage], load))
        control = _snapshot(spark, apply_outcome(control, outcome, flag, run_time), os.path.join(store, "control", f"{n}_{stage}"))
        if stage == "items":
            items = items.unionByName(rows).distinct()

    wanted = undescribed_codes(items, catalog)
    landed = land_stage_responses(spark, responses, "ITEM_DESC", wanted, store, load, key="business_item")
    _snapshot(spark, add_descriptions(catalog, items, landed), os.path.join(store, "item_catalog"))

    keys = worklists(control).where(F.col("stage") == "directors").select("party_id")
    landed = land_stage_responses(spark, responses, "DIRECTORS", keys, store, load)
    outcome, _ = stage_outcome(landed, "directors", keys, lambda rows: _write_load(spark, rows, store, STAGE_TABLES["directors"], load))
    control = _snapshot(spark, apply_outcome(control, outcome, "com_d_type", run_time), os.path.join(store, "control", "5_directors"))
    return control.select("party_id", *FLAGS)

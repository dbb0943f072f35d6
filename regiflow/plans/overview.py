"""Parties across the registries: one wide record each, and where the registries contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiflow.functions.text import fold_fullwidth
from regiflow.operators import responses as resp
from regiflow.operators.versions import latest_by
from regiflow.plans import factory, tax
from regiflow.sources.tables import read_table
from regiflow.sources.tax_files import files_named_for, land_raw, newest_file_day, stage

OVERVIEW_SCHEMA = (
    "party_id string, tax_name string, tax_capital bigint, company_name string, company_status string, company_capital bigint, "
    "business_name string, business_status string, trade_name string, factories bigint"
)


def party_overview(spark: SparkSession, root: str) -> DataFrame:
    """Names, capital and status of every party as each registry gives them, and its number of valid factories.

    A value that a registry lacks stays NULL; none is filled in from another. The registries are stacked and
    grouped by party, which takes one shuffle where joining the five of them would take several.
    """
    responses = read_table(spark, root, "registry_responses")
    month = read_table(spark, root, "factory_rows").agg(F.max("file_month")).first()[0]
    latest_trade = latest_by(
        resp.parsed_trade(responses).select("request_key", *resp.RESPONSE_ORDER, F.col("__t.basic.name").alias("name")), ["request_key"], resp.RESPONSE_ORDER
    )
    sources = [
        tax.tax_latest_versions(spark, root).select("party_id", F.col("party_name").alias("tax_name"), F.col("paidin_capital").alias("tax_capital")),
        resp.company_profiles(responses).select(
            "party_id", F.col("party_name").alias("company_name"), F.col("status").alias("company_status"), F.col("paidin_capital").alias("company_capital")
        ),
        resp.business_profiles(responses).select("party_id", "business_name", F.col("status").alias("business_status")),
        latest_trade.select(F.col("request_key").alias("party_id"), F.col("name").alias("trade_name")),
        factory.valid_rows(factory.tagged_factories(spark, root, month)).groupBy("party_id").agg(F.count("*").alias("factories")),
    ]
    stacked = spark.createDataFrame([], OVERVIEW_SCHEMA)
    for source in sources:
        stacked = stacked.unionByName(source, allowMissingColumns=True)
    values = [c for c in stacked.columns if c not in ("party_id", "factories")]
    return stacked.where(F.col("party_id").isNotNull()).groupBy("party_id").agg(
        *[F.max(c).alias(c) for c in values], F.coalesce(F.max("factories"), F.lit(0)).alias("factories")
    )


def registry_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which a party's newest tax record contradicts its company or business record, and parties without a tax record.

    Names and addresses are compared in half width and without white space. A missing value contradicts nothing.
    A party that a registry knows but the newest tax files lack gives one row with the field ``party_id``.
    """
    lines, responses = read_table(spark, root, "tax_file_lines"), read_table(spark, root, "registry_responses")
    day = newest_file_day(lines)
    newest = files_named_for(lines, day) if day else lines.where("false")
    records = tax.staged_per_party(stage(land_raw(newest))).select(
        "party_id", F.struct(F.col("party_name").alias("name"), F.col("party_addr").alias("address"), F.col("paidin_capital").alias("capital"), "setup_date").alias("t")
    )
    company = resp.company_profiles(responses).select("party_id", F.lit("COMPANY").alias("registry"), F.col("party_name").alias("name"), "address", F.col("paidin_capital").alias("capital"), "setup_date")
    business = resp.business_profiles(responses).select("party_id", F.lit("BUSINESS").alias("registry"), F.col("business_name").alias("name"), "address", "capital", "setup_date")
    both = company.unionByName(business).join(records, "party_id", "left")

    def plain(value: Column) -> Column:
        return F.regexp_replace(fold_fullwidth(value), r"(?U)\s+", "")

    def entry(field: str, differs: Column) -> Column:
        return F.when(differs, F.struct(F.lit(field).alias("field"), F.col(f"t.{field}").cast("string").alias("tax_value"), F.col(field).cast("string").alias("registry_value")))

    unknown = F.when(F.col("t").isNull(), F.struct(F.lit("party_id").alias("field"), F.lit(None).cast("string").alias("tax_value"), F.col("party_id").alias("registry_value")))
    texts = [entry(c, plain(F.col(f"t.{c}")) != plain(F.col(c))) for c in ("name", "address")]
    values = [entry(c, F.col(f"t.{c}") != F.col(c)) for c in ("capital", "setup_date")]
    return both.select("party_id", "registry", F.explode(F.array_compact(F.array(unknown, *texts, *values))).alias("m")).select("party_id", "registry", "m.*")

"""Turn raw documents into token IDs for training, in five stages.

Each stage is a function of the session, the documents that the stage before it
left, and the folder of stored tables. ``run`` writes every stage's result as
Parquet and reads it again, so a lost executor never repeats more than a stage.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")

The folder holds the tables ``documents`` (doc_id, text, lang, source, n_chars) and ``benchmark``
(item_id, text). The environment variable TOKENIZER_DIR names the folder of the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiflow.llm.byte_bpe import ByteBpe, default_rank_path
from regiflow.llm.decontaminate import benchmark_hits
from regiflow.llm.language_id import LanguageModel
from regiflow.llm.line_dedup import drop_repeated_lines
from regiflow.llm.near_duplicates import drop_near_duplicates
from regiflow.session import work_dir
from regiflow.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language; reject those without letters or without a language that makes up half the text."""
    found = docs.withColumn("_found", LanguageModel.fit(docs).predict(F.col("text")))
    return found.where("_found.lang <> 'und' and _found.score >= 0.5").withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep a line that several documents hold in the first of them only."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of those that are empty."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold a passage of a benchmark item."""
    return benchmark_hits(docs, read_table(spark, root, "benchmark")).where(F.size("hit_items") == 0).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token IDs of each document (little-endian, 4 bytes each), and the text that they decode to."""
    bpe = ByteBpe(spark, default_rank_path())
    found = docs.select("doc_id", "lang", "source", bpe.round_trip(F.col("text")).alias("found"))
    return found.select(
        "doc_id", "lang", "source", "found.ids", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), F.col("found.decoded").cast("string").alias("text")
    )


STAGES = [
    ("identify languages", identify_languages),
    ("remove repeated lines", remove_repeated_lines),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark leaks", remove_benchmark_leaks),
    ("encode tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        path = work_dir(spark, "corpus-pipeline")
        result = stage(spark, docs, root)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs

"""Corpus jobs over the stored tables: each reads whole tables under ``root`` and applies one operator to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiflow.llm import byte_bpe, decontaminate, line_dedup, lm_score, near_duplicates, page_text, quality, warc
from regiflow.llm.language_id import LanguageModel
from regiflow.llm.token_counts import TokenCounter, default_tokenizer_path
from regiflow.llm.toxicity import ClassifierChain, draw_labelled
from regiflow.session import work_dir
from regiflow.sources.tables import read_table


def _part(parts: int):
    """A fixed part of the documents by their ID, for held-out checks."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines, lines dropped because an earlier document holds them, and a digest of what is kept."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, root: str, rank_path: str | None = None) -> DataFrame:
    """Per document: number and digest of its token IDs, and a digest of the bytes they decode to."""
    bpe = byte_bpe.ByteBpe(spark, rank_path or byte_bpe.default_rank_path())
    docs = read_table(spark, root, "documents").select("doc_id", bpe.round_trip(F.col("text")).alias("found"))
    return docs.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(_part(4) == 2, F.lit(False))
    model = LanguageModel.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words inside benchmark passages, and the benchmark items that they come from."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_hits(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the smallest ID among its near copies, and the number of documents that it is a near copy of."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs).select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the counts behind the quality rules, and whether they keep it."""
    return quality.judge(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archive back, and list each page's record.

    Payloads are read for responses only; a revisit's headers hold all that is asked for.
    """
    path = work_dir(spark, "page-archive")
    warc.write_warc(read_table(spark, root, "pages"), path)
    warc.register(spark)
    archive = spark.read.format("warc")
    page = lambda column: F.expr(f"try_cast(regexp_extract({column}, 'urn:page:(-?[0-9]+)', 1) as long)")
    stored = archive.load(path).where("record_type = 'response'").select(
        "record_type", "record_id", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), warc.base32_sha1(F.col("payload")).alias("payload_digest")
    )
    headers = "record_type string, record_id string, refers_to string, payload_bytes long, payload_digest string"
    revisits = archive.schema(headers).load(path).where("record_type = 'revisit'").withColumn("payload_digest", F.regexp_replace("payload_digest", "^sha1:", ""))
    return stored.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it is toxic.

    Insults differ by language, so the chain first judges one category for each
    language of the labelled documents, then toxicity as a whole. Only texts are judged.
    """
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").dropna()
    labelled = draw_labelled(docs.select("doc_id", "text", "lang"), labels)
    languages = sorted(r.lang for r in docs.select("lang").distinct().collect() if r.lang)
    by_language = {f"toxic_{lang}": F.when(F.coalesce(F.col("lang") == lang, F.lit(False)), F.col("toxic")).when(F.col("toxic").isNotNull(), 0) for lang in languages}
    chain = ClassifierChain.fit(labelled.withColumns(by_language), [*by_language, "toxic"])
    found = docs.select("doc_id", chain.predict(F.col("text")).alias("p"))
    return found.select("doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("score"))


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document; a tenth of the documents is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return lm_score.score_texts(docs, trains=_part(10) != 0, fold=_part(10) == 1).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counter = TokenCounter.fit(docs, tokenizer_path or default_tokenizer_path())
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), counter.count(F.col("text")).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)

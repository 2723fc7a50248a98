"""The operators applied to the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm import language_divergence, language_id, near_duplicates, sharding, source_mixing, toxicity, url_filter, warc_archive
from surfrank.llm.decontamination import find_overlaps
from surfrank.llm.lexical_search import search
from surfrank.llm.source_divergence import source_divergence
from surfrank.llm.token_counts import with_token_counts
from surfrank.llm.url_examples import labelled_urls
from surfrank.session import Workspace, checkpoint_root
from surfrank.sources.tables import table_path

SITE_RULES = [
    url_filter.SiteRule("allow", "com", "/"),
    url_filter.SiteRule("block", "example.com", "/en/"),
    url_filter.SiteRule("allow", "www.example.com", "/en/"),
    url_filter.SiteRule("block", "net", "/es/"),
    url_filter.SiteRule("block", "net", "/fr/"),
]
SHARDS = 40


def _read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; the vocabulary lies in ``tokenizer_dir``, else in $TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(_read(spark, data_dir, "documents", "doc_id", "text"), path)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks the address of every page."""
    model = url_filter.fit_url_model(spark.createDataFrame(labelled_urls(), "url string, label int"))
    judged = url_filter.judge_urls(_read(spark, data_dir, "pages", "page_id", "url"), model, SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archive back and reports each record."""
    pages = _read(spark, data_dir, "pages", "page_id", "url", "html")
    captures = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"), F.encode("html", "UTF-8").alias("payload"))
    path = f"{checkpoint_root(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    warc_archive.write_archive(captures, path)
    return warc_archive.payload_facts(warc_archive.read_archive(spark, path)).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    documents = _read(spark, data_dir, "documents", "doc_id", "lang", "text")
    work = Workspace(spark, "quality")
    measured = work.materialize(language_divergence.measure(documents).drop("text"), "measured")
    judged = language_divergence.judge(measured, language_divergence.language_references(measured))
    return judged.select("doc_id", *language_divergence.FIGURES, "base_failed", "kept", "language", "class_distance", "word_distance")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    return near_duplicates.near_duplicate_groups(documents, near_duplicates.Similarity(words=2, percent=80))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. One in five ids is held out of training, to measure accuracy on."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    labels = _read(spark, data_dir, "labels", "doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_toxicity(documents, labels)
    scored = toxicity.with_toxicity(documents, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", "predicted")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_overlaps(_read(spark, data_dir, "documents", "doc_id", "text"), _read(spark, data_dir, "benchmark", "item_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a weighted mix of all sources takes."""
    documents = source_mixing.sized(_read(spark, data_dir, "documents", "doc_id", "text", "source")).drop("text")
    documents = Workspace(spark, "mix").materialize(documents, "sizes")
    taken = source_mixing.with_copies(documents, source_mixing.mixing_plan(documents))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    key = F.col("doc_id").cast("string")
    documents = _read(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id",
        (F.octet_length(data) + 16).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.with_slots(documents).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source is from the other sources, and the words that stand out."""
    return source_divergence(_read(spark, data_dir, "documents", "text", "lang", "source"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. One in three ids is held out of training, to measure accuracy on."""
    documents = _read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    samples = language_id.fit_languages(documents.filter(~held_out))
    named = language_id.with_language(documents.drop("lang"), samples).withColumn("held_out", held_out)
    return named.select("doc_id", "held_out", "lang_pred", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(_read(spark, data_dir, "documents", "doc_id", "text"), _read(spark, data_dir, "benchmark", "item_id", "text"))

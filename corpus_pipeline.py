"""From raw documents to a mixed and sharded training corpus, in five stages.

Each stage takes (spark, docs, data_dir), works on everything the one before kept and returns
the columns of ``documents``; the last adds ``shard``. Labels and benchmark items come from the
tables in ``data_dir``. Between stages, documents are written to shared storage and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surfrank.llm.decontamination import drop_contaminated
from surfrank.llm.near_duplicates import drop_near_duplicates
from surfrank.llm.sharding import with_shard
from surfrank.llm.source_mixing import mix_sources
from surfrank.llm.toxicity import fit_toxicity, with_toxicity
from surfrank.session import Workspace
from surfrank.sources.tables import table_path

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes the documents that a model trained on the labelled ones calls toxic."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    # The scores stand beside the document's own columns, which may have the same names.
    kept = docs.select(F.struct("*").alias("document"), "text")
    return with_toxicity(kept, fit_toxicity(docs, labels)).filter("predicted = 0").select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark")).select("item_id", "text")
    return drop_contaminated(docs, benchmark)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or thins out the documents of each source to meet its target weight."""
    return mix_sources(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the shard of every document."""
    return with_shard(docs, [1.0] * SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = work.materialize(stage(spark, docs, data_dir), name)
    return docs

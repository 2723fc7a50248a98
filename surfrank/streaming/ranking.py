"""Keep page ranks current while dump files and revisions land.

Both sources feed one stream. Each batch parses its own lines and keeps their titles and link
targets, so no text is read twice. A title's latest revision replaces its dump lines, whichever
landed first. The pages are then ranked from the previous batch's ranks, which are close to the
new ones when a batch changes few pages. Every batch writes its ranking to ``out/ranks/batch=<id>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructType

from surfrank.functions import decode_entities, link_target_keys, raw_link_targets, raw_title
from surfrank.operators.extract import titled_pages
from surfrank.plans.ranking_job import rank_dump
from surfrank.session import path_exists
from surfrank.streaming.common import read_batches, read_stream, schema_of
from surfrank.streaming.dump import DUMP_SCHEMA
from surfrank.streaming.feed import BATCH_FIELD, FEED_SCHEMA

RANK_SCHEMA = schema_of(("title", "string"), ("rank", "double"), ("position", "bigint"), ("steps", "int"))
PARSED = (("title", "string"), ("targets", ArrayType(StringType())))
PAGE_SCHEMA = schema_of(("shard", "string"), ("byte_offset", "bigint"), *PARSED)
REVISION_SCHEMA = schema_of(
    ("page_title", "string"), ("latest", schema_of(("event_ts", "timestamp"), ("rev_id", "bigint"), ("action", "string"), *PARSED)))


def _latest_revisions(feed: DataFrame) -> DataFrame:
    """page_title and its latest dated revision, parsed."""
    keys = feed.where("event_ts is not null").select(
        "page_title", "event_ts", "rev_id", "action", decode_entities(raw_title(F.col("line"))).alias("title"),
        link_target_keys(raw_link_targets(F.col("line"))).alias("targets"))
    return keys.groupBy("page_title").agg(F.max(F.struct("event_ts", "rev_id", "action", "title", "targets")).alias("latest"))


def pages_so_far(spark: SparkSession, out: str) -> DataFrame:
    """title, targets of every page as of the last batch."""
    revisions = read_batches(spark, f"{out}/revisions", REVISION_SCHEMA).groupBy("page_title").agg(F.max("latest").alias("latest"))
    lines = read_batches(spark, f"{out}/pages", PAGE_SCHEMA).distinct()  # a file may land twice
    kept = lines.join(revisions.select(F.col("page_title").alias("title")), "title", "left_anti").select("title", "targets")
    return kept.unionByName(revisions.select("latest.*").where("action <> 'delete' and title <> ''").select("title", "targets"))


def _rerank(spark: SparkSession, out: str):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines, feed = batch.where("shard is not null"), batch.where("shard is null")
        titled_pages(lines).write.mode("overwrite").parquet(f"{out}/pages/batch={batch_id}")
        _latest_revisions(feed).write.mode("overwrite").parquet(f"{out}/revisions/batch={batch_id}")
        feed.where("event_ts is null").select(*FEED_SCHEMA.names).write.mode("overwrite").parquet(f"{out}/undated/batch={batch_id}")
        result = rank_dump(spark, pages_so_far(spark, out), start_ranks=latest_ranks(spark, out, before=batch_id))
        ranking = result.ranking().select("title", "rank", "position", F.lit(result.steps).cast("int").alias("steps"))
        ranking.write.mode("overwrite").parquet(f"{out}/ranks/batch={batch_id}")

    return on_batch


def start_rank_on_arrival(spark: SparkSession, dump_source: str, feed_source: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Ranks all pages anew whenever dump files or revisions land. Revisions without a time go to ``out/undated``."""
    landed = read_stream(spark, dump_source, DUMP_SCHEMA).unionByName(read_stream(spark, feed_source, FEED_SCHEMA), allowMissingColumns=True)
    writer = landed.writeStream.foreachBatch(_rerank(spark, out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_ranks(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The ranking of the newest batch (optionally older than ``before``), or None."""
    path = f"{out}/ranks"
    if not path_exists(spark, path):
        return None
    ranks = spark.read.schema(StructType(RANK_SCHEMA.fields + BATCH_FIELD)).parquet(path)
    if before is not None:
        ranks = ranks.where(F.col("batch") < before)
    newest = ranks.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return ranks.where(F.col("batch") == newest).drop("batch")

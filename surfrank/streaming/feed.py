"""Streaming jobs over the revision feed: exactly-once landing, hourly counts, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from surfrank.operators.updates import surviving_lines
from surfrank.sources.page_table import upsert_pages
from surfrank.streaming.common import batch_writer, read_batches, read_stream, schema_of

FEED_SCHEMA = schema_of(
    ("rev_id", "bigint"), ("page_title", "string"), ("action", "string"),
    ("event_ts", "timestamp"), ("arrival_ts", "timestamp"), ("line", "string"),
)
WINNER_SCHEMA = schema_of(
    ("page_title", "string"),
    ("w", schema_of(("event_ts", "timestamp"), ("rev_id", "bigint"), ("action", "string"), ("line", "string"))),
)
HOURLY_SCHEMA = schema_of(("hour_start", "timestamp"), ("action", "string"), ("revisions", "bigint"), ("titles", "bigint"))
BATCH_FIELD = schema_of(("batch", "bigint")).fields


def _hourly_keys(feed: DataFrame) -> DataFrame:
    """Two rows for each revision, one counting it and one counting its title: event_ts, hour_start, action, kind, key.

    Distinct rows can be counted without holding an hour's titles together: each is a state row of its own.
    """
    dated = feed.where(F.col("event_ts").isNotNull())
    keys = F.array(
        F.struct(F.lit("revision").alias("kind"), F.col("rev_id").cast("string").alias("key")),
        F.struct(F.lit("title").alias("kind"), F.col("page_title").alias("key")),
    )
    return dated.select("event_ts", _hour("event_ts").alias("hour_start"), "action", F.explode(keys).alias("k")).select(
        "event_ts", "hour_start", "action", "k.*")


def _hourly_counts() -> list[F.Column]:
    return [F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("revision", "title")]


def _hour(ts: str) -> F.Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def start_dedup_revisions(spark: SparkSession, source: str, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Land each revision once: streaming dedupe on rev_id (kept without time limit) into a file sink."""
    revs = read_stream(spark, source, FEED_SCHEMA).dropDuplicates(["rev_id"])
    writer = revs.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_hourly_edit_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Revisions and distinct titles per event hour and action, over all rows, however late.

    The full result is rewritten per batch (complete mode) into that batch's folder; the
    last batch folder is the current table. Window state survives restarts.
    """
    keys = _hourly_keys(read_stream(spark, source, FEED_SCHEMA)).dropDuplicates(["hour_start", "action", "kind", "key"])
    counts = keys.groupBy("hour_start", "action").agg(*_hourly_counts())
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_batch(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The newest batch folder of a complete-mode job."""
    all_batches = spark.read.schema(StructType(schema.fields + BATCH_FIELD)).parquet(out)
    newest = all_batches.agg(F.max("batch")).first()[0]
    return all_batches.where(F.col("batch") == newest).drop("batch")


def start_hourly_edit_counts_watermarked(spark: SparkSession, source: str, out: str, checkpoint: str,
                                         lateness: str = "1 hour", available_now: bool = True) -> StreamingQuery:
    """Hourly counts that close an hour once the latest event time is ``lateness`` past its end.

    Rows arriving after their hour closed are dropped; closed hours are appended once.
    """
    # A key is remembered for ``lateness`` after its event, at least until its hour closes.
    keys = (
        _hourly_keys(read_stream(spark, source, FEED_SCHEMA).withWatermark("event_ts", lateness))
        .dropDuplicatesWithinWatermark(["hour_start", "action", "kind", "key"])
    )
    counts = keys.groupBy(F.window("event_ts", "1 hour").alias("w"), "action").agg(*_hourly_counts()).select(
        F.col("w.start").alias("hour_start"), "action", "revisions", "titles")
    writer = (
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _winner_updates(out: str):
    """Per batch: set aside undated rows and log each title's best revision in the batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("event_ts").isNull()).write.mode("overwrite").parquet(f"{out}/undated/batch={batch_id}")
        best = (
            batch.where(F.col("event_ts").isNotNull())
            .groupBy("page_title")
            .agg(F.max(F.struct("event_ts", "rev_id", "action", "line")).alias("w"))
        )
        best.write.mode("overwrite").parquet(f"{out}/winners/batch={batch_id}")

    return write


def start_apply_updates(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert the feed by title as it lands.

    Each batch logs, per title, its best revision (latest event time, then larger rev_id).
    A title's winner is the best over all logged batches, which is order-free: a late
    revision never beats a newer one and a redelivered row changes nothing.
    """
    feed = read_stream(spark, source, FEED_SCHEMA)
    writer = feed.writeStream.foreachBatch(_winner_updates(out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_upsert_pages(spark: SparkSession, source: str, table: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Upsert the feed into the page table at ``table`` as it lands; undated revisions go to ``out/undated``.

    Each batch is one version of the table, so a batch repeated after a stop changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col("event_ts").isNull()).write.mode("overwrite").parquet(f"{out}/undated/batch={batch_id}")
        upsert_pages(batch, table, batch_id + 1)

    feed = read_stream(spark, source, FEED_SCHEMA)
    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_winners(spark: SparkSession, out: str) -> DataFrame:
    """page_title, rev_id, action, event_ts, line of each title's winning revision so far."""
    log = read_batches(spark, f"{out}/winners", WINNER_SCHEMA)
    best = log.groupBy("page_title").agg(F.max("w").alias("w"))
    return best.select("page_title", "w.rev_id", "w.action", "w.event_ts", "w.line")


def current_pages(spark: SparkSession, dump: DataFrame, out: str) -> DataFrame:
    """The page table now: dump lines of untouched titles plus the winners that are not deletes."""
    winners = current_winners(spark, out)
    kept = surviving_lines(dump, winners.select(F.col("page_title").alias("title")))
    added = winners.where(F.col("action") != "delete").select(
        F.lit("feed").alias("shard"), F.col("rev_id").alias("byte_offset"), F.col("page_title").alias("title"),
        "line", "rev_id", F.lit("feed").alias("source"),
    )
    return kept.unionByName(added)

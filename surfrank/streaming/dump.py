"""Streaming link extraction over dump files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from surfrank.functions import decode_entities, is_blank_line, link_target_keys, raw_link_targets, raw_title
from surfrank.streaming.common import read_batches, read_stream, schema_of

DUMP_SCHEMA = schema_of(("shard", "string"), ("byte_offset", "bigint"), ("line", "string"))
LINK_SCHEMA = schema_of(("shard", "string"), ("byte_offset", "bigint"), ("ordinal", "int"), ("src", "string"),
                        ("dst", "string"))
QUARANTINE_SCHEMA = schema_of(("shard", "string"), ("byte_offset", "bigint"), ("reason", "string"))


def _write_links(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "shard", "byte_offset", decode_entities(raw_title(F.col("line"))).alias("src"),
            is_blank_line(F.col("line")).alias("blank"),
            link_target_keys(raw_link_targets(F.col("line"))).alias("targets"),
        ).persist()
        links = parsed.where(F.col("src") != "").select(
            "shard", "byte_offset", "src", F.posexplode("targets").alias("pos", "dst")
        ).select("shard", "byte_offset", (F.col("pos") + 1).cast("int").alias("ordinal"), "src", "dst")
        links.write.mode("overwrite").parquet(f"{out}/links/batch={batch_id}")
        bad = parsed.where(F.col("src") == "").select(
            "shard", "byte_offset", F.when(F.col("blank"), "blank").otherwise("no_title").alias("reason")
        )
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        parsed.unpersist()

    return write


def start_extract_links(spark: SparkSession, source: str, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each new position's links to ``out/links`` and untitled lines to ``out/quarantine``.

    Positions are deduplicated with streaming state, so a reloaded stretch of a file adds
    nothing; each batch's output goes to its own folder, rewritten if the batch is replayed.
    """
    lines = read_stream(spark, source, DUMP_SCHEMA).dropDuplicates(["shard", "byte_offset"])
    writer = lines.writeStream.foreachBatch(_write_links(out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def extracted_links(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/links", LINK_SCHEMA)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
